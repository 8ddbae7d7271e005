import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from feedwright.llm import queries
from feedwright.llm.warc import (
    _batch_records,
    read_archives,
    read_records,
    write_archives,
)
from tests.llm.made_up import generate_prose
from tests.support import in_order, get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(body: bytes, **header_overrides: str | None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    headers |= {"WARC-Target-URI": "http://example.org", "Content-Length": len(body)}
    headers |= {
        name.replace("_", "-"): value for name, value in header_overrides.items()
    }
    header_block = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_block}\r\n".encode() + body + b"\r\n\r\n"


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, frame, rng, tmp_path
):
    long_html, short_html = "é" * 50, "x" * 99
    duplicate_pages = [
        (5, long_html),
        (3, long_html),
        (3, long_html),
        (None, long_html),
        (8, short_html),
        (9, short_html),
        (10, None),
        (11, ""),
    ]
    unique_pages = [
        (page_id, f"<html>\r\n\r\n{generate_prose(rng, 80)}\0</html>")
        for page_id in range(100, 400)
    ]
    pages = [
        (
            page_id,
            None if page_id == 3 else "http://example.org/a b\r\nWARC-Type: x",
            html,
        )
        for page_id, html in duplicate_pages + unique_pages
    ]
    extra_columns = (
        f"'extra' AS {name}" for name in ("payload", "digest", "original", "refers_to")
    )
    frame(PAGES_SCHEMA, pages).selectExpr("*", *extra_columns).repartition(
        2
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = 3 if html == long_html and page_id != 3 else None
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                "revisit" if original_id else "response",
                original_id,
            )
        )
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == in_order(expected)


def test_archives_start_with_dictionary_and_decode_with_standard_zstd(
    spark, frame, rng, tmp_path
):
    pages = [
        (page_id, "http://example.org", f"<html>{generate_prose(rng, 100)}</html>")
        for page_id in range(400)
    ]
    write_archives(
        frame(PAGES_SCHEMA, pages).coalesce(1),
        str(tmp_path / "out"),
        archive_bytes=50_000,
    )
    archives = [path.read_bytes() for path in Path(tmp_path, "out").glob("part-*")]
    decoded = b""
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decoded += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(archive, read_across_frames=True)
            .read()
        )
    assert len(archives) > 1 and decoded.count(b"WARC/1.1\r\n") == 400
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path / "out")), "payload"
    ) == in_order([(page[2].encode(),) for page in pages])


def test_streams_archives_larger_than_a_split_regardless_of_extension(
    spark, rng, tmp_path, small_splits
):
    # These bodies are incompressible, so their embedded frame magic bytes and line endings are stored verbatim.
    bodies = [
        rng.randbytes(300)
        + zstandard.FRAME_HEADER * (i % 3)
        + b"\r\n"
        + rng.randbytes(300)
        for i in range(40)
    ]
    archive = (
        b"".join(zstandard.compress(record(body)) for body in bodies)
        + bytes(70_000)
        + zstandard.FRAME_HEADER
    )
    file_names = ["a.warc.zst", "b.warc.zst", "c.zstd", "d.txt", "no_extension"]
    for name in file_names:
        (tmp_path / name).write_bytes(archive)
    (tmp_path / "empty.warc.zst").touch()
    expected = [
        (parsed["frame_offset"], parsed.get("payload"), parsed.get("error"))
        for parsed in read_records(archive)
    ]
    assert [payload for _, payload, _ in expected] == [*bodies, None, None]
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df, "frame_offset", "payload", "error"
    ) == in_order(expected * len(file_names))
    assert "binaryFile" not in get_physical_plan(
        records_df
    ) and "Exchange" not in get_physical_plan(read_archives(spark, f"{tmp_path}/*.*"))


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(
        2048, [record(b"body %d" % i * 9) for i in range(200)]
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary).compressobj()
    frame = compressor.compress(record(b"a" * 300_000)) + compressor.flush()
    archive = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes() + frame
    )
    assert [parsed["payload"] for parsed in read_records(archive)] == [b"a" * 300_000]
    assert "error" in next(read_records(frame))


def test_size_limit_applies_to_frames_without_content_size():
    compressor = zstandard.ZstdCompressor(write_content_size=False)
    oversized, valid = read_records(
        compressor.compress(record(b"a" * 900_000))
        + compressor.compress(record(b"fine")),
        200_000,
    )
    assert "holds more" in oversized["error"] and valid["payload"] == b"fine"


@pytest.mark.parametrize(
    "spell",
    [base64.b16encode, base64.b32encode, base64.b64encode, base64.urlsafe_b64encode],
)
@pytest.mark.parametrize("algorithm", ["md5", "sha1", "SHA-256", "sha512"])
@pytest.mark.parametrize("header", ["WARC_Block_Digest", "WARC_Payload_Digest"])
def test_verifies_digests_in_common_encodings(header, algorithm, spell):
    digest_header = {
        header: f"{algorithm}:{spell(hashlib.new(algorithm.replace('-', ''), b'abc').digest()).decode()}"
    }
    valid, corrupt = read_records(
        b"".join(
            zstandard.compress(record(body, **digest_header))
            for body in (b"abc", b"abd")
        )
    )
    assert valid["payload"] == b"abc" and header.replace("_", "-") in corrupt["error"]


@pytest.mark.parametrize(
    "body, headers",
    [
        (b"ab", {"WARC_Truncated": "length"}),
        (b"ab", {"WARC_Segment_Number": "1"}),
        (
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n0\r\n\r\n",
            {"Content_Type": "application/http"},
        ),
        (b"ab", {"WARC_Payload_Digest": "unheard-of:123"}),
        (
            b"",
            {
                "WARC_Type": "warcinfo",
                "WARC_Target_URI": None,
                "WARC_Payload_Digest": None,
                "WARC_Date": "2024-01",
            },
        ),
    ],
    ids=range(5),
)
def test_accepts_spec_compliant_edge_cases(body, headers):
    headers = {
        "WARC_Payload_Digest": f"sha1:{hashlib.sha1(b'abc').hexdigest()}"
    } | headers
    (parsed,) = read_records(zstandard.compress(record(body, **headers)))
    assert "error" not in parsed


def test_batches_are_bounded_by_bytes_and_record_count():
    sizes = [9 * 2**20] * 5 + [1] * 600
    batches = list(_batch_records(sizes, 512, int))
    assert [len(batch) for batch in batches] == [2, 2, 512, 89] and sum(
        batches, []
    ) == sizes


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (zstandard.compress(record(b"abc", Content_Length="4")), "length"),
        (zstandard.compress(record(b"abc", Content_Length="x")), "length"),
        (zstandard.compress(record(b"abc") + record(b"two in a frame")), "length"),
        (zstandard.compress(record(b"abc", WARC_Date=None)), "lacks warc-date"),
        (zstandard.compress(record(b"", Content_Length="")), "lacks content-length"),
        (
            zstandard.compress(record(b"abc", WARC_Target_URI=None)),
            "lacks warc-target-uri",
        ),
        (zstandard.compress(record(b"", WARC_Type="revisit")), "lacks warc-profile"),
        (
            zstandard.compress(record(b"abc", WARC_Date="1 Jan 2024")),
            "malformed warc-date",
        ),
        (
            zstandard.compress(record(b"abc", WARC_Record_ID="17")),
            "malformed warc-record-id",
        ),
        (
            zstandard.compress(
                record(b"abc", WARC_Payload_Digest="sha256:" + "0" * 64)
            ),
            "Digest",
        ),
        (zstandard.compress(b"HTTP/1.1 200 OK\r\n\r\n"), "version"),
        (zstandard.compress(record(bytes(range(256))))[:-40], ""),
        (b"junk", "Not a Zstandard frame"),
    ],
    ids=range(13),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, error):
    valid_frame = zstandard.compress(record(b"fine"))
    archive = valid_frame + damaged + valid_frame
    first, corrupt, last = read_records(archive)
    assert list(
        read_records(
            archive[offset : offset + 3] for offset in range(0, len(archive), 3)
        )
    ) == [first, corrupt, last]
    assert first["payload"] == last["payload"] == b"fine"
    assert error in corrupt["error"] and corrupt["frame_offset"] == len(valid_frame)
