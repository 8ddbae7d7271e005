"""Read and write Zstandard-compressed WARC archives, deduplicating payloads on write.

An archive may begin with a skippable frame that holds a dictionary, itself possibly compressed. Every
record is then one frame, compressed with that dictionary. Other skippable frames are ignored.
"""

import base64
import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.functions.sql import named_columns
from feedwright.llm.file_streams import map_files
from feedwright.operators.joins import lookup_join
from feedwright.workspace import materialize

RECORDS_SCHEMA = (
    "file STRING, frame_offset BIGINT, record_type STRING, headers MAP<STRING, STRING>,"
    " http_headers MAP<STRING, STRING>, payload BINARY, error STRING"
)
ARCHIVE_BYTES = 32 * 2**20
# Approximately the maximum size of a Spark row.
MAX_RECORD_BYTES = 2**31 - 2**20

# Values defined by the WARC 1.1 standard and its Zstandard extension.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_FORMATS = {
    "warc-record-id": re.compile(r"<[A-Za-z][A-Za-z0-9+.-]*:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d))?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]+"),
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DICTIONARY_BYTES = 2**15
_TRAINING_RECORDS = 256
_ROWS_PER_BATCH = 512
_BYTES_PER_BATCH = 16 * 2**20
_SEARCH_BYTES = 2**16


class ArchiveError(ValueError):
    """Raised when a frame or record is invalid."""


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with ``file``, ``frame_offset``, ``record_type``,
    ``headers`` and ``http_headers`` (both keyed by lowercase name), and ``payload``.

    A corrupt frame, or a record with a missing or malformed header or a length or digest mismatch, becomes
    a row with an ``error`` and no content, and reading resumes at the next frame. Block and payload digests
    are verified if they are MD5, SHA-1, SHA-256 or SHA-512, in hex, Base32 or Base64. An empty file has no records.

    Archives of any size are streamed: a task buffers a batch of frames and about 16 MB of their records at a time.
    Each record is loaded in full, so exceeding ``max_record_bytes`` is also an error. Lower the limit for untrusted
    archives, where a decompression bomb could exhaust a task's memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_file(file: str, chunks: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        for records in _batch_records(
            read_records(chunks, max_record_bytes), _ROWS_PER_BATCH, _payload_bytes
        ):
            yield pa.RecordBatch.from_pylist(
                [{"file": file, **record} for record in records], schema
            )

    return map_files(spark, path, zstandard.FRAME_HEADER, read_file, RECORDS_SCHEMA)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest id become response records
    and the rest become revisit records. Null ids sort last, a null html is treated as empty, and a null url
    becomes ``about:blank``. The ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    Archives are written one per file with Spark's text writer, so any file system is supported and task
    retries leave no orphaned files. The writer uses an empty skippable frame as its line separator. It
    names the files ``part-*.txt``, but they are valid ``.warc.zst`` files.
    """
    date = (
        (captured_at or datetime.datetime.now(datetime.UTC))
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload_expr = "CAST(coalesce(html, '') AS BINARY)"
    hashed_df = pages_df.select(
        *named_columns(
            page_id="BIGINT(page_id)",
            url="url",
            payload=payload_expr,
            digest=f"sha2({payload_expr}, 256)",
        )
    )
    digest_groups = hashed_df.where(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals_df = (
        digest_groups.agg(*named_columns(original="min(page_id)", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    records_df = lookup_join(hashed_df, materialize(originals_df), "digest").selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        "IF(page_id <=> original, NULL, original) AS refers_to",
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (
            _format_record(date=date, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for archive in _compress_archives(records, archive_bytes):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives_df = records_df.mapInArrow(build_archives, "archive BINARY").selectExpr(
        "CAST(archive AS STRING)"
    )
    writer = archives_df.write.option("maxRecordsPerFile", 1)
    writer.text(
        output_dir,
        compression="none",
        lineSep=_build_skippable_frame(_SKIPPABLE_MAGIC, b"").decode("ascii"),
    )


def read_records(
    archive: bytes | Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield the records of one archive, passed as bytes or as chunks. See ``read_archives`` for the fields."""
    stream = _ChunkReader([archive] if isinstance(archive, bytes) else archive)
    decoder, offset = zstandard.ZstdDecompressor(), 0
    while stream.read(offset, 1):
        end = None
        try:
            end = _find_frame_end(stream, offset, max_record_bytes)
            frame = stream.read(offset, end - offset)
            if frame.startswith(zstandard.FRAME_HEADER):
                yield {
                    "frame_offset": offset,
                    **_parse_record(
                        _decompress_frame(decoder, frame, max_record_bytes)
                    ),
                }
            elif offset == 0 and frame.startswith(struct.pack("<I", _DICTIONARY_MAGIC)):
                dictionary = frame[8:]
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = _decompress_frame(
                        decoder, dictionary, max_record_bytes
                    )
                decoder = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(dictionary)
                )
        except (ArchiveError, zstandard.ZstdError) as exc:
            yield {"frame_offset": offset, "error": str(exc)}
            # A truncated frame can appear to end inside the next one.
            if end is None or stream.read(end, 4) not in (b"", zstandard.FRAME_HEADER):
                end = stream.skip_to(zstandard.FRAME_HEADER, offset + 1)
        offset = end
        stream.forget_before(offset)


class _ChunkReader:
    """Read a stream of chunks by absolute offset, buffering only the bytes fetched and not yet discarded."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._start = 0

    def read(self, offset: int, size: int) -> bytes:
        """Return ``size`` bytes starting at ``offset``, or fewer at the end of the stream."""
        buffer_offset = offset - self._start
        while (
            len(self._held) < buffer_offset + size
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return bytes(self._held[buffer_offset : buffer_offset + size])

    def forget_before(self, offset: int) -> None:
        del self._held[: offset - self._start]
        self._start = offset

    def skip_to(self, marker: bytes, offset: int) -> int:
        """Return the position of the first ``marker`` at or after ``offset``, or the end of the stream if not found."""
        while True:
            window = self.read(offset, _SEARCH_BYTES + len(marker))
            if (index := window.find(marker)) >= 0:
                return offset + index
            if len(window) <= _SEARCH_BYTES:
                return offset + len(window)
            offset += _SEARCH_BYTES
            self.forget_before(offset)


def _batch_records[T](
    records: Iterable[T], max_records: int, get_size: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group records into batches, flushing once a batch reaches ``max_records`` or ``_BYTES_PER_BATCH``."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += get_size(record)
        if len(batch) == max_records or batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _payload_bytes(record: dict) -> int:
    return len(record.get("payload", b""))


def _find_frame_end(stream: _ChunkReader, offset: int, max_bytes: int) -> int:
    """Scan the block headers to find the end of the frame at ``offset``, without decompressing it."""

    def read_uint(position: int, size: int) -> int:
        return int.from_bytes(stream.read(position, size), "little")

    # Allow for framing overhead on incompressible content.
    header = stream.read(offset, 18)
    limit = offset + max_bytes + max_bytes // 128 + 64
    if read_uint(offset, 4) & ~0xF == _SKIPPABLE_MAGIC:
        end = offset + 8 + read_uint(offset + 4, 4)
    elif header.startswith(zstandard.FRAME_HEADER):
        end = offset + zstandard.frame_header_size(header)
        is_last_block = False
        while not is_last_block and end <= limit and stream.read(end - 1, 1):
            block_header = read_uint(end, 3)
            is_last_block = block_header & 1
            is_rle_block = (block_header >> 1) & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += header[4] & 4
    else:
        raise ArchiveError("Not a Zstandard frame")
    if end > limit:
        raise ArchiveError(f"The frame holds more than {max_bytes} bytes")
    if not stream.read(end - 1, 1):
        raise ArchiveError("The frame is cut short")
    return end


def _decompress_frame(
    decoder: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame. If it declares no content size, stream it to avoid over-allocating memory."""
    declared_size = zstandard.frame_content_size(frame)
    if declared_size > max_bytes:
        raise ArchiveError(f"The frame declares more than {max_bytes} bytes")
    if declared_size >= 0:
        return decoder.decompress(frame)
    content = bytearray()
    for chunk in decoder.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise ArchiveError(f"The frame holds more than {max_bytes} bytes")
    return bytes(content)


def _parse_record(record: bytes) -> dict:
    header_block, _, body = record.partition(_BLANK_LINE)
    version, headers = _parse_header_block(header_block)
    if version not in _VERSIONS:
        raise ArchiveError("The record has no WARC version line")
    _validate_headers(headers)
    if headers["content-length"].lstrip("0") != str(len(body) - 4).lstrip(
        "0"
    ) or not body.endswith(_BLANK_LINE):
        raise ArchiveError("The record's length differs from its Content-Length")
    payload, http_headers = body[:-4], None
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), payload):
        raise ArchiveError("The block differs from its WARC-Block-Digest")
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_header_block(http_header_block)[1]
    if _can_verify_payload_digest(headers, http_headers) and _is_digest_mismatch(
        headers.get("warc-payload-digest", ""), payload
    ):
        raise ArchiveError("The payload differs from its WARC-Payload-Digest")
    return {
        "record_type": headers["warc-type"],
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _validate_headers(headers: dict[str, str]) -> None:
    required = list(_REQUIRED_HEADERS)
    if headers.get("warc-type") in _TYPES_WITH_TARGET:
        required.append("warc-target-uri")
    if headers.get("warc-type") == "revisit":
        required.append("warc-profile")
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"The record lacks {', '.join(missing)}")
    if malformed := [
        name
        for name, pattern in _HEADER_FORMATS.items()
        if not pattern.fullmatch(headers[name])
    ]:
        raise ArchiveError(f"The record has a malformed {', '.join(malformed)}")


def _can_verify_payload_digest(
    headers: dict[str, str], http_headers: dict[str, str] | None
) -> bool:
    """Return False if the digest may cover bytes stored elsewhere, or the body before truncation or chunked encoding."""
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    return not is_partial and "transfer-encoding" not in (http_headers or ())


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether an ``algorithm:value`` digest uses a supported algorithm but does not match ``content``."""
    label, _, value = declared_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    value = value.rstrip("=").encode()
    return not (
        value.lower() == digest.hex().encode()
        or value.upper() == base64.b32encode(digest).rstrip(b"=")
        or value
        in (
            base64.b64encode(digest).rstrip(b"="),
            base64.urlsafe_b64encode(digest).rstrip(b"="),
        )
    )


def _parse_header_block(header_block: bytes) -> tuple[bytes, dict[str, str]]:
    """Return the start line and header fields. Folded lines are joined, and duplicate headers keep the last value."""
    start_line, _, fields = header_block.partition(b"\r\n")
    lines = (
        fields.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    parts = (line.partition(":") for line in lines)
    return start_line, {
        name.lower(): value.strip() for name, colon, value in parts if colon
    }


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    def build_record_id(source_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{source_page_id}/{digest}').urn}>"

    http_header_block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = (
        http_header_block.encode()
        + _BLANK_LINE
        + (payload if refers_to is None else b"")
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers |= {
            "WARC-Refers-To": build_record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [_VERSIONS[-1], header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _compress_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield archives of about ``archive_bytes``, training a dictionary on the first records if there is enough data."""
    training_records = next(_batch_records(records, _TRAINING_RECORDS, len), [])
    try:
        samples = [record[:_DICTIONARY_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, steps=1
        )
        dictionary_frame = _build_skippable_frame(
            _DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = bytearray()
    for record in chain(training_records, records):
        frames += encoder.compress(record)
        if len(frames) >= archive_bytes:
            yield dictionary_frame + frames
            frames.clear()
    if frames:
        yield dictionary_frame + frames


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content
