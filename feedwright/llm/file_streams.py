"""Stream the raw bytes of arbitrarily large files through tasks, from any storage that Spark can read.

Spark's binary file reader loads each file as a single value, limited to 2 GB. Its text reader streams and leaves
the bytes unchanged, so files are read as "lines" split on a delimiter that occurs frequently in their format.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import literal

_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# Spark ships a shaded Hadoop client, and shading relocated this config key along with the classes.
_PASSTHROUGH_CONFIG_KEYS = [
    f"{prefix}io.compress.passthrough.extension"
    for prefix in ("", "org.apache.hadoop.shaded.")
]
_MAX_EXTENSIONS = 8
_EXTENSION_EXPR = r"regexp_extract(_metadata.file_name, r'\.[^.]+$', 0)"


def map_files(
    spark: SparkSession,
    path: str,
    delimiter: bytes,
    process_file: Callable[[str, Iterator[bytes]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process_file`` to each non-empty file at ``path`` and return its batches as a DataFrame.

    ``process_file`` receives the file path and the file's chunks in order. A passthrough codec is registered for
    the top extensions by total size, which prevents Spark from decompressing or splitting those files. All other
    files need a shuffle to restore their chunk order.
    """
    listing = spark.read.load(path, "binaryFile").selectExpr(
        f"{_EXTENSION_EXPR} AS extension", "length"
    )
    sizes = listing.groupBy("extension").sum("length").toDF("extension", "bytes")
    extensions = [
        row.extension for row in sizes.orderBy(-sizes.bytes).take(_MAX_EXTENSIONS + 1)
    ]
    passthrough_extensions = list(filter(None, extensions[:_MAX_EXTENSIONS]))

    def scan(condition: str, **options: str) -> DataFrame:
        reader = spark.read.options(
            encoding="ISO-8859-1", lineSep=delimiter.decode("latin-1"), **options
        )
        return (
            reader.text(path)
            .filter(condition)
            .selectExpr(
                "_metadata.file_path",
                "_metadata.file_size",
                "BINARY(value) AS piece",
                "_metadata.file_block_start",
            )
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
            for batch in batches
        )
        for (file_path, file_size), file_rows in groupby(rows, key=itemgetter(0, 1)):
            yield from process_file(
                file_path,
                _restore_delimiters(
                    (record.as_py() for _, _, record in file_rows), delimiter, file_size
                ),
            )

    scans = []
    for extension in passthrough_extensions:
        codec_options = {"io.compression.codecs": _PASSTHROUGH_CODEC} | dict.fromkeys(
            _PASSTHROUGH_CONFIG_KEYS, extension
        )
        scans.append(scan(f"{_EXTENSION_EXPR} = {literal(extension)}", **codec_options))
    if not extensions or passthrough_extensions != extensions:
        fallback_scan = scan(
            " AND ".join(
                [
                    "TRUE",
                    *(
                        f"{_EXTENSION_EXPR} != {literal(extension)}"
                        for extension in passthrough_extensions
                    ),
                ]
            )
        )
        numbered = fallback_scan.selectExpr(
            "*", "monotonically_increasing_id() AS place"
        ).repartition("file_path")
        scans.append(
            numbered.sortWithinPartitions("file_path", "file_block_start", "place")
        )
    return reduce(
        DataFrame.union, (df.mapInArrow(process_partition, schema) for df in scans)
    )


def _restore_delimiters(
    records: Iterator[bytes], delimiter: bytes, remaining_bytes: int
) -> Iterator[bytes]:
    """Reinsert the delimiter between records, and at the end if the file size implies a trailing delimiter."""
    for i, record in enumerate(records):
        chunk = delimiter + record if i else record
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes == len(delimiter):
        yield delimiter
