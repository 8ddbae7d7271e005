"""Route a feed of mixed events into one typed table per event type.

A single schema would be wide and sparse, and fields with conflicting data types would fall back to strings.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedwright.functions.sql import identifier, literal, named_columns
from feedwright.functions.text import lower_case
from feedwright.operators import json_shape
from feedwright.operators.documents import parse_json
from feedwright.sinks.revisions import create_or_replace
from feedwright.sinks.tables import error_table_name, suffixed_table_name
from feedwright.sources.json import CORRUPT_RECORD_COLUMN, JsonLayout
from feedwright.workspace import Workspace, materialize, temporary_workspaces

MAX_CONCURRENT_TABLES = 8
_TABLES_PER_SCAN = 64
_REGISTRY_SCHEMA = "event_type STRING, table_name STRING, route STRING, members STRING"


@dataclass(frozen=True)
class EventTypeRouter:
    """Routes a feed to ``<name>_<type>_<digest>`` tables, sending malformed documents to ``<name>_errors``.

    The digest prevents collisions between types that differ only in case or in characters invalid in table names.
    Documents with no type go to ``<name>_untyped``. ``<name>_types`` lists the tables, ``<name>_paths`` their schemas.
    """

    spark: SparkSession
    name: str

    def load(self, docs: DataFrame, type_field: str = "event") -> DataFrame:
        """Write each ``doc`` and its ``doc_id`` to exactly one table, and return the type-to-table mapping.

        The event type is the top-level ``type_field`` read as a string. Each type's schema is inferred separately
        from all of its documents. The feed is read once and partitioned by type, so the work does not grow with the
        number of types, and a skewed type is spread across many tasks.

        The registry is written last. An interrupted load can be retried; once it is populated, loading again raises.
        """
        registry_table = suffixed_table_name(self.name, "types")
        if (
            self.spark.catalog.tableExists(registry_table)
            and not self.spark.table(registry_table).isEmpty()
        ):
            raise ValueError(f"{self.name} already holds a feed")
        with temporary_workspaces():
            routed = _stage_by_type(docs, type_field)
            valid = routed.filter("route IS NOT NULL")
            paths = materialize(json_shape.infer_path_types(valid, "doc", ["route"]))

            def write_type_table(type_row: Row) -> tuple:
                route_filter = f"route = {literal(type_row.route)}"
                table = suffixed_table_name(self.name, type_row.route)
                layout = JsonLayout.of(paths.filter(route_filter).drop("route"))
                rows = layout.parse(
                    valid.filter(route_filter), "doc", keep=["doc_id"], strict=False
                )
                create_or_replace(rows.drop(CORRUPT_RECORD_COLUMN), table)
                return (
                    type_row.event_type,
                    table,
                    type_row.route,
                    None if layout.members is None else layout.members.json(),
                )

            with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
                entries = list(
                    pool.map(
                        write_type_table,
                        valid.select("route", "event_type").distinct().collect(),
                    )
                )
            create_or_replace(
                routed.filter("route IS NULL").select("doc_id", "doc"),
                error_table_name(self.name),
            )
            create_or_replace(paths, suffixed_table_name(self.name, "paths"))
            create_or_replace(
                self.spark.createDataFrame(entries, _REGISTRY_SCHEMA).repartition(1),
                registry_table,
            )
        return self.tables()

    def tables(self) -> DataFrame:
        """Return the ``table_name`` for each ``event_type``."""
        return self.spark.table(suffixed_table_name(self.name, "types")).select(
            "event_type", "table_name"
        )

    def profile(self) -> DataFrame:
        """Return each event type's paths with their data type, table ``row_count`` and non-null ``value_count``."""
        registry = self.spark.table(suffixed_table_name(self.name, "types"))
        batch_counts = [
            self.spark.createDataFrame(
                [], "route STRING, steps ARRAY<STRING>, value_count BIGINT"
            ).limit(0)
        ]
        for entries in batched(registry.collect(), _TABLES_PER_SCAN):
            docs = reduce(DataFrame.union, map(self._as_documents, entries))
            batch_counts.append(
                materialize(json_shape.count_values(docs, "doc", ["route"]))
            )
        value_counts = reduce(DataFrame.union, batch_counts)
        paths = self.spark.table(suffixed_table_name(self.name, "paths")).join(
            value_counts, ["route", "steps"], "left"
        )
        row_counts = value_counts.filter("size(steps) = 0").selectExpr(
            "route", "value_count AS row_count"
        )
        formatted_paths = json_shape.format_paths(
            paths, ["route"], value_count="coalesce(sum(value_count), 0)"
        )
        profiled = formatted_paths.join(row_counts.join(registry, "route"), "route")
        return profiled.select(
            "event_type", "path", "data_type", "row_count", "value_count"
        )

    def _as_documents(self, entry: Row) -> DataFrame:
        layout = JsonLayout(
            entry.members and StructType.fromJson(json.loads(entry.members))
        )
        rows = self.spark.table(entry.table_name)
        return rows.select(
            lit(entry.route).alias("route"),
            layout.as_text(rows.columns[1:]).alias("doc"),
        )


def _stage_by_type(docs: DataFrame, type_field: str) -> DataFrame:
    """Stage documents as Parquet partitioned by ``route``: the target table's suffix, or null if malformed."""
    schema = f"{identifier(type_field)} STRING"
    parsed = parse_json(
        docs.select("doc_id", "doc"),
        "doc",
        schema,
        readable_column="is_readable",
        strict=True,
    )
    with_event_type = parsed.selectExpr(
        "*", f"parsed.{identifier(type_field)} AS event_type"
    )
    sanitized_type = lower_case(
        "regexp_replace(left(event_type, 32), '[^A-Za-z0-9]+', '_')"
    )
    route = f"IF(is_readable, coalesce({sanitized_type} || '_' || left(sha2(event_type, 256), 24), 'untyped'), NULL)"
    routed = with_event_type.select(
        "doc_id", "doc", "event_type", *named_columns(route=route)
    )
    staging_path = Workspace(docs.sparkSession).path("routed")
    routed.hint("rebalance", "route").write.partitionBy("route").parquet(staging_path)
    return docs.sparkSession.read.schema(routed.schema).parquet(staging_path)
