"""Daily schema drift detection and schema evolution for the event feed."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from feedwright.functions.sql import (
    case_when,
    identifier,
    is_in,
    literal,
    named_columns,
)
from feedwright.operators import drift
from feedwright.operators.documents import parse_json
from feedwright.plans.events.parsing import EVENT_SCHEMA
from feedwright.schemas import Schema, as_struct, column_names
from feedwright.sinks.tables import append, create_empty_table, suffixed_table_name
from feedwright.sources.json import MAX_TYPED_FIELDS, read_json
from feedwright.workspace import cached

OTHER_FIELDS_COLUMN = "_other_fields"
_LINEAGE_SCHEMA = "_doc_id BIGINT, _received_at TIMESTAMP_NTZ, _batch_day DATE"


def load_with_inferred_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Append JSON Lines files to a table using an inferred schema, and return the inferred field paths."""
    inferred = read_json(spark, path)
    append(inferred.rows, table)
    return inferred.paths


def with_batch_day(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", "CAST(received_at AS DATE) AS batch_day")


def detect_daily_drift(docs: DataFrame, baseline: Schema = EVENT_SCHEMA) -> DataFrame:
    """Compare each day's top-level fields with the baseline schema."""
    return drift.detect_baseline_drift(
        with_batch_day(docs), "doc", baseline, "batch_day"
    )


def detect_nested_drift(docs: DataFrame) -> DataFrame:
    """Compare each day's full nested schema with that of the previous batch day."""
    drift_df = drift.detect_successive_drift(with_batch_day(docs), "doc", "batch_day")
    return drift_df.withColumnRenamed("previous_batch", "previous_day")


@dataclass(frozen=True)
class EvolvingTable:
    """An event table that adds a string column for each new field in a compatible daily batch.

    If a baseline field is missing or changes type, the entire day is written as raw text to
    ``<name>_quarantine`` and adds no columns. Unparseable documents go to ``<name>_unreadable``.
    Each added column stores the original JSON field name in its comment.

    ``max_fields`` prevents unbounded schema growth from feeds with dynamic keys. Fields beyond the limit are stored
    as strings in the ``_other_fields`` map, and are reported as added by every load that contains them.
    """

    spark: SparkSession
    name: str
    baseline: Schema = EVENT_SCHEMA
    max_fields: int = MAX_TYPED_FIELDS

    def load(self, docs: DataFrame) -> DataFrame:
        """Append complete daily batches of documents and return a load summary for each day.

        Equivalent to loading the days sequentially in date order, but all days are
        validated in one pass and written together.
        """
        drift_df = detect_daily_drift(docs, self.baseline)
        known_fields = self._members()
        new_fields_df = (
            drift_df.filter(f"compatible AND NOT {is_in('field', known_fields)}")
            .groupBy("field")
            .agg(*named_columns(batch_day="min(batch_day)"))
        )
        max_new_columns = max(self.max_fields - len(known_fields), 0)
        new_field_names = [
            row.field
            for row in new_fields_df.orderBy("batch_day", "field").take(
                max_new_columns + 1
            )
        ]
        self._add_columns(new_field_names[:max_new_columns])
        if len(new_field_names) > max_new_columns and not self._has_overflow():
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({OTHER_FIELDS_COLUMN} MAP<STRING, STRING>)"
            )

        day_status_df = drift_df.selectExpr(
            "batch_day", "compatible AS accepted"
        ).distinct()
        self._store(
            with_batch_day(docs),
            [row.batch_day for row in day_status_df.filter("accepted").collect()],
        )

        added_by_day_df = new_fields_df.groupBy("batch_day").agg(
            *named_columns(listed="sort_array(collect_list(field))")
        )
        return (
            day_status_df.join(self.rows_per_day(), "batch_day")
            .join(added_by_day_df, "batch_day", "left")
            .selectExpr("* EXCEPT (listed)", "concat_ws(',', listed) AS added_columns")
        )

    def rows_per_day(self) -> DataFrame:
        """Count each day's rows in the table (``rows_loaded``) and in quarantine (``rows_held``)."""
        loaded_df = self.spark.table(self.name).selectExpr(
            "_batch_day AS batch_day", "TRUE AS loaded"
        )
        quarantined_df = self.spark.table(
            suffixed_table_name(self.name, "quarantine")
        ).selectExpr("batch_day", "FALSE")
        return (
            loaded_df.union(quarantined_df)
            .groupBy("batch_day")
            .agg(
                *named_columns(
                    rows_loaded="count_if(loaded)", rows_held="count_if(NOT loaded)"
                )
            )
        )

    def _members(self) -> dict[str, StructField]:
        """Map each JSON field name to its table column, creating the table if it does not exist."""
        baseline_schema = as_struct(self.baseline)
        lineage_schema = as_struct(_LINEAGE_SCHEMA)
        create_empty_table(
            self.spark.createDataFrame(
                [], StructType([*baseline_schema, *lineage_schema])
            ),
            self.name,
            ["_batch_day"],
        )
        return {
            (
                column.name
                if column.name in baseline_schema.names
                else column.metadata.get("comment", "")
            ): column
            for column in self.spark.table(self.name).schema
            if column.name not in (*lineage_schema.names, OTHER_FIELDS_COLUMN)
        }

    def _has_overflow(self) -> bool:
        return OTHER_FIELDS_COLUMN in self.spark.table(self.name).columns

    def _add_columns(self, field_names: list[str]) -> None:
        reserved_names = [*self.spark.table(self.name).columns, OTHER_FIELDS_COLUMN]
        if field_names:
            columns_ddl = ", ".join(
                f"{identifier(column_name)} STRING COMMENT {literal(field_name)}"
                for field_name, column_name in column_names(
                    field_names, reserved_names
                ).items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def _store(self, docs: DataFrame, accepted_days: list[datetime.date]) -> None:
        """Parse each document once and append it to exactly one of the main, quarantine and unreadable tables."""
        columns_by_field = self._members()
        json_schema = StructType(
            [
                StructField(field, column.dataType)
                for field, column in columns_by_field.items()
            ]
        )
        target_schema = StructType(
            [
                StructField(column.name, column.dataType)
                for column in columns_by_field.values()
            ]
        )
        route_expr = case_when(
            [
                ("NOT readable", "'unreadable'"),
                (is_in("batch_day", accepted_days), "NULL"),
            ],
            "'quarantine'",
        )
        overflow_expr = f"map_filter(from_json(doc, 'MAP<STRING, STRING>'), (member, _) -> NOT {is_in('member', columns_by_field)})"
        overflow_columns = (
            {OTHER_FIELDS_COLUMN: expr(f"IF(readable, {overflow_expr}, NULL)")}
            if self._has_overflow()
            else {}
        )
        routed_df = (
            parse_json(
                docs, "doc", json_schema, readable_column="readable", strict=True
            )
            .withColumns({"set_aside": expr(route_expr), **overflow_columns})
            .withColumns(
                {
                    "parsed": col("parsed").cast(target_schema),
                    "doc": expr("nvl2(set_aside, doc, NULL)"),
                }
            )
        )
        with cached(routed_df):
            accepted_df = routed_df.filter("set_aside IS NULL").selectExpr(
                "parsed.*",
                "doc_id AS _doc_id",
                "received_at AS _received_at",
                "batch_day AS _batch_day",
                *overflow_columns,
            )
            append(accepted_df, self.name, partition_by=["_batch_day"])
            for suffix in ("quarantine", "unreadable"):
                rejected_df = routed_df.filter(f"set_aside = '{suffix}'").select(
                    *docs.columns
                )
                append(rejected_df, suffixed_table_name(self.name, suffix), sparse=True)
