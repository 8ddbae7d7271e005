"""Migrate a table to a schema that its existing files do not match.

Converted rows are written to a new table in a sibling directory, which then takes over the name in the catalog.
Nothing is deleted: the n-th migration keeps the previous version as ``<table>_v<n>``, for its owner to roll back
to or drop. The new table is external, so dropping it leaves its files. Concurrent writers are not supported.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import identifier, literal
from feedwright.operators.conform import conform_to_schema
from feedwright.operators.quality import split_errors
from feedwright.schemas import Schema, SchemaChanges, as_struct, compare_schemas
from feedwright.sinks.revisions import get_base_location
from feedwright.sinks.tables import describe, suffixed_table_name

log = logging.getLogger(__name__)

_COUNT = "feedwright.migrations"
_LAST = "feedwright.last_migration"
_MIGRATED_PREFIX = "_migrated_"


@dataclass(frozen=True)
class Migration:
    """A migration of ``table`` to ``schema``. Columns match by exact name after applying ``renames`` (old to new)."""

    spark: SparkSession
    table: str
    schema: Schema
    renames: Mapping[str, str] = field(default_factory=dict)

    def changes(self) -> SchemaChanges:
        """Return the columns that would be dropped (``missing``), added (``new``) or ``retyped``. Reads no rows."""
        df = self.spark.table(self.table)
        return compare_schemas(
            (df if self._is_applied() else self._renamed(df)).schema, self.schema
        )

    def run(self) -> str:
        """Log the schema changes, migrate the table and return the name of the quarantine table.

        Values are cast only if the cast is lossless, as in ``conform_to_schema``, and added columns are null. A row
        with a failed cast, or with null in a required column, is quarantined intact, in the old schema, with its
        ``failed_fields`` and their ``faults``. The table stays partitioned by any remaining partition columns;
        bucketing and table properties are not carried over.

        Rerun an interrupted migration to complete it. The table name is briefly unavailable between the two
        final renames. Rerunning the table's most recent migration is a no-op.
        """
        staging_table = suffixed_table_name(self.table, "migrating")
        if not self.spark.catalog.tableExists(
            self.table
        ) and self.spark.catalog.tableExists(staging_table):
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.table}")
        metadata = describe(self.spark, self.table)
        migration_count = int(metadata.get("table_properties", {}).get(_COUNT, 0))
        if self._is_applied():
            return suffixed_table_name(self.table, f"v{migration_count}_errors")

        changes = self.changes()
        log.info(
            "Migrating %s (%s): %s",
            self.table,
            "compatible" if changes.compatible else "incompatible",
            changes,
        )
        backup_table = suffixed_table_name(self.table, f"v{migration_count + 1}")
        if self.spark.catalog.tableExists(backup_table):
            raise ValueError(f"{backup_table} is in the way of the table's old version")
        self._write(
            metadata,
            staging_table,
            suffixed_table_name(backup_table, "errors"),
            migration_count + 1,
        )
        self.spark.sql(f"ALTER TABLE {self.table} RENAME TO {backup_table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.table}")
        return suffixed_table_name(backup_table, "errors")

    def _write(
        self, metadata: dict, staging_table: str, quarantine_table: str, version: int
    ) -> None:
        source_df = self.spark.table(self.table)
        target_columns = as_struct(self.schema).names
        renamed_df = self._renamed(source_df.selectExpr("*", "struct(*) AS _old"))
        valid_df, invalid_df = split_errors(
            conform_to_schema(renamed_df, self.schema, "_faults", keep=["_old"]),
            "_faults",
        )
        renamed_partition_columns = (
            self.renames.get(name, name)
            for name in metadata.get("partition_columns", [])
        )
        partition_columns = [
            name for name in renamed_partition_columns if name in target_columns
        ]
        valid_df = valid_df.select(*map(identifier, target_columns))
        failed_fields_expr = (
            "regexp_replace(_faults, ':(required|unfit)(?![^,])', '') AS failed_fields"
        )
        outputs = {
            quarantine_table: (
                invalid_df.selectExpr(
                    "_old.*", failed_fields_expr, "_faults AS faults"
                ).hint("rebalance"),
                [],
            ),
            staging_table: (
                (
                    valid_df.hint("rebalance", *partition_columns)
                    if partition_columns
                    else valid_df
                ),
                partition_columns,
            ),
        }
        base_location = get_base_location(metadata).partition(_MIGRATED_PREFIX)[0]
        for table, (df, partition_by) in outputs.items():
            self._forget_attempt(table)
            partition_clause = (
                f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
                if partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {table} ({df.schema.toNullable().toDDL()}) USING {metadata['provider']} {partition_clause}"
                f" LOCATION {literal(f'{base_location}{_MIGRATED_PREFIX}{uuid.uuid4().hex}')}"
                f" TBLPROPERTIES ('{_COUNT}' = '{version}', '{_LAST}' = '{self._digest()}')"
            )
            df.select(
                *map(identifier, self.spark.table(table).columns)
            ).write.insertInto(table)

    def _forget_attempt(self, table: str) -> None:
        """Drop an external table left by an interrupted run. Any other table with that name will fail the run."""
        metadata = (
            describe(self.spark, table) if self.spark.catalog.tableExists(table) else {}
        )
        if metadata.get("type") == "EXTERNAL" and _COUNT in metadata.get(
            "table_properties", {}
        ):
            self.spark.sql(f"DROP TABLE {table}")

    def _renamed(self, df: DataFrame) -> DataFrame:
        new_names = [self.renames.get(name, name) for name in df.columns]
        if unknown_columns := sorted(set(self.renames) - set(df.columns)):
            raise ValueError(f"{self.table} has no columns {unknown_columns} to rename")
        if len(set(map(str.lower, new_names))) < len(new_names):
            raise ValueError(
                f"The renames would give two columns of {self.table} the same name"
            )
        return df.toDF(*new_names)

    def _is_applied(self) -> bool:
        return (
            describe(self.spark, self.table).get("table_properties", {}).get(_LAST)
            == self._digest()
        )

    def _digest(self) -> str:
        definition = json.dumps(
            [as_struct(self.schema).jsonValue(), dict(self.renames)], sort_keys=True
        )
        return hashlib.sha256(definition.encode()).hexdigest()
