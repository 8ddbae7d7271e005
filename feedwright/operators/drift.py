"""Detect schema drift in JSON feeds: missing fields, new fields and type changes.

A batch is *compatible* if it only adds fields.
"""

from pyspark.sql import DataFrame

from feedwright.functions.json import to_json_type, merge_json_types
from feedwright.functions.sql import case_when, identifier, literal, named_columns
from feedwright.operators import json_shape
from feedwright.operators.joins import lookup_join
from feedwright.schemas import Schema, as_struct
from feedwright.workspace import checkpoint


def baseline_type_expr(field: str, baseline: Schema) -> str:
    """Return SQL for the JSON type that ``baseline`` declares for the name in ``field``, or null if undeclared."""
    type_cases = (
        (f"{field} = {literal(f.name)}", f"'{to_json_type(f.dataType)}'")
        for f in as_struct(baseline)
    )
    return case_when(type_cases, "CAST(NULL AS STRING)")


def detect_baseline_drift(
    df: DataFrame, column: str, baseline: Schema, batch_column: str
) -> DataFrame:
    """Compare the top-level fields of each batch of readable documents with ``baseline``.

    Returns one row per batch and field, with a ``status`` of ``same``, ``new``, ``missing`` or ``retyped``.
    ``observed_type`` is ``mixed`` for conflicting types and ``void`` for all-null fields, which match any
    baseline type. Integers are compatible with double. A single deviating document counts as drift.
    """
    baseline, batch_key = as_struct(baseline), identifier(batch_column)
    observed_fields = json_shape.extract_top_level_fields(
        df, column, [batch_column]
    ).distinct()
    expected_fields = "".join(
        f", struct({literal(name)}, NULL, FALSE)" for name in baseline.names
    )
    candidates = observed_fields.selectExpr(
        batch_key,
        f"inline(array(struct(field || '', kind || '', TRUE){expected_fields})) AS (field, kind, seen)",
    )
    observed_type = f"IF(bool_or(seen), {merge_json_types('kind', mixed='mixed', none='void')}, NULL)"
    status = case_when(
        [
            ("observed_type IS NULL", "'missing'"),
            ("baseline_type IS NULL", "'new'"),
            ("observed_type IN (baseline_type, 'void')", "'same'"),
            ("observed_type = 'bigint' AND baseline_type = 'double'", "'same'"),
        ],
        otherwise="'retyped'",
    )
    fields = (
        candidates.filter("field IS NOT NULL")
        .groupBy(batch_column, "field")
        .agg(
            *named_columns(
                baseline_type=baseline_type_expr("field", baseline),
                observed_type=observed_type,
            )
        )
        .selectExpr(
            batch_key, "field", f"{status} AS status", "baseline_type", "observed_type"
        )
    )
    return _with_compatibility(fields, batch_column)


def detect_successive_drift(df: DataFrame, column: str, batch_column: str) -> DataFrame:
    """Compare the nested schema of each batch with that of the previous batch.

    Returns one row per batch and path that is ``new``, ``missing`` or ``retyped``, with the earlier
    batch in ``previous_batch``. The documents are scanned once, regardless of the number of batches.
    """
    batch_key = identifier(batch_column)
    path_types = json_shape.infer_all_path_types(
        df.selectExpr(f"{batch_key} AS batch", identifier(column)), column, ["batch"]
    )
    # The root path has one row per batch, so this window only sorts the list of batches.
    batch_pairs = (
        path_types.filter("size(steps) = 0")
        .selectExpr(
            "batch",
            "lag(batch) OVER (PARTITION BY steps ORDER BY batch) AS previous_batch",
        )
        .filter("previous_batch IS NOT NULL")
    )
    exploded_pairs = batch_pairs.selectExpr(
        "batch AS current_batch",
        "previous_batch",
        "explode(array(batch, previous_batch)) AS batch",
    )
    batch_schemas = json_shape.format_paths(
        json_shape.prune_paths(path_types, ["batch"]), ["batch"]
    )
    status = case_when(
        [("current_type IS NULL", "'missing'"), ("previous_type IS NULL", "'new'")],
        "'retyped'",
    )
    changes = (
        batch_schemas.join(exploded_pairs, "batch")
        .groupBy("current_batch", "path", "previous_batch")
        .agg(
            *named_columns(
                previous_type="max(IF(batch = previous_batch, data_type, NULL))",
                current_type="max(IF(batch = current_batch, data_type, NULL))",
            )
        )
        .filter("previous_type IS DISTINCT FROM current_type")
        .selectExpr(
            f"current_batch AS {batch_key}",
            "path",
            "previous_batch",
            f"{status} AS status",
            "previous_type",
            "current_type",
        )
    )
    return _with_compatibility(changes, batch_column)


def _with_compatibility(changes: DataFrame, batch_column: str) -> DataFrame:
    changes = checkpoint(changes)
    compatibility = changes.groupBy(batch_column).agg(
        *named_columns(compatible="bool_and(status IN ('same', 'new'))")
    )
    return lookup_join(changes, compatibility, batch_column, match_nulls=True)
