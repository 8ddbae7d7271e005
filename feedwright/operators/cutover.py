"""Compare the output of two parsers to assess the impact of a cutover.

Both parse each line in the same task during a single scan, so no join, shuffle or line id is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from feedwright.functions.sql import case_when, identifier, literal, named_columns, once
from feedwright.operators.custom import map_records
from feedwright.operators.delimited import Layout, parse_audited
from feedwright.schemas import Schema, as_struct, compare_schemas

# A declared layout, or a user-defined function that parses one line into one record, as in ``custom.map_records``.
Parser = Layout | Callable[[str], object]

CHANGE_TYPES = ("newly_rejected", "newly_accepted", "changed")


@dataclass(frozen=True)
class CutoverCounts:
    """Line counts from a parser comparison: overall, by change type and by changed field."""

    compared: int
    rejected_by_both: int
    newly_rejected: int
    newly_accepted: int
    changed: int
    changed_by_field: dict[str, int]

    @property
    def is_safe(self) -> bool:
        return not (self.newly_rejected or self.newly_accepted or self.changed)


@dataclass(frozen=True)
class CutoverResult:
    counts: CutoverCounts
    differences: DataFrame


def compare_parsers(
    lines_df: DataFrame,
    old_parser: Parser,
    new_parser: Parser,
    schema: Schema | None = None,
    column: str = "line",
) -> DataFrame:
    """Parse each line with both parsers, adding ``change`` and their fields as ``old_<name>`` and ``new_<name>``.

    ``change`` is one of ``CHANGE_TYPES``, or null if the parsers agree. Both failing counts as agreement, regardless of
    the messages in ``_old_error`` and ``_new_error``. ``changed_fields`` lists the fields that differ when both succeed.
    Comparison is null-safe, and NaN equals NaN. Parser errors never fail the job. The record ``schema`` is required
    when both parsers are functions. Supports streaming DataFrames, for shadow testing a live load.
    """
    record_schema = _resolve_shared_schema(old_parser, new_parser, schema)
    df = lines_df.selectExpr("struct(*) AS _row")
    for side, parser in (("old", old_parser), ("new", new_parser)):
        input_df = df.selectExpr("*", f"_row.{identifier(column)} AS _text")
        if isinstance(parser, Layout):
            parsed_df = parse_audited(input_df, parser, "_text", f"_{side}_error")
        else:
            parsed_df = map_records(
                input_df, "_text", parser, record_schema, f"_{side}_error"
            )
        record_expr = (
            f"struct({', '.join(map(identifier, record_schema.names))}) AS _{side}"
        )
        df = parsed_df.selectExpr(*df.columns, record_expr, f"_{side}_error")

    changed_fields_sql = ", ".join(
        f"IF(_old.{identifier(name)} <=> _new.{identifier(name)}, NULL, {literal(name)})"
        for name in record_schema.names
    )
    change_expr = case_when(
        [
            (
                "_old_error IS NOT NULL",
                "IF(_new_error IS NULL, 'newly_accepted', NULL)",
            ),
            ("_new_error IS NOT NULL", "'newly_rejected'"),
            (f"coalesce({changed_fields_sql}) IS NOT NULL", "'changed'"),
        ]
    )
    output_fields = [
        (side, name) for side in ("old", "new") for name in record_schema.names
    ]
    return df.selectExpr("*", f"{once(change_expr)} AS change").selectExpr(
        "_row.*",
        "change",
        f"IF(change = 'changed', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
        *(
            f"_{side}.{identifier(name)} AS {identifier(f'{side}_{name}')}"
            for side, name in output_fields
        ),
        "_old_error",
        "_new_error",
    )


def check_cutover(
    lines_df: DataFrame,
    old_parser: Parser,
    new_parser: Parser,
    output_dir: str,
    schema: Schema | None = None,
    column: str = "line",
) -> CutoverResult:
    """Write the lines where ``compare_parsers`` finds a change to a new ``output_dir``, collecting counts in the same pass.

    The counts are observed in the write tasks, where only one attempt per task is counted, so retries do not inflate them.
    """
    field_names = _resolve_shared_schema(old_parser, new_parser, schema).names
    summary_predicates = {
        "compared": "TRUE",
        "rejected_by_both": "_old_error IS NOT NULL AND _new_error IS NOT NULL",
    }
    summary_predicates |= {
        change_type: f"change = '{change_type}'" for change_type in CHANGE_TYPES
    }
    field_predicates = {
        f"field{i}": f"change = 'changed' AND NOT {identifier(f'old_{name}')} <=> {identifier(f'new_{name}')}"
        for i, name in enumerate(field_names)
    }
    observation = Observation()
    comparison_df = compare_parsers(lines_df, old_parser, new_parser, schema, column)
    observed_df = comparison_df.observe(
        observation,
        *named_columns(
            **{
                name: f"count_if({sql})"
                for name, sql in (summary_predicates | field_predicates).items()
            }
        ),
    )
    observed_df.filter("change IS NOT NULL").write.parquet(output_dir)

    metrics = observation.get
    field_counts = {
        name: metrics.get(metric, 0)
        for name, metric in zip(field_names, field_predicates)
    }
    counts = CutoverCounts(
        **{name: metrics.get(name, 0) for name in summary_predicates},
        changed_by_field=field_counts,
    )
    return CutoverResult(
        counts,
        lines_df.sparkSession.read.schema(comparison_df.schema).parquet(output_dir),
    )


def _resolve_shared_schema(
    old_parser: Parser, new_parser: Parser, schema: Schema | None
) -> StructType:
    declared_schemas = [
        *filter(None, [schema]),
        *(
            parser.schema
            for parser in (old_parser, new_parser)
            if isinstance(parser, Layout)
        ),
    ]
    if not declared_schemas:
        raise ValueError("Two functions can be compared only under a schema")
    for other_schema in declared_schemas[1:]:
        schema_diff = compare_schemas(declared_schemas[0], other_schema)
        if schema_diff.new or not schema_diff.compatible:
            raise ValueError(f"The parsers do not have the same fields: {schema_diff}")
    return as_struct(declared_schemas[0])
