"""Validate the column order of delimited lines against their values, for files with a missing or incorrect header.

Swapped columns often still parse: reading an amount as a count silently produces a wrong row. A *section* is the
lines under one header, or before a file's first header. Only lines with enough fields for the layout are used as
*samples*. A field *matches* a position if enough sample values there have the expected format. Blanks count as
mismatches for fields that disallow them and are otherwise ignored. The declared order is replaced if exactly one other
order matches. If similar columns allow several, it is replaced only if exactly one differs from it by a single swap.

Only counts are shuffled by section, so a large file stays distributed across the tasks that read it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedwright.functions import text
from feedwright.functions.sql import (
    bind_variable,
    case_when,
    identifier,
    literal,
    named_columns,
    once,
)
from feedwright.operators.delimited import BlankPolicy, Field, Layout
from feedwright.operators.headers import POSITIONS_COLUMN
from feedwright.operators.joins import lookup_join
from feedwright.workspace import materialize

BINDING_COLUMN = "binding"


@dataclass(frozen=True)
class MatchCriteria:
    """Patterns and thresholds that determine whether a field matches a position.

    ``patterns`` maps field names to regexes for their trimmed values. Other fields use their type's pattern, and strings
    accept anything. At least ``min_percent`` of the values must match, in a section with at least ``min_witnesses`` samples.
    """

    patterns: Mapping[str, str] = field(default_factory=dict)
    min_percent: int = 80
    min_witnesses: int = 10

    def vote(self, layout_field: Field, value: str) -> str:
        """Build a SQL predicate for whether a trimmed value matches the field, which is null for an allowed blank."""
        pattern = self.patterns.get(
            layout_field.name, text.TYPE_PATTERNS.get(layout_field.type)
        )
        blank_vote = "FALSE" if layout_field.blank is BlankPolicy.ERROR else "NULL"
        matches_pattern = text.is_full_match(value, pattern) if pattern else "TRUE"
        return case_when(
            [(f"{value} IS NULL", "FALSE"), (f"{value} = ''", blank_vote)],
            matches_pattern,
        )

    def suits(self, vote_column: str, absent: str = "0") -> str:
        """Build a SQL aggregate testing whether ``vote_column`` meets ``min_percent``, with ``absent`` extra mismatches."""
        return f"100 * count_if({vote_column}) >= {int(self.min_percent)} * (count({vote_column}) + {absent})"


def audit_column_order(
    lines_df: DataFrame,
    layout: Layout,
    section_columns: Sequence[str],
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Audit the column order of each section in ``assign_header_positions`` output, keyed by ``section_columns``.

    Returns each section's ``line_count``, sample count (``witnesses``), ``declared`` positions, fields that do not match
    those positions (``misfits``), the ``positions`` to parse it with, and its ``binding`` status:

    - ``unchecked``: there are too few samples.
    - ``confirmed``: every field matches its declared position.
    - ``inferred``: some do not, and exactly one order assigns every field a distinct matching position.
    - ``swapped``: several orders match, and exactly one of them is a swap of two fields.
    - ``doubtful``: no order matches, or the result is ambiguous.

    Positions differ from the declared ones only for inferred and swapped sections. The lines are scanned once, and
    again if any section has mismatches; only those sections test every field against every position.
    """
    return _audit_sections(
        _with_section_key(lines_df, section_columns), layout, section_columns, criteria
    ).drop("_section")


def bind_by_values(
    lines_df: DataFrame,
    layout: Layout,
    section_columns: Sequence[str],
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Set ``positions`` and ``binding`` on ``assign_header_positions`` output, as determined by ``audit_column_order``."""
    keyed_df = _with_section_key(lines_df, section_columns)
    audit_df = materialize(
        _audit_sections(keyed_df, layout, section_columns, criteria).select(
            "_section", POSITIONS_COLUMN, BINDING_COLUMN
        )
    )
    return lookup_join(
        keyed_df.drop(POSITIONS_COLUMN, BINDING_COLUMN), audit_df, "_section"
    ).drop("_section")


def _with_section_key(lines_df: DataFrame, section_columns: Sequence[str]) -> DataFrame:
    return lines_df.withColumn(
        "_section",
        expr(f"to_json(struct({', '.join(map(identifier, section_columns))}))"),
    )


def _audit_sections(
    keyed_df: DataFrame,
    layout: Layout,
    section_columns: Sequence[str],
    criteria: MatchCriteria,
) -> DataFrame:
    if unknown_fields := sorted(set(criteria.patterns) - set(layout.names)):
        raise ValueError(f"The layout has no fields {unknown_fields}")
    keys = ["_section", *map(identifier, section_columns)]
    field_count = len(layout.fields)
    split_expr = f"split(coalesce(line, ''), {layout.pattern})"
    split_df = keyed_df.selectExpr(
        *keys, f"{POSITIONS_COLUMN} AS declared", f"{once(split_expr)} AS _parts"
    )
    sections_df = materialize(_check_declared_order(split_df, keys, layout, criteria))

    has_enough_samples = f"witnesses >= {int(criteria.min_witnesses)}"
    mismatched_sections_df = sections_df.filter(
        f"{has_enough_samples} AND size(misfits) > 0"
    ).select("_section", "witnesses")
    samples_df = (
        split_df.limit(0)
        if mismatched_sections_df.isEmpty()
        else split_df.filter(f"size(_parts) >= {field_count}")
    )
    recheck_df = lookup_join(samples_df, mismatched_sections_df, "_section").filter(
        "witnesses IS NOT NULL"
    )
    binding_expr = case_when(
        [
            (f"NOT {has_enough_samples}", "'unchecked'"),
            ("size(misfits) = 0", "'confirmed'"),
            ("_only IS NOT NULL", "'inferred'"),
            ("_swap IS NOT NULL", "'swapped'"),
        ],
        otherwise="'doubtful'",
    )
    result_exprs = (
        f"coalesce(_only, _swap, declared) AS {POSITIONS_COLUMN}",
        f"{binding_expr} AS {BINDING_COLUMN}",
    )
    return (
        sections_df.join(
            _find_candidate_positions(recheck_df, layout, criteria), "_section", "left"
        )
        .selectExpr(
            "* EXCEPT (_choices)",
            f"{_unique_order_expr(layout)} AS _only",
            f"{_unique_swap_expr(layout)} AS _swap",
        )
        .selectExpr("* EXCEPT (_only, _swap)", *result_exprs)
    )


def _check_declared_order(
    split_df: DataFrame, keys: list[str], layout: Layout, criteria: MatchCriteria
) -> DataFrame:
    """Return each section's line and sample counts, and the fields that do not match their declared positions."""
    fields = list(enumerate(layout.fields))
    votes_df = (
        split_df.selectExpr("*", f"size(_parts) >= {len(fields)} AS _is_witness")
        .selectExpr(
            "*", *(f"get(_parts, declared[{i}] - 1) AS _raw{i}" for i, _ in fields)
        )
        .selectExpr(
            "*", *(f"{text.trimmed(f'_raw{i}')} AS _value{i}" for i, _ in fields)
        )
        .selectExpr(
            "*",
            *(
                f"IF(_is_witness, {criteria.vote(f, f'_value{i}')}, NULL) AS _vote{i}"
                for i, f in fields
            ),
        )
    )
    mismatches_sql = ", ".join(
        f"IF({criteria.suits(f'_vote{i}')}, NULL, {literal(f.name)})" for i, f in fields
    )
    aggregates = named_columns(
        line_count="count(*)",
        witnesses="count_if(_is_witness)",
        misfits=f"array_compact(array({mismatches_sql}))",
    )
    return votes_df.groupBy(*keys, "declared").agg(*aggregates)


def _find_candidate_positions(
    samples_df: DataFrame, layout: Layout, criteria: MatchCriteria
) -> DataFrame:
    """Return each section's ``_choices``: the matching positions for each field, up to the width of the widest line."""
    fields = list(enumerate(layout.fields))
    match_exprs = {
        f"_suits{i}": criteria.suits(f"_vote{i}", absent="witnesses - count(*)")
        for i, _ in fields
    }
    candidates_sql = ", ".join(
        f"collect_list(IF({name}, _index + 1, NULL))" for name in match_exprs
    )
    return (
        samples_df.selectExpr(
            "_section", "witnesses", "posexplode(_parts) AS (_index, _raw)"
        )
        .selectExpr("*", f"{text.trimmed('_raw')} AS _value")
        .selectExpr(
            "*",
            *(
                f"{criteria.vote(layout_field, '_value')} AS _vote{i}"
                for i, layout_field in fields
            ),
        )
        .groupBy("_section", "witnesses", "_index")
        .agg(*named_columns(**match_exprs))
        .groupBy("_section")
        .agg(*named_columns(_choices=f"array({candidates_sql})"))
    )


def _unique_order_expr(layout: Layout) -> str:
    """Build SQL for the column order allowed by a section's candidate positions, or null unless there is exactly one.

    If a bipartite matching is unique, some field has a single candidate, and this still holds after removing that
    position from all other fields. Repeated elimination therefore finds every unique order and never picks an ambiguous one.
    """
    assigned_expr = "flatten(filter(choices, other -> size(other) = 1))"
    pruned_expr = f"transform(choices, own -> IF(size(own) = 1, own, array_except(own, {assigned_expr})))"
    is_resolved = f"forall(rest, own -> size(own) = 1) AND size(array_distinct(flatten(rest))) = {len(layout.fields)}"
    remaining_expr = f"aggregate(_choices, _choices, (choices, _) -> {pruned_expr})"
    return bind_variable(
        "rest", remaining_expr, case_when([(is_resolved, "flatten(rest)")])
    )


def _unique_swap_expr(layout: Layout) -> str:
    """Build SQL for the declared order with its first mismatched field swapped, or null unless exactly one swap matches."""
    mismatch_index_expr = f"INT(array_position(array({', '.join(map(literal, layout.names))}), get(misfits, 0)) - 1)"
    swap_expr = f"CASE own WHEN declared[{mismatch_index_expr}] THEN other WHEN other THEN declared[{mismatch_index_expr}] ELSE own END"
    orders_expr = (
        f"transform(declared, other -> transform(declared, own -> {swap_expr}))"
    )
    is_valid_order = "forall(zip_with(_choices, tried, (choices, own) -> array_contains(choices, own)), found -> found)"
    return bind_variable(
        "suitable",
        f"filter({orders_expr}, tried -> {is_valid_order})",
        case_when([("size(suitable) = 1", "suitable[0]")]),
    )
