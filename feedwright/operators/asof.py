"""As-of joins: match each row to the latest version of its key at or before it, such as the header in effect.

The usual approach sorts rows and versions together per key, which sends a hot key to a single task. This one never
sorts the rows. Each key's versions are collected into a sorted array, attached with a lookup join, and binary-searched
per row. If a key has too many versions, they are split into pages, and each row first looks up its page the same way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, named_columns, once
from feedwright.operators.joins import lookup_join
from feedwright.operators.ordering import running_total
from feedwright.workspace import materialize

VERSIONS_PER_PAGE = 255


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    as_of: Sequence[str],
    valid_from: Sequence[str],
    page_size: int = VERSIONS_PER_PAGE,
) -> DataFrame:
    """Return each row exactly once with the columns of its effective version, or nulls if there is none.

    The effective version has the row's ``key`` and the greatest ``valid_from`` expressions that do not exceed the row's
    ``as_of`` expressions. Both must have the same types. Nulls in ``valid_from`` sort first. A row with a null key or a
    null in ``as_of`` matches nothing. Ties go to the version with the greatest column values.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two marks")
    value_columns = ", ".join(
        identifier(name) for name in versions_df.columns if name != key
    )
    entries_df = versions_df.selectExpr(
        f"{identifier(key)} AS _key",
        f"{_place(valid_from)} AS _since",
        f"struct({value_columns}) AS _value",
    )
    has_as_of = " AND ".join(f"({expr}) IS NOT NULL" for expr in as_of)
    keyed_df = df.selectExpr(
        "*",
        f"IF({has_as_of}, {identifier(key)}, NULL) AS _key",
        f"{_place(as_of)} AS _at",
    )
    joined_df = _look_up_asof_values(
        keyed_df, materialize(entries_df.filter("_key IS NOT NULL")), page_size
    )
    return joined_df.selectExpr(*map(identifier, df.columns), "_value.*")


def _place(sort_exprs: Sequence[str]) -> str:
    return f"struct({', '.join(f'{expr} AS part{i}' for i, expr in enumerate(sort_exprs))})"


def _look_up_asof_values(
    df: DataFrame, entries_df: DataFrame, page_size: int
) -> DataFrame:
    """Replace each row's ``_key`` with the ``_value`` of the latest entry at or before its ``_at``."""
    max_entries_per_key = (
        entries_df.groupBy("_key")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    if max_entries_per_key > page_size:
        # Prefix the zero-padded page number so the later page wins when two start at the same _since.
        page_key_expr = f"concat(lpad((running - 1) DIV {int(page_size)}, 19, '0'), CAST(_key AS STRING))"
        paged_df = materialize(
            running_total(entries_df, "_key", ["_since", "_value"]).selectExpr(
                "*", f"{page_key_expr} AS _page"
            )
        )
        page_index_df = paged_df.filter(f"running % {int(page_size)} = 1").selectExpr(
            "_key", "_since", "_page AS _value"
        )
        df = _look_up_asof_values(df, page_index_df, page_size).withColumnRenamed(
            "_value", "_key"
        )
        entries_df = paged_df.selectExpr("_page AS _key", "_since", "_value")
    pages_df = materialize(
        entries_df.groupBy("_key").agg(
            *named_columns(_marks="sort_array(collect_list(struct(_since, _value)))")
        )
    )
    # Unroll the binary search into one projection per step, since a lambda would fall out of codegen.
    search_df = lookup_join(df, pages_df, "_key").selectExpr("*", "-1 AS _found")
    for bit in reversed(range(min(max_entries_per_key, page_size).bit_length())):
        step_expr = (
            f"_found + IF(get(_marks, _found + {2**bit})._since <= _at, {2**bit}, 0)"
        )
        search_df = search_df.selectExpr("* EXCEPT (_found)", f"{step_expr} AS _found")
    return search_df.selectExpr(
        "* EXCEPT (_key, _marks, _found)",
        f"{once('get(_marks, _found)._value')} AS _value",
    )
