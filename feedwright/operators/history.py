"""Build and join Type 2 slowly changing dimensions (SCD2) from lookup tables with multiple rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, named_columns
from feedwright.operators.asof import asof_join
from feedwright.operators.ordering import running_total
from feedwright.workspace import materialize


def build_scd2_history(
    df: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return ``tracked_columns``, ``valid_from`` and ``valid_to`` for each non-null ``key`` and 1-based ``version``.

    A row starts a new version if its tracked values differ from the previous row's, using null-safe comparison. Null
    times sort first. Rows with the same time are deduplicated by keeping the smallest values, with nulls last.
    Each version ends when the next begins, and the latest is open-ended.

    Rows are numbered in chunks and self-joined on row number, so no single task has to process all rows for a key.
    """
    columns = list(map(identifier, tracked_columns))
    tiebreaker = ", ".join(
        f"{column} IS NULL AS _absent{i}, {column}" for i, column in enumerate(columns)
    )
    grouped = df.filter(f"{identifier(key)} IS NOT NULL").groupBy(
        *named_columns(key=identifier(key), time=identifier(time_column))
    )
    states = materialize(
        grouped.agg(*named_columns(state=f"min(struct({tiebreaker}))"))
    )
    changes = _join_adjacent_state(states, -1).filter(
        "neighbour.state IS DISTINCT FROM state"
    )
    return _join_adjacent_state(
        materialize(changes.select(*states.columns)), +1
    ).selectExpr(
        f"key AS {identifier(key)}",
        "INT(running) AS version",
        *(f"state.{column}" for column in columns),
        "time AS valid_from",
        "neighbour.time AS valid_to",
    )


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, time_expr: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at the SQL expression ``time_expr``."""
    return asof_join(df, history, key, [time_expr], ["valid_from"])


def _join_adjacent_state(states: DataFrame, offset: int) -> DataFrame:
    numbered = materialize(running_total(states, "key", ["time"]))
    adjacent_states = numbered.selectExpr(
        "key", f"running - ({offset}) AS running", "struct(time, state) AS neighbour"
    )
    return numbered.join(adjacent_states, ["key", "running"], "left")
