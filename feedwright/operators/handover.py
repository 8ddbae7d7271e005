"""Handing a feed over from a caller's parser to a declared layout, although they do not agree on every line.

Such parsers usually part ways over a few characters, such as a quote. Lines with one of these *marks* stay with the
caller's function, and all others are parsed in native expressions and never reach Python.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, literal, named_columns
from feedwright.operators.custom import map_records
from feedwright.operators.cutover import check_cutover, compare_parsers
from feedwright.operators.delimited import Layout, parse_audited
from feedwright.workspace import Workspace, materialize, temporary_workspaces

MAX_MARKER_CHARS = 8
# Looking for one more mark in every line is taken to cost as much as leaving this share of them to Python.
_SEARCH_COST = 0.001


@dataclass(frozen=True)
class CutoverPlan:
    """Null and empty lines, and those with a character of ``marks``, stay with ``old``. If it is ``None``, all do."""

    old: Callable[[str], object]
    new: Layout
    marks: str | None

    def stays(self, column: str = "line") -> str:
        """The condition, never null, for a line that the old parser keeps."""
        if self.marks is None:
            return "TRUE"
        line = identifier(column)
        tests = [
            f"coalesce({line}, '') = ''",
            *(f"contains({line}, {literal(mark)})" for mark in self.marks),
        ]
        return f"({' OR '.join(tests)})"

    def parse(
        self, lines: DataFrame, column: str = "line", error_column: str = "_parse_error"
    ) -> DataFrame:
        """Replace ``column`` by the layout's fields, any error, and the ``parser`` that read it: ``old`` or ``new``.

        A line that fails has null fields with either. Each parser scans the lines for its own share. Works on streams.
        """
        added = {*self.new.names, error_column, "parser"}
        kept = [
            identifier(name)
            for name in lines.columns
            if name != column and name not in added
        ]
        texts = lines.selectExpr(*kept, f"{identifier(column)} AS _text")
        stays = self.stays("_text")
        bare = replace(
            self.new,
            fields=tuple(replace(field, fallback=None) for field in self.new.fields),
        )
        by_old = map_records(
            texts.filter(stays), "_text", self.old, self.new.schema, error_column
        )
        by_new = parse_audited(
            texts.filter(f"NOT {stays}"), bare, "_text", error_column
        ).drop("_text")
        return by_new.selectExpr("*", "'new' AS parser").unionByName(
            by_old.selectExpr("*", "'old' AS parser")
        )

    def unforeseen(self, lines: DataFrame, column: str = "line") -> DataFrame:
        """The lines that go to the new parser although it changes their outcome, as ``compare_parsers`` gives them."""
        compared = compare_parsers(
            lines.filter(f"NOT {self.stays(column)}"), self.old, self.new, column=column
        )
        return compared.filter("change IS NOT NULL")


def plan_cutover(
    lines: DataFrame,
    old: Callable[[str], object],
    new: Layout,
    column: str = "line",
    max_marks: int = MAX_MARKER_CHARS,
) -> CutoverPlan:
    """Find marks under which each of ``lines`` keeps the outcome that ``old`` gives it, bar the wording of errors.

    Both parsers read every line. The marks are then a greedy weighted cover of the differences: the next is the
    character that holds back the fewest lines per difference that it explains, and of equal ones the least. If
    ``max_marks`` do not explain them all, nothing is handed over. Later lines may differ for new reasons, which
    ``Handover.unforeseen`` shows.
    """
    handover = CutoverPlan(old, new, "")
    texts = lines.selectExpr(f"{identifier(column)} AS line")
    with temporary_workspaces():
        cutover = check_cutover(
            texts, old, new, Workspace(lines.sparkSession).path("differences")
        )
        if cutover.counts.is_safe:
            return handover
        holders = materialize(_count_lines_per_character(texts, "held"))
        price = (
            f"(held + {literal(_SEARCH_COST * cutover.counts.compared)}) / explained"
        )
        while True:
            unexplained = _count_lines_per_character(
                cutover.differences.filter(f"NOT {handover.stays()}"), "explained"
            )
            mark = (
                unexplained.join(holders, "mark")
                .selectExpr(f"min_by(mark, struct({price}, mark))")
                .first()[0]
            )
            if mark is None:
                return handover
            if len(handover.marks) >= max_marks:
                return replace(handover, marks=None)
            handover = replace(handover, marks=handover.marks + mark)


def _count_lines_per_character(lines: DataFrame, into: str) -> DataFrame:
    marks = lines.selectExpr("explode(array_distinct(split(line, ''))) AS mark")
    return marks.groupBy("mark").agg(*named_columns(**{into: "count(*)"}))
