"""Heuristic quality rules, defined as a table of thresholds and compiled into a single projection without UDFs.

Words are delimited by ASCII whitespace and lines by line feeds. Metrics are computed over the full text.
Null and empty texts have no words, and a ratio with a zero denominator is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwright.functions.sql import literal

REPEAT_WINDOW = 5

# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple(
    """the of and to a in is that it for was on with as be by this are at from have
    de la le et les des un en du que une est pour qui dans par au sur pas avec
    der die und den von zu das mit sich im für auf ist dem nicht ein eine als
    el y los se del las por con no una su para es al lo""".split()
)


@dataclass(frozen=True)
class Threshold:
    """A rule requiring ``measure``, divided by ``per`` if given, to be between ``least`` and ``most``.

    The rule applies only to texts with at least ``from_words`` words. If ``scripts`` is set, it is further
    limited to texts with at least half of their letters in those Unicode scripts.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    scripts: tuple[str, ...] = ()

    def failure(self) -> str:
        """Return the SQL predicate for a rule failure. Bounds are decimals, so a value exactly on a bound passes."""
        metric = f"m.{self.measure}"
        denominator = f"greatest(m.{self.per}, 1)" if self.per else "1"
        bounds = (("<", self.least), (">", self.most))
        violations = [
            f"{metric} {op} {bound!r} * {denominator}"
            for op, bound in bounds
            if bound is not None
        ]
        predicate = (
            f"m.n_words >= {self.from_words} AND ({' OR '.join(violations) or 'FALSE'})"
        )
        if not self.scripts:
            return predicate
        char_classes = (
            "".join(rf"\p{{Is{script}}}" for script in self.scripts),
            r"\p{L}",
        )
        script_letters, total_letters = (
            f"length(regexp_replace(coalesce(text, ''), {literal(f'[^{c}]+')}, ''))"
            for c in char_classes
        )
        return f"{predicate} AND 2L * {script_letters} >= {total_letters}"


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=10),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold(
        "word_length", "word_chars", per="n_words", least=2, most=12, from_words=10
    ),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold(
        "few_stop_words",
        "n_stop_words",
        per="n_words",
        least=0.02,
        from_words=50,
        scripts=("Latin",),
    ),
    # The limit must exceed one third, or a single paragraph between an identical header and footer would fail.
    Threshold("duplicate_lines", "n_dup_lines", per="n_lines", most=0.4, from_words=50),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9, from_words=50),
    Threshold(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3, from_words=50
    ),
)


def apply_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics, the names of its ``failed_rules`` and a ``kept`` flag.

    Metrics:

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_stop_words``: number of stop words.
    - ``n_repeat_words``: words covered by five-word windows that occur more than once in the text.
    - ``n_lines``: number of non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_bullet_lines``: lines that start with a bullet.
    - ``n_ellipsis_lines``: lines that end with an ellipsis.
    """
    return docs.selectExpr(
        "doc_id", f"inline(array({_verdict_expr(thresholds, stop_words)}))"
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule."""
    return docs.filter(f"{_verdict_expr(thresholds, stop_words)}.kept")


def _verdict_expr(thresholds: Sequence[Threshold], stop_words: Sequence[str]) -> str:
    metrics = _metric_exprs(stop_words)
    failures = ", ".join(
        f"IF({rule.failure()}, {literal(rule.name)}, NULL)" for rule in thresholds
    )
    fields = {name: f"m.{name}" for name in metrics} | {
        "failed_rules": "failed",
        "kept": "size(failed) = 0",
    }
    metrics_struct = _bind_variables(
        _named_struct(
            {name: f"CAST({sql} AS BIGINT)" for name, sql in metrics.items()}
        ),
        body="coalesce(text, '')",
        words=r"array_remove(split(body, r'[\x20\x09-\x0D]+'), '')",
        lines=r"filter(split(body, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    )
    return _bind_variables(
        _named_struct(fields),
        m=metrics_struct,
        failed=f"filter(array({failures}), name -> name IS NOT NULL)",
    )


def _metric_exprs(stop_words: Sequence[str]) -> dict[str, str]:
    # Listing each stop word's common case variants is cheaper than case-folding every word in the text.
    case_variants = {
        form
        for word in stop_words
        for form in (word, word.lower(), word.capitalize(), word.upper())
    }
    stop_word_literals = ", ".join(map(literal, sorted(case_variants))) or "NULL"
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "octet_length(body) - octet_length(regexp_replace(body, '[#*$%&|<>]+', ''))",
        "n_stop_words": f"size(filter(words, word -> word IN ({stop_word_literals})))",
        "n_repeat_words": f"IF(size(words) > {REPEAT_WINDOW}, {_repeated_words_expr()}, 0)",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }


def _repeated_words_expr() -> str:
    """Build the SQL expression that counts the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Most texts have none, so a cheaper hash set check runs first.
    """
    window_words = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    covered_count = _bind_variables(
        f"aggregate(transform(starts, (s, i) -> least(get(starts, i + 1) - s, {REPEAT_WINDOW})), 0, (a, b) -> a + b)",
        ranked="sort_array(transform(windows, (w, i) -> struct(w, i)))",
        twins="filter(ranked, (r, i) -> r.w = get(ranked, i - 1).w OR r.w = get(ranked, i + 1).w)",
        starts="sort_array(twins.i)",
    )
    return _bind_variables(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
        windows=f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), i -> concat_ws(' ', {window_words}))",
    )


def _named_struct(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def _bind_variables(expr: str, /, **bindings: str) -> str:
    """Bind variables in ``expr`` in order, evaluating each once per row however often it is referenced."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr
