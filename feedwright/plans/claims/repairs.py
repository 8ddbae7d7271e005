"""Repair known sender errors in raw lines, dates and provider ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from feedwright.functions.sql import case_when, literal, named_columns
from feedwright.functions.text import ascii_upper, trimmed, typed
from feedwright.operators.asof import asof_join
from feedwright.operators.headers import POSITIONS_COLUMN, find_headers
from feedwright.operators.joins import lookup_join
from feedwright.plans.claims import feed
from feedwright.plans.claims.check_digit import NPI_DIGITS, with_check_digit
from feedwright.workspace import materialize

# Repair expression builders for fields with known formatting errors, applied to the trimmed value.
FIELD_REPAIRS = {
    "provider_npi": lambda value: f"translate({value}, '- ', '')",
    "procedure_code": ascii_upper,
    "amount": lambda value: f"IF(startswith({value}, {literal('$')}), substring({value}, 2), {value})",
}

_PIPE_DELIMITED_EXPR = "IF(contains(line, '|'), line, replace(line, ';', '|'))"

# Alternative date formats: a regex and its capture group indices for year, month and day.
_SLASH_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
DATE_FORMATS = {
    "dashed": (
        "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?",
        1,
        2,
        3,
    ),
    "compact": ("([0-9]{4})([0-9]{2})([0-9]{2})", 1, 2, 3),
    "month_first": (_SLASH_DATE_PATTERN, 3, 1, 2),
    "day_first": (_SLASH_DATE_PATTERN, 3, 2, 1),
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair each ``line`` by replacing semicolon delimiters with pipes and applying ``FIELD_REPAIRS``."""
    field_names = feed.LAYOUT.names
    split_lines = (
        lines.withColumn("line", expr(_PIPE_DELIMITED_EXPR))
        .selectExpr("*", f"{feed.LAYOUT.split('line')} AS _parts")
        .selectExpr(
            "*",
            *(
                f"{trimmed(f'get(_parts, {i})')} AS _{name}"
                for i, name in enumerate(field_names)
            ),
        )
    )
    repair_exprs = ", ".join(
        FIELD_REPAIRS.get(name, str)(f"_{name}") for name in field_names
    )
    line_expr = (
        f"IF(size(_parts) < {len(field_names)}, line, concat_ws('|', {repair_exprs}))"
    )
    return split_lines.withColumn("line", expr(line_expr)).select(*lines.columns)


def repair_at_positions(lines: DataFrame, file_key_expr: str) -> DataFrame:
    """Like ``repair_lines``, for error lines from a ``by_header`` load. ``file_key_expr`` identifies each file.

    A semicolon-delimited header is not recognised during the load and ends up among the error lines. Once repaired,
    it sets ``positions`` and ``header_line_no`` for the lines after it, unless a later header already did.
    """
    normalized = lines.withColumns(
        {"line": expr(_PIPE_DELIMITED_EXPR), "_delivery": expr(file_key_expr)}
    )
    headers = find_headers(
        normalized.select("_delivery", "line_no", "line"), feed.LAYOUT
    )
    header_positions = headers.selectExpr(
        "_delivery", "line_no AS _line_no", f"{POSITIONS_COLUMN} AS _positions"
    )
    positions_expr = (
        f"IF(_line_no > coalesce(header_line_no, 0), _positions, {POSITIONS_COLUMN})"
    )
    remapped = asof_join(
        normalized, header_positions, "_delivery", ["line_no"], ["_line_no"]
    ).withColumns(
        {
            POSITIONS_COLUMN: expr(positions_expr),
            "header_line_no": greatest("header_line_no", "_line_no"),
        }
    )
    repair_cases = (
        (
            f"at + 1 = {POSITIONS_COLUMN}[{feed.LAYOUT.names.index(name)}]",
            repair(trimmed("field")),
        )
        for name, repair in FIELD_REPAIRS.items()
    )
    fields_expr = f"transform(split(line, {feed.LAYOUT.pattern}), (field, at) -> {case_when(repair_cases, 'field')})"
    return remapped.withColumn("line", expr(f"array_join({fields_expr}, '|')")).select(
        *lines.columns
    )


def recover_service_days(claims: DataFrame) -> DataFrame:
    """Parse service dates that are not in ``yyyy-MM-dd`` format, which leave claims in the null partition.

    Returns each such claim's detected format (``spelling``) and ``recovered_day``. If day and month could be
    swapped, the sender's majority format is used; without a majority, the date is marked ``ambiguous``.
    """
    parsed_dates = materialize(
        claims.filter(
            f"service_date IS NOT NULL AND {feed.SERVICE_DAY_COLUMN} IS NULL"
        ).select(
            "line_id",
            "sender_id",
            "service_date",
            *named_columns(**{name: _parse_date_expr(name) for name in DATE_FORMATS}),
        )
    )
    sender_formats = parsed_dates.groupBy("sender_id").agg(
        *named_columns(month_lead="count(month_first) - count(day_first)")
    )
    format_expr = case_when(
        [
            ("dashed IS NOT NULL", "'dashed'"),
            ("compact IS NOT NULL", "'compact'"),
            ("month_first != day_first AND month_lead = 0", "'ambiguous'"),
            (
                "month_first IS NOT NULL AND (day_first IS NULL OR month_lead >= 0)",
                "'month_first'",
            ),
            ("day_first IS NOT NULL", "'day_first'"),
        ],
        otherwise="'unknown'",
    )
    date_expr = case_when((f"spelling = '{name}'", name) for name in DATE_FORMATS)
    return (
        lookup_join(parsed_dates, sender_formats, "sender_id")
        .selectExpr("*", f"{format_expr} AS spelling")
        .selectExpr(
            "line_id", "service_date", "spelling", f"{date_expr} AS recovered_day"
        )
    )


def suggest_provider_ids(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Suggest a correction for each billed NPI that is missing from the lookup and has an invalid check digit.

    ``candidates`` counts the lookup NPIs that differ by one digit substitution or one adjacent transposition.
    They are found by enumerating the NPI's roughly 100 variants, and the one with the most claims is suggested.
    """
    claim_counts = (
        claims.filter("provider_npi IS NOT NULL")
        .groupBy("provider_npi")
        .agg(*named_columns(claim_count="count(*)"))
    )
    lookup_npis = (
        providers.filter("npi IS NOT NULL")
        .selectExpr("npi AS provider_npi", "TRUE AS is_listed")
        .distinct()
    )
    all_npis = materialize(claim_counts.join(lookup_npis, "provider_npi", "full"))

    substitutions_expr = "transform(sequence(0, 9), digit -> overlay(provider_npi PLACING string(digit) FROM place))"
    transposition_expr = "overlay(provider_npi PLACING reverse(substring(provider_npi, place, 2)) FROM place)"
    variants_expr = f"flatten(transform(sequence(1, {NPI_DIGITS}), place -> array_append({substitutions_expr}, {transposition_expr})))"
    candidate_npis = all_npis.filter("is_listed").selectExpr(
        "provider_npi AS variant", "coalesce(claim_count, 0) AS uses"
    )
    return (
        with_check_digit(all_npis.filter("is_listed IS NULL"))
        .filter("NOT check_ok")
        .selectExpr(
            "provider_npi",
            "claim_count",
            f"explode(array_distinct({variants_expr})) AS variant",
        )
        .join(candidate_npis, "variant", "left")
        .groupBy("provider_npi", "claim_count")
        .agg(
            *named_columns(
                candidates="count(uses)",
                suggested_npi="min_by(variant, struct(-uses, variant)) FILTER (WHERE uses IS NOT NULL)",
            )
        )
    )


def _parse_date_expr(format_name: str) -> str:
    """Return a SQL expression that parses ``service_date`` in one of ``DATE_FORMATS``, yielding null on failure."""
    pattern, *groups = DATE_FORMATS[format_name]
    year, month, day = (
        f"regexp_extract(service_date, {literal(rf'\A{pattern}\z')}, {group})"
        for group in groups
    )
    return typed(
        f"concat_ws('-', {year}, lpad({month}, 2, '0'), lpad({day}, 2, '0'))", "date"
    )
