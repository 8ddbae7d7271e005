"""DuckDB SQL equivalents of the library's expressions, used in the reference queries for tests.

No code is shared with the Spark implementation, so a bug on either side shows up as a mismatch.
"""

_WHITESPACE_PATTERN = r"[\x{9}-\x{D}\x{1C}-\x{1F}\x{85}\p{Z}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def ascii_upper(text: str) -> str:
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def whole(text: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {type_name}) END"


def number(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN try_cast({text} AS DOUBLE)
        WHEN regexp_full_match({text}, '[+-]?[nN][aA][nN]') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match({text}, '[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?')
            THEN IF({text} LIKE '-%', '-Infinity', 'Infinity')::DOUBLE
    END"""


def day(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'
        THEN try_cast({text} AS DATE)
    END"""


def finite_sum(amount: str) -> str:
    return f"coalesce(sum({amount}) FILTER (isfinite({amount})), 0)"


def try_parse_json(text: str, json_type: str = "OBJECT") -> str:
    """Return SQL that parses ``text`` as JSON, yielding null if it is malformed or not of ``json_type``."""
    return f"CASE WHEN json_valid({text}) THEN IF(json_type({text}) = '{json_type}', {text}::JSON, NULL) END"


def kind(value: str) -> str:
    """Return SQL for the type name of a JSON value, yielding null for JSON null."""
    return f"""CASE json_type({value})
        WHEN 'BIGINT' THEN 'bigint'
        WHEN 'UBIGINT' THEN IF(try_cast({value}::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
        WHEN 'DOUBLE' THEN 'double'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'struct'
    END"""


def bigint(value: str) -> str:
    return f"CASE WHEN {kind(value)} = 'bigint' THEN {value}::VARCHAR::BIGINT END"


def merged_type_expr(type_column: str, mixed_type: str, null_type: str) -> str:
    return f"""CASE
        WHEN count({type_column}) = 0 THEN '{null_type}'
        WHEN count(DISTINCT {type_column}) = 1 THEN min({type_column})
        WHEN bool_and({type_column} IN ('bigint', 'double')) THEN 'double'
        ELSE '{mixed_type}'
    END"""


def infer_layout_query(source: str, header: str = "NULL") -> str:
    """Build a query that infers the layout of the delimited lines in ``source``.

    ``header`` is a SQL expression for a header line of unquoted field names.
    """
    timestamp_pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}"
    )
    return f"""
WITH separators(choice, separator) AS (VALUES (1, ','), (2, '|'), (3, chr(9)), (4, ';')),
shape AS (
    SELECT separator, width FROM (
        SELECT choice, separator, len(string_split(line, separator)) AS width FROM {source}, separators WHERE width > 1
        UNION ALL SELECT 5, ',', 1
    )
    GROUP BY choice, separator, width ORDER BY count(*) DESC, choice, width LIMIT 1
),
raw AS (
    SELECT separator, unnest(range(1, width + 1)) AS position, unnest(string_split(line, separator)[:width]) AS raw
    FROM {source}, shape WHERE len(string_split(line, separator)) >= width
),
cells AS (SELECT *, {trim("raw")} AS text, IF(regexp_full_match(text, '0[0-9]+'), NULL, text) AS value FROM raw),
counts AS (
    SELECT position, separator, count(*) FILTER (text <> '') AS filled_count,
           count(*) FILTER (text = '') AS blank_count,
           [count({whole("value", "INT")}), count({whole("value", "BIGINT")}), count({number("value")}),
            count(*) FILTER (regexp_full_match({ascii_upper("value")}, 'TRUE|FALSE')), count({day("value")}),
            count(try_cast(value AS TIMESTAMP)) FILTER (regexp_full_match(value, '{timestamp_pattern}')), filled_count] AS fits
    FROM cells GROUP BY ALL
),
chosen AS (
    SELECT *, IF(filled_count = 0, 7, list_position([filled_count - n <= 0.05 * filled_count FOR n IN fits], true)) AS i
    FROM counts
),
heading AS (
    SELECT [{trim("name")} FOR name IN string_split(header, separator)[:width]] AS names,
           list_unique(list_filter(names, lambda name: name <> '')) = width AS is_whole
    FROM shape, (SELECT {header}::VARCHAR AS header)
)
SELECT position::INT AS position, IF(is_whole, names[position], 'field_' || position) AS field,
       separator, ['int', 'bigint', 'double', 'boolean', 'date', 'timestamp_ntz', 'string'][i] AS data_type,
       filled_count, blank_count, filled_count - fits[i] AS misfit_count
FROM chosen, heading"""
