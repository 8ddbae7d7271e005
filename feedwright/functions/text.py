"""Strict string conversions. Text that does not match the target type's pattern returns null.

Spark's casts alone are too lenient for validation: they parse ``1d`` as a number, ``2024-3`` as
a date and skip control characters. Each cast is therefore guarded by a full-match regex.
Arguments are evaluated more than once; pass a column, not an expensive expression.
"""

import string

from feedwright.functions.sql import literal

# Unicode whitespace and the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex patterns that are valid in both Java and Python. Digits are ASCII only.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
BOOLEAN_PATTERN = r"(?i:true|false)"

TYPE_PATTERNS = {
    "tinyint": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "boolean": BOOLEAN_PATTERN,
    "date": DATE,
    "timestamp": TIMESTAMP,
    "timestamp_ntz": TIMESTAMP,
}


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches ``pattern``. Avoids ``$``, which would accept a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    # Trimming by a character set is slow, so skip it when the first and last characters are visible ASCII.
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITESPACE)}))"


def empty_to_null(text: str) -> str:
    return f"IF({text} = '', NULL, {text})"


def ascii_upper(text: str) -> str:
    """Convert ``a-z`` to ``A-Z``, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def lower_case(text: str) -> str:
    """Lowercase ``text``. An ASCII fast path avoids the Unicode tables, which take seconds to load."""
    ascii_lower = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), {ascii_lower}, lower({text}))"


def typed(text: str, type_name: str) -> str:
    """Cast ``text`` to one of the types in ``TYPE_PATTERNS``, or return null if malformed or out of range."""
    value = f"try_cast({text} AS {type_name})"
    if type_name == "double":
        # A signed "nan" is the only well-formed number that the cast rejects.
        value = f"coalesce({value}, CAST('NaN' AS DOUBLE))"
    return f"IF({is_full_match(text, TYPE_PATTERNS[type_name])}, {value}, NULL)"
