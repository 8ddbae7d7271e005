"""Employee records, delivered in batches of JSON arrays or held by an application."""

from pyspark.sql import DataFrame

from feedwright.operators import positional
from feedwright.operators.custom import map_values
from feedwright.sinks.tables import append
from feedwright.workspace import checkpoint, materialize

# Fields are matched to a record's JSON array elements by position.
EMPLOYEE_SCHEMA = "name STRING NOT NULL, age INT, salary DOUBLE, active BOOLEAN, created_at TIMESTAMP_NTZ"


def list_violations(records: DataFrame) -> DataFrame:
    """Return every schema violation in the records, so that a load can be fixed in one pass."""
    parsed = positional.parse_positional_records(records, "record", EMPLOYEE_SCHEMA)
    violations = positional.list_violations(parsed, "record_id", "batch_id")
    return violations.select("record_id", "field", "batch_id", "problem")


def accept_valid_batches(records: DataFrame, rejection_table: str) -> DataFrame:
    """Return the typed records of all valid batches. A single violation rejects the whole batch.

    Each rejected batch is appended to ``rejection_table`` with its first invalid record and field.
    """
    parsed = materialize(
        positional.parse_positional_records(records, "record", EMPLOYEE_SCHEMA)
    )
    rejected_batches = checkpoint(
        positional.refused_loads(parsed, "batch_id", "record_id")
    )
    append(rejected_batches, rejection_table)
    return positional.exclude_rejected_loads(
        parsed.drop("violations"), rejected_batches, "batch_id"
    )


def upper_or_null(name: str | None) -> str | None:
    return name.upper() if name else None


def with_upper_name(employees: DataFrame) -> DataFrame:
    """Add ``name_upper`` using a scalar Python function.

    This demonstrates how to apply any such function. For uppercasing, ``upper(nullif(name, ''))`` is faster.
    """
    return map_values(employees, "name", upper_or_null, "string", "name_upper")
