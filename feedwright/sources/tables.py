"""Readers for the landing tables used by the built-in jobs, and for catalog lookup tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.sql import identifier

_ADDRESS = "address STRUCT<street: STRING, city: STRING, zip: STRING>"

LANDING_SCHEMAS = {
    "claim_lines": (
        "line_id BIGINT, file_name STRING, line_no BIGINT, sender_id BIGINT,"
        " arrived_at TIMESTAMP_NTZ, line STRING"
    ),
    "claim_ledger": (
        "claim_id STRING, patient_id BIGINT, provider_npi STRING, procedure_code STRING,"
        " amount DOUBLE, service_date DATE, loaded_at TIMESTAMP_NTZ"
    ),
    "providers": "npi STRING, name STRING, specialty STRING, updated_at TIMESTAMP_NTZ",
    "roster_lines": "line_id BIGINT, file_name STRING, line STRING",
    "payroll_lines": "line_id BIGINT, file_name STRING, line STRING",
    "employees": f"emp_id BIGINT, name STRING, age INT, salary DOUBLE, dept STRING, {_ADDRESS}",
    "employee_tuples": "record_id BIGINT, batch_id BIGINT, record STRING",
    "event_docs": "doc_id BIGINT, received_at TIMESTAMP_NTZ, doc STRING",
    "topic_messages": (
        "partition_no BIGINT, msg_offset BIGINT, sent_at TIMESTAMP_NTZ,"
        " msg_key BINARY, msg_value BINARY"
    ),
    "user_profiles": (
        f"profile_id BIGINT, user_id BIGINT, {_ADDRESS}, tags ARRAY<STRING>,"
        " scores MAP<STRING, DOUBLE>, updated_at TIMESTAMP_NTZ"
    ),
    "payment_dicts": "record_id BIGINT, received_at TIMESTAMP_NTZ, fields MAP<STRING, STRING>",
    "sensor_readings": "sensor_id STRING, read_at TIMESTAMP_NTZ, temperature DOUBLE",
}


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_columns(
    spark: SparkSession, table: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read and rename selected columns of a catalog table. ``column_mapping`` maps source names to aliases."""
    return spark.table(table).selectExpr(
        *(
            f"{identifier(name)} AS {identifier(alias)}"
            for name, alias in column_mapping.items()
        )
    )
