"""Decode the keys and payloads of topic messages."""

from pyspark.sql import DataFrame

from feedwright.functions.json import decode_utf8
from feedwright.functions.sql import case_when
from feedwright.functions.text import trimmed, typed
from feedwright.operators.documents import decode_messages
from feedwright.operators.quality import ValidationResult

# Producers send the amount as either a number or a string, so it is read as a string.
PAYLOAD_SCHEMA = "user_id BIGINT, action STRING, amount STRING"
# These columns identify a message. A redelivery is an exact duplicate of the whole row.
MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")

_IS_DELETION = "msg_value IS NULL AS is_deletion"


def decode(messages: DataFrame) -> DataFrame:
    """Replace the raw key and value with ``message_key``, the payload fields, ``is_readable`` and ``is_deletion``."""
    decoded = decode_messages(
        messages, PAYLOAD_SCHEMA, "msg_key", "msg_value", "is_readable"
    )
    return decoded.selectExpr("* EXCEPT (msg_key, msg_value)", _IS_DELETION)


def split_undecodable(messages: DataFrame) -> ValidationResult:
    """Split messages into decoded rows, including tombstones, and raw undecodable rows with a ``reason``."""
    decoded = decode_messages(
        messages, PAYLOAD_SCHEMA, "msg_key", "msg_value", "is_readable"
    )
    reason = case_when(
        [
            ("length(msg_value) = 0", "'empty'"),
            (f"{decode_utf8('msg_value')} IS NULL", "'not_text'"),
        ],
        "'not_an_object'",
    )
    is_decodable = "(is_readable OR msg_value IS NULL)"
    return ValidationResult(
        decoded.filter(is_decodable).selectExpr(
            "* EXCEPT (msg_key, msg_value, is_readable)", _IS_DELETION
        ),
        decoded.filter(f"NOT {is_decodable}").selectExpr(
            *messages.columns, f"{reason} AS reason"
        ),
    )


def with_amount_value(decoded: DataFrame) -> DataFrame:
    """Add ``amount_value``: the amount parsed as a double, or null if it is not numeric."""
    with_trimmed_amount = decoded.selectExpr("*", f"{trimmed('amount')} AS _amount")
    return with_trimmed_amount.selectExpr(
        "* EXCEPT (_amount)", f"{typed('_amount', 'double')} AS amount_value"
    )
