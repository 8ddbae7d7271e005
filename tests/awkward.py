"""Small landing tables covering edge cases. All data, including the corrupted text, is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedwright.schemas import as_struct
from feedwright.sources.tables import LANDING_SCHEMAS
from tests.support import arrow_table

NAN, INF = float("nan"), float("inf")
HEADER = "claim_id|patient_id|provider_npi|procedure_code|amount|service_date"
JANUARY = datetime(2024, 1, 20, 23, 59, 59)
FEBRUARY = datetime(2024, 2, 12, 8)
# Daylight saving time skips this hour in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

_VALID_CLAIMS = [
    "A1|7|1234567893|99213|99.99|2024-01-15",
    "A1|+007|1234567893|99213|99.990|2024-01-15|extra|fields",
    "\u2003A2\xa0|\t8\x1f| 1234567890 |Q1234| 100 | 2024-01-21\x85",
    "A3|-9223372036854775808||99213|1e3|2024-02-30",
    "A4|9|0000000000||10000.|2024-1-15",
    "|9|1111111111|XXXXX|.75|",
    "a1|9|2222222222|99213|-nan|2024-01-16",
    "a1|9|2222222222|99213|NaN|2024-01-16",
    "A5|10|3333333333|99213|+Infinity|0000-01-01",
    "A6|10|1234567893|99213|-0.0|1900-01-01",
    "A7|10|1234567893|99213|0|2024-01-15 10:00:00",
    '"A8"|11|4444444444|99213|5|2099-12-31',
    "B1|7|1234567893|99213|12.5|2023-12-01",
    "B2|7|||nan|2023-12-01",
]
_INVALID_CLAIMS = [
    "",
    "   ",
    "|||||",
    "A9|1|2",
    HEADER.upper(),
    HEADER + "|channel",
    "A1|9223372036854775808|1234567893|99213|1|2024-01-15",
    "A1|7.0|1234567893|99213|oops|2024-01-15",
    "A1|1_0|1234567893|99213|1|2024-01-15",
    "A1|٧|1234567893|99213|1|2024-01-15",
    "A1|\x017|1234567893|99213|1|2024-01-15",
    "A1|7|1234567893|99213|1d|2024-01-15",
    "A1|7|1234567893|99213|0x1p3|2024-01-15",
    "A1|7|1234567893|99213|it's \\ ${x}" + "\U0001f600" * 300 + "|2024-01-15",
    "A1|7|123|ab|-1|2024-01-15",
    "A1|7|١234567893|\xc91234|-inf|2024-01-15",
    "C1|7|123-456 7893|q1234|$5|2024-01-17",
    "C2;7;1234567893;99213;5;2024-03-01",
    "C3;7;1234567893;99213;$$5;2024-01-17",
    "C4|7|-\t-|\xdf1234|$ 5|2024-01-17",
    "C5;7|x",
]
_NONSTANDARD_DATES = [
    "13/01/2024",
    "01/02/2024",
    "02/02/2024",
    "2024-1-5 10:00:00",
    "20240230",
    "20240229",
    "1/1/0000",
]
# One wrong digit, two transposed digits, no close match, and one digit away from two known provider IDs.
_MISTYPED_IDS = ["1234567993", "2134567893", "5555555555", "1234567891"]
_REORDERED_CLAIMS = [
    " Amount\xa0|note|SERVICE_DATE|claim_id|procedure_code|note|provider_npi|patient_id|more",
    "7.5|x|2024-01-15|H1|99213|y|1234567893|12",
    "7.5|x|2024-01-15|H2|99213|y|1234567893",
    "oops|x|2024-01-15|H3|99213|y|1234567893|oops",
    HEADER + "|amount",
    HEADER.replace("i", "\u0130"),
    HEADER,
    "H4|12|1234567893|99213|8|2024-01-15",
]
# File name, sender, arrival time, first line number, line number step, lines.
_CLAIM_FILES = [
    (
        "a 1.txt",
        1,
        JANUARY,
        1,
        1,
        [HEADER, *_VALID_CLAIMS, HEADER, *_INVALID_CLAIMS, ""],
    ),
    (
        "b+%41.txt",
        -2,
        FEBRUARY,
        1,
        1,
        ["A1|7|1234567893|99214|120|2024-01-22", HEADER, "A2|8|x|Q1234|1|2024-01-21"],
    ),
    ("c.txt", 3, FEBRUARY, 1, 1, [HEADER, HEADER]),
    (
        "d.txt",
        4,
        FEBRUARY,
        1,
        1,
        ["\ufeffD1|1|||1|2024-01-31", "", "D2|1|||2|2024-02-01"],
    ),
    (
        "e.txt",
        3,
        JANUARY,
        0,
        5,
        ["\ufeffD1|1|||1|2024-01-31", "", "D2|1|||2|2024-02-01"],
    ),
    (
        "f.txt",
        3,
        JANUARY,
        1,
        1,
        ["\ufeffD1|1|||1|2024-01-31", "", "D2|1|||2|2024-02-01"],
    ),
    (
        "g.txt",
        3,
        JANUARY,
        1,
        1,
        ["D2|1|||2|2024-02-01", "", "\ufeffD1|1|||1|2024-01-31"],
    ),
    (
        "h.txt",
        5,
        FEBRUARY,
        1,
        1,
        [
            HEADER.upper(),
            *(f"E1|1|||1|{day}" for day in _NONSTANDARD_DATES),
            "TRAILER|7",
        ],
    ),
    (
        "i.txt",
        6,
        FEBRUARY,
        1,
        1,
        ["F1|1|||1|01/02/2024", "TRAILER|1", "F2|1|||1|02/02/2024", "TRAILER;2"],
    ),
    (
        "j.txt",
        7,
        FEBRUARY,
        1,
        1,
        [*(f"G1|1|{npi}||1|01/1{npi[0]}/2024" for npi in _MISTYPED_IDS), "TRAILER|0"],
    ),
    ("k.txt", 3, FEBRUARY, 1, 1, ["TRAILER|many", *["broken"] * 20]),
    ("l.txt", 8, FEBRUARY, 1, 1, ["H0|12|||7|2024-01-15", *_REORDERED_CLAIMS]),
    ("m.txt", -9, FEBRUARY, 1, 2, _REORDERED_CLAIMS),
]
_CLAIM_LINES = [
    (file_name, first_line_number + i * step, sender, arrival_time, line)
    for file_name, sender, arrival_time, first_line_number, step, lines in _CLAIM_FILES
    for i, line in enumerate(lines)
]

_PAYROLL = [
    ("clean.csv", "ann,30,95000"),
    ("clean.csv", ",,"),
    ("clean.csv", "\tbob\xa0, +007 ,-1.5E3,extra"),
    ("clean.csv", 'o"neil,-2147483648,nan'),
    ("mixed.csv", "cy,1,1"),
    ("mixed.csv", ""),
    ("mixed.csv", "dee, 2147483648 ,x"),
    ("mixed.csv", "eve,3,\t1_000 "),
    ("mixed.csv", "flo," + "9x" * 200 + ",1"),
    ("mixed.csv", '"Gus, Jr.",40,"5"'),
    ("mixed.csv", '"say ""hi""",,'),
    ("mixed.csv", '"open,1,2'),
    ("mixed.csv", '"shut" ,1,2'),
    ("mixed.csv", ' "late,1,2'),
    ("mixed.csv", 'hal,1,2,"open'),
    ("mixed.csv", 'ida,1,"72,400.00"'),
    ("mixed.csv", '"",""," "'),
    ("mixed.csv", "jo,1,ınf"),
]

_TUPLES = [
    (1, '["", 44, 52000.0, true, "2024-03-10 02:30:00"]'),
    (1, ' ["\\u00e9", null, null, null, null] '),
    (1, '["x", -2147483648, 1e3, false, "0001-01-01 00:00:00"]'),
    (2, '["fine", 1, 1.5, true, null]'),
    (2, '[null, "44", 52000, 1, "2023-02-29 00:00:00"]'),
    (3, '[7, 44.0, "1.5", "true", 20240101]'),
    (3, '[["x"], 2147483648, {"a": 1}, null, "2024-01-01T00:00:00"]'),
    (
        3,
        '["x", 99999999999999999999, 99999999999999999999, null, "2024-01-01 24:00:00"]',
    ),
    (4, None),
    (4, ""),
    (4, "null"),
    (4, '{"name": "x"}'),
    (4, '["x", 1, 1.5, true, null'),
    (4, '["x", 1, 1.5, true, null]]'),
    (4, '["x", 1, 1.5, true, null] and more'),
    (5, "[]"),
    (5, '["x", 1, 1.5, true, null, 6]'),
]

_COMPLETE_EVENT = {
    "id": 1,
    "event": "open",
    "user": {"name": "ann", "tier": "gold"},
    "tags": ["a", "b", "a", None, ""],
}
_DOCS = {
    1: [
        json.dumps(_COMPLETE_EVENT),
        json.dumps(_COMPLETE_EVENT, separators=(",", ":")),
        json.dumps(_COMPLETE_EVENT),
        '{"id":2,"ID":"x","Session":1,"session":null,"two words":[],'
        '"metadata":{"timestamp":"2023-12-31T23:00:00-05:00","source":7}}',
        "{}",
        None,
        "",
        '{"id":3,"event":"cut","user":{"name":"x"',
    ],
    2: [
        '{"id":"4","event":20.0,"user":"guest","tags":{"a":1},"metadata":"none",'
        '"payload":{"action":[1,{"b":"\\u00e9"}]}}',
        '{"id":9223372036854775807,"event":true,"user":{"name":5,"tier":{"z":1,"a":null}},"tags":[1,2.5,[3],false]}',
        '{"id":9223372036854775808,"user":[{"name":"x"}],"tags":null}',
        '{"id":5.0,"tags":[]}',
        '{"id":null,"event":null,"user":null,"tags":"a,b"}',
        ' {"user": {}, "tags": null} ',
    ],
    3: ["[1]", '[{"id":1}]', "null", "7", '"text"', "<html>"],
    4: ["{}"],
    6: [
        '{"id":1,"event":null,"user":{"name":"\\ud83d\\ude00 \\"q\\""},"tags":["～","\U0001f600"],"rank":1,"_doc_id":0,'
        '"payload":{"goods":[{"sku":"a"},{"SKU":1,"parts":[[],[1,2.5]]}],"via":{"via":{"via":{"action":"deep"}}}}}',
        '{"rank":1.5,"metadata":{"timestamp":"2024-02-30","source":null},"payload":{"action":" tap "}}',
    ],
    26: [
        '{"event":"Buy","payload":{"goods":[7,{"sku":20.0,"qty":2},null,[{"sku":"x"}],{"qty":"3"}]},"tags":["a"]}',
        '{"event":"buy","payload":{"goods":["{\\"sku\\":\\"x\\"}",{"sku":{"b":1,"a":2},"qty":2.0},{}]},"id":9}',
        '{"event":"buy ","payload":{"goods":"[{\\"sku\\":\\"x\\"}]"},"doc_id":"","none":{}}',
        '{"event":"","payload":"{\\"goods\\":[{}]}","tags":["a","a"]}',
        '{"event":"buy","payload":{"goods":[{"sku":"a","qty":1},{"sku":"a","qty":1}]},"tags":["a","b",null]}',
    ],
    27: [
        '{"id":6,"event":"x","user":{"name":"ann"},"tags":["a"],"rank":"high","payload":{"goods":[7],"via":null}}'
    ],
}
_EVENT_DOCS = [
    (datetime(2024, 1, day, 23, 30), doc) for day, docs in _DOCS.items() for doc in docs
]


def _message(partition, offset, key, value, sent_at=JANUARY):
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return partition, offset, sent_at, key and key.encode(), payload


_MESSAGES = [
    *[_message(0, 62, "k", {"user_id": 1, "action": "pay", "amount": 12.5})] * 3,
    _message(0, 63, "k", {"user_id": 2, "action": "pay", "amount": " 12.50\xa0"}),
    _message(
        0, 64, "K", {"user_id": 2, "action": "PAY", "amount": 20.0}, DST_GAP_TIMESTAMP
    ),
    _message(
        0, 70, "K", {"user_id": 3, "action": "pay", "amount": "nan"}, DST_GAP_TIMESTAMP
    ),
    _message(0, 2**27, "gone", {"user_id": 4, "action": "pay", "amount": -3}),
    *[_message(0, 2**50, "gone", None, FEBRUARY)] * 2,
    _message(1, -3, "back", None),
    _message(
        1,
        0,
        "back",
        {"user_id": "5", "action": 7, "amount": {"b": 1, "a": [True]}},
        FEBRUARY,
    ),
    _message(1, 1, "back", b'{"user_id":5,"action":"pay"', DST_GAP_TIMESTAMP),
    _message(1, 2, None, {"user_id": 6, "action": "pay", "amount": 1}),
    _message(1, 5, "1", {"user_id": 7, "action": "pay", "amount": "1,5"}),
    _message(1, 6, "x", b""),
    _message(1, 7, "x", b'{"user_id":8,"action":"\xff"}'),
    _message(1, 8, "x", b"\x1f\x8b\x08\x00"),
    _message(1, 9, "\xe9", {"action": "pay", "amount": 2}),
    (2, 5, JANUARY, b"", b'{"user_id":8}'),
    (3, 5, JANUARY, b"", b'{"user_id":9}'),
]


def _address(city):
    return {"street": None, "city": city, "zip": "00123"}


def _with_descending_ids(rows):
    """Prepend a descending ID to each row, so that ID order is the reverse of row order."""
    return [(len(rows) - i, *row) for i, row in enumerate(rows)]


TABLES = {
    "claim_lines": _with_descending_ids(_CLAIM_LINES)[::-1],
    "providers": [
        ("1234567893", "Old", "Labs", datetime(2020, 1, 1)),
        ("1234567893", None, "Aa", datetime(2023, 1, 1)),
        ("1234567893", "Zed", None, datetime(2023, 1, 1)),
        ("1234567893", "Zed", "Eyes ", datetime(2023, 1, 1)),
        ("1234567893", "Abe", "Feet", None),
        *[("1234567890", "Twin", None, None)] * 2,
        ("2222222222", None, None, None),
        (" 3333333333", "Padded", "Labs", JANUARY),
        *[("9999999999", "Idle", "Labs", JANUARY)] * 2,
        *[(None, "Nobody", "Labs", JANUARY)] * 2,
    ],
    "claim_ledger": [
        (
            "A1",
            7,
            "1234567893",
            "99213",
            99.99,
            date(2024, 1, 15),
            datetime(2030, 1, 1),
        ),
        ("B1", 7, "1234567893", "99213", 12.5, date(2023, 12, 1), JANUARY),
        ("B2", 7, None, None, NAN, date(2023, 12, 1), JANUARY),
        ("A3", 1, "1234567893", None, None, date(2024, 1, 1), JANUARY),
        ("", 99, None, None, INF, None, JANUARY),
        ("Z9", 99, None, None, None, None, DST_GAP_TIMESTAMP),
    ],
    "roster_lines": _with_descending_ids(
        [
            ("r 1.csv", "ann,30,it"),
            ("r 1.csv", "ann,30,it"),
            ("r2.csv", ",,"),
            ("r2.csv", '\t"bo,\xa0-07, x ,more'),
        ]
    ),
    "payroll_lines": _with_descending_ids(_PAYROLL),
    "employees": [
        (2**40, "stra\xdfe ıς", None, None, None, None),
        (2, "", 2**31 - 1, NAN, " it ", {"street": None, "city": None, "zip": None}),
        (3, "  ", -1, 5.0, "", _address("e\u0301")),
    ],
    "employee_tuples": _with_descending_ids(_TUPLES),
    "event_docs": _with_descending_ids(_EVENT_DOCS),
    "topic_messages": _MESSAGES,
    "user_profiles": [
        (1, 1, _address("Old"), ["a"], {"old": 1.0}, datetime(2020, 1, 1)),
        (
            2,
            1,
            _address("Rome"),
            [None, "a", "a"],
            {"b": NAN, "B": 2.0, "a": None},
            JANUARY,
        ),
        (3, 1, _address("Never"), [], {"never": 1.0}, None),
        (4, 2, _address("Tie"), None, {"B": 5.0}, JANUARY),
        (5, 2, None, [], None, JANUARY),
        (6, 4, _address("rome "), None, {"B": 4.0, "b": -INF}, None),
        (7, 9, {"street": None, "city": None, "zip": None}, None, {}, None),
    ],
    "payment_dicts": [
        (1, JANUARY, None),
        (2, JANUARY, {}),
        (3, JANUARY, {"transaction_id": "t", "amount": "5", "Currency": "EUR"}),
        (
            4,
            JANUARY,
            {"transaction_id": "t", "amount": "12,50", "currency": " eur\xa0"},
        ),
        (
            5,
            FEBRUARY,
            {"transaction_id": "T", "amount": " -1e2 ", "currency": "EUR", "": None},
        ),
        (6, JANUARY, {"transaction_id": "T", "amount": "7", "currency": "USD"}),
        (
            7,
            JANUARY,
            {
                "transaction_id": None,
                "amount ": "1",
                "amount": "inf",
                "currency": "\xdf",
            },
        ),
        (8, JANUARY, {"transaction_id": "", "amount": "", "currency": " "}),
        (
            9,
            JANUARY,
            {
                "Transaction_ID\xa0": "u",
                "amount ": "2",
                "AMOUNT": "3",
                "currency": None,
                "Currency": "X",
            },
        ),
    ],
    "sensor_readings": [
        *(
            ("even", JANUARY, value)
            for value in (1.0, 2.0, 3.0, 4.0, 5.0, -999.0, NAN, None, INF)
        ),
        *(("stuck", DST_GAP_TIMESTAMP, value) for value in (7.0, 7.0, 7.0, 7.5)),
        *((None, None, value) for value in (-273.15, -273.16, 0.0)),
        ("dead", datetime(9999, 12, 31), None),
        ("dead", datetime(1, 1, 2), NAN),
        ("", datetime(1500, 1, 1), 1e300),
    ],
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        schema = to_arrow_schema(as_struct(LANDING_SCHEMAS[name]))
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
