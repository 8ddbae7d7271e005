"""Tests for claim feed diagnostics and repairs, using synthetic lines and hand-computed results."""

from datetime import date

import pytest

from feedwright.plans.claims import diagnostics, feed, repairs
from feedwright.sources.tables import LANDING_SCHEMAS
from tests.awkward import HEADER, JANUARY
from tests.support import in_order, collect_sorted_rows

VALID_LINE = "K1|1|||5|2024-01-01"


@pytest.fixture
def files(frame):
    """Return a factory that builds a claim lines DataFrame from a ``{(sender, file name): lines}`` mapping."""

    def build_claim_lines(lines_by_file: dict[tuple[int, str], list[str]]):
        rows = [
            (file_name, line_no, sender, JANUARY, line)
            for (sender, file_name), lines in lines_by_file.items()
            for line_no, line in enumerate(lines, 1)
        ]
        return frame(
            LANDING_SCHEMAS["claim_lines"],
            [(line_id, *row) for line_id, row in enumerate(rows)],
        )

    return build_claim_lines


def test_control_totals_detect_missing_and_extra_lines(files):
    lines_by_file = {
        (1, "whole"): [HEADER.upper(), VALID_LINE, "", "TRAILER|2"],
        (1, "cut"): [VALID_LINE, "TRAILER|3"],
        (1, "joined"): [
            VALID_LINE,
            "TRAILER|1",
            HEADER,
            VALID_LINE,
            VALID_LINE,
            "TRAILER|1",
        ],
        (1, "plain"): [VALID_LINE, "TRAILER|some"],
    }
    assert collect_sorted_rows(diagnostics.control_totals(files(lines_by_file))) == [
        ("cut", 1, 3, "short"),
        ("joined", 3, 2, "long"),
        ("plain", 2, None, "no_trailer"),
        ("whole", 2, 2, "agrees"),
    ]


def test_alerts_only_when_error_rate_is_anomalous_for_sender(files):
    def make_lines(error_count: int, total: int = 200) -> list[str]:
        return ["bad"] * error_count + [VALID_LINE] * (total - error_count)

    low_error_sender_files = {
        (1, "usual"): make_lines(20, 1000),
        (1, "broken"): make_lines(40),
        (1, "tiny"): make_lines(1, 8),
    }
    high_error_sender_files = {
        (2, "sloppy"): make_lines(40),
        (2, "sloppier"): make_lines(50),
        (3, "only"): make_lines(200),
    }
    alerts_df = diagnostics.detect_quality_alerts(
        files(low_error_sender_files | high_error_sender_files)
    )
    assert collect_sorted_rows(
        alerts_df.filter("alert"), "file_name", "error_rate"
    ) == [("broken", 0.2)]
    assert collect_sorted_rows(alerts_df.filter("usual_rate IS NULL"), "file_name") == [
        ("only",)
    ]


def test_resolves_ambiguous_date_format_from_senders_other_dates(files):
    dates_by_sender = {
        1: ["03/04/2024", "12/31/2023"],
        2: ["03/04/2024", "31/12/2023"],
        3: ["03/04/2024", "20240229", "soon"],
    }
    lines_df = files(
        {
            (sender, str(sender)): [f"K|1|||5|{day}" for day in days]
            for sender, days in dates_by_sender.items()
        }
    )
    assert collect_sorted_rows(
        repairs.recover_service_days(feed.parse_valid_claims(lines_df)),
        "line_id",
        "spelling",
        "recovered_day",
    ) == [
        (0, "month_first", date(2024, 3, 4)),
        (1, "month_first", date(2023, 12, 31)),
        (2, "day_first", date(2024, 4, 3)),
        (3, "day_first", date(2023, 12, 31)),
        (4, "ambiguous", None),
        (5, "compact", date(2024, 2, 29)),
        (6, "unknown", None),
    ]


def test_suggests_most_billed_near_match_for_mistyped_provider_id(frame):
    providers_df = frame("npi STRING", ["1234567893", "1234567893", "1234567810", None])
    # The second-to-last NPI is not in the lookup but has a valid check digit, so it is a new ID rather than a typo.
    billed_npis = [
        "1234567893",
        "1234567813",
        "1234567813",
        "2134567893",
        "5555555555",
        "1245319599",
        None,
    ]
    assert collect_sorted_rows(
        repairs.suggest_provider_ids(
            frame("provider_npi STRING", billed_npis), providers_df
        )
    ) == in_order(
        [
            ("1234567813", 2, 2, "1234567893"),
            ("2134567893", 1, 1, "1234567893"),
            ("5555555555", 1, 0, None),
        ]
    )


def test_explicit_header_is_dropped_when_not_on_first_line(files):
    lines_df = files({(1, "a"): [VALID_LINE, HEADER]})
    assert collect_sorted_rows(feed.data_lines(lines_df, HEADER), "line") == [
        (VALID_LINE,)
    ]
    assert feed.data_lines(lines_df).count() == 2
