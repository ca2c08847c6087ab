from datetime import date

import pytest
from pyspark.sql import functions as F

from eventlens.functions.bits import bitmap_position
from eventlens.functions.text import equals_ignore_case, parse_integer, parse_log_time
from eventlens.functions.time import floor_div, local_day, local_time_text
from tests.support import MIDNIGHT, frame


def evaluate_expression(spark, expression, data_type, values) -> dict:
    df = frame(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", expression).collect())


def test_parse_integer_accepts_only_ascii_integers_in_bigint_range(spark):
    valid = {"7": 7, "+007": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = [
        "",
        "+",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "7e1",
        '"7"',
        "٧",
        "0x7",
        str(2**63),
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        evaluate_expression(spark, parse_integer(F.col("x")), "string", expected)
        == expected
    )


def test_parse_log_time_validates_timestamp_and_applies_utc_offset(spark):
    valid = {
        "31/05/2025:00:00:00 +0800": MIDNIGHT,
        "30/05/2025:15:30:00 -0030": MIDNIGHT,
        "31/05/2025:10:00:00 +1800": MIDNIGHT,
        "29/02/2024:00:00:00 +0000": 1_709_164_800,
        "31/12/1969:23:59:59 -0000": -1,
    }
    invalid = [
        "29/02/2025:00:00:00 +0000",
        "31/06/2025:00:00:00 +0000",
        "01/13/2025:00:00:00 +0000",
        "01/6/2025:00:00:00 +0000",
        "01/06/2025:24:00:00 +0000",
        "01/06/2025:00:00:60 +0000",
        "01/06/2025:00:00:00 +1801",
        "01/06/2025:00:00:00 +0060",
        "01/06/2025:00:00:00 UTC",
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    parsed = parse_log_time(F.split("x", " ")[0], F.split("x", " ")[1])
    assert evaluate_expression(spark, parsed, "string", expected) == expected


@pytest.mark.parametrize(
    "word, equal, different",
    [
        ("pv", ["pv", "Pv", "PV"], ["pv ", "p"]),
        ("CLICK", ["cLick"], ["CLIC\N{KELVIN SIGN}", "click\n"]),
    ],
)
def test_case_is_ignored_for_ascii_letters_only(spark, word, equal, different):
    result = evaluate_expression(
        spark, equals_ignore_case("x", word), "string", equal + different
    )
    assert [text for text, is_equal in result.items() if is_equal] == equal


@pytest.mark.parametrize("size_log2, multiplier", [(29, 61), (6, 31), (52, 1_000_003)])
def test_bitmap_position_matches_polynomial_string_hash(spark, size_log2, multiplier):
    expected = {}
    for user_id in [0, 7, -12, 543_210, 2**63 - 1, -(2**63)]:
        codes = reversed(str(user_id).encode())
        expected[user_id] = (
            sum(c * multiplier**i for i, c in enumerate(codes)) % 2**size_log2
        )
    position = bitmap_position("x", size_log2, multiplier)
    assert evaluate_expression(spark, position, "bigint", expected) == expected


def test_floor_div_is_exact_at_bigint_bounds(spark):
    expected = {
        value: value // 300 for value in [-(2**63), -301, -300, -1, 0, 299, 2**63 - 1]
    }
    assert (
        evaluate_expression(spark, floor_div("x", 300), "bigint", expected) == expected
    )


@pytest.mark.parametrize(
    "zone, midnight",
    [
        ("+08:00", MIDNIGHT),
        ("-03:30", MIDNIGHT + 41_400),
        ("Europe/Paris", MIDNIGHT + 21_600),
    ],
)
def test_local_day_changes_at_local_midnight(spark, zone, midnight):
    expected = {midnight - 1: date(2025, 5, 30), midnight: date(2025, 5, 31)}
    assert (
        evaluate_expression(spark, local_day("x", zone), "bigint", expected) == expected
    )


def test_local_time_text_ignores_dst_transition_in_session_time_zone(spark):
    expected = {1_741_458_600: "2025-03-09 02:30:00"}
    assert (
        evaluate_expression(spark, local_time_text("x"), "bigint", expected) == expected
    )


def test_local_time_text_falls_back_to_raw_value_for_microsecond_timestamps(spark):
    expected = {MIDNIGHT * 10**6: "1748620800000000"}
    assert (
        evaluate_expression(spark, local_time_text("x"), "bigint", expected) == expected
    )
