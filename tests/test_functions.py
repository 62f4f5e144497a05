"""Tests for the scalar SQL expression helpers."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tests.rows import at, table
from wardline.catalogue.labels import AGE_BANDS
from wardline.functions import bitsets, numbers, text, times


def evaluate_expression(spark, expression, schema, rows):
    """Evaluate a SQL expression for each row and return the values in input order."""
    indexed_rows = [
        (i, *(row if isinstance(row, tuple) else (row,))) for i, row in enumerate(rows)
    ]
    result = (
        table(spark, f"i int, {schema}", indexed_rows)
        .selectExpr("i", expression)
        .collect()
    )
    return [value for _, value in sorted(result)]


def test_literal_round_trips_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "two\nlines",
        "Extremität",
        "",
        "' OR '1",
    ]
    assert list(spark.range(1).selectExpr(*map(text.literal, values)).first()) == values


def test_identifier_round_trips_special_characters(spark):
    names = ["zugehörige_hd", "a.b", "back`tick"]
    expressions = (f"1 AS {text.identifier(name)}" for name in names)
    assert spark.range(1).selectExpr(*expressions).columns == names


@pytest.mark.parametrize(
    ("patterns", "accepted"),
    [
        (["A:1"], ["A:1"]),
        (["A:_"], ["A:1", "A:%"]),
        (["A%", "A%"], ["A:1", "A:12", "A:%", "A:\\x"]),
        (["%:1", "A:12"], ["A:1", "A:12", "a:1", " A:1"]),
        (["A:\\%"], ["A:\\x"]),
        ([], []),
    ],
)
def test_patterns_match_full_code_without_escape_character(spark, patterns, accepted):
    codes = ["A:1", "A:12", "a:1", " A:1", "A:%", "A:\\x", None]
    match_flags = evaluate_expression(
        spark, text.matches("code", patterns), "code string", codes
    )
    assert [code for code, is_match in zip(codes, match_flags) if is_match] == accepted


def test_decode_falls_back_to_input_or_default(spark):
    codes = ["X:1", "X:2", "1", None]
    passthrough_expr = text.decode("code", {"1": "one"}, prefix="X:")
    assert evaluate_expression(spark, passthrough_expr, "code string", codes) == [
        "one",
        "X:2",
        "1",
        None,
    ]
    default_expr = text.decode("code", {"1": "one"}, default="'other'")
    assert evaluate_expression(spark, default_expr, "code string", codes) == [
        "other",
        "other",
        "one",
        "other",
    ]


def test_decode_by_pattern_uses_first_matching_rule(spark):
    decode_expr = text.decode_by_pattern(
        "code", {"AB": "'exact'", "A%": "substr(code, 3)"}
    )
    assert evaluate_expression(
        spark, decode_expr, "code string", ["AB", "ABC", "A", "B"]
    ) == ["exact", "C", "", "B"]


def test_case_folding_only_affects_ascii_letters(spark):
    kelvin_sign = "\u212a"
    lowercased = evaluate_expression(
        spark, text.ascii_lower("t"), "t string", [f"AÄ{kelvin_sign}"]
    )
    assert lowercased == [f"aÄ{kelvin_sign}"]
    contains_expr = text.contains_ignoring_case("t", "k.")
    assert evaluate_expression(
        spark, contains_expr, "t string", ["oK.", "kx", f"{kelvin_sign}."]
    ) == [1, 0, 0]


def test_age_bands_exclude_age_six(spark):
    labels_by_age = {
        0: "0-6",
        5: "0-6",
        6: "6",
        7: "7-10",
        24: "18-24",
        25: "25-29",
        99: "95-99",
    }
    labels_by_age |= {100: "100+", -2: "-2", None: None}
    assert evaluate_expression(
        spark, numbers.band_label("age", AGE_BANDS), "age int", labels_by_age
    ) == list(labels_by_age.values())


def test_as_indicator_and_safe_divide_handle_edge_cases(spark):
    readings = [Decimal("37.99999"), Decimal(38), None]
    assert evaluate_expression(
        spark, numbers.as_indicator("t >= 38"), "t decimal(18,5)", readings
    ) == [0, 1, 0]
    assert evaluate_expression(
        spark, numbers.safe_divide("1", "n"), "n long", [4, 0, None]
    ) == [0.25, None, None]


def test_age_in_years_compares_month_day_and_time(spark):
    def reference_age(birth, as_of):
        if as_of < birth:
            return -reference_age(as_of, birth)
        return (
            as_of.year
            - birth.year
            - (as_of.replace(year=2000) < birth.replace(year=2000))
        )

    days = "2000-02-29 2000-03-01 2004-03-27 2018-02-28 2018-03-01 2020-02-29 2022-03-27".split()
    times_of_day = ["00:00", "02:30", "03:00", "23:59:59.999999"]
    pairs = list(
        product(
            [at(f"{day} {time}") for day in days for time in times_of_day], repeat=2
        )
    )
    schema = "born timestamp_ntz, seen timestamp_ntz"
    age_expr = times.age_in_years("born", "seen")
    assert evaluate_expression(spark, age_expr, schema, pairs) == [
        reference_age(*pair) for pair in pairs
    ]
    null_pairs = [(None, at("2020-01-01")), (at("2020-01-01"), None)]
    assert evaluate_expression(spark, age_expr, schema, null_pairs) == [None, None]


def test_timestamp_ntz_arithmetic_ignores_daylight_saving_time(spark):
    dst_gap_ts = times.timestamp_ntz_literal(at("2022-03-27 02:30:00.000001"))
    result_df = spark.range(1).selectExpr(
        times.start_of_hour(dst_gap_ts),
        times.micros_between(
            times.timestamp_ntz_literal(date(2022, 3, 27)), dst_gap_ts
        ),
        times.start_of_week(dst_gap_ts),
        times.start_of_month(dst_gap_ts),
    )
    expected_micros = 150 * times.MICROS_PER_MINUTE + 1
    assert result_df.first() == (
        at("2022-03-27 02:00"),
        expected_micros,
        date(2022, 3, 21),
        date(2022, 3, 1),
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_ntz_literal(datetime(2022, 1, 1, tzinfo=UTC))


def test_bitset_word_and_mask_round_trip(spark):
    values = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    encoded = evaluate_expression(
        spark, f"array({bitsets.word('n')}, {bitsets.bit_mask('n')})", "n long", values
    )
    assert [
        64 * word + (mask % 2**64).bit_length() - 1 for word, mask in encoded
    ] == values
