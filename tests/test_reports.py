"""Edge case tests for reports and quality checks against hard-coded or brute-force results."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_warehouse import generate_edge_case_tables
from tests.rows import at, billed, make_fact, facts, table, make_visit, write_warehouse
from wardline import crosscheck
from wardline.ml import datasets
from wardline.plans.encounters import ENCOUNTER_COLUMNS
from wardline.plans.queries import enc_demographics
from wardline.quality.queries import extract_changes
from wardline.reports import diagnoses, flow, surveillance


def visits(spark, *rows):
    return table(spark, "visit_dimension", rows)


def test_return_visit_starts_strictly_after_discharge_and_is_flagged_within_72_hours(
    spark,
):
    visits_df = visits(
        spark,
        make_visit(1, start="2023-01-01", end="2023-01-02"),
        make_visit(2, start="2023-01-02", end="2023-01-02"),
        make_visit(4, start="2023-01-05", end="2023-01-05 01:00"),
        make_visit(3, start="2023-01-05", end="2023-01-04"),
        make_visit(5, start="2023-01-08 01:30", end="2023-01-09"),
        make_visit(6, patient=2, start="2023-01-03"),
    )
    expected = [
        (1, 3, 72.0, True),
        (2, 3, 72.0, True),
        (4, 5, 72.5, False),
        (5, None, None, False),
    ]
    assert_same_rows(flow.find_return_visits(visits_df).drop("patient_num"), expected)


def test_visit_history_uses_365_day_lookback_and_excludes_equal_start_times(spark):
    starts = ["2022-01-01", "2023-01-01", "2023-01-01", "2023-01-01 00:00:00.000001"]
    visits_df = visits(
        spark, *(make_visit(n, start=start) for n, start in enumerate(starts))
    )
    history_df = datasets.compute_visit_history(
        facts(spark, billed("P21:ADMR", 0, start=None)), visits_df
    )
    first_start = at(starts[0])
    second_start = at(starts[1])
    expected = [
        (0, 0, 0, None),
        (1, 1, 1, first_start),
        (2, 1, 1, first_start),
        (3, 2, 0, second_start),
    ]
    assert_same_rows(history_df.drop("patient_num"), expected)


def test_hourly_occupancy_includes_visit_start_and_excludes_end(spark):
    visits_df = visits(
        spark,
        make_visit(1, start="2022-03-27 00:00", end="2022-03-27 06:00", site=None),
        make_visit(2, start="2022-03-27 00:10", end="2022-03-27 00:50"),
        make_visit(3, start="2022-03-01 00:00", end="2022-03-08 00:01"),
    )
    expected = [
        ("unknown", at(f"2022-03-27 0{hour}:00"), 1, hour > 4) for hour in range(6)
    ]
    assert_same_rows(flow.hourly_occupancy(visits_df), expected)


def test_fever_baseline_covers_eight_calendar_weeks(spark):
    monday = at("2023-01-02")
    readings = [(0, 39), (1, 37), (1, 37), (1, 38), (9, 38), (9, 39), (9, 40)]
    signal_df = surveillance.compute_weekly_fever_signal(
        facts(
            spark,
            *(
                make_fact("LOINC:8329-5", n, number=t, unit="Cel")
                for n, (_, t) in enumerate(readings)
            ),
        ),
        visits(
            spark,
            *(
                make_visit(n, start=monday + timedelta(weeks=w))
                for n, (w, _) in enumerate(readings)
            ),
        ),
    )
    last_week_df = signal_df.filter("site = 'ED01' AND week_start = '2023-03-06'").drop(
        "week_start"
    )
    assert_same_rows(last_week_df, [("ED01", 3, 3, 3, 1, True)])


def test_diagnosis_pairs_count_wide_encounters_without_row_explosion(spark):
    """Enumerating all pairs for two encounters with 30,000 categories each would take almost two billion rows."""
    wide_df = spark.range(2 * 30_000).selectExpr(
        "id % 2 AS encounter_num",
        "concat('ICD10GM:', lpad(conv(id DIV 2, 10, 36), 3, '0')) AS concept_cd",
        "'P21' AS provider_id",
        "'@' AS modifier_cd",
    )
    typical_df = facts(
        spark,
        *(billed(f"ICD10GM:{code}", 2) for code in ("A01.1", "A01.2", "B02", "z")),
    )
    pairs_df = diagnoses.find_diagnosis_pairs(
        typical_df.unionByName(wide_df, allowMissingColumns=True)
    )
    assert_same_rows(pairs_df, [("A01", "B02", 3, 1.0)])


def test_diagnosis_pairs_avoid_row_explosion_for_wide_encounters_with_different_categories(
    spark,
):
    """Each category appears in two of six wide encounters and in one single-category encounter."""
    wide_df = spark.range(45_000).selectExpr(
        "explode(array(id % 3, id % 3 + 3, id + 100)) AS encounter_num",
        "concat('ICD10GM:', lpad(conv(id, 10, 36), 3, '0')) AS concept_cd",
        "'P21' AS provider_id",
        "'@' AS modifier_cd",
    )
    typical_df = facts(
        spark, *(billed(f"ICD10GM:{code}", 9) for code in ("000", "001", "003"))
    )
    pairs_df = diagnoses.find_diagnosis_pairs(
        typical_df.unionByName(wide_df, allowMissingColumns=True)
    )
    assert_same_rows(pairs_df, [("000", "003", 3, 3 * 45_007 / 16)])


@pytest.mark.parametrize("at_least", [1, 2, 4])
def test_diagnosis_pairs_match_brute_force_counts(spark, at_least):
    rng = Random(0)
    categories = [f"A{number:02}" for number in range(25)]
    encounter_codes = [
        sorted(rng.sample(categories, rng.randint(1, 15))) for _ in range(20)
    ]
    facts_df = facts(
        spark,
        *(
            billed(f"ICD10GM:{c}", n)
            for n, codes in enumerate(encounter_codes)
            for c in codes
        ),
    )
    counts = Counter(
        pair for codes in encounter_codes for pair in combinations(codes, 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= at_least]
    assert_same_rows(
        diagnoses.find_diagnosis_pairs(facts_df, at_least).drop("lift"), expected
    )


def test_demographics_are_sorted_by_encounter_when_requested(spark, odd_folder):
    rows = enc_demographics(spark, odd_folder, ordered=True).collect()
    assert rows == sorted(rows, key=lambda row: row.encounter_num)


def test_extract_changes_match_diff_of_full_extracts(spark, odd_folder, tmp_path):
    def load_encounters_by_key(folder):
        with connect_duckdb(folder) as connection:
            rows = connection.execute(
                crosscheck.statement("encounter_table")
            ).fetchall()
        records = (dict(zip(ENCOUNTER_COLUMNS, row)) for row in rows)
        return {(row["encounter_num"], row["patient_num"]): row for row in records}

    since = date(2023, 1, 1)
    old_tables = generate_edge_case_tables()
    for name in ("observation_fact", "optinout_patients"):
        old_tables[name] = [
            row for row in old_tables[name] if not row[-1] or row[-1].date() < since
        ]
    old = load_encounters_by_key(write_warehouse(tmp_path, **old_tables))
    new = load_encounters_by_key(odd_folder)

    expected = [(*key, "added", None) for key in new.keys() - old.keys()]
    expected += [(*key, "removed", None) for key in old.keys() - new.keys()]
    for key in old.keys() & new.keys():
        if changed_columns := [
            name for name in ENCOUNTER_COLUMNS if old[key][name] != new[key][name]
        ]:
            expected.append((*key, "changed", ",".join(changed_columns)))
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(extract_changes(spark, odd_folder, since=since), expected)
