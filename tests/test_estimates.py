"""Tests that approximate aggregates stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from wardline import crosscheck
from wardline.reports import estimates, queries


@pytest.fixture(params=["odd", "large"])
def folder(request, odd_folder, data_dir):
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.1")


def exact(folder, statement_name):
    with connect_duckdb(folder) as connection:
        return connection.execute(crosscheck.statement(statement_name)).fetchall()


def is_close(estimate, truth, scale=None):
    return abs(estimate - truth) <= 0.05 * (scale or truth) + 2


def test_concept_counts(spark, folder):
    expected = {code: counts for code, *counts in exact(folder, "exact_concept_counts")}
    result = queries.approx_concept_counts(spark, folder).collect()
    assert len(result) == len(expected)
    for code, row_count, *counts in result:
        assert row_count == expected[code][0]
        assert all(map(is_close, counts, expected[code][1:]))


def test_concept_counts_are_invariant_to_duplicates_and_partitioning(spark):
    facts_df = spark.range(0, 120_000, 1, 1).selectExpr(
        "string(bit_count(id)) AS concept_cd",
        "id AS encounter_num",
        "id DIV 3 AS patient_num",
    )
    duplicated_df = facts_df.union(facts_df.orderBy("concept_cd")).repartition(7)
    assert_same_rows(
        *(
            estimates.estimate_concept_counts(df).drop("fact_rows")
            for df in (facts_df, duplicated_df)
        )
    )


def test_vital_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sorted_readings = {
        row[:2]: row[2] for row in exact(folder, "sorted_vital_readings")
    }
    result = queries.approx_vital_quantiles(spark, folder).collect()
    assert len(result) == len(sorted_readings)
    for site, code, n, *quantiles in result:
        readings = sorted_readings[site, code]
        assert n == len(readings) and quantiles == sorted(quantiles)
        for fraction, value in zip(estimates.PERCENTILES.values(), quantiles):
            min_rank = bisect_left(readings, value) + 1
            max_rank = bisect_right(readings, value)
            tolerance = 0.01 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * n <= max_rank + tolerance
            )


def test_site_patients(spark, folder):
    expected = {row[:2]: row[2:] for row in exact(folder, "exact_site_patients")}
    result = queries.approx_site_patients(spark, folder).collect()
    assert len(result) == len(expected)
    for site, period, visits, patients in result:
        assert visits == expected[site, period][0] and is_close(
            patients, expected[site, period][1]
        )


def assert_overlaps_are_close(overlaps_df, members):
    patients = defaultdict(set)
    for request_id, *_, patient_id in members:
        patients[request_id].add(patient_id)
    rows = sorted(overlaps_df.collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(patients), 2))
    for a, b, approx_union, approx_intersection in rows:
        exact_union = len(patients[a] | patients[b])
        assert 0 <= approx_intersection <= approx_union
        assert is_close(approx_union, exact_union) and is_close(
            approx_intersection, len(patients[a] & patients[b]), exact_union
        )


def test_request_overlap(spark, odd_folder):
    members = exact(odd_folder, "request_cohorts")
    assert_overlaps_are_close(
        queries.approx_request_overlap(spark, odd_folder), members
    )


def test_request_overlap_when_cohorts_exceed_sketch_capacity(spark):
    members_df = spark.range(150_000).selectExpr(
        "explode(array(1, 2 + id % 2, if(id < 9, 4, 1))) AS request_id",
        "id AS patient_num",
    )
    assert_overlaps_are_close(
        estimates.estimate_request_overlap(members_df), members_df.toPandas().to_numpy()
    )
