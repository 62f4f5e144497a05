"""Tests for filtering rows by key without a shuffle."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import make_fact, make_patient, table, make_visit, write_warehouse
from tests.settings import session_settings
from tests.shuffles import count_shuffled_rows
from wardline import Study, Warehouse
from wardline.jobs.extract import export_facts
from wardline.operators.sieves import filter_by_keys, with_bloom_filter_flag
from wardline.session import prepare_unsorted_write

NUMBERS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**62, 2**63 - 1]


@pytest.mark.parametrize("max_words", [1, 100])
@pytest.mark.parametrize("wanted", [[], NUMBERS[::2], NUMBERS[1::2]])
def test_filter_by_keys_returns_exactly_the_matching_rows(spark, wanted, max_words):
    df, keys_df = (
        table(spark, "k long", zip(2 * values)) for values in (NUMBERS, wanted)
    )
    assert_same_rows(filter_by_keys(df, keys_df, "k", max_words), zip(2 * wanted))


def test_sparse_keys_prefilter_most_rows_before_shuffle(spark):
    df = spark.range(20_000).selectExpr("id * 1024 AS k", "hash(id) AS v")
    keys_df = spark.range(0, 20_000, 20).selectExpr("int(id * 1024) AS k")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        filtered_df = filter_by_keys(df, keys_df, "k", max_words=500)
        assert 1_000 <= count_shuffled_rows(filtered_df, "v") < 1_190
    assert_same_rows(filtered_df, df.filter("k % (20 * 1024) = 0"))


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(3_000).selectExpr("id", "nullif(string(id % 7), '0') AS name")
    flagged_df = with_bloom_filter_flag(
        df, df.filter("id < 300"), ["id", "name"], "likely", max_words=10
    )
    assert (
        flagged_df.count() == 3_000
        and flagged_df.filter("likely AND id < 300").count() == 300
    )


def test_large_cohort_export_does_not_shuffle_facts(
    spark, store, tmp_path, monkeypatch
):
    shuffled_row_counts = []
    original_write = store.write

    def write_spy(name, df, **write_options):
        shuffled_row_counts.append(count_shuffled_rows(df, "tval_char"))
        return original_write(name, df, **write_options)

    monkeypatch.setattr(store, "write", write_spy)
    rows = [make_fact("X", encounter_num) for encounter_num in range(12_000)]
    folder = write_warehouse(
        tmp_path / "warehouse",
        observation_fact=[*rows, rows[0], make_fact("X", 2, patient=2)],
        visit_dimension=[
            make_visit(encounter_num) for encounter_num in range(0, 12_000, 2)
        ],
        patient_dimension=[make_patient()],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        exported_df = export_facts(
            Warehouse.in_folder(spark, folder), store, Study(criteria=[])
        )
    assert shuffled_row_counts == [0]
    assert_same_rows(exported_df, [*rows[::2], rows[0]])


def test_failed_unsorted_write_leaves_session_config_unchanged(spark, store):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    failing_df = spark.range(1).selectExpr("id", "string(raise_error('stop')) AS text")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        prepared_df = prepare_unsorted_write(failing_df, folders=3)
    assert (
        int(prepared_df.sparkSession.conf.get(config_key)) > 3
        and spark.conf.get(config_key) == "0"
    )
    assert prepared_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.write("rows", prepared_df, partition_by="id")
    assert spark.conf.get(config_key) == "0"
