"""Tests for the query plan properties that determine scalability."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.rows import make_fact, make_patient, make_visit, warehouse
from tests.settings import session_settings
from tests.shuffles import count_shuffled_rows
from wardline import Extract, Study, Warehouse
from wardline.catalogue import emergency
from wardline.ml.datasets import build_fever_dataset
from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.operators.ordered import with_position
from wardline.operators.pivot import pivot_facts
from wardline.plans import details, extract, requests
from wardline.quality.validation import with_broken_rules
from wardline.streaming import consent_gate
from wardline.streaming.runner import read_fact_stream

MAX_COMPILED_METHOD_BYTES = 8000

# Settings that make Spark plan small test data as it would large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def plan(df, mode="simple"):
    with (
        session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "100000"}
        ),
        redirect_stdout(StringIO()) as output,
    ):
        df.explain(mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return Warehouse.in_folder(spark, sample_folder)


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with session_settings(spark, LARGE_DATA_CONF):
        ids_df = spark.range(90_000, numPartitions=12)
        yield ids_df.selectExpr("if(id % 3 = 0, 0, id) AS k", "hash(id) AS v")


@pytest.fixture
def hot_facts(spark, hot_rows, tmp_path):
    """Create a skewed fact table in ``tmp_path`` where one encounter and patient has a third of the rows."""
    schema = warehouse(spark).facts.schema
    columns = {
        name: F.lit(value) for name, value in make_fact("ICD10GM:I10")._asdict().items()
    }
    columns |= {
        "encounter_num": F.col("k"),
        "patient_num": F.col("k"),
        "instance_num": F.col("v"),
    }
    facts_df = hot_rows.select(
        *(columns[f.name].cast(f.dataType).alias(f.name) for f in schema)
    )
    facts_df.write.parquet(str(tmp_path / "observation_fact"))
    return Warehouse.in_folder(spark, tmp_path).facts


def test_pivoting_all_features_uses_one_scan_and_one_shuffle(sample):
    plan_text = plan(pivot_facts(sample.facts, emergency.FEATURES.values()))
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == 1
    assert "partial_max" in plan_text and "Python" not in plan_text


def test_feature_subset_pushes_down_filters_and_prunes_columns(sample):
    plan_text = plan(pivot_facts(sample.facts, emergency.features("ekg")))
    assert "StringStartsWith(concept_cd,LOINC:34534-8)" in plan_text
    assert "nval_num" not in plan_text and "tval_char" not in plan_text


def test_fever_filter_is_pushed_down(sample):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", plan(build_fever_dataset(sample))
    ).group(1)
    assert (
        "EqualTo(concept_cd,LOINC:8329-5)" in pushed_filters
        and "In(units_cd" in pushed_filters
    )


def test_extract_billing_tables_do_not_rescan_facts(sample):
    tables = Extract(sample).tables()
    scan_counts = {
        name: plan(df).count("observation_fact") for name, df in tables.items()
    }
    assert {name: n for name, n in scan_counts.items() if n} == {
        extract.ENCOUNTERS_TABLE: 1,
        extract.EMERGENCY_DIAGNOSES_TABLE: 1,
    }


@pytest.mark.parametrize(
    "table",
    [
        extract.ENCOUNTERS_TABLE,
        extract.EMERGENCY_DIAGNOSES_TABLE,
        extract.INPATIENT_CASES_TABLE,
    ],
)
def test_facts_are_filtered_to_cohort_before_pivot(spark, sample, table):
    with session_settings(spark, LARGE_DATA_CONF):
        plan_text = plan(Extract(sample).table(table))
    assert "Broadcast" not in plan_text
    assert (
        plan_text.index("partial_max")
        < plan_text.index("LeftSemi")
        < plan_text.index("observation_fact")
    )
    assert re.search(r"observation_fact.*PushedFilters: [^\n]*concept_cd", plan_text)


def test_cohort_above_broadcast_threshold_does_not_shuffle_facts(spark):
    tables = warehouse(
        spark,
        observation_fact=[
            make_fact("EDREC:COMPLAINT", n, text=str(n)) for n in range(300)
        ],
        visit_dimension=[make_visit(n) for n in range(0, 300, 3)],
        patient_dimension=[make_patient()],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        encounters_df = Extract(tables, Study(criteria=[])).encounter_table(
            "cedis_text"
        )
        assert count_shuffled_rows(encounters_df, "tval_char") == 0
    assert_same_rows(encounters_df, [(n, 1, str(n)) for n in range(0, 300, 3)])


def test_hot_encounter_triggers_skew_join_before_pivot(spark, hot_facts):
    cohort_df = spark.range(0, 90_000, 2).toDF("encounter_num")
    result = details.get_emergency_diagnoses(cohort_df, hot_facts).filter(
        "diagnose_zusatz = 'none'"
    )
    result.collect()
    assert "skew=true" in plan(result)


def test_hot_patient_triggers_skew_join_in_consent_gate(
    spark, hot_facts, store, tmp_path, monkeypatch
):
    plans, original_write = [], store.write

    def write_spy(table, df):
        (checksum_df := df.selectExpr("max(hash(*))")).collect()
        plans.append(checksum_df._jdf.queryExecution().executedPlan().toString())
        return original_write(table, df)

    monkeypatch.setattr(store, "write", write_spy)
    tables = warehouse(
        spark,
        patient_mapping=[(1, "x")],
        optinout_patients=[("EDREC", "O", "PAT", "x", None)],
    )
    stored_df = consent_gate.consent_gate(
        read_fact_stream(spark, tmp_path), tables, store
    ).catch_up()
    assert stored_df.count() == 89_999 and "skew=true" in plans[0]


def test_validation_scans_and_shuffles_full_fact_rows_once(spark, sample):
    with session_settings(spark, LARGE_DATA_CONF):
        plan_text = plan(
            with_broken_rules(sample.facts, sample.visits, sample.patients)
        )
    assert plan_text.count("observation_fact") == 1
    assert plan_text[: plan_text.index("observation_fact")].count("Exchange") == 1


def test_wide_table_codegen_stays_below_jit_method_size_limit(spark, sample):
    """Only the broadcast variant of the final join exceeds the limit, and Spark uses it for small inputs."""
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        generated_code = plan(
            Extract(sample).table(extract.ENCOUNTERS_TABLE), "codegen"
        )
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
    assert max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_request_screening_uses_only_equi_joins(sample):
    plan_text = plan(requests.screen_requests(sample, sample.requests))
    assert "NestedLoop" not in plan_text and "Cartesian" not in plan_text


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_safe_join_between_aggregations_splits_skewed_partition(hot_rows, how):
    even_keys_df = aggregate(hot_rows.filter("k % 2 = 0"), ["k"], n="count(1)")
    joined_df = skew_safe_join(hot_rows, even_keys_df, ["k"], how)
    result = aggregate(joined_df, ["k"], digest="max(hash(*))").filter("digest = 0")
    result.collect()
    assert "skew=true" in plan(result)


def test_with_position_distributes_hot_key_across_partitions(hot_rows):
    numbered_df = with_position(hot_rows, ["k"], ["v"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_stats = aggregate(
        numbered_df, ["task"], n="count(1)", last="max(position)"
    ).collect()
    assert max(row.n for row in partition_stats) < 9_000
    assert max(row.last for row in partition_stats) == 29_999
