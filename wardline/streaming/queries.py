"""Entry points for running the streaming jobs on a warehouse folder.

Each job processes the facts added since its last run with the same ``output`` and returns its
result table. If ``output`` is omitted, the job starts from the beginning in a temporary location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.ml.fever import train_temporary_model
from wardline.operators.grouping import aggregate
from wardline.plans.consent import PAIR_KEYS
from wardline.sources.store import open_store
from wardline.sources.warehouse import Warehouse
from wardline.streaming import encounters, fever
from wardline.streaming.consent_gate import consent_gate
from wardline.streaming.runner import read_fact_stream


def stream_encounter_vitals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the latest vital signs per encounter, handling late and out-of-order facts."""
    facts = read_fact_stream(spark, folder)
    store = open_store(spark, output)
    return encounters.current_features(facts, store).catch_up()


def stream_cohort_entry(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the encounters that meet all three code criteria and when they became eligible."""
    facts = read_fact_stream(spark, folder)
    store = open_store(spark, output)
    return encounters.cohort_entries(facts, store).catch_up()


def stream_inpatient_link(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return ward admissions linked to their billing records, including unmatched records."""
    facts = read_fact_stream(spark, folder)
    store = open_store(spark, output)
    return encounters.inpatient_links(facts, store).catch_up()


def stream_fever_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return daily fever counts per site, deduplicating resent readings."""
    facts = read_fact_stream(spark, folder)
    store = open_store(spark, output)
    return fever.build_daily_counts_job(
        facts, Warehouse.in_folder(spark, folder).visits, store
    ).catch_up()


def stream_fever_scoring(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score incoming temperatures with a saved fever model, training one first if none is given."""
    model_path = model_path or train_temporary_model(Warehouse.in_folder(spark, folder))
    facts = read_fact_stream(spark, folder)
    store = open_store(spark, output)
    return fever.build_temperature_scoring_job(facts, model_path, store).catch_up()


def stream_consent_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write permitted facts to a research store and summarize the stored facts per record."""
    facts = read_fact_stream(spark, folder)
    store = open_store(spark, output)
    stored_facts = consent_gate(
        facts, Warehouse.in_folder(spark, folder), store
    ).catch_up()
    return aggregate(
        stored_facts,
        [*PAIR_KEYS, "provider_id"],
        fact_rows="count(1)",
        last_import="max(import_date)",
    )
