"""Streaming jobs that score body temperature readings and aggregate them by day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import SITE
from wardline.functions.text import literal
from wardline.ml.boosting import Classifier
from wardline.operators.grouping import aggregate
from wardline.operators.joins import filter_to_key_range, skew_safe_join
from wardline.sources.files import PathLike
from wardline.sources.merged import (
    BUCKET,
    ENCOUNTER_BUCKET,
    BucketedUpsertTable,
    bucketed_batch,
    range_bucket_expr,
)
from wardline.sources.store import TableStore
from wardline.streaming.runner import (
    StreamJob,
    build_append_job,
    build_foreach_batch_writer,
)

DAILY_COUNTS_TABLE = "fever_daily"
DEDUPLICATED_READINGS_TABLE = "fever_readings"

_READING_KEY_COLUMNS = ["encounter_num", "instance_num", "start_date", "nval_num"]


def build_temperature_scoring_job(
    facts: DataFrame, model_path: PathLike, store: TableStore
) -> StreamJob:
    """Build a job that scores each Celsius reading with a saved model and appends the result."""
    readings = _filter_celsius_temperatures(facts).selectExpr(
        "encounter_num", "start_date AS measured_at", "nval_num AS temperature_celsius"
    )
    scored = Classifier.load(store.spark, model_path).score(readings)
    return build_append_job(scored, store, "fever_scores")


def build_daily_counts_job(
    facts: DataFrame, visits: DataFrame, store: TableStore, max_files: int = 16
) -> StreamJob:
    """Build a job that maintains reading count, febrile count and max temperature per site and day.

    Readings are deduplicated across batches, so each counts once no matter how often or how late
    it is resent. Deduplicated readings are stored in buckets of up to about ``max_files`` files.
    """
    readings = (
        _filter_celsius_temperatures(facts)
        .filter("start_date IS NOT NULL")
        .select(*_READING_KEY_COLUMNS)
    )
    daily_counts = BucketedUpsertTable(
        store,
        DAILY_COUNTS_TABLE,
        schema=_aggregate_daily_readings(readings, visits).schema,
        keys=["site", "reading_date"],
        combine={"readings": "sum", "febrile": "sum", "max_temperature": "max"},
        bucket=range_bucket_expr("unix_date(reading_date)", span=1000),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not daily_counts.is_merged(batch_id):
            new_readings = _deduplicate_and_store_readings(
                batch_df, batch_id, store, max_files
            )
            daily_counts.merge(
                _aggregate_daily_readings(
                    new_readings,
                    filter_to_key_range(visits, new_readings, "encounter_num"),
                ),
                batch_id,
            )

    return StreamJob(
        build_foreach_batch_writer(readings, store, DAILY_COUNTS_TABLE, process_batch),
        daily_counts.read,
    )


def _deduplicate_and_store_readings(
    readings: DataFrame, batch_id: str, store: TableStore, max_files: int
) -> DataFrame:
    """Store and return the readings not already stored by another batch. Retries are idempotent.

    Only buckets containing the batch's encounters are read. Each bucket is one partition, which is
    compacted once it reaches ``max_files`` files.
    """
    tagged_readings = readings.distinct().selectExpr(
        "*", f"{literal(batch_id)} AS batch"
    )
    is_current_batch = f"batch = {literal(batch_id)}"
    store.recover(DEDUPLICATED_READINGS_TABLE, BUCKET)
    with bucketed_batch(tagged_readings, ENCOUNTER_BUCKET) as (
        batch_df,
        affected_buckets,
    ):

        def read_buckets(buckets: list[int]) -> DataFrame:
            return store.read_partitions(
                DEDUPLICATED_READINGS_TABLE, batch_df.schema, BUCKET, buckets
            )

        def needs_compaction(bucket: int) -> bool:
            return (
                len(
                    (
                        store.folder
                        / DEDUPLICATED_READINGS_TABLE
                        / f"{BUCKET}={bucket}"
                    ).names()
                )
                >= max_files
            )

        if buckets_to_compact := list(filter(needs_compaction, affected_buckets)):
            store.rewrite(
                DEDUPLICATED_READINGS_TABLE,
                read_buckets(buckets_to_compact).hint("rebalance", BUCKET),
                BUCKET,
            )
        new_readings = batch_df.join(
            read_buckets(affected_buckets), _READING_KEY_COLUMNS, "left_anti"
        )
        store.append(
            DEDUPLICATED_READINGS_TABLE, new_readings.hint("rebalance", BUCKET), BUCKET
        )
        return read_buckets(affected_buckets).filter(is_current_batch)


def _aggregate_daily_readings(readings: DataFrame, visits: DataFrame) -> DataFrame:
    with_location = skew_safe_join(
        readings, visits.select("encounter_num", "location_cd"), ["encounter_num"]
    )
    return aggregate(
        with_location.selectExpr(
            "*", f"{SITE} AS site", "CAST(start_date AS DATE) AS reading_date"
        ),
        ["site", "reading_date"],
        readings="count(1)",
        febrile=f"count_if(nval_num >= {codes.FEVER_THRESHOLD_CELSIUS})",
        max_temperature="max(nval_num)",
    )


def _filter_celsius_temperatures(facts: DataFrame) -> DataFrame:
    return facts.filter(codes.IS_CELSIUS_TEMPERATURE).filter("nval_num IS NOT NULL")
