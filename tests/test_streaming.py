"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import shutil
from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import make_fact, write_warehouse
from tests.settings import power_cut
from wardline import Warehouse, crosscheck
from wardline.catalogue import codes
from wardline.ml import training
from wardline.ml.fever import train_temporary_model
from wardline.sources.files import Location
from wardline.sources.scratch import new_scratch_path
from wardline.streaming import encounters, fever
from wardline.streaming.consent_gate import consent_gate
from wardline.streaming.runner import read_fact_stream


class StreamingSourceFixture:
    """A file source that delivers the edge-case facts as four out-of-order micro-batches."""

    def __init__(self, spark, source: str, folder: Path):
        self._spark, self._folder = spark, folder
        self._facts = pq.read_table(f"{source}/observation_fact.parquet")
        (folder / "observation_fact").mkdir(parents=True)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            rows = self._facts.take(list(range(part, len(self._facts), 4)))
            file = self._folder / f"part-{part}.parquet"
            pq.write_table(rows, file)
            file.rename(self._folder / "observation_fact" / file.name)

    def stream(self, max_batch_bytes=1):
        return read_fact_stream(self._spark, self._folder, max_batch_bytes)


@pytest.fixture
def inbox(spark, odd_folder, tmp_path):
    return StreamingSourceFixture(spark, odd_folder, tmp_path / "inbox")


def delete_last_commit(store, table):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(store.path(f"_progress/{table}/commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(start_job, inbox, store, table, failure_context):
    assert start_job().catch_up().isEmpty()
    inbox.deliver(0)
    start_job().catch_up()
    inbox.deliver(1)
    with failure_context:
        start_job().catch_up()
    inbox.deliver(2)
    start_job().catch_up()
    delete_last_commit(store, table)
    inbox.deliver(3)
    return start_job().catch_up()


@pytest.mark.parametrize(
    ("build", "table", "statement"),
    [
        (encounters.current_features, "encounter_vitals", "stream_encounter_vitals"),
        (encounters.cohort_entries, "cohort_entries", "stream_cohort_entry"),
        (encounters.inpatient_links, "inpatient_links", "stream_inpatient_link"),
    ],
)
def test_encounter_tables_match_batch_results(
    inbox, store, odd_folder, build, table, statement
):
    result = run_with_restarts(
        lambda: build(inbox.stream(), store),
        inbox,
        store,
        table,
        power_cut(table, emptying=True),
    )
    assert_matches_sql(result, crosscheck.statement(statement), odd_folder)


def test_daily_counts_deduplicate_readings(inbox, store, odd_warehouse, odd_folder):
    def start_job():
        return fever.build_daily_counts_job(inbox.stream(), odd_warehouse.visits, store)

    table = fever.DAILY_COUNTS_TABLE
    result = run_with_restarts(start_job, inbox, store, table, power_cut(table))
    assert_matches_sql(result, crosscheck.statement("stream_fever_daily"), odd_folder)


def test_deduplicated_readings_are_compacted(inbox, store, odd_warehouse, odd_folder):
    inbox.deliver(0, 1, 2, 3)
    job = fever.build_daily_counts_job(
        inbox.stream(), odd_warehouse.visits, store, max_files=2
    )
    with power_cut(fever.DEDUPLICATED_READINGS_TABLE):
        job.catch_up()
    assert_matches_sql(
        job.catch_up(), crosscheck.statement("stream_fever_daily"), odd_folder
    )
    for bucket in Path(store.path(fever.DEDUPLICATED_READINGS_TABLE)).glob("bucket=*"):
        assert [entry.suffix for entry in bucket.glob("[!.]*")] in (
            [".parquet"],
            [".parquet"] * 2,
        )


def test_daily_counts_are_correct_after_checkpoint_loss(
    inbox, store, odd_warehouse, odd_folder
):
    scratch = Location(
        store.spark, new_scratch_path(store.spark, "any").rpartition("/")[0]
    )
    scratch_before = scratch.names()
    inbox.deliver(0, 1)
    fever.build_daily_counts_job(
        inbox.stream(2**30), odd_warehouse.visits, store
    ).catch_up()
    shutil.rmtree(store.path("_progress"))
    inbox.deliver(2, 3)
    result = fever.build_daily_counts_job(
        inbox.stream(2**30), odd_warehouse.visits, store
    ).catch_up()
    assert_matches_sql(result, crosscheck.statement("stream_fever_daily"), odd_folder)
    assert scratch.names() == scratch_before


def test_consent_gate_writes_exactly_the_permitted_facts(
    inbox, store, odd_warehouse, odd_folder
):
    def start_job():
        return consent_gate(inbox.stream(), odd_warehouse, store)

    result = run_with_restarts(start_job, inbox, store, "research_facts", nullcontext())
    assert_matches_sql(result, crosscheck.statement("permitted_facts"), odd_folder)
    all_files_df = store.spark.read.parquet(store.path("research_facts/*/*.parquet"))
    assert_matches_sql(
        all_files_df, crosscheck.statement("permitted_facts"), odd_folder
    )


def test_consent_gate_applies_withdrawal_without_restart(spark, store, tmp_path):
    folder = tmp_path / "warehouse"
    (folder / "observation_fact").mkdir(parents=True)
    (folder / "optinout_patients").mkdir()

    def write_source_file(table, rows, name):
        staged = Path(
            write_warehouse(tmp_path / name, **{table: rows}), f"{table}.parquet"
        )
        is_folder = (folder / table).is_dir()
        staged.rename(
            folder / table / f"{name}.parquet" if is_folder else folder / staged.name
        )

    write_source_file("patient_mapping", [(1, "made-up")], "mapping")
    write_source_file("encounter_mapping", [], "mapping")
    write_source_file("optinout_patients", [], "register")
    write_source_file("observation_fact", [make_fact("before")], "first")
    job = consent_gate(
        read_fact_stream(spark, folder), Warehouse.in_folder(spark, folder), store
    )
    query = job.follow("0 seconds")
    try:
        query.processAllAvailable()
        write_source_file(
            "optinout_patients", [("EDREC", "O", "PAT", "made-up", None)], "withdrawal"
        )
        write_source_file(
            "observation_fact",
            [make_fact("after"), make_fact("other", 2, patient=2)],
            "second",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("concept_cd"), [("before",), ("other",)])


def test_streamed_scores_equal_batch_scores(spark, inbox, store, odd_warehouse):
    model_path = train_temporary_model(odd_warehouse)

    def start_job():
        return fever.build_temperature_scoring_job(inbox.stream(), model_path, store)

    result = run_with_restarts(start_job, inbox, store, "fever_scores", nullcontext())
    readings = (
        odd_warehouse.facts.filter(codes.IS_CELSIUS_TEMPERATURE)
        .selectExpr("encounter_num", "start_date", "nval_num AS temperature_celsius")
        .dropna(subset="temperature_celsius")
    )
    assert_same_rows(result, training.predict(spark, model_path, readings))


def test_running_job_picks_up_new_files(inbox, store, odd_folder):
    job = encounters.inpatient_links(inbox.stream(), store)
    query = job.follow("0 seconds")
    try:
        inbox.deliver(0, 1, 2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.read(), crosscheck.statement("stream_inpatient_link"), odd_folder
    )
