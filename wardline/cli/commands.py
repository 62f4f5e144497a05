"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
from argparse import Namespace
from dataclasses import fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from wardline.catalogue import emergency
from wardline.jobs import extract as delivery
from wardline.jobs.backfill import MonthlyBackfill
from wardline.jobs.copy import copy_table
from wardline.jobs.purge import purge_withdrawn, list_purgeable_tables
from wardline.jobs.refresh import (
    KEY_FEATURES,
    IncrementalEncounterTable,
    filter_by_import_date,
)
from wardline.jobs.release import StudyKey, release_extract
from wardline.ml import fever, training
from wardline.ml.boosting import BoostingParams, Classifier
from wardline.ml.node_tables import publish_classifiers, publish_nodes
from wardline.ml.onnx_scoring import score_with_onnx
from wardline.plans.cohort import Study
from wardline.plans.extract import Selection
from wardline.quality import profiles, validation
from wardline.queries import discover_queries
from wardline.session import start_session
from wardline.sources import statements
from wardline.sources.database import Database
from wardline.sources.files import read_file
from wardline.sources.literals import create_literal_df
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse
from wardline.streaming import encounters
from wardline.streaming.consent_gate import consent_gate
from wardline.streaming.fever import (
    build_daily_counts_job,
    build_temperature_scoring_job,
)
from wardline.streaming.runner import StreamJob, read_fact_stream

STREAM_JOBS = (
    "vitals",
    "cohort-entry",
    "inpatient-link",
    "consent-gate",
    "fever-daily",
    "fever-scores",
)

Settings = TypeVar("Settings", Study, Selection)


def extract(arguments: Namespace) -> None:
    """Select a study's cohort and store its analysis tables."""
    study = _build_settings(Study, arguments)
    selection = _build_settings(Selection, arguments)
    tables = delivery.write_extract(
        _warehouse(arguments), _store(arguments), study, selection
    )
    delivery.summarize_extract(tables).show(truncate=False)


def export_facts(arguments: Namespace) -> None:
    """Store all raw facts of a study's cohort, without billing pseudonyms."""
    study = _build_settings(Study, arguments)
    exported_df = delivery.export_facts(_warehouse(arguments), _store(arguments), study)
    print(f"exported {exported_df.count()} facts")


def backfill(arguments: Namespace) -> None:
    """Store a study's encounter table by month, skipping the finished months."""
    job = MonthlyBackfill(
        _warehouse(arguments), _store(arguments), _build_settings(Study, arguments)
    )
    months = job.run(arguments.until, arguments.redo)
    print("months written:", ", ".join(f"{month:%Y-%m}" for month in months) or "none")


def refresh(arguments: Namespace) -> None:
    """Merge one load of facts into a stored encounter table."""
    load_df = filter_by_import_date(
        _warehouse(arguments).facts, arguments.since, arguments.before
    )
    features = (
        emergency.features(*arguments.columns) if arguments.columns else KEY_FEATURES
    )
    IncrementalEncounterTable(_store(arguments), features).merge(
        load_df, arguments.load
    )


def purge(arguments: Namespace) -> None:
    """Remove withdrawn consent from a folder's extract, fact export, backfill and gated facts."""
    store = _store(arguments)
    log_df = purge_withdrawn(_warehouse(arguments), store)
    print("purged", ", ".join(list_purgeable_tables(store)))
    print(f"the removal log has {log_df.count()} rows")


def release(arguments: Namespace) -> None:
    """Release a stored extract without warehouse numbers, identifying columns and dates."""
    spark = start_session()
    key = StudyKey(read_file(spark, arguments.key_file).decode().strip())
    tables = delivery.read_extract(TableStore(spark, arguments.extract))
    print("released", ", ".join(release_extract(tables, key, _store(arguments))))


def check(arguments: Namespace) -> None:
    """Check the six star tables against their declared schemas and profile every column."""
    tables = _warehouse(arguments).star_tables()
    column_count = sum(len(df.columns) for df in tables.values())
    profiles.profile_columns(tables).orderBy("table_name", "column_name").show(
        column_count
    )


def validate(arguments: Namespace) -> None:
    """Store every fact as clean or in quarantine."""
    warehouse = _warehouse(arguments)
    validated_df = validation.with_broken_rules(
        warehouse.facts, warehouse.visits, warehouse.patients
    )
    validation.count_rule_violations(
        validation.write_validated(validated_df, _store(arguments))
    ).show()


def copy(arguments: Namespace) -> None:
    """Copy tables from the database named by DB_HOST etc. into a warehouse folder."""
    database = Database.from_environment()
    for table in arguments.tables:
        print(f"{table}: {copy_table(table, _store(arguments), database).count()} rows")


def sql(arguments: Namespace) -> None:
    """Run Spark SQL queries over the warehouse tables, with :start and :end bound."""
    warehouse = _warehouse(arguments)
    params = _get_provided_options(arguments, "start", "end")
    if arguments.script and arguments.output:
        statements.run_and_store_script(
            warehouse, arguments.script, _store(arguments), **params
        )
        return
    if arguments.script:
        results = statements.run_script(warehouse, arguments.script, **params)
    elif arguments.files:
        results = statements.run_query_files(warehouse, arguments.files, **params)
    else:
        results = {
            "query_result": statements.run_query(warehouse, arguments.text, **params)
        }
    for name, result_df in results.items():
        _write_or_show(result_df, name, arguments)


def train(arguments: Namespace) -> None:
    """Train boosted trees on the result of a query and save them."""
    if arguments.query and not arguments.label:
        raise ValueError("--query needs --label")
    warehouse = _warehouse(arguments)
    if arguments.query:
        params = _get_provided_options(arguments, "start", "end")
        dataset = statements.run_query_file(warehouse, arguments.query, **params)
        model, split_df = training.train(
            dataset,
            arguments.label,
            arguments.features,
            boosting=BoostingParams(
                **_get_provided_options(arguments, "trees", "depth", "step")
            ),
            model_path=arguments.model,
            **_get_provided_options(arguments, "keys", "test_ratio"),
        )
    else:
        model, split_df = fever.train_model(warehouse, arguments.model)
    print(
        f"accuracy on the test rows: {training.accuracy(model, split_df.filter('is_test'))}"
    )


def score(arguments: Namespace) -> None:
    """Score a table or literal rows with a saved model or an .onnx file."""
    spark = start_session()
    if arguments.input:
        input_df = spark.read.parquet(arguments.input)
    elif arguments.warehouse:
        input_df = fever.get_temperatures(_warehouse(arguments).facts)
    else:
        input_df = create_literal_df(spark, arguments.rows)
    if arguments.model.endswith(".onnx"):
        scored_df = score_with_onnx(
            input_df, arguments.model, arguments.features or input_df.columns
        )
    elif arguments.per_class:
        scored_df = Classifier.load(spark, arguments.model).class_probabilities(
            input_df
        )
    else:
        scored_df = training.predict(spark, arguments.model, input_df)
    _write_or_show(scored_df, "scores", arguments)


def export_model(arguments: Namespace) -> None:
    """Publish a saved model's trees as a table that any engine can score with."""
    store = _store(arguments)
    model = Classifier.load(store.spark, arguments.model)
    if model.classes or model.categorical:
        nodes = publish_classifiers(
            {arguments.name or model.label: arguments.model}, store
        )
    else:
        nodes = publish_nodes(arguments.model, store, arguments.name)
    print(f"exported {nodes.count()} nodes")


def stream(arguments: Namespace) -> None:
    """Process the facts that have arrived since the last run, or keep following them."""
    job = _build_stream_job(arguments)
    if arguments.follow:
        job.follow(arguments.follow).awaitTermination()
    else:
        job.catch_up()


def run(arguments: Namespace) -> None:
    """Run a ready-made query with its default settings."""
    query = discover_queries().get(arguments.query)
    if query is None:
        raise ValueError(
            f"unknown query {arguments.query}; the list command shows them all"
        )
    _write_or_show(
        query(start_session(), arguments.warehouse), arguments.query, arguments
    )


def list_queries(_: Namespace) -> None:
    """Show the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _build_stream_job(arguments: Namespace) -> StreamJob:
    facts = read_fact_stream(start_session(), arguments.warehouse)
    store = _store(arguments)
    match arguments.job:
        case "vitals":
            return encounters.current_features(facts, store)
        case "cohort-entry":
            return encounters.cohort_entries(facts, store)
        case "inpatient-link":
            return encounters.inpatient_links(facts, store)
        case "consent-gate":
            return consent_gate(facts, _warehouse(arguments), store)
        case "fever-daily":
            return build_daily_counts_job(facts, _warehouse(arguments).visits, store)
        case "fever-scores" if arguments.model:
            return build_temperature_scoring_job(facts, arguments.model, store)
    raise ValueError(f"{arguments.job} needs --model")


def _warehouse(arguments: Namespace) -> Warehouse:
    spark = start_session()
    match arguments.warehouse.split(":"):
        case ["catalog", schema]:
            return Warehouse.in_catalog(spark, schema)
        case ["database", schema]:
            return Warehouse.in_database(spark, Database.from_environment(), schema)
    return Warehouse.in_folder(spark, arguments.warehouse)


def _store(arguments: Namespace) -> TableStore:
    return TableStore(
        start_session(), arguments.output, getattr(arguments, "format", "parquet")
    )


def _write_or_show(df: DataFrame, name: str, arguments: Namespace) -> None:
    if arguments.output:
        _store(arguments).write(name, df)
    else:
        df.show(truncate=False)


def _build_settings(settings_cls: type[Settings], arguments: Namespace) -> Settings:
    """Build a settings dataclass from matching CLI options, using defaults for omitted ones."""
    return settings_cls(
        **_get_provided_options(
            arguments, *(field.name for field in fields(settings_cls))
        )
    )


def _get_provided_options(arguments: Namespace, *names: str) -> dict[str, Any]:
    return {
        name: value for name in names if (value := getattr(arguments, name)) is not None
    }
