"""Stream consent-filtered facts to a research store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.operators.joins import filter_to_key_range
from wardline.plans import consent
from wardline.sources.literals import create_empty_df
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse
from wardline.streaming.runner import StreamJob, build_foreach_batch_writer

RESEARCH_FACTS_TABLE = "research_facts"
BATCH = "batch"


def consent_gate(
    facts: DataFrame, warehouse: Warehouse, store: TableStore
) -> StreamJob:
    """Build a job that appends only the facts of permitted patients and encounters.

    Each micro-batch is checked against the current consent register, so withdrawals take effect
    while the job runs. Facts written before a withdrawal must be removed by the purge. Each batch
    is written to its own partition, which is overwritten on retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        stream_id = batch_id.partition("-")[0]
        if not store.is_done(RESEARCH_FACTS_TABLE, stream_id):
            if store.has_changes(RESEARCH_FACTS_TABLE):
                raise ValueError(
                    f"{store.path(RESEARCH_FACTS_TABLE)} was filled by another stream"
                )
            store.mark_done(RESEARCH_FACTS_TABLE, stream_id)
        store.write(
            f"{RESEARCH_FACTS_TABLE}/{BATCH}={batch_id}",
            filter_permitted_facts(batch_df, warehouse.reopened()),
        )

    def read_output() -> DataFrame:
        if not store.exists(RESEARCH_FACTS_TABLE):
            return create_empty_df(store.spark, facts.schema)
        return store.read(RESEARCH_FACTS_TABLE, facts.schema)

    return StreamJob(
        build_foreach_batch_writer(facts, store, RESEARCH_FACTS_TABLE, write_batch),
        read_output,
    )


def filter_permitted_facts(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the facts in a batch that are not blocked by the consent register.

    The warehouse fact lookup is limited to the batch's ``encounter_num`` range.
    """
    pruned_warehouse = warehouse.replacing(
        observation_fact=filter_to_key_range(warehouse.facts, facts, "encounter_num")
    )
    patients = consent.blocked_patients(pruned_warehouse)
    encounters = consent.get_blocked_encounters(pruned_warehouse)
    return consent.exclude_blocked(facts, patients, encounters)
