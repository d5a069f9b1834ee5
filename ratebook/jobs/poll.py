"""End-to-end polling pipeline: land, decode, extract, load, audit and notify.

Each poll is one run. Every step is idempotent and the outcomes are written last, so the next call
resumes an interrupted one. The outcomes table stores each table's last processed version in its
notes as a high-water mark, so each call reads incrementally.
"""

import logging
import time
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.attempts import DEFAULT_MAX_ATTEMPTS
from ratebook.jobs.load import Load, raise_failure, refused_pages, try_loads
from ratebook.jobs.outbox import queue_messages
from ratebook.jobs.warehouse import (
    CHANGE_RECORD_SCHEMA,
    RATE_TABLES,
    SHARED_TABLES,
    Warehouse,
)
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators import poll_runs
from ratebook.operators.gate import DEFAULT_BASE_PERIOD
from ratebook.operators.mail import build_run_messages
from ratebook.operators.polls import resolve_polls
from ratebook.operators.runs import run_summaries
from ratebook.scratch import materialize
from ratebook.settings import Settings
from ratebook.sources.datasets import read_table
from ratebook.sources.parquet_table import ParquetTable
from ratebook.sources.table import append_new, empty_dataframe
from ratebook.sources.web import DEFAULT_POLICY, FetchPolicy, Transport, fetch_sources
from ratebook.targets import Target
from ratebook.together import run_concurrently

logger = logging.getLogger(__name__)

AUDIT_TABLES = (*poll_runs.AuditRows._fields, "run_summaries")


def download_sources(
    sources: DataFrame,
    warehouse: Warehouse,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll every source, append the responses to ``fetch_responses``, and return them."""
    responses = warehouse.files("fetch_responses")
    start_version = responses.version
    n_attempts = responses.append(
        fetch_sources(sources, datetime.now(UTC), policy, transport)
    )
    logger.info("Landed the answers to %d requests", n_attempts)
    return responses.read(after=start_version)


def land_polls(
    responses: DataFrame, warehouse: Warehouse, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> ParquetTable:
    """Append each new poll to ``landed_polls``, with its response body or its last error."""
    landed = warehouse.files("landed_polls")
    append_new(landed, resolve_polls(responses, max_attempts), ["poll_id"])
    return landed


def run_polls(
    responses: DataFrame,
    sources: DataFrame,
    warehouse: Warehouse,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    default_base: int = DEFAULT_BASE_PERIOD,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Run the pipeline on every unprocessed poll, and return the outcomes of all polls.

    If the append to a target fails, the affected polls are audited and mailed as failed, and the
    error is then raised. The next call loads their pages without changing that audit record.
    """
    landed = land_polls(responses, warehouse, max_attempts)
    outcomes = warehouse.files("poll_outcomes")
    watermarks = dict(outcomes.notes)
    if watermarks.get("loaded", 0) == landed.version:
        _queue_pending_mail(None, sources, warehouse)
        return outcomes.read().drop("offered")

    extracted = materialize(
        poll_runs.extract_polls(landed.read(watermarks.get("loaded", 0)), layout)
    )
    loads = try_loads(extracted, sources, warehouse, default_base)
    if watermarks.get("reported", 0) > watermarks.get("loaded", 0):
        unreported = (
            landed.read(watermarks["reported"]).select("poll_id").toDF("page_id")
        )
        extracted = extracted.join(unreported, "page_id", "left_semi")
    changes = _read_recent_changes(warehouse, watermarks, loads)
    failed_pages = refused_pages(loads)
    results = materialize(
        poll_runs.poll_results(extracted, changes, sources, failed_pages)
    )
    _write_audit_and_notify(results, sources, warehouse, watermarks)

    for name in (*AUDIT_TABLES, *RATE_TABLES):
        outcomes.notes[name] = warehouse.files(name).version
    outcomes.notes["reported"] = landed.version
    if not any(load.error for load in loads.values()):
        outcomes.notes["loaded"] = landed.version
    outcomes.append(results.select(*outcomes.read().columns))
    raise_failure(loads)
    return outcomes.read().drop("offered")


def _read_recent_changes(
    warehouse: Warehouse, watermarks: Mapping[str, int], loads: Mapping[Target, Load]
) -> DataFrame:
    """Read the targets' recent change records.

    A read error is ignored if every load failed, so that a database outage can still be reported.
    """
    try:
        return warehouse.changes(after=watermarks)
    except Exception:
        if not all(load.error for load in loads.values()):
            raise
        return empty_dataframe(
            warehouse.spark, f"target_name string, {CHANGE_RECORD_SCHEMA}"
        )


def _write_audit_and_notify(
    results: DataFrame,
    sources: DataFrame,
    warehouse: Warehouse,
    watermarks: Mapping[str, int],
) -> None:
    """Write the audit tables and every run's summary, and queue the mail."""

    def append_new_runs(name: str, df: DataFrame) -> None:
        table = warehouse.files(name)
        if table.version > watermarks.get(name, 0):
            df = df.join(
                table.read(after=watermarks.get(name, 0)), "run_id", "left_anti"
            )
        table.append(df)

    audit = poll_runs.build_audit_rows(results)
    summaries = run_summaries(*audit, offered=results.select("poll_id", "offered"))
    writes = [
        partial(append_new_runs, *table)
        for table in zip(AUDIT_TABLES, (*audit, summaries))
    ]
    queue_mail = partial(
        _queue_pending_mail, build_run_messages(*audit), sources, warehouse
    )
    run_concurrently(warehouse.spark, [*writes, queue_mail])


def _queue_pending_mail(
    messages: DataFrame | None, sources: DataFrame, warehouse: Warehouse
) -> None:
    """Queue pending and new messages. Any that fail to queue are kept in ``owed_mail`` to retry."""
    pending = warehouse.files("owed_mail")
    if (
        pending.notes.get("waiting")
        and not queue_messages(pending.read(), sources, warehouse).problem
    ):
        pending.notes["waiting"] = False
        pending.replace(pending.read().limit(0))
    if messages is not None and queue_messages(messages, sources, warehouse).problem:
        to_retry = messages.join(sources.filter("notificar"), "source_id", "left_semi")
        pending.notes["waiting"] = True
        append_new(pending, to_retry.select(*pending.read().columns), ["run_id"])


def run_cycle(
    spark: SparkSession, settings: Settings, transport: Transport | None = None
) -> DataFrame:
    """Poll every source, load the new data, and return the outcomes added by this call.

    The last log message is a one-line summary of the whole cycle, for a launcher to parse. On
    failure, the summary is still logged before the error is re-raised.
    """
    start_time = time.monotonic()
    warehouse = settings.warehouse(spark)
    start_version = warehouse.files("poll_outcomes").version

    def summarize(error: Exception | None = None) -> DataFrame:
        outcomes = warehouse.files("poll_outcomes").read(after=start_version)
        summary = poll_runs.overall_summary(
            outcomes, int(time.monotonic() - start_time), error
        )
        logger.info("%s", summary.first().summary_line)
        return outcomes.drop("offered")

    try:
        warehouse.seed(settings.data_dir, SHARED_TABLES)
        sources = read_table(spark, settings.data_dir, "rate_sources")
        responses = download_sources(sources, warehouse, settings.fetch, transport)
        max_attempts = settings.fetch.max_attempts
        run_polls(
            responses,
            sources,
            warehouse,
            max_attempts,
            settings.base_period,
            settings.layout,
        )
    except Exception as error:
        summarize(error)
        raise
    return summarize()


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return one audit row per poll, with its failure, rows loaded, mail status and summary."""
    outcomes = (
        warehouse.files("poll_outcomes").read().select("poll_id", "failure", "mail")
    )
    summaries = (
        warehouse.files("run_summaries").read().withColumnRenamed("run_id", "poll_id")
    )
    return summaries.join(outcomes, "poll_id").select(
        "poll_id",
        "source_id",
        "status",
        "failure",
        "loaded",
        "tables_loaded",
        "mail",
        "summary_line",
    )
