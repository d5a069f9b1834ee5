"""Tests for jobs that write data: stored output, idempotency and failure recovery."""

from datetime import datetime

import pytest

from ratebook.jobs import maintenance
from ratebook.jobs.extract import ingest_saved_pages
from ratebook.jobs.outbox import QueueReport, queue_messages
from ratebook.jobs.poll import run_polls
from ratebook.jobs.warehouse import OUTBOX, RATE_TABLES, SHARED_TABLES, Warehouse
from ratebook.operators.bulletins import extract_unique_pages
from ratebook.operators.mail import build_run_messages
from ratebook.plans.catalog import QUERIES
from ratebook.sources.database import private_database
from ratebook.sources.datasets import read_table
from ratebook.sources.parquet_table import ParquetTable
from ratebook.targets import OTHER_RATES, SEGMENT_RATES, to_long_form
from tests.bulletins import (
    make_bulletin,
    fetched_at,
    page,
    make_response,
    make_other_rate_row,
    make_segment_rate_row,
)
from tests.helpers import make_df, collect_sorted_rows, write_tables

# The email recipients are synthetic test data.
SOURCES = [
    (
        1,
        "https://host.example/1",
        202001,
        True,
        "Mesa Uno",
        "a@correo.example&b@correo.example",
    ),
    (2, "https://host.example/2", 202505, False, None, None),
]
QUEUED_EMAIL = (
    "Mesa Dos",
    "c@correo.example",
    "Aviso",
    "<p>Aviso</p>",
    1,
    datetime(2025, 1, 1),
)

PAGES = [
    page(1, make_bulletin("Abril 2025")),
    page(2, make_bulletin("Junio 2025")),
    page(2, make_bulletin("Junio 2025")),
    page(3, make_bulletin("Junio 2025", maximum=[("Consumo", "17,00")])),
    page(4, make_bulletin("Mayo 2025")),
    page(5, "Volvemos pronto"),
    page(6, make_bulletin("Mayo 2025"), source_id=2),
    page(7, make_bulletin("Enero 2020"), source_id=3),
    page(8, make_bulletin("Febrero 2020", maximum=[]), source_id=3),
]
EXPECTED_LOADS = [
    ("other_rates", 1, 202504, 3),
    ("other_rates", 2, 202506, 3),
    ("other_rates", 8, 202002, 3),
    ("segment_rates", 2, 202506, 2),
]

RESPONSES = [
    make_response(1, 1, b"busy", 503),
    make_response(1, 2, make_bulletin("Junio 2025").encode("latin-1"), elapsed_ms=1500),
    make_response(2, 1, make_bulletin("Junio 2025").encode()),
    *(
        make_response(3, attempt, None, None, error_text=f"<timeout {attempt}>")
        for attempt in (1, 2, 3)
    ),
    make_response(3, 4, make_bulletin("Julio 2025").encode()),
    make_response(4, 1, None),
    make_response(5, 1, make_bulletin("Junio 2025", maximum=[]).encode(), source_id=2),
]
EXPECTED_OUTCOMES = [
    (1, 1, "OK", None, 202506, 2, 3, "segment_rates, other_rates", "success"),
    (2, 1, "OK", None, 202506, 0, 0, "NINGUNA", None),
    (3, 1, "ERROR", "fetch_failed", None, 0, 0, "NINGUNA", "error"),
    (4, 1, "ERROR", "no_html", None, 0, 0, "NINGUNA", "error"),
    (5, 2, "OK", None, 202506, 0, 3, "other_rates", None),
]
ROW_COUNTS_AFTER_POLLING = {
    "segment_rates": 4,
    "other_rates": 7,
    "landed_polls": 5,
    "quarantine": 2,
    "scrape_runs": 5,
    "run_loads": 3,
    "run_errors": 2,
    "run_summaries": 5,
    OUTBOX: 4,
}


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        rate_sources=SOURCES,
        bulletin_pages=PAGES,
        fetch_responses=RESPONSES,
        stored_segment_rates=[make_segment_rate_row(202504)] * 2,
        stored_other_rates=[make_other_rate_row(202503)],
        mail_outbox=[QUEUED_EMAIL],
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def sources(spark):
    return make_df(spark, "rate_sources", SOURCES)


@pytest.fixture
def pages(spark):
    return make_df(spark, "bulletin_pages", PAGES)


def inject_publish_failure(monkeypatch, table_name):
    """Make commits to the given table fail after the data files are written."""
    original_publish = ParquetTable._publish

    def failing_publish(table, pending):
        if f"/{table_name}/" in pending:
            raise OSError("storage went away")
        original_publish(table, pending)

    monkeypatch.setattr(ParquetTable, "_publish", failing_publish)


def get_recorded_loads(warehouse):
    return collect_sorted_rows(
        warehouse.changes(), "target_name", "page_id", "periodo", "inserted"
    )


def sizes(warehouse):
    return {
        name: warehouse.table(name).read().count() for name in ROW_COUNTS_AFTER_POLLING
    }


def test_run_polls_respects_max_attempts_and_base_period(spark, warehouse, sources):
    responses = RESPONSES + [
        make_response(6, 1, make_bulletin("Mayo 2024").encode(), source_id=3)
    ]
    outcomes_df = run_polls(
        make_df(spark, "fetch_responses", responses), sources, warehouse, 4, 202405
    )
    row_counts_by_poll = dict(
        collect_sorted_rows(outcomes_df, "poll_id", "segment_rows")
    )
    assert (row_counts_by_poll[3], row_counts_by_poll[6]) == (2, 0)


@pytest.mark.parametrize("broken", ["quarantine", "run_loads", "poll_outcomes"])
def test_run_polls_recovers_from_partial_failure(
    spark, warehouse, data_dir, sources, monkeypatch, broken
):
    warehouse.seed(data_dir, SHARED_TABLES)
    responses_df = read_table(spark, data_dir, "fetch_responses")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, broken)
        run_polls(responses_df.filter("poll_id < 4"), sources, warehouse)
    assert (
        collect_sorted_rows(run_polls(responses_df, sources, warehouse))
        == EXPECTED_OUTCOMES
    )
    assert sizes(warehouse) == ROW_COUNTS_AFTER_POLLING


def test_failed_append_is_audited_emailed_and_retried_on_next_run(
    spark, warehouse, data_dir, sources, monkeypatch
):
    warehouse.seed(data_dir, SHARED_TABLES)
    responses_df = read_table(spark, data_dir, "fetch_responses")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, OTHER_RATES.name)
        run_polls(responses_df.filter("poll_id < 4"), sources, warehouse)
    unsent_emails = warehouse.table(OUTBOX).read().filter("enviado = 0").collect()
    assert (
        sum(
            "OSError: storage went away" in email.cuerpo_correo
            for email in unsent_emails
        )
        == 2
    )

    assert collect_sorted_rows(run_polls(responses_df, sources, warehouse)) == [
        (1, 1, "ERROR", "load_failed", 202506, 2, 0, "segment_rates", "error"),
        (2, 1, "ERROR", "load_failed", 202506, 0, 0, "NINGUNA", "error"),
        *EXPECTED_OUTCOMES[2:],
    ]
    assert sizes(warehouse) == ROW_COUNTS_AFTER_POLLING | {
        "run_loads": 2,
        "run_errors": 4,
        OUTBOX: 5,
    }


def test_supplied_schema_is_applied_over_jdbc(spark, small_dir):
    with private_database(spark) as database:
        stored_df = QUERIES["load_supplied_schema"](
            spark, small_dir, jdbc_url=database.url
        )
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            QUERIES["load_supplied_schema"](spark, small_dir)
        )
        options = {"jdbc_url": database.url, "definition": "cuotas BIGINT"}
        QUERIES["create_and_load"](spark, small_dir, **options)
        assert (
            database.stored_schema("loans")["CUOTAS"].dataType.simpleString()
            == "bigint"
        )


def test_queue_messages_is_idempotent_and_reports_errors_without_raising(
    spark, warehouse, data_dir, sources, monkeypatch
):
    runs_df = make_df(
        spark, "scrape_runs", [(n, 1, "service", fetched_at(0), None) for n in (1, 2)]
    )
    errors_df = make_df(
        spark, "run_errors", [(n, 1, "ValueError", "same") for n in (1, 2)]
    )
    messages_df = build_run_messages(
        runs_df, make_df(spark, "run_loads", []), errors_df
    )

    def enqueue():
        return queue_messages(messages_df, sources, warehouse)

    assert enqueue() == QueueReport(0, "the mail queue does not exist")
    assert not warehouse.table(OUTBOX).exists()
    warehouse.seed(data_dir, [OUTBOX])
    with monkeypatch.context() as patch:
        inject_publish_failure(patch, OUTBOX)
        assert enqueue() == QueueReport(0, "OSError: storage went away")
    assert [enqueue(), enqueue()] == [QueueReport(2), QueueReport(0)]


def test_backfill_loads_late_arriving_months_idempotently(warehouse, data_dir, pages):
    warehouse.seed(data_dir, RATE_TABLES)
    for _ in range(2):
        maintenance.backfill(
            extract_unique_pages(pages.filter("source_id = 1")), warehouse
        )
        counts_df = (
            warehouse.rates()[SEGMENT_RATES].groupBy("periodo", "page_id").count()
        )
        assert collect_sorted_rows(counts_df) == [
            (202504, 0, 2),
            (202505, 4, 2),
            (202506, 2, 2),
        ]


def test_compaction_quarantines_invalid_rows_and_is_idempotent(spark, warehouse):
    latest_valid_row = make_segment_rate_row(
        202401, rates=(1.0, 1.0), at=datetime(2025, 6, 2)
    )
    invalid_rows = [
        make_segment_rate_row(None),
        make_segment_rate_row(204209),
        make_segment_rate_row(202401, label=None),
    ]
    invalid_rows.append(
        make_segment_rate_row(
            202401, rates=(1.0, float("nan")), at=datetime(2025, 6, 3)
        )
    )
    stored_rates = {
        SEGMENT_RATES: make_df(
            spark,
            "stored_segment_rates",
            [make_segment_rate_row(202401), latest_valid_row, *invalid_rows],
        ),
        OTHER_RATES: make_df(
            spark, "stored_other_rates", [make_other_rate_row(202401)] * 3
        ),
    }
    compacted = maintenance.write_compacted(stored_rates, warehouse)
    assert collect_sorted_rows(compacted[SEGMENT_RATES]) == [latest_valid_row]
    reasons = collect_sorted_rows(
        warehouse.table("invalid_segment_rates").read(), "reason"
    )
    assert reasons == [("invalid_period",), ("no_label",), ("no_period",), ("no_rate",)]
    recompacted = maintenance.write_compacted(compacted, warehouse)
    assert collect_sorted_rows(to_long_form(recompacted)) == collect_sorted_rows(
        to_long_form(compacted)
    )


def test_saved_files_are_decoded_extracted_and_quarantined(warehouse, tmp_path):
    html = make_bulletin()
    files = {
        "7/1.html": html.encode("utf-8-sig"),
        "2025/8/2.html": html.encode("latin-1"),
        "8/1.html": html.encode(),
        "8/3.html": b"Volvemos pronto",
        "8/index.html": b"not a page",
        "8/4.txt": b"not a page",
    }
    for name, content in files.items():
        path = tmp_path / "saved" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert collect_sorted_rows(ingest_saved_pages(f"{tmp_path}/saved", warehouse)) == [
        (None, None, 10, "utf-8", "bad_file_name", None, 0, 0),
        (1, 7, len(html.encode()) + 3, "utf-8", None, 202506, 2, 3),
        (1, 8, len(html.encode()), "utf-8", None, 202506, 2, 3),
        (2, 8, len(html), "latin-1", None, 202506, 2, 3),
        (3, 8, 15, "utf-8", "missing_table", None, 0, 0),
    ]
    other_rates_df = warehouse.table("extracted_other_rates").read()
    assert other_rates_df.filter("nombre_tasa LIKE '%MÁS'").count() == 3
    rejected_rows = collect_sorted_rows(warehouse.table("rejected_pages").read(), "url")
    assert [url.split("/saved/")[1] for [url] in rejected_rows] == [
        "8/3.html",
        "8/index.html",
    ]
