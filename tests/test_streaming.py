"""Tests that streaming matches batch output across micro-batch splits, restarts and replays."""

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from ratebook.plans.landed import queries as landed
from ratebook.sources.datasets import stream_table
from ratebook.streaming.latest_rates import latest_rates
from ratebook.streaming.run_status import RUN_STATUS, run_status
from tests.bulletins import make_bulletin, page, make_response
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
)
from tests.odd_tables import EdgeCaseTableGenerator

MIDNIGHT = datetime(2024, 9, 8)


@pytest.fixture
def feed(spark, tmp_path):
    """Write rows to a new landing file, let a streaming job catch up, and return its result."""
    file_ids = count()
    (tmp_path / "landing").mkdir()

    def land_and_run(job, table_name, rows, **options):
        pq.write_table(
            make_arrow_table(table_name, rows),
            tmp_path / "landing" / f"{next(file_ids)}.parquet",
        )
        return job(
            spark, f"{tmp_path}/landing", output_dir=f"{tmp_path}/out", **options
        )

    return land_and_run


def remove_last_batch_commit(tmp_path):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = tmp_path / "out" / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_response_at(poll_id, hours, status=503, source_id=1):
    return make_response(
        poll_id,
        1,
        None,
        status,
        source_id,
        requested_at=MIDNIGHT + timedelta(hours=hours),
    )


def test_latest_rates_apply_corrections_and_ignore_older_months(spark, feed):
    june = page(1, make_bulletin("Junio 2025"))
    corrected = page(2, make_bulletin("Junio 2025", maximum=[("Consumo", "17,00")]))
    older = page(3, make_bulletin("Mayo 2025"))
    future_dated = page(4, make_bulletin("Mayo 2052"))
    feed(landed.stream_latest_rates, "bulletin_pages", [corrected, older])
    latest_df = feed(
        landed.stream_latest_rates, "bulletin_pages", [june, future_dated, older]
    )
    actual = collect_sorted_rows(
        latest_df, "segmento_credito", "page_id", "tasa_efectiva_maxima"
    )
    assert actual == [("CONSUMO", 2, 17.0), ("VIVIENDA", 1, 10.4)]
    batch_df = latest_rates(
        make_df(spark, "bulletin_pages", [june, corrected, older, future_dated])
    )
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(batch_df)


def test_run_status_handles_out_of_order_log_lines(feed, tmp_path):
    def get_status_after(*lines):
        return collect_sorted_rows(
            feed(landed.stream_run_status, "run_log_lines", lines)
        )

    assert get_status_after((1, 9, None)) == [(1, 9, None, "CRITICAL_ERROR")]
    assert get_status_after((1, 5, "x | [RESUMEN] |  OK | NINGUNA")) == [
        (1, 9, 5, "OK")
    ]
    remove_last_batch_commit(tmp_path)
    assert get_status_after((1, 2, "[RESUMEN] | ERROR"), (2, 1, "[RESUMEN]")) == [
        (1, 9, 5, "OK"),
        (2, 1, 1, ""),
    ]


def test_compacting_old_versions_preserves_results(spark, tmp_path):
    lines = EdgeCaseTableGenerator(seed=3).run_log_lines()
    (tmp_path / "landing").mkdir()
    for part in range(4):
        pq.write_table(
            make_arrow_table("run_log_lines", lines[part::4]),
            tmp_path / f"landing/{part}.parquet",
        )
    stream_df = stream_table(
        spark, f"{tmp_path}/landing", "run_log_lines", files_per_batch=1
    )
    replace(RUN_STATUS, fold_after=2).follow(
        stream_df, f"{tmp_path}/out"
    ).awaitTermination()
    compacted_ids = pq.read_table(tmp_path / "out/table/000004/rows")[
        "run_id"
    ].to_pylist()
    assert sorted(compacted_ids) == sorted(
        {line[0] for part in range(3) for line in lines[part::4]}
    )
    expected = collect_sorted_rows(run_status(make_df(spark, "run_log_lines", lines)))
    assert_same_rows(
        collect_sorted_rows(RUN_STATUS.read(spark, f"{tmp_path}/out")), expected
    )


def test_windows_count_late_rows_and_ignore_duplicates(feed):
    feed(
        landed.stream_fetch_windows,
        "fetch_responses",
        [make_response_at(1, 0, 429), make_response_at(9, 900)],
    )
    windows_df = feed(
        landed.stream_fetch_windows,
        "fetch_responses",
        [make_response_at(1, 0, 429), make_response_at(2, 6, 200)],
    )
    early_windows = [
        (row[1] - MIDNIGHT, *row[2:]) for row in collect_sorted_rows(windows_df)[:-4]
    ]
    assert early_windows == [
        (timedelta(hours=-18), 1, 1, 1),
        *((timedelta(hours=start), 2, 1, 1) for start in (-12, -6, 0)),
        (timedelta(hours=6), 1, 0, 0),
    ]


def test_watermark_drops_only_rows_beyond_allowed_lateness(feed):
    def get_windows_after(*attempts):
        return feed(
            landed.stream_fetch_windows, "fetch_responses", attempts, lateness="2 days"
        )

    get_windows_after(make_response_at(1, 0), make_response_at(2, 900))
    windows_df = get_windows_after(
        make_response_at(1, 0), make_response_at(3, 1), make_response_at(4, 860)
    )
    assert collect_sorted_rows(windows_df, "n_attempts") == [(1,)] * 12


def test_late_failure_merges_two_outage_sessions(feed):
    def get_outages_after(*attempts):
        sessions_df = feed(landed.stream_outage_sessions, "fetch_responses", attempts)
        return [
            (end - start, *counts)
            for _, start, end, *counts in collect_sorted_rows(sessions_df)
        ]

    responses = [
        make_response_at(1, 0.5),
        make_response_at(2, 12.5),
        make_response_at(3, 18.501),
        make_response_at(4, 6, 200),
    ]
    assert get_outages_after(*responses) == [(timedelta(0), 1, 1)] * 3
    merged_sessions = get_outages_after(
        make_response_at(5, 6.5, source_id=2), responses[0]
    )
    assert merged_sessions == [(timedelta(hours=12), 3, 2), (timedelta(0), 1, 1)]
