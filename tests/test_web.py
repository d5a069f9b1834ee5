"""Tests for HTTP fetching. The transport is stubbed, so no network connections are made."""

import io
import math
import ssl
import threading
import urllib.error
import urllib.request
from datetime import datetime
from email.message import Message

import pytest
from pyspark.sql import functions as F

from ratebook.jobs.poll import download_sources
from ratebook.jobs.warehouse import Warehouse
from ratebook.operators.polls import resolve_polls
from ratebook.sources import web
from ratebook.sources.web import FetchPolicy, HttpTransport, fetch_sources
from tests.helpers import make_df, collect_sorted_rows


def scripted_transport():
    """Return a stub transport that steps through the outcomes in a URL such as ``503/down/200``."""
    attempt_by_url = {}

    def transport(url, user_agent, timeout_s):
        attempt_by_url[url] = attempt_by_url.get(url, -1) + 1
        outcome = url.split("/")[attempt_by_url[url]]
        if outcome == "down":
            raise TimeoutError(f"after {timeout_s} s")
        return int(outcome), "text/html", b"body"

    return transport


def create_sources_df(spark, *urls):
    return make_df(
        spark,
        "rate_sources",
        [{"source_id": n, "url": url} for n, url in enumerate(urls)],
    )


def test_retries_any_failure_up_to_max_attempts(spark, tmp_path):
    sources_df = create_sources_df(spark, "200/200", "404/down/200", "500/500/down/200")
    policy = FetchPolicy(
        timeout_s=7, user_agents=("a", "b", "c"), sleep=lambda seconds: None
    )
    responses_df = download_sources(
        sources_df, Warehouse(spark, str(tmp_path)), policy, scripted_transport()
    )
    polls_df = resolve_polls(responses_df)
    assert collect_sorted_rows(
        polls_df,
        "source_id",
        "fetched",
        "attempts",
        "waited_s",
        "error_text",
        "payload",
    ) == [
        (0, True, 1, 0, None, b"body"),
        (1, True, 3, 6, None, b"body"),
        (2, False, 3, 6, "TimeoutError: after 7 s", None),
    ]
    assert collect_sorted_rows(responses_df.filter("source_id = 1"), "user_agent") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_backoff_is_exponential_and_skipped_after_last_attempt(spark, tmp_path):
    def record_delay(seconds):
        with open(tmp_path / "waits", "a") as delay_log:
            delay_log.write(f"{seconds} ")

    policy = FetchPolicy(max_attempts=4, sleep=record_delay)
    sources_df = create_sources_df(spark, "down/down/down/down")
    assert (
        fetch_sources(
            sources_df, datetime(2025, 1, 1), policy, scripted_transport()
        ).count()
        == 4
    )
    assert (tmp_path / "waits").read_text() == "2 4 8 "


@pytest.mark.parametrize("tasks_per_host", [None, 1])
def test_host_requests_span_all_tasks_unless_limited(spark, tasks_per_host):
    sources_df = create_sources_df(
        spark, *(f"https://busy.example/{n}" for n in range(2000))
    )
    policy = FetchPolicy(tasks_per_host=tasks_per_host, requests_per_host_s=math.inf)
    responses_df = fetch_sources(
        sources_df, datetime(2025, 1, 1), policy, lambda *_: (200, None, b"")
    )
    requests_per_task = dict(
        responses_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(requests_per_task.values()) == 2000
    assert len(requests_per_task) == (
        tasks_per_host or spark.sparkContext.defaultParallelism
    )


def poll_locally(hosts, transport, interval_s=0, **policy):
    """Poll each host as a single task would, without retries, and return the response batches."""
    polls = [{"poll_id": n, "url": host, "host": host} for n, host in enumerate(hosts)]
    no_retry_policy = FetchPolicy(max_attempts=1, **policy)
    return list(web._poll_with_retries(polls, no_retry_policy, transport, interval_s))


def test_hanging_request_times_out_at_deadline():
    release_event = threading.Event()

    def transport(url, *_):
        release_event.wait(0 if url == "quick" else 60)
        return 200, None, b"body"

    [responses] = poll_locally(["dripping", "quick"], transport, deadline_s=0.3)
    release_event.set()
    assert [
        (response["payload"], response["error_text"]) for response in responses
    ] == [
        (b"body", None),
        (None, "TimeoutError: no whole answer within 0.3 s"),
    ]


def test_requests_are_rate_limited_per_host():
    delays = []
    poll_locally(
        ["a", "b", "a", "a"], lambda *_: (200, None, b""), 100, sleep=delays.append
    )
    assert sorted(delays) == pytest.approx([100, 200], abs=5)


def test_flushes_responses_at_byte_threshold_without_splitting_payloads(monkeypatch):
    monkeypatch.setattr(web, "BYTES_PER_FLUSH", 250)
    batches = poll_locally(["a"] * 7, lambda *_: (200, None, b"x" * 100))
    assert [
        sum(len(response["payload"]) for response in batch) for batch in batches
    ] == [300, 300, 100]


def test_each_download_gets_new_poll_id(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sources_df = create_sources_df(spark, "200")
    polls = [
        download_sources(
            sources_df, warehouse, transport=scripted_transport()
        ).collect()
        for _ in range(2)
    ]
    assert [len(responses) for responses in polls] == [1, 1]
    assert polls[0][0].poll_id != polls[1][0].poll_id


@pytest.mark.parametrize("verify_tls", [True, False])
def test_http_transport_returns_http_errors_as_responses(monkeypatch, verify_tls):
    def urlopen(request, timeout, context):
        assert request.full_url == "https://host.example/a%C3%B1o%202?x=1"
        assert (request.get_header("User-agent"), timeout) == ("agent", 5)
        assert (context.verify_mode == ssl.CERT_REQUIRED) == verify_tls
        headers = Message()
        headers["Content-Type"] = "text/html"
        raise urllib.error.HTTPError(
            request.full_url, 503, "Busy", headers, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    response = HttpTransport(verify_tls)("https://host.example/año%202?x=1", "agent", 5)
    assert response == (503, "text/html", b"later")


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="Not a web address"):
        HttpTransport()(f"file://{__file__}", "agent", 5)
