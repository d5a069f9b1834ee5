"""Fetch each source's page over HTTP on the executors."""

import ssl
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.functions.attempts import (
    DEFAULT_MAX_ATTEMPTS,
    FIRST_ERROR_STATUS,
    WAIT_BASE_S,
    url_host,
)
from ratebook.sources.datasets import SCHEMAS

# (status code, content type, body)
HttpResponse = tuple[int, str | None, bytes]
# Sends a request, given a URL, a user agent and a timeout in seconds.
Transport = Callable[[str, str, float], HttpResponse]

# A task flushes its buffered responses once their bodies reach this total size.
BYTES_PER_FLUSH = 16 * 1024 * 1024
BYTES_PER_READ = 64 * 1024
DEFAULT_DEADLINE_S = 120


@dataclass
class HttpTransport:
    """A urllib-based :data:`Transport` that aborts downloads exceeding ``deadline_s``."""

    verify_tls: bool = True
    deadline_s: float = DEFAULT_DEADLINE_S

    @cached_property
    def _tls(self) -> ssl.SSLContext:
        context = ssl.create_default_context()
        if not self.verify_tls:
            context.check_hostname, context.verify_mode = False, ssl.CERT_NONE
        return context

    def __call__(self, url: str, user_agent: str, timeout_s: float) -> HttpResponse:
        request = urllib.request.Request(
            urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;="),
            headers={"User-Agent": user_agent},
        )
        if request.type not in ("http", "https"):
            raise ValueError(f"Not a web address: {url}")
        deadline = time.monotonic() + self.deadline_s
        body = bytearray()
        try:
            response = urllib.request.urlopen(
                request, timeout=timeout_s, context=self._tls
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            while chunk := response.read1(BYTES_PER_READ):
                body += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no whole answer within {self.deadline_s} s")
            # Unlike read1(), read() raises if the server closed the connection early.
            body += response.read()
            return response.status, response.headers.get("Content-Type"), bytes(body)


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout, concurrency and rate limit settings for fetching pages.

    Attributes:
        max_attempts: maximum attempts per page. All failures are retried, including error statuses.
        timeout_s: socket timeout for an unresponsive host.
        user_agents: User-Agent headers to send, rotated on each retry.
        verify_tls: whether to verify certificates. Disable only for hosts known to require it.
        connections_per_task: maximum concurrent requests per task.
        tasks_per_host: maximum tasks fetching from a host. None spreads a busy host over all tasks.
        requests_per_host_s: maximum requests per second to one host, across all tasks.
        deadline_s: total time limit per attempt, after which it fails. Bodies are never truncated.
        sleep: the sleep function used for retry backoff and rate limiting.
    """

    max_attempts: int = DEFAULT_MAX_ATTEMPTS
    timeout_s: float = 30
    user_agents: tuple[str, ...] = (
        "ratebook/0.1",
        "Mozilla/5.0 (compatible; ratebook/0.1)",
    )
    verify_tls: bool = True
    connections_per_task: int = 8
    tasks_per_host: int | None = 4
    requests_per_host_s: float = 20
    deadline_s: float = DEFAULT_DEADLINE_S
    sleep: Callable[[float], None] = time.sleep


DEFAULT_POLICY = FetchPolicy()


class _HostRateLimiter:
    """Spaces one task's requests to each host ``interval_s`` apart."""

    def __init__(self, interval_s: float) -> None:
        self._interval_s = interval_s
        self._free_at = {}
        self._lock = threading.Lock()

    def seconds_until_turn(self, host: str) -> float:
        with self._lock:
            now = time.monotonic()
            scheduled_at = max(now, self._free_at.get(host, now))
            self._free_at[host] = scheduled_at + self._interval_s
        return scheduled_at - now


def _call_with_deadline(
    deadline_s: float, request: Callable[[], HttpResponse]
) -> HttpResponse:
    """Run a request with a time limit. On timeout, it keeps running in its daemon thread."""
    future = Future()

    def run() -> None:
        try:
            future.set_result(request())
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run, daemon=True).start()
    if not wait([future], deadline_s).done:
        raise TimeoutError(f"no whole answer within {deadline_s} s")
    return future.result()


def _fetch_once(
    poll: dict,
    attempt: int,
    policy: FetchPolicy,
    transport: Transport,
    pacer: _HostRateLimiter,
) -> dict:
    if delay := pacer.seconds_until_turn(poll["host"]):
        policy.sleep(delay)
    user_agent = policy.user_agents[
        (poll["poll_id"] + attempt) % len(policy.user_agents)
    ]
    requested_at = datetime.now(UTC).replace(tzinfo=None)
    start_time = time.monotonic()
    status = content_type = payload = error_text = None
    try:
        request = partial(transport, poll["url"], user_agent, policy.timeout_s)
        status, content_type, payload = _call_with_deadline(policy.deadline_s, request)
    except Exception as error:
        error_text = f"{type(error).__name__}: {error}"
    return poll | {
        "attempt": attempt,
        "requested_at": requested_at,
        "user_agent": user_agent,
        "http_status": status,
        "content_type": content_type,
        "payload": payload,
        "error_text": error_text,
        "elapsed_ms": int((time.monotonic() - start_time) * 1000),
    }


def _has_failed(response: dict) -> bool:
    return (
        response["error_text"] is not None
        or response["http_status"] >= FIRST_ERROR_STATUS
    )


def _fetch_as_completed(
    fetch: Callable[[dict], dict], polls: list[dict], max_connections: int
) -> Iterator[tuple[dict, dict]]:
    """Yield ``(poll, response)`` pairs in completion order.

    For backpressure, a connection slot is freed only once its result has been consumed.
    """
    pending, in_flight = iter(polls), {}
    with ThreadPoolExecutor(max_connections) as pool:
        while True:
            for poll in islice(pending, max_connections - len(in_flight)):
                in_flight[pool.submit(fetch, poll)] = poll
            if not in_flight:
                return
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                yield in_flight.pop(future), future.result()


def _poll_with_retries(
    polls: list[dict], policy: FetchPolicy, transport: Transport, interval_s: float
) -> Iterator[list[dict]]:
    """Yield response batches, retrying failed polls in rounds so they share each backoff delay."""
    for attempt in range(1, policy.max_attempts + 1):
        limiter = _HostRateLimiter(interval_s)
        fetch = partial(
            _fetch_once,
            attempt=attempt,
            policy=policy,
            transport=transport,
            pacer=limiter,
        )
        failed_polls, buffer, n_bytes = [], [], 0
        for poll, response in _fetch_as_completed(
            fetch, polls, policy.connections_per_task
        ):
            failed_polls += [poll] * _has_failed(response)
            buffer.append(response)
            n_bytes += len(response["payload"] or b"")
            if n_bytes >= BYTES_PER_FLUSH:
                yield buffer
                buffer, n_bytes = [], 0
        if buffer:
            yield buffer
        polls = failed_polls
        if polls and attempt < policy.max_attempts:
            policy.sleep(WAIT_BASE_S**attempt)


def _distribute_polls(
    sources: DataFrame, polled_at: datetime, tasks_per_host: int | None
) -> DataFrame:
    """Create one poll per source and repartition the polls across all cores."""
    poll_id = F.shiftrightunsigned(
        F.xxhash64("source_id", F.lit(polled_at.isoformat())), 1
    )
    host = url_host(F.col("url")).alias("host")
    polls = sources.select(poll_id.alias("poll_id"), "source_id", "url", host)
    n_partitions = sources.sparkSession.sparkContext.defaultParallelism
    partition_keys = (
        ("host", F.col("poll_id") % tasks_per_host) if tasks_per_host else ("poll_id",)
    )
    # Poll IDs are hashes, so sorting by them interleaves the hosts.
    return polls.repartition(n_partitions, *partition_keys).sortWithinPartitions(
        "poll_id"
    )


def fetch_sources(
    sources: DataFrame,
    polled_at: datetime,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll every source's ``url`` and return one ``fetch_responses`` row per attempt.

    Failures are recorded as rows and do not stop other polls. Poll IDs are derived from the source
    and ``polled_at``. Every action on the result fetches again, so write it out before reading it.
    """
    send = transport or HttpTransport(policy.verify_tls, policy.deadline_s)
    n_tasks = (
        policy.tasks_per_host or sources.sparkSession.sparkContext.defaultParallelism
    )
    interval_s = n_tasks / policy.requests_per_host_s
    schema = StructType.fromDDL(SCHEMAS["fetch_responses"])
    arrow_schema = to_arrow_schema(schema)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for responses in _poll_with_retries(
                batch.to_pylist(), policy, send, interval_s
            ):
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    return _distribute_polls(sources, polled_at, policy.tasks_per_host).mapInArrow(
        fetch, schema
    )
