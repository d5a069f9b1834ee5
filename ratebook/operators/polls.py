"""Derive polls, decoded pages and host health metrics from recorded HTTP attempts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.balance import deduplicate_by_keys
from ratebook.functions.attempts import (
    DEFAULT_MAX_ATTEMPTS,
    WAIT_BASE_S,
    is_successful_attempt,
    url_host,
)
from ratebook.functions.charsets import detect_body_charset, decode_body
from ratebook.operators.ordered import BLOCK_COLUMN, rank_values, value_at

ATTEMPT_KEYS = ["poll_id", "attempt"]
MILLISECONDS_PER_BLOCK = 65536

POLL_SCHEMA = """
    poll_id bigint, source_id bigint, url string, fetched boolean, attempts int, waited_s int,
    http_status int, error_text string, n_bytes bigint, started_at timestamp_ntz,
    requested_at timestamp_ntz, elapsed_ms int, payload binary"""


def resolve_polls(
    responses: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Apply the retry policy to recorded attempts, returning one row per poll in ``POLL_SCHEMA``.

    A poll ends at its first success or after ``max_attempts``, and takes its values from that final
    attempt. The final attempt is selected without the payload column, so only successful payloads
    are shuffled, and only once. The same shuffle serves both deduplication and the join.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    with_status = responses.withColumn("fetched", is_successful_attempt())
    fetched = F.col("fetched")
    attempt = F.col("attempt")
    attempt_rank = F.col("tried")
    final_attempts = (
        with_status.select(*ATTEMPT_KEYS, fetched, "requested_at")
        .distinct()
        .withColumn(
            "tried", F.row_number().over(Window.partitionBy("poll_id").orderBy(attempt))
        )
        .filter(attempt_rank <= max_attempts)
        .groupBy("poll_id")
        .agg(
            F.coalesce(F.min(F.when(fetched, attempt)), F.max(attempt)).alias(
                "attempt"
            ),
            F.coalesce(F.min(F.when(fetched, attempt_rank)), F.max(attempt_rank)).alias(
                "attempts"
            ),
            F.min("requested_at").alias("started_at"),
        )
    )
    attempt_details = with_status.withColumn(
        "payload", F.when(fetched, F.col("payload"))
    )
    total_backoff_s = (F.pow(F.lit(WAIT_BASE_S), "attempts") - WAIT_BASE_S) / (
        WAIT_BASE_S - 1
    )
    return (
        attempt_details.dropDuplicates(ATTEMPT_KEYS)
        .join(final_attempts, ATTEMPT_KEYS)
        .select(
            "poll_id",
            "source_id",
            "url",
            fetched,
            "attempts",
            total_backoff_s.cast("int").alias("waited_s"),
            "http_status",
            "error_text",
            F.when(fetched, F.zeroifnull(F.length("payload")))
            .cast("bigint")
            .alias("n_bytes"),
            "started_at",
            "requested_at",
            "elapsed_ms",
            "payload",
        )
    )


def response_bodies(responses: DataFrame) -> DataFrame:
    """Return every non-null ``payload``, deduplicated by attempt, regardless of status."""
    with_body = responses.select(*ATTEMPT_KEYS, "payload").filter(
        F.isnotnull("payload")
    )
    return deduplicate_by_keys(with_body, ATTEMPT_KEYS)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each response body using its detected charset, ignoring the declared charset."""
    payload = F.col("payload")
    return (
        response_bodies(responses)
        .withColumns(
            {"charset": detect_body_charset(payload), "html": decode_body(payload)}
        )
        .select(*ATTEMPT_KEYS, "charset", F.length("html").alias("n_chars"), "html")
    )


def host_attempts(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``ATTEMPT_KEYS``, ``host``, a ``failed`` flag, the request time and ``extra_cols``."""
    host = url_host(F.col("url")).alias("host")
    failed = (~is_successful_attempt()).alias("failed")
    return responses.select(*ATTEMPT_KEYS, host, failed, "requested_at", *extra_cols)


def host_health(responses: DataFrame) -> DataFrame:
    """Compute daily attempts, failures, retries, bytes and exact latency percentiles per host."""
    group_keys = ["host", "fetch_day"]
    with_size = responses.withColumn("n_bytes", F.zeroifnull(F.length("payload")))
    attempts = (
        host_attempts(with_size, "n_bytes", "elapsed_ms")
        .dropDuplicates(ATTEMPT_KEYS)
        .withColumn("fetch_day", F.col("requested_at").cast("date"))
    )
    counts = attempts.groupBy(*group_keys).agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.count_if("failed").alias("n_failed"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    timed_attempts = attempts.filter(F.isnotnull("elapsed_ms")).withColumn(
        BLOCK_COLUMN, F.floor(F.col("elapsed_ms") / MILLISECONDS_PER_BLOCK)
    )
    percentiles = [
        value_at("elapsed_ms", F.ceil(F.col("n_all") * percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 95)
    ]
    latency = (
        rank_values(timed_attempts, group_keys, "elapsed_ms")
        .groupBy(*group_keys)
        .agg(*percentiles)
    )
    return counts.join(latency, group_keys, "left")
