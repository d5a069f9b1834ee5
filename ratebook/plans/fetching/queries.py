"""Queries that fetch pages, decode them and monitor host health."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.attempts import DEFAULT_MAX_ATTEMPTS
from ratebook.jobs.poll import download_sources, land_polls
from ratebook.jobs.warehouse import Warehouse
from ratebook.models.charsets import (
    compute_character_frequencies,
    count_charsets,
    detect_charsets,
)
from ratebook.operators import polls
from ratebook.sources.datasets import read_table
from ratebook.sources.web import FetchPolicy

POLL_REPORT_COLUMNS = (
    "poll_id",
    "source_id",
    "url",
    "fetched",
    "attempts",
    "waited_s",
    "http_status",
    "error_text",
    "n_bytes",
)


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
) -> DataFrame:
    """Replay the retry policy against recorded responses and write each poll's result."""
    responses = read_table(spark, data_dir, "fetch_responses")
    polls_table = land_polls(responses, Warehouse.at(spark, output_dir), max_attempts)
    return polls_table.read().select(*POLL_REPORT_COLUMNS)


def fetch_live_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    timeout_s: int = FetchPolicy.timeout_s,
) -> DataFrame:
    """Download every source's page, store all responses and return each poll's result."""
    sources = read_table(spark, data_dir, "rate_sources")
    policy = FetchPolicy(max_attempts, timeout_s)
    responses = download_sources(sources, Warehouse.at(spark, output_dir), policy)
    return polls.resolve_polls(responses, max_attempts).select(*POLL_REPORT_COLUMNS)


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response body as UTF-8, falling back to Latin-1 if it is malformed."""
    return polls.decode_responses(read_table(spark, data_dir, "fetch_responses"))


def _detect_response_charsets(responses: DataFrame) -> DataFrame:
    char_frequencies = compute_character_frequencies(responses)
    charset_counts = count_charsets(responses, char_frequencies)
    return detect_charsets(
        polls.response_bodies(responses), char_frequencies, charset_counts
    )


def detect_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each body's charset among legacy encodings, with a confidence score, and decode it."""
    return _detect_response_charsets(read_table(spark, data_dir, "fetch_responses"))


def detect_foreign_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect charsets for responses from hosts that publish in other languages and scripts."""
    return _detect_response_charsets(read_table(spark, data_dir, "foreign_responses"))


def host_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures, retries, volume and latency per host."""
    return polls.host_health(read_table(spark, data_dir, "fetch_responses"))
