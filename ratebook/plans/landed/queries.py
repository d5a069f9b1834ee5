"""Jobs that process files from a landing directory.

Streaming jobs checkpoint to ``output_dir``. With an ``interval`` they run until stopped;
without one they process the files that have arrived since the last run and return.
"""

from pyspark.sql import DataFrame, SparkSession

from ratebook.jobs import extract
from ratebook.jobs.warehouse import RATE_TABLES, Warehouse
from ratebook.sources.datasets import read_table, stream_table
from ratebook.streaming.hosts import FAILURE_SLOTS, FETCH_WINDOWS, outages
from ratebook.streaming.ingest import ingest_pages
from ratebook.streaming.latest_rates import LATEST_RATES
from ratebook.streaming.run_status import RUN_STATUS


def ingest_saved_pages(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode and extract raw files named <source_id>/<page_id>.html, and report on each."""
    return extract.ingest_saved_pages(landing_dir, Warehouse.at(spark, output_dir))


def stream_latest_rates(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each source's latest segment rates from incoming pages."""
    pages = stream_table(spark, landing_dir, "bulletin_pages")
    LATEST_RATES.follow(pages, output_dir, interval).awaitTermination()
    return LATEST_RATES.read(spark, output_dir)


def stream_run_status(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each run's status from incoming log lines."""
    log_lines = stream_table(spark, landing_dir, "run_log_lines")
    RUN_STATUS.follow(log_lines, output_dir, interval).awaitTermination()
    return RUN_STATUS.read(spark, output_dir)


def stream_fetch_windows(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Count each host's attempts and failures in sliding windows over incoming fetch results.

    All late attempts count, unless a ``lateness`` watermark such as "7 days" bounds the state.
    """
    responses = stream_table(spark, landing_dir, "fetch_responses")
    FETCH_WINDOWS.follow(
        responses, output_dir, interval, lateness=lateness
    ).awaitTermination()
    return FETCH_WINDOWS.read(spark, output_dir)


def stream_outage_sessions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Sessionize incoming fetch failures into outages per host.

    All late attempts count, unless a ``lateness`` watermark such as "7 days" bounds the state.
    """
    responses = stream_table(spark, landing_dir, "fetch_responses")
    FAILURE_SLOTS.follow(
        responses, output_dir, interval, lateness=lateness
    ).awaitTermination()
    return outages(FAILURE_SLOTS.read(spark, output_dir))
