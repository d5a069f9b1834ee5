"""Host health metrics computed from a stream of fetch attempts.

By default every attempt is counted once no matter how late it arrives, so state grows without
bound; use the RocksDB state store on a cluster. A ``lateness`` such as ``"7 days"`` sets a
watermark that bounds the state, but drops attempts more than that far behind the latest event time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.attempts import THROTTLED_STATUS, is_successful_attempt
from ratebook.functions.periods import instant_to_ntz, ntz_to_instant
from ratebook.operators.polls import ATTEMPT_KEYS, host_attempts
from ratebook.streaming.live_table import LiveTable

# Maximum gap between a host's consecutive failures within a single outage.
OUTAGE_GAP_HOURS = 6


def _deduplicate_attempts(attempts: DataFrame, lateness: str | None) -> DataFrame:
    """Add the event time column ``instant`` and deduplicate attempts across micro-batches."""
    events_df = attempts.withColumn("instant", ntz_to_instant(F.col("requested_at")))
    if lateness:
        events_df = events_df.withWatermark("instant", lateness)
    return events_df.dropDuplicates([*ATTEMPT_KEYS, "instant"])


def fetch_windows(
    responses: DataFrame,
    lateness: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Count total, failed and throttled attempts per host over sliding windows."""
    return (
        _deduplicate_attempts(host_attempts(responses, "http_status"), lateness)
        .groupBy("host", F.window("instant", length, slide))
        .agg(
            instant_to_ntz(F.col("window.start")).alias("window_start"),
            F.count("*").alias("n_attempts"),
            F.count_if("failed").alias("n_failed"),
            F.count_if(F.col("http_status") == THROTTLED_STATUS).alias("n_throttled"),
        )
        .drop("window")
    )


def failure_slots(responses: DataFrame, lateness: str | None = None) -> DataFrame:
    """Aggregate failures per host and source in tumbling windows (slots) as long as the outage gap.

    All failures in a slot belong to one outage, so slots are all that :func:`outages` needs. Unlike
    session windows, they spread a busy host over many tasks and never need merging or retraction.
    """
    return (
        _deduplicate_attempts(
            host_attempts(responses.filter(~is_successful_attempt()), "source_id"),
            lateness,
        )
        .groupBy("host", F.window("instant", f"{OUTAGE_GAP_HOURS} hours"), "source_id")
        .agg(
            instant_to_ntz(F.col("window.start")).alias("slot"),
            F.min("requested_at").alias("first_failed_at"),
            F.max("requested_at").alias("last_failed_at"),
            F.count("*").alias("n_failed"),
        )
        .drop("window")
    )


def outages(slots: DataFrame) -> DataFrame:
    """Sessionize :func:`failure_slots` into one row per host and outage, including ongoing ones."""
    first_failed_at = F.min("first_failed_at").alias("first_failed_at")
    last_failed_at = F.max("last_failed_at").alias("last_failed_at")
    host_window = Window.partitionBy("host").orderBy("slot")
    gap = F.col("first_failed_at") - F.lag("last_failed_at").over(host_window)
    outage_ids_df = (
        slots.groupBy("host", "slot")
        .agg(first_failed_at, last_failed_at)
        .withColumn("is_new", gap > timedelta(hours=OUTAGE_GAP_HOURS))
        .select("host", "slot", F.count_if("is_new").over(host_window).alias("outage"))
    )
    return (
        slots.join(outage_ids_df, ["host", "slot"])
        .groupBy("host", "outage")
        .agg(
            first_failed_at,
            last_failed_at,
            F.sum("n_failed").alias("n_failed"),
            F.count_distinct("source_id").alias("n_sources"),
        )
        .drop("outage")
    )


FETCH_WINDOWS = LiveTable(
    fetch_windows,
    keys=("host", "window_start"),
    schema="""
        host string, window_start timestamp_ntz, n_attempts bigint, n_failed bigint,
        n_throttled bigint""",
    partition="date(window_start)",
)

FAILURE_SLOTS = LiveTable(
    failure_slots,
    keys=("host", "slot", "source_id"),
    schema="""
        host string, slot timestamp_ntz, source_id bigint, first_failed_at timestamp_ntz,
        last_failed_at timestamp_ntz, n_failed bigint""",
    partition="date(slot)",
)
