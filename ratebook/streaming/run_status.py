"""Track the current status of each run from a stream of its log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.summary_lines import (
    SUMMARY_MARKER,
    STATUS_CRASHED,
    summary_status,
)
from ratebook.streaming.live_table import LiveTable


def run_status(lines: DataFrame) -> DataFrame:
    """Return each run's last line number, and the line number and status of its last summary.

    Lines may be duplicated or out of order. A run is reported as crashed until a summary arrives.
    """
    text = F.col("line_text")
    status = summary_status(text).alias("status")
    summary = F.when(text.contains(SUMMARY_MARKER), F.struct("line_no", status))
    return (
        lines.groupBy("run_id")
        .agg(F.max("line_no").alias("last_line_no"), F.max(summary).alias("summary"))
        .select(
            "run_id",
            "last_line_no",
            F.col("summary.line_no").alias("summary_line_no"),
            F.coalesce("summary.status", F.lit(STATUS_CRASHED)).alias("status"),
        )
    )


RUN_STATUS = LiveTable(
    run_status,
    keys=("run_id",),
    schema="run_id bigint, last_line_no bigint, summary_line_no bigint, status string",
    partition="run_id DIV 1000000",
)
