"""Chat alerts that summarize shell runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.periods import format_time
from ratebook.functions.summary_lines import STATUS_OK

# Placeholders: status icon, project, status, tables, time, duration and metrics.
ALERT_TEMPLATE = "%s %s\nEstado: %s\nTabla: %s\nFecha: %s\nDuración: %s\n\n%s"
# The detail section appended for non-OK runs, and the success and failure icons.
DETAIL_TEMPLATE = "\n\nDetalle:\n%s"
GOOD_MARK, BAD_MARK = "✅", "❌"


def build_run_alerts(statuses: DataFrame, runs: DataFrame, project: str) -> DataFrame:
    """Build an ``alert`` per status row, timestamped at the run's end, or its start if missing."""
    is_ok = F.col("status") == STATUS_OK
    icon = F.when(is_ok, GOOD_MARK).otherwise(BAD_MARK)
    fields = [
        "status",
        "tables_loaded",
        format_time(F.col("raised_at")),
        "duration",
        "metrics",
    ]
    detail = F.when(is_ok, "").otherwise(F.format_string(DETAIL_TEMPLATE, "detail"))
    return (
        statuses.join(runs.drop("source_id"), "run_id")
        .withColumn("raised_at", F.coalesce("ended_at", "started_at"))
        .withColumn(
            "alert",
            F.concat(
                F.format_string(ALERT_TEMPLATE, icon, F.lit(project), *fields), detail
            ),
        )
        .select("run_id", "source_id", "status", "raised_at", "alert")
    )
