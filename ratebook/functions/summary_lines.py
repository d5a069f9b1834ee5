"""Formatting and parsing of the summary line that reports a run's outcome.

[RESUMEN] | status | tables | procesados=N cargados=N descartados=N | HH:MM:SS | detail
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.text import squeeze

# Literal tokens used in the summary line.
SUMMARY_MARKER = "[RESUMEN]"
STATUS_OK = "OK"
STATUS_ERROR = "ERROR"
NO_TABLES = "NINGUNA"
METRIC_LABELS = {
    "processed": "procesados",
    "loaded": "cargados",
    "discarded": "descartados",
}
METRICS_FORMAT = " ".join(f"{label}=%d" for label in METRIC_LABELS.values())

# Fallback values for a run that crashed before writing its summary line.
STATUS_CRASHED = "CRITICAL_ERROR"
UNKNOWN_TABLES = "DESCONOCIDA"
UNKNOWN_METRICS = "procesados=? cargados=? descartados=?"
UNKNOWN_DURATION = "??:??:??"
NO_OUTPUT_MESSAGE = "El script Python colapsó abruptamente sin generar salida."

SUMMARY_FIELDS = ("status", "tables_loaded", "metrics", "duration", "detail")


def format_duration(seconds: Column) -> Column:
    """Format whole seconds as ``HH:MM:SS``, wrapping at 24 hours. Null becomes ``??:??:??``."""
    parts = F.floor(seconds / 3600) % 24, F.floor(seconds / 60) % 60, seconds % 60
    formatted = F.format_string("%02d:%02d:%02d", *parts)
    return F.when(seconds.isNull(), UNKNOWN_DURATION).otherwise(formatted)


def format_summary(*fields: Column | str) -> Column:
    """Format a summary line from its ``SUMMARY_FIELDS``. A null detail is omitted."""
    return F.concat_ws(" | ", F.lit(SUMMARY_MARKER), *fields)


def parse_summary(line: Column) -> dict[str, Column]:
    """Parse the ``SUMMARY_FIELDS`` after the last marker in a line.

    The detail may contain pipes. Whitespace is normalized, and missing fields are empty strings.
    """
    parts = F.split(
        F.substring_index(line, SUMMARY_MARKER, -1), r"\|", len(SUMMARY_FIELDS) + 1
    )
    return {
        name: F.coalesce(squeeze(F.get(parts, position)), F.lit(""))
        for position, name in enumerate(SUMMARY_FIELDS, start=1)
    }


def build_crash_fields(last_output: Column) -> dict[str, Column]:
    """Build the ``SUMMARY_FIELDS`` for a run with no summary line from its last output, if any."""
    return {
        "status": F.lit(STATUS_CRASHED),
        "tables_loaded": F.lit(UNKNOWN_TABLES),
        "metrics": F.lit(UNKNOWN_METRICS),
        "duration": F.lit(UNKNOWN_DURATION),
        "detail": F.coalesce(last_output, F.lit(NO_OUTPUT_MESSAGE)),
    }


def summary_status(line: Column) -> Column:
    """Return the status from a summary line, or ``STATUS_CRASHED`` if the line is null."""
    return F.when(line.isNull(), STATUS_CRASHED).otherwise(
        parse_summary(line)["status"]
    )


def parse_metrics(metrics: Column) -> dict[str, Column]:
    """Parse the ``METRIC_LABELS`` counts from a metrics field. Unparseable counts are null."""

    def parse_count(label: str) -> Column:
        digits = F.regexp_extract(
            metrics, rf"(?:\A| ){label}=([0-9]{{1,9}})(?: |\z)", 1
        )
        return F.nullif(digits, F.lit("")).cast("bigint")

    return {name: parse_count(label) for name, label in METRIC_LABELS.items()}


def parse_duration(duration: Column) -> Column:
    """Parse an ``HH:MM:SS`` duration into seconds, or return null if invalid."""
    hours, minutes, seconds = (
        F.substring(duration, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    is_valid = duration.rlike(r"\A[0-9]{2}(?::[0-5][0-9]){2}\z")
    return F.when(is_valid, hours * 3600 + minutes * 60 + seconds)
