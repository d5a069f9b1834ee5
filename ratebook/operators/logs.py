"""Parse run logs into structured entries, status reports and frequent message templates."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions import summary_lines
from ratebook.functions.periods import TIME_PATTERN, parse_time

# A log entry begins "time | level | logger | message".
SEPARATOR = r" \| "
ENTRY_HEADER_PATTERN = rf"(?s)\A{TIME_PATTERN}{SEPARATOR}(?>.*?{SEPARATOR}){{2}}"

LINES_PER_BLOCK = 16384
CRASH_LINES = 5


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct log lines of each run."""
    return lines.select("run_id", "line_no", "line_text").distinct()


def _collect_ordered_texts() -> Column:
    """Build an aggregate that collects ``line_text`` into an array sorted by ``line_no``."""
    return F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"]


def last_summary_lines(lines: DataFrame) -> DataFrame:
    """Return each run's last line containing the summary marker, if any, as ``summary``."""
    marked = lines.filter(F.col("line_text").contains(summary_lines.SUMMARY_MARKER))
    return marked.groupBy("run_id").agg(
        F.max_by("line_text", "line_no").alias("summary")
    )


def parse_summary_metrics(lines: DataFrame) -> DataFrame:
    """Parse the status, row counts and duration from each run's last summary line.

    Values that cannot be parsed are null.
    """
    return (
        last_summary_lines(lines)
        .withColumns(summary_lines.parse_summary(F.col("summary")))
        .withColumns(summary_lines.parse_metrics(F.col("metrics")))
        .withColumn("duration_s", summary_lines.parse_duration(F.col("duration")))
        .select("run_id", "status", *summary_lines.METRIC_LABELS, "duration_s")
    )


def last_lines(lines: DataFrame, n_lines: int = CRASH_LINES) -> DataFrame:
    """Return the last ``n_lines`` lines of each run.

    Each task applies the limit before the shuffle, so a long log is never sent whole to one task.
    """
    line_rank = F.dense_rank().over(
        Window.partitionBy("run_id").orderBy(F.desc("line_no"))
    )
    return deduplicate_lines(
        lines.withColumn("place", line_rank).filter(F.col("place") <= n_lines)
    )


def _with_summary_or_tail(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return shell runs with their ``summary`` line or, if it is missing, their log tail.

    The tail, ``last_words``, is the run's last lines concatenated with pipes replaced by dashes.
    It is null if those lines are blank.
    """
    tail_text = F.array_join(_collect_ordered_texts(), " ", null_replacement="")
    trimmed = F.btrim(
        F.replace(tail_text, F.lit("|"), F.lit(" - ")), F.lit(" \t\n\v\f\r")
    )
    summaries = last_summary_lines(lines)
    log_tails = (
        last_lines(lines)
        .join(summaries, "run_id", "left_anti")
        .groupBy("run_id")
        .agg(F.nullif(trimmed, F.lit("")).alias("last_words"))
    )
    shell_runs = runs.filter(F.col("launcher") == "shell")
    return shell_runs.join(summaries, "run_id", "left").join(
        log_tails, "run_id", "left"
    )


def crashed_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return shell runs with no summary line, with their timestamps and tail (``last_words``)."""
    return (
        _with_summary_or_tail(runs, lines)
        .filter(F.isnull("summary"))
        .drop("launcher", "summary")
    )


def status_report(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each shell run's reported outcome, treating a missing summary line as a crash."""
    summary_fields = summary_lines.parse_summary(F.col("summary"))
    crash_fields = summary_lines.build_crash_fields(F.col("last_words"))
    fields = [
        F.when(F.isnull("summary"), crash_fields[name])
        .otherwise(summary_fields[name])
        .alias(name)
        for name in summary_lines.SUMMARY_FIELDS
    ]
    return _with_summary_or_tail(runs, lines).select("run_id", "source_id", *fields)


def _entry_parts(lines: DataFrame) -> DataFrame:
    """Concatenate each log entry's lines within a block into one ``line_text``, in one shuffle.

    ``head`` is the line number of the entry's header, or null for lines before a block's first
    header. Those lines and the block's last entry may be part of an entry that spans blocks, so
    they are flagged ``at_edge``.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    without_trailing_cr = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
    block_window = Window.partitionBy("run_id", "block")
    header_line_no = F.max(F.when(text.rlike(ENTRY_HEADER_PATTERN), line_no)).over(
        block_window.orderBy(line_no)
    )
    return (
        lines.select(
            "run_id", F.floor(line_no / LINES_PER_BLOCK).alias("block"), line_no, text
        )
        .repartition("run_id", "block")
        .distinct()
        .withColumn("head", header_line_no)
        .withColumn("line_text", F.coalesce(without_trailing_cr, text, F.lit("")))
        .groupBy("run_id", "block", "head")
        .agg(*_line_aggregates(F.lit(1)))
        .withColumn(
            "at_edge",
            F.isnull("head") | (F.col("head") == F.max("head").over(block_window)),
        )
    )


def _line_aggregates(n_lines: Column) -> list[Column]:
    return [
        F.min("line_no").alias("line_no"),
        F.array_join(_collect_ordered_texts(), "\n").alias("line_text"),
        F.sum(n_lines).cast("int").alias("n_lines"),
    ]


def log_entries(lines: DataFrame) -> DataFrame:
    """Parse lines into entries, appending stack traces and printed tables to the previous entry."""
    fragments = _entry_parts(lines)
    entry_fields = F.col("parts")
    boundary_entries = (
        fragments.filter("at_edge")
        .withColumn(
            "head", F.max("head").over(Window.partitionBy("run_id").orderBy("line_no"))
        )
        .groupBy("run_id", "head")
        .agg(*_line_aggregates(F.col("n_lines")))
    )
    return (
        boundary_entries.union(
            fragments.filter(~F.col("at_edge")).select(*boundary_entries.columns)
        )
        .withColumn(
            "parts", F.when(F.isnotnull("head"), F.split("line_text", SEPARATOR, 4))
        )
        .select(
            "run_id",
            "line_no",
            parse_time(entry_fields[0]).alias("logged_at"),
            F.trim(entry_fields[1]).alias("level"),
            F.trim(entry_fields[2]).alias("logger"),
            F.coalesce(entry_fields[3], "line_text").alias("message"),
            "n_lines",
        )
    )


def frequent_messages(
    lines: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the line templates (digits masked) that make up at least ``share`` of all lines.

    Uses a fixed-size, mergeable frequent-items sketch. Counts are accurate to within ``error``
    times the number of lines, and no template below ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    cutoff = share - error / 2
    # A sketch tracking k items is off by at most 3.5 / k of the total; size it for error / 2.
    sketch = F.call_function(
        "approx_top_k",
        F.regexp_replace("line_text", "[0-9]+", "#"),
        F.lit(math.ceil(1 / (share - error))),
        F.lit(math.ceil(max(7 / error, 1 / (share - error)))),
    )
    return (
        deduplicate_lines(lines.filter(F.isnotnull("line_text")))
        .agg(sketch.alias("top"), F.count("*").alias("total_lines"))
        .select(F.inline("top").alias("template", "approx_lines"), "total_lines")
        .filter(F.col("approx_lines") >= F.col("total_lines") * cutoff)
    )
