"""Process each poll as a run: extract its page, determine its outcome and build its audit rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions import summary_lines
from ratebook.functions.charsets import decode_body
from ratebook.functions.summary_lines import NO_TABLES, STATUS_ERROR, STATUS_OK
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import extract_unique_pages
from ratebook.targets import TARGETS

FETCH_FAILED = "fetch_failed"
ROW_COUNTS = [target.row_count for target in TARGETS]


class AuditRows(NamedTuple):
    """Rows for the three audit tables."""

    scrape_runs: DataFrame
    run_loads: DataFrame
    run_errors: DataFrame


def extract_polls(polls: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Extract each landed poll as a page, rejecting failed fetches as ``FETCH_FAILED``."""
    elapsed = F.make_dt_interval(secs=F.zeroifnull("elapsed_ms") / 1000)
    last_error = F.coalesce(
        "error_text", F.format_string("HTTP status %s", "http_status")
    )
    pages = polls.select(
        F.col("poll_id").alias("page_id"),
        "source_id",
        "url",
        F.col("requested_at").alias("fetched_at"),
        "started_at",
        (F.col("requested_at") + elapsed).alias("ended_at"),
        F.when(~F.col("fetched"), last_error).alias("fetch_error"),
        decode_body(F.col("payload")).alias("html"),
    )
    reason = F.when(F.isnotnull("fetch_error"), FETCH_FAILED).otherwise(F.col("reason"))
    return extract_unique_pages(pages, layout, keep_rejected_html=True).withColumn(
        "reason", reason
    )


def _tables_loaded() -> Column:
    names = [F.when(F.col(target.row_count) > 0, target.name) for target in TARGETS]
    return F.coalesce(F.nullif(F.concat_ws(", ", *names), F.lit("")), F.lit(NO_TABLES))


def poll_results(
    extracted: DataFrame,
    changes: DataFrame,
    sources: DataFrame,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Return the outcome of each extracted poll, based on the target tables' change records.

    A page ``rejected`` by either target is marked as failed, even if the other target loaded it.
    ``offered`` counts the rows extracted from a page, whether or not they were loaded.
    """
    polls = extracted.withColumns(
        {"offered": sum(map(F.col, ROW_COUNTS)), "error_text": F.col("fetch_error")}
    )
    if rejected is not None:
        reason = F.coalesce("refusal", "reason")
        error_text = F.coalesce("detail", "error_text")
        polls = polls.join(rejected, "page_id", "left")
        polls = polls.withColumns({"reason": reason, "error_text": error_text})
    inserted_sums = [
        F.sum(F.when(F.col("target_name") == target.name, F.col("inserted"))).alias(
            count_col
        )
        for target, count_col in zip(TARGETS, ROW_COUNTS)
    ]
    load_counts = (
        changes.filter(F.col("action") == "load").groupBy("page_id").agg(*inserted_sums)
    )
    failed = F.isnotnull("reason")
    email_type = F.when(failed, "error").when(F.greatest(*ROW_COUNTS) > 0, "success")
    return (
        polls.drop(*ROW_COUNTS)
        .join(load_counts, "page_id", "left")
        .fillna(0, ROW_COUNTS)
        .join(sources.select("source_id", "notificar"), "source_id", "left")
        .select(
            F.col("page_id").alias("poll_id"),
            "source_id",
            F.when(failed, STATUS_ERROR).otherwise(STATUS_OK).alias("status"),
            F.col("reason").alias("failure"),
            "periodo",
            *ROW_COUNTS,
            _tables_loaded().alias("tables_loaded"),
            F.when(F.col("notificar"), email_type).alias("mail"),
            "started_at",
            "ended_at",
            "offered",
            "error_text",
        )
    )


def build_audit_rows(results: DataFrame) -> AuditRows:
    """Convert :func:`poll_results` to service run audit rows, using the poll ID as the run ID."""
    run_id = F.col("poll_id").alias("run_id")
    loads = [
        F.struct(
            F.lit(seq).alias("seq"),
            F.col("poll_id").alias("page_id"),
            F.lit(target.name).alias("target_name"),
            "periodo",
            F.col(target.row_count).alias("processed"),
            F.col(target.row_count).alias("loaded"),
        )
        for seq, target in enumerate(TARGETS, start=1)
    ]
    return AuditRows(
        scrape_runs=results.select(
            run_id,
            "source_id",
            F.lit("service").alias("launcher"),
            "started_at",
            "ended_at",
        ),
        run_loads=results.select(run_id, F.inline(F.array(*loads))).filter(
            F.col("loaded") > 0
        ),
        run_errors=results.filter(F.isnotnull("failure")).select(
            run_id,
            F.lit(1).alias("seq"),
            F.col("failure").alias("error_type"),
            F.coalesce("error_text", F.lit("the page is in quarantine")).alias(
                "error_text"
            ),
        ),
    )


def overall_summary(
    outcomes: DataFrame, duration_s: int, error: Exception | None = None
) -> DataFrame:
    """Build one ``summary_line`` for a polling cycle, including any ``error`` that aborted it.

    The status is ``ERROR`` if anything failed. Rows extracted but not loaded count as discarded.
    """
    totals = outcomes.agg(
        F.count("*").alias("n_polls"),
        F.count("failure").alias("n_failed"),
        *(
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in (*ROW_COUNTS, "offered")
        ),
    )
    n_extracted = F.col("offered")
    n_loaded = sum(map(F.col, ROW_COUNTS))
    failure_text = F.format_string("%d of %d polls failed", "n_failed", "n_polls")
    cycle_error = F.lit(error and f"{type(error).__name__}: {error}".split("\n")[0])
    detail = F.nullif(
        F.concat_ws("; ", F.when(F.col("n_failed") > 0, failure_text), cycle_error),
        F.lit(""),
    )
    line = summary_lines.format_summary(
        F.when(detail.isNull(), STATUS_OK).otherwise(STATUS_ERROR),
        _tables_loaded(),
        F.format_string(
            summary_lines.METRICS_FORMAT, n_extracted, n_loaded, n_extracted - n_loaded
        ),
        summary_lines.format_duration(F.lit(duration_s)),
        detail,
    )
    return totals.select(line.alias("summary_line"))
