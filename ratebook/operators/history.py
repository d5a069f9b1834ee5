"""Analyses of the stored rate history.

``segments`` and ``others`` are always the two rate tables returned by ``compaction.monthly_rates``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.balance import join_skewed_aggregate
from ratebook.functions.numbers import finite
from ratebook.functions.periods import (
    period_to_month_index,
    month_index_to_period,
    to_period,
)
from ratebook.functions.text import clean_text
from ratebook.operators.compaction import valid_rows
from ratebook.operators.ordered import rank_values, value_at
from ratebook.scratch import materialize
from ratebook.targets import OTHER_RATES, SEGMENT_RATES, Target

SERIES_KEYS = ["source_id", "label"]

# A deposit-term label, such as PLAZO 46-75. The first number is the term in days.
TERM_LABEL_PATTERN = r"\APLAZO ([0-9]{1,5})(?![0-9])"


def is_plausible_rate(rate: Column) -> Column:
    """Return whether an annual rate, in percent, is strictly between 0 and 100."""
    return (rate > 0) & (rate < 100)


def period_gaps(stored: DataFrame, target: Target) -> DataFrame:
    """Find ranges of missing calendar months between each source's first and last stored month."""
    month = F.col("month")
    next_month = F.col("following")
    return (
        valid_rows(stored, target)
        .select("source_id", period_to_month_index(F.col("periodo")).alias("month"))
        .distinct()
        .withColumn(
            "following",
            F.lead(month).over(Window.partitionBy("source_id").orderBy(month)),
        )
        .filter(next_month > month + 1)
        .select(
            "source_id",
            month_index_to_period(month + 1).alias("gap_start"),
            month_index_to_period(next_month - 1).alias("gap_end"),
            (next_month - month - 1).alias("n_months"),
        )
    )


def find_separator_errors(
    segments: DataFrame, others: DataFrame, factor: float = 20, min_values: int = 3
) -> DataFrame:
    """Find rates at least ``factor`` times their series median and suggest a corrected value.

    The text ``9.33`` or ``9.335`` is parsed as 933 or 9335, so the suggestion is the rate divided
    by 100 or 1000, whichever is closer to the median.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)

    def with_medians(rates: DataFrame, target: Target) -> DataFrame:
        rate_structs = [
            F.struct(
                F.lit(name).alias("rate_column"),
                "periodo",
                F.col(name).alias("rate"),
                F.median(name).over(series_window).alias("series_median"),
            )
            for name in target.rates
        ]
        return (
            rates.withColumns(
                {
                    "by_column": F.array(*rate_structs),
                    "n": F.count("*").over(series_window),
                }
            )
            .filter(F.col("n") >= min_values)
            .select(*SERIES_KEYS, F.inline("by_column"))
        )

    rate = F.col("rate")
    median = F.col("series_median")
    two_decimals = rate / 100
    three_decimals = rate / 1000
    use_two_decimals = F.abs(two_decimals - median) <= F.abs(three_decimals - median)
    return (
        with_medians(segments, SEGMENT_RATES)
        .unionByName(with_medians(others, OTHER_RATES))
        .filter((median > 0) & (rate >= median * factor))
        .withColumn(
            "suggested",
            F.when(use_two_decimals, two_decimals).otherwise(three_decimals),
        )
    )


def rate_changes(segments: DataFrame) -> DataFrame:
    """Compute each reference rate's cap headroom, monthly and yearly change, and trailing mean.

    Offsets are in calendar months, so a missing month never falls back to an earlier one.
    """
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    trailing_year_window = month_window.rangeBetween(-11, 0)
    rate = F.col("tasa_referencial")

    def compute_change(months: int) -> Column:
        return rate - F.max(rate).over(month_window.rangeBetween(-months, -months))

    return segments.withColumn("month", period_to_month_index(F.col("periodo"))).select(
        *SERIES_KEYS,
        "periodo",
        rate,
        (F.col("tasa_efectiva_maxima") - rate).alias("headroom"),
        compute_change(1).alias("month_change"),
        compute_change(12).alias("year_change"),
        F.avg(rate).over(trailing_year_window).alias("mean_12m"),
        F.count("*").over(trailing_year_window).cast("int").alias("n_12m"),
    )


def cap_history(segments: DataFrame) -> DataFrame:
    """Collapse monthly maximum rates into SCD Type 2 intervals, ``[valid_from, valid_to)``."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("periodo")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cap = F.col("tasa_efectiva_maxima")
    interval_starts = segments.withColumns(
        {
            "changed": ~cap.eqNullSafe(F.lag(cap).over(series_window)),
            "remaining": F.count("*").over(unbounded_window)
            - F.row_number().over(series_window)
            + 1,
        }
    ).filter("changed")
    return interval_starts.select(
        *SERIES_KEYS,
        F.col("periodo").alias("valid_from"),
        F.lead("periodo").over(series_window).alias("valid_to"),
        cap,
        (F.col("remaining") - F.lead("remaining", default=0).over(series_window)).alias(
            "n_periods"
        ),
    )


def segment_benchmarks(segments: DataFrame) -> DataFrame:
    """Rank each source's reference rate among all sources with the same segment and month.

    A common segment's peer group includes nearly every source, so ranks and medians are computed
    from the counts of distinct rates and then joined back.
    """
    peer_keys = ["label", "periodo"]
    rate_col = "tasa_referencial"
    rates = materialize(segments.select("source_id", *peer_keys, rate_col))
    ranked = rank_values(rates, peer_keys, rate_col)
    midpoint = F.col("n_all") / 2
    median_low = value_at(rate_col, F.ceil(midpoint))
    median_high = value_at(rate_col, F.floor(midpoint) + 1)
    peer_stats = ranked.groupBy(*peer_keys).agg(
        F.min(rate_col).alias("peer_min"),
        ((median_low + median_high) / 2).alias("peer_median"),
        F.max(rate_col).alias("peer_max"),
    )
    return rates.join(
        join_skewed_aggregate(ranked, peer_stats, peer_keys), [*peer_keys, rate_col]
    ).select(
        "source_id",
        *peer_keys,
        rate_col,
        F.col("n_all").alias("n_sources"),
        (F.col("n_below") + 1).alias("rate_rank"),
        "peer_min",
        "peer_median",
        "peer_max",
    )


def term_curves(others: DataFrame) -> DataFrame:
    """Build a deposit rate curve for each source and month with at least two distinct terms.

    Duplicate terms keep the highest rate, which sorts last. The long end is aggregated separately,
    so callers that select only ``long_rate`` avoid the cost of collecting the curve points.
    """

    def is_last_of_term(point: Column, idx: Column) -> Column:
        return ~point["days"].eqNullSafe(F.get("points", idx + 1)["days"])

    curve_point = F.struct("days", F.col("tasa_porcentual").alias("rate"))
    short_rate = F.col("short_rate")
    long_rate = F.col("long_rate")
    return (
        others.filter(F.col("label").rlike(TERM_LABEL_PATTERN))
        .withColumn(
            "days", F.regexp_extract("label", TERM_LABEL_PATTERN, 1).cast("int")
        )
        .groupBy("source_id", "periodo")
        .agg(
            F.sort_array(F.collect_set(curve_point)).alias("points"),
            F.min("days").alias("fewest_days"),
            F.max(curve_point).alias("long_end"),
        )
        .filter(F.col("fewest_days") < F.col("long_end.days"))
        .withColumn("points", F.filter("points", is_last_of_term))
        .select(
            "source_id",
            "periodo",
            F.col("points.days").alias("term_days"),
            F.col("points.rate").alias("rates"),
            F.get("points", 0)["rate"].alias("short_rate"),
            F.col("long_end.rate").alias("long_rate"),
        )
        .withColumns(
            {
                "slope": long_rate - short_rate,
                "hump": F.array_max("rates") - F.greatest(short_rate, long_rate),
                "inverted": long_rate < short_rate,
            }
        )
    )


def in_force(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], period: str, since: str
) -> DataFrame:
    """As-of join each row to the latest ``history`` row for its key at or before its ``period``.

    ``since`` names the effective month column. ``history`` must have valid calendar months and at
    most one row per key and month. This bounds the size of each key's history, so it is
    forward-filled into a monthly array and looked up by index. Unmatched rows get nulls.
    """
    history_cols = [
        since,
        *(name for name in history.columns if name not in (*keys, since)),
    ]

    def forward_fill(entry: Column, idx: Column) -> Column:
        n_months = period_to_month_index(
            F.get("_entries", idx + 1)[since]
        ) - period_to_month_index(entry[since])
        return F.array_repeat(entry, F.coalesce(n_months, F.lit(1)))

    monthly_history = (
        history.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*history_cols))).alias("_entries"))
        .select(
            *keys, F.flatten(F.transform("_entries", forward_fill)).alias("_months")
        )
    )
    month_offset = period_to_month_index(F.col(period)) - period_to_month_index(
        F.get("_months", 0)[since]
    )
    entry_idx = F.when(
        month_offset >= 0, F.least(month_offset, F.array_size("_months") - 1)
    )
    return (
        join_skewed_aggregate(rows, monthly_history, keys, "left")
        .withColumn("_entry", F.get("_months", entry_idx))
        .select(*rows.columns, "_entry.*")
    )


def lending_margins(segments: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each reference rate's margin over the long-term deposit rate.

    Uses the source's latest curve at or before the reference rate's month.
    """
    deposits = curves.select(
        "source_id",
        F.col("periodo").alias("curve_periodo"),
        F.col("long_rate").alias("deposit_rate"),
    )
    rates = segments.select(*SERIES_KEYS, "periodo", "tasa_referencial")
    joined = in_force(rates, deposits, ["source_id"], "periodo", "curve_periodo")
    return joined.withColumn(
        "margin", F.col("tasa_referencial") - F.col("deposit_rate")
    )


def loans_over_cap(loans: DataFrame, segments: DataFrame) -> DataFrame:
    """Check each loan's agreed rate against the maximum rate in effect when it was granted."""
    cleaned_loans = (
        loans.select(
            "loan_id", "source_id", "segmento", "fecha_concesion", "tasa_pactada"
        )
        .distinct()
        .select(
            "loan_id",
            "source_id",
            clean_text(F.col("segmento")).alias("segment"),
            to_period(F.col("fecha_concesion")).alias("granted_in"),
            finite(F.col("tasa_pactada")).alias("rate"),
        )
    )
    caps = segments.select(
        "source_id",
        F.col("label").alias("segment"),
        F.col("periodo").alias("cap_periodo"),
        F.col("tasa_efectiva_maxima").alias("cap"),
    )
    rate, cap = F.col("rate"), F.col("cap")
    verdict = (
        F.when(cap.isNull(), "no_cap")
        .when(rate.isNull(), "no_rate")
        .when(rate > cap, "over")
        .otherwise("within")
    )
    return (
        in_force(
            cleaned_loans, caps, ["source_id", "segment"], "granted_in", "cap_periodo"
        )
        .withColumns({"verdict": verdict, "excess": F.when(rate > cap, rate - cap)})
        .drop("granted_in", "rate")
    )
