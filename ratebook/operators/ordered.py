"""Running aggregates and as-of joins over skewed keys that may be too large for one task.

A window partitioned by source sends all of a high-volume source's rows to one task. To avoid this,
each key's rows are split into consecutive blocks and the window runs within each block. A second,
small window over one summary row per block carries forward the aggregates of earlier blocks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratebook.scratch import materialize

BLOCK_COLUMN = "_block"
_IS_ROW_COLUMN = "_is_row"


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into blocks of roughly equal size, identified by ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result is materialized: downstream readers and retried
    tasks must all see the same block assignment.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row within its key.

    Args:
        df: the input. An existing ``BLOCK_COLUMN`` must be non-decreasing along ``order``; if it
            is missing, :func:`with_range_blocks` adds it. It is kept in the result for reuse.
        keys: the columns to partition by.
        order: the columns to order by within each key. Ties are ordered arbitrarily.
        sums: new columns that sum a value over the preceding rows, or 0 if there are none.
        maxima: new columns with the maximum over the preceding rows, or null. The maximum of a
            struct that starts with the ``order`` columns is the previous row, as with ``lag``.
        totals: new columns that sum a value over all the key's rows.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    if BLOCK_COLUMN not in df.columns:
        df = with_range_blocks(df, keys, order)
    measures = {**sums, **maxima, **totals}
    df = df.withColumns({**measures, _IS_ROW_COLUMN: F.lit(True)})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.sum(name).over(preceding_window) for name in sums} | {
            name: F.max(name).over(preceding_window) for name in maxima
        }

    key_window = Window.partitionBy(*keys)
    carry_rows = (
        df.groupBy(*keys, BLOCK_COLUMN)
        .agg(
            *(
                (F.max if name in maxima else F.sum)(name).alias(name)
                for name in measures
            )
        )
        .withColumns(
            aggregate_preceding(key_window.orderBy(BLOCK_COLUMN))
            | {name: F.sum(name).over(key_window) for name in totals}
        )
        .filter(reduce(or_, map(F.isnotnull, measures)))
    )
    # Carried-forward aggregates enter each block as an extra row that sorts before its data rows.
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
        _IS_ROW_COLUMN, *order
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(block_window)
            | {name: F.first(name).over(block_window) for name in totals}
        )
        .filter(_IS_ROW_COLUMN)
        .withColumns({name: F.zeroifnull(name) for name in sums})
        .drop(_IS_ROW_COLUMN)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Unmatched left rows, including those with a null key or time, get nulls. The two sides must not
    share column names other than ``keys``. They are unioned into one ordered sequence, which avoids
    a many-to-many join however long a key's history is.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    # Salt left rows with a hash so that those with the same key and time can span several blocks.
    left_rows = left.withColumns(
        {"_time": F.col(left_time), "_turn": F.hash(*left.columns)}
    )
    right_rows = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(2**32 if strictly_before else -(2**32)).alias("_turn"),
        F.struct(*right_cols).alias("_answer"),
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    with_latest = with_preceding_aggregates(
        combined, keys, ["_time", "_turn"], maxima={"_latest": F.col("_answer")}
    )
    return with_latest.filter(F.isnull("_answer")).select(*left.columns, "_latest.*")


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's distinct values with the counts needed to rank them.

    ``n`` counts rows with the value, ``n_below`` rows with a lower value, and ``n_all`` all the
    key's rows. These give exact ranks and percentiles without one task holding all of a key's
    values. An existing ``BLOCK_COLUMN`` in ``df`` is reused; it must depend only on the value.
    """
    block_cols = [BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else []
    counts = df.groupBy(*keys, *block_cols, value_col).agg(F.count("*").alias("n"))
    n = F.col("n")
    return with_preceding_aggregates(
        counts, keys, [value_col], sums={"n_below": n}, totals={"n_all": n}
    ).drop(BLOCK_COLUMN)


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate :func:`rank_values` output to the value at a 1-based ascending ``position``."""
    return F.max(F.when(F.col("n_below") < position, F.col(value_col)))
