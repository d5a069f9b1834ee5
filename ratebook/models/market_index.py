"""A monthly index of reference rates that controls for series entering or leaving.

Each rate is modelled as a series fixed effect plus a month fixed effect, fitted by least squares.
Demeaning each series removes the series effects, whose number grows with the data, and leaves
normal equations with one unknown per month. Spark aggregates those equations in one pass; only
they are collected to the driver, and their size depends only on the number of months.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.history import SERIES_KEYS, is_plausible_rate

INDEX_SCHEMA = "periodo int, n_series bigint, plain_mean double, rate_index double"

# One cell of the month-by-month normal equations. ``shared`` sums 1 / length over the series that
# have both months. On the diagonal only, ``n`` counts the month's rates, ``total`` sums them, and
# ``deviation`` sums their deviations from their series' means.
CELL_SCHEMA = (
    "periodo int, other int, shared double, n bigint, total double, deviation double"
)

SERIES_PER_CHUNK = 2048


def _build_normal_equations(segments: DataFrame) -> DataFrame:
    """Sum ``CELL_SCHEMA`` rows over all series. The number of months bounds a series' length."""

    def compute_partial_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SERIES_PER_CHUNK):
                yield aggregate_chunk(batch["points"].slice(start, SERIES_PER_CHUNK))

    def aggregate_chunk(series: pa.ListArray) -> pa.RecordBatch:
        lengths = series.value_lengths().to_numpy()
        periods, values = (field.to_numpy() for field in series.flatten().flatten())
        months, columns = np.unique(periods, return_inverse=True)
        present, rates = np.zeros((2, len(series), len(months)))
        rows = np.repeat(np.arange(len(series)), lengths)
        present[rows, columns], rates[rows, columns] = 1, values
        weights = present / lengths[:, None]
        shared = present.T @ weights
        totals = rates.sum(axis=0)
        diagonal = {
            "n": np.bincount(columns),
            "total": totals,
            "deviation": totals - rates.sum(axis=1) @ weights,
        }
        i, j = np.nonzero(shared)
        return pa.record_batch(
            {"periodo": months[i], "other": months[j], "shared": shared[i, j]}
            | {name: by_month[i] * (i == j) for name, by_month in diagonal.items()}
        )

    return (
        segments.where(is_plausible_rate(F.col("tasa_referencial")))
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_list(F.struct("periodo", "tasa_referencial")).alias("points"))
        .select("points")
        .mapInArrow(compute_partial_cells, CELL_SCHEMA)
        .groupBy("periodo", "other")
        .agg(
            *(F.sum(name).alias(name) for name in ("shared", "n", "total", "deviation"))
        )
    )


def _solve_normal_equations(cells: pd.DataFrame) -> pa.Table:
    """Solve ``(diag(n) - shared) @ effects = deviation``, fixing the base month's effect at 0."""
    months = cells[cells.periodo == cells.other].sort_values("periodo")
    shared = (
        cells.pivot(index="periodo", columns="other", values="shared")
        .fillna(0)
        .to_numpy()
    )
    counts = months.n.to_numpy()
    means = (months.total / months.n).to_numpy()
    is_base_month = np.arange(len(months)) == counts.argmax()

    connected, reachable = None, is_base_month
    while not np.array_equal(connected, reachable):
        connected = reachable
        reachable = shared[reachable].any(axis=0)

    is_free = connected & ~is_base_month
    effects = np.zeros(len(months))
    equations = (np.diag(counts) - shared)[np.ix_(is_free, is_free)]
    effects[is_free] = np.linalg.solve(equations, months.deviation.to_numpy()[is_free])
    index = pa.array(means[is_base_month] + effects, mask=~connected)
    return pa.table(
        {
            "periodo": months.periodo,
            "n_series": counts,
            "plain_mean": means,
            "rate_index": index,
        }
    )


def market_rate_index(segments: DataFrame) -> DataFrame:
    """Return the count, unadjusted mean and index of the plausible rates in each month.

    The index equals the unadjusted mean in the base month, the one with the most series. It is null
    for months that are not connected to the base month through overlapping series.
    """
    cells = _build_normal_equations(segments).toArrow().to_pandas()
    return segments.sparkSession.createDataFrame(
        [] if cells.empty else _solve_normal_equations(cells), INDEX_SCHEMA
    )
