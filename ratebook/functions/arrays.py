"""Array helpers that operate within a single row and need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive value would
    otherwise be recomputed for every array element that references it.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def drop_first(items: Column, count: Column | int) -> Column:
    """Return the array without its first ``count`` items."""
    return F.slice(items, count + 1, F.array_size(items))


def slice_array(items: Column, start: Column, length: Column) -> Column:
    """Return ``length`` items from the zero-based index ``start``. The slice must be in bounds.

    ``slice`` is slow inside a lambda, so the shortest slices, which are by far the most common,
    are built item by item.
    """
    short_slices = [
        F.when(
            length == n_items,
            F.array(*(F.get(items, start + i) for i in range(n_items))),
        )
        for n_items in range(3)
    ]
    return F.coalesce(*short_slices, F.slice(items, start + 1, length))


def map_runs(
    items: Column,
    is_run_start: Callable[[Column, Column], Column],
    build: Callable[[Column, Column, Column], Column],
) -> Column:
    """Split an array into runs and map each to ``build(run_index, start, length)``, indexed from 0.

    A run starts wherever ``is_run_start(item, index)`` is true; items before the first are skipped.
    ``items`` is evaluated more than once, so pass a plain column or a value bound by :func:`let`.
    """

    def build_runs(starts: Column) -> Column:
        def build_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(starts, run_index + 1), F.array_size(items))
            return build(run_index, start, end - start)

        return F.transform(starts, build_run)

    run_starts = F.transform(
        items, lambda item, index: F.when(is_run_start(item, index), index)
    )
    return let(F.array_compact(run_starts), build_runs)
