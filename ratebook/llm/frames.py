"""DataFrame helpers that the operators share."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.words import iter_text_chunks
from ratebook.scratch import materialize


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, in place of any column of the same name."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def unwrap_struct(rows: DataFrame, struct: str, *results: str) -> DataFrame:
    """The fields of a struct column, and the ``results`` columns in place of any so named."""
    merged = F.col(struct)
    for name in results:
        merged = merged.withField(name, F.col(name))
    return rows.select(merged.alias(struct)).select(f"{struct}.*")


def map_texts(
    function: Callable[..., pa.Array], result: str, *columns: Column | str
) -> Column:
    """Apply a function of Arrow arrays, the first of them texts, to a bounded step at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        steps = iter_text_chunks(arrays[0])
        return pa.concat_arrays(
            [function(*(array[step] for array in arrays)) for step in steps]
        )

    # Marked as such, the function is not run a second time for a filter on its result.
    return F.arrow_udf(apply, result).asNondeterministic()(*columns)


def hash_to_uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends only on the given values, and looks random."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(rows: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """At most ``max_rows`` rows to fit a model on, chosen by a hash of the keys.

    Rows are thinned out where they are read, so the final cut sees only about twice that many.
    """
    draw = hash_to_uniform(F.lit("sample"), *keys)
    return (
        rows.filter(draw < 2 * max_rows / max(rows.count(), 1))
        .orderBy(draw)
        .limit(max_rows)
    )


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, and free the disk that the shuffles leading up to it took."""
    settled = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return settled
