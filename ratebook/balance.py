"""Partitioning and join helpers that balance load across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from ratebook.scratch import materialize

SMALL_BYTES_PER_CORE = 16 * 1024 * 1024
BYTES_PER_TASK = 128 * 1024 * 1024

# Files are considered balanced if none exceeds this multiple of the average bytes per core.
MAX_SKEW_RATIO = 1.25
# Maximum number of file sizes to look up. Each lookup is a file system call.
MAX_FILES_TO_INSPECT = 256

# Maximum number of numeric keys to broadcast. This many keys take tens of megabytes.
BROADCAST_KEYS = 500_000


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For files, it uses their sizes and runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_full_scan(df: DataFrame) -> bool:
    """Check for a full table scan. A filter or join may concentrate the work in a few files."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _has_balanced_files(df: DataFrame) -> bool:
    """Return whether the input files are known to spread evenly across all cores."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not _cores(df) <= len(files) <= MAX_FILES_TO_INSPECT:
        return False
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    paths = [path_cls(uri_cls(file)) for file in files]
    sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    ]
    return max(sizes) <= MAX_SKEW_RATIO * sum(sizes) / _cores(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Text compresses so well that a few megabytes of Parquet, read by a single task, can take many
    seconds to parse. The shuffle is skipped for larger inputs, which already have enough splits,
    and for full scans of evenly sized files with at least one file per core.
    """
    if df.isStreaming or _estimate_size_bytes(df) >= _cores(df) * SMALL_BYTES_PER_CORE:
        return df
    if _is_full_scan(df) and _has_balanced_files(df):
        return df
    return df.repartition(_cores(df))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce small files into larger partitions without a shuffle.

    Spark estimates the cost of opening a file at several megabytes, so each task would otherwise
    read only a few dozen pages and spend more time on startup than on processing.
    """
    return df.coalesce(max(_cores(df), _estimate_size_bytes(df) // BYTES_PER_TASK))


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate with one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys and would skip that shuffle, leaving a
    hot key in one task, so it is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate large rows by numeric keys, shuffling only the rows with duplicate keys.

    Duplicates are detected from the key columns alone. If there are too many duplicate keys to
    broadcast, this falls back to a full shuffle.
    """
    counts_df = df.groupBy(*keys).count().filter(F.col("count") > 1)
    duplicate_keys = counts_df.select(*keys).limit(BROADCAST_KEYS + 1).toArrow()
    if len(duplicate_keys) > BROADCAST_KEYS:
        return df.dropDuplicates(list(keys))
    if len(duplicate_keys) == 0:
        return df
    duplicate_keys = F.broadcast(df.sparkSession.createDataFrame(duplicate_keys))
    deduped_df = df.join(duplicate_keys, list(keys), "left_semi").dropDuplicates(
        list(keys)
    )
    return (
        df.join(duplicate_keys, list(keys), "left_anti")
        .union(deduped_df)
        .select(*df.columns)
    )


class KeySet:
    """The distinct keys of a change set, used to filter a potentially much larger table.

    A small set of fixed-width keys is broadcast, so the table is scanned but not shuffled;
    otherwise both sides are shuffled. The range of each integer key is pushed down to the scan for
    data skipping. When ids increase over time, this skips all historical data.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = materialize(df.select(*keys).distinct())
        key_types = {field.name: field.dataType for field in self._keys.schema}
        int_keys = [
            name for name, dtype in key_types.items() if isinstance(dtype, IntegralType)
        ]
        bounds = (F.array(F.min(name), F.max(name)) for name in int_keys)
        n_keys, *ranges = self._keys.agg(F.count("*"), *bounds).first()
        self._ranges = dict(zip(int_keys, ranges))
        is_numeric = all(isinstance(dtype, NumericType) for dtype in key_types.values())
        self._is_small = is_numeric and n_keys <= BROADCAST_KEYS

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        for name, (min_value, max_value) in self._ranges.items():
            df = df.filter(F.col(name).between(min_value, max_value))
        return self._join(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, including those with a null key."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return df.join(F.broadcast(self._keys), self._keys.columns, how)
        return join_skewed_aggregate(df, self._keys, self._keys.columns, how)
