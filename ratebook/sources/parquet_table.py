"""A versioned Parquet table that commits by staging writes and atomically renaming them.

Each commit is a numbered directory::

    000007/rows          the rows written by the commit, tagged with its version
    000007/receipt       audit rows describing the commit
    000007/state.json    the table's active directories and rewritten partitions

Opening a table reads only its latest state. Superseded directories are retained, so concurrent
readers are unaffected. The file system must support atomic directory renames, as Structured
Streaming's checkpoints also require.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ratebook.balance import KeySet
from ratebook.sources.table import ConcurrentWriteError, Schema, empty_dataframe
from ratebook.together import run_concurrently

ROWS = "rows"
RECEIPT = "receipt"
SUMMARY = "summary"
STATE = "state.json"
VERSION_COLUMN = "_version"

# Tiered compaction: merge this many commits into one directory, then this many of those, and so on.
FOLD_EVERY = 32

# Rewrite the whole table once the number of rewritten partitions exceeds this limit.
MAX_REWRITTEN = 5_000


class ParquetTable:
    """A :class:`~ratebook.sources.table.Table` backed by a directory of Parquet files.

    An instance sees a snapshot of the table as of when it was opened, plus its own commits. Its
    writes fail if another writer has committed since (optimistic concurrency control), so two
    overlapping runs cannot both pass the period gate.

    ``partition`` is a SQL expression that assigns rows to partitions, each of which can be
    rewritten independently. By default the table has a single partition.

    Attributes:
        version: the latest commit number, or 0 if the table does not exist.
        notes: small, job-defined metadata values, persisted with each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        partition: str = "0",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self.version = self._last_version()
        self._state = {ROWS: [], RECEIPT: [], SUMMARY: [], "rewritten": {}, "notes": {}}
        if self.version:
            state_path = self._hadoop_path(self._change(self.version), STATE)
            with closing(self._files.open(state_path)) as stream:
                self._state = json.loads(stream.readAllBytes())
        self.notes: dict[str, Any] = self._state["notes"]

    def _change(self, version: int) -> object:
        return self._hadoop_path(f"{self._path}/{version:06d}")

    def _last_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._change(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    @property
    def n_folders(self) -> int:
        """The number of directories a read has to list."""
        return len(self._state[ROWS])

    def exists(self) -> bool:
        return self.version > 0

    def read(self, after: int = 0) -> DataFrame:
        """Read all current rows, or only those written after version ``after``."""
        return self._current(self._read(ROWS, self._schema, after)).drop(VERSION_COLUMN)

    def greatest(self, column: str, by: str) -> DataFrame:
        return self.read().groupBy(by).agg(F.max(column).alias("greatest"))

    def limits(self) -> StructType | None:
        return self.read().schema if self._schema is None and self.exists() else None

    def receipts(self, schema: str, after: int = 0) -> DataFrame:
        return self._read(RECEIPT, schema, after).drop(VERSION_COLUMN)

    def summary(self, schema: str) -> DataFrame | None:
        """Return the table summary written by the latest commit, if any."""
        return (
            self._read(SUMMARY, schema).drop(VERSION_COLUMN)
            if self._state[SUMMARY]
            else None
        )

    def _read(self, part: str, schema: Schema | None, after: int = 0) -> DataFrame:
        paths = [
            f"{self._path}/{ver:06d}/{name}"
            for ver, name in self._state[part]
            if ver > after
        ]
        if isinstance(schema, StructType):
            schema = StructType([*schema, StructField(VERSION_COLUMN, IntegerType())])
        elif schema:
            schema = f"{schema}, {VERSION_COLUMN} int"
        if paths:
            df = self._spark.read.load(
                paths, "parquet", schema, mergeSchema=part == RECEIPT
            )
            return df.filter(F.col(VERSION_COLUMN) > after) if after else df
        if schema is None:
            raise FileNotFoundError(
                f"There are no rows at {self._path} to take a schema from"
            )
        return empty_dataframe(self._spark, schema)

    def _partition_name(self) -> Column:
        return F.coalesce(F.expr(self._partition).cast("string"), F.lit("null"))

    def _current(self, df: DataFrame) -> DataFrame:
        """Filter out rows older than the latest rewrite of their partition."""
        if not self._state["rewritten"]:
            return df
        min_versions = F.from_json(
            F.lit(json.dumps(self._state["rewritten"])), "map<string, int>"
        )
        return df.filter(
            F.col(VERSION_COLUMN) >= F.zeroifnull(min_versions[self._partition_name()])
        )

    def append(
        self,
        df: DataFrame,
        receipt: DataFrame | None = None,
        summary: DataFrame | None = None,
    ) -> int:
        """See :class:`~ratebook.sources.table.Sink`. ``summary`` applies to this version only."""
        with self._staged({ROWS: df, RECEIPT: receipt, SUMMARY: summary}) as (
            staging_dir,
            parts,
        ):
            n_rows = self._spark.read.load(
                f"{staging_dir}/{ROWS}", "parquet", df.schema
            ).count()
            if n_rows > 0 or not self.exists():
                self._commit(staging_dir, parts, self._state)
        return n_rows

    def replace(self, df: DataFrame, receipt: DataFrame | None = None) -> None:
        """Overwrite all rows in the table with ``df``."""
        with self._staged({ROWS: df, RECEIPT: receipt}) as (staging_dir, parts):
            self._commit(staging_dir, parts, self._state | {ROWS: [], "rewritten": {}})

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        receipt: DataFrame | None = None,
    ) -> bool:
        """Apply ``transform`` to the partitions in ``affected_df``. Return False if it is empty."""
        partitions = (
            affected_df.select(self._partition_name())
            .distinct()
            .limit(MAX_REWRITTEN + 1)
        )
        names = [name for [name] in partitions.collect()]
        rewritten = self._state["rewritten"] | dict.fromkeys(names, self.version + 1)
        if len(rewritten) > MAX_REWRITTEN:
            self.replace(transform(self.read()), receipt)
        elif names:
            df = transform(self.read().filter(self._partition_name().isin(names)))
            with self._staged({ROWS: df, RECEIPT: receipt}) as (staging_dir, parts):
                self._commit(staging_dir, parts, self._state | {"rewritten": rewritten})
        return bool(names)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        """Upsert rows by key, rewriting only the partitions that contain a matching key."""
        upsert_keys = KeySet(df, keys)

        def merge(existing_df: DataFrame) -> DataFrame:
            return df.unionByName(upsert_keys.drop(existing_df))

        if not (
            self.exists()
            and self.rewrite(upsert_keys.keep(self.read()), merge, receipt)
        ):
            self.append(df, receipt)

    def delete(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        delete_keys = KeySet(df, keys)
        self.rewrite(delete_keys.keep(self.read()), delete_keys.drop, receipt)

    @contextmanager
    def _staged(
        self, parts: Mapping[str, DataFrame | None]
    ) -> Iterator[tuple[str, list[str]]]:
        """Write ``parts`` to a new hidden staging directory, which is deleted unless committed."""
        staging_dir = f"{self._path}/_pending-{uuid.uuid4().hex}"
        version = F.lit(self.version + 1)
        writes = {
            name: partial(
                df.withColumn(VERSION_COLUMN, version).write.parquet,
                f"{staging_dir}/{name}",
            )
            for name, df in parts.items()
            if df is not None
        }
        try:
            run_concurrently(self._spark, writes.values())
            yield staging_dir, list(writes)
        finally:
            self._files.delete(self._hadoop_path(staging_dir), True)

    def _commit(
        self, staging_dir: str, parts: list[str], base_state: dict[str, Any]
    ) -> None:
        """Commit the staged parts on top of ``base_state``, compacting earlier commits when due."""
        version, span = self.version + 1, 1
        state = base_state | {SUMMARY: [], "notes": self.notes}
        while version % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        for part, schema in ((ROWS, self._schema), (RECEIPT, None)):
            retained_dirs = [
                entry for entry in state[part] if entry[0] <= version - span
            ]
            if len(retained_dirs) < len(state[part]):
                recent_df = self._read(part, schema, after=version - span)
                recent_df = self._current(recent_df) if part == ROWS else recent_df
                recent_df.write.parquet(f"{staging_dir}/folded-{part}")
                state[part] = [*retained_dirs, [version, f"folded-{part}"]]
        state |= {part: [*state[part], [version, part]] for part in parts}
        with closing(
            self._files.create(self._hadoop_path(f"{staging_dir}/{STATE}"))
        ) as stream:
            stream.write(json.dumps(state).encode())
        self._publish(staging_dir)
        self.version, self._state = version, state

    def _publish(self, staging_dir: str) -> None:
        source = self._hadoop_path(staging_dir)
        destination = self._change(self.version + 1)
        renamed = not self._files.exists(destination) and self._files.rename(
            source, destination
        )
        # If another writer commits first, the rename nests the staging directory inside that
        # commit's directory, where it is ignored.
        if not renamed or self._files.exists(
            self._hadoop_path(destination, source.getName())
        ):
            raise ConcurrentWriteError(
                f"{self._path} has changed since version {self.version}"
            )
