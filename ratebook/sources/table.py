"""Table interfaces shared by the Parquet and SQL database backends."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebook.balance import KeySet

Schema = StructType | str


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after it was opened. Nothing was written; rerun the job."""


class Sink(Protocol):
    """An appendable table. Each append can include a *receipt*: audit rows describing the write."""

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def limits(self) -> StructType | None:
        """Return the schema that values must fit, or None for a missing or unconstrained table."""

    def receipts(self, schema: str) -> DataFrame:
        """Read the receipts of all commits."""

    def append(self, df: DataFrame, receipt: DataFrame | None = None) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""


class Table(Sink, Protocol):
    """A table that commits each write atomically with its receipt.

    High-water marks are read from the rate tables, so a partial append would advance a mark and
    permanently skip the missing rows. For the same reason, only a missing table reads as empty; any
    other read error is raised.
    """

    def greatest(self, column: str, by: str) -> DataFrame:
        """Return the maximum of ``column`` for each value of ``by``, aliased as ``greatest``."""

    def upsert(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing all stored rows that match on ``keys``."""

    def delete(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        """Delete all stored rows that match a row of ``df`` on ``keys``."""


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` with ``existing_df``, prefiltered so only its matching keys are shuffled."""
    matching_keys_df = KeySet(df, keys).keep(existing_df.select(*keys))
    return df.join(matching_keys_df, list(keys), "left_anti").select(*df.columns)


def append_new(table: Table, df: DataFrame, keys: Sequence[str]) -> int:
    """Append only rows whose keys are not already in the table, making reruns idempotent."""
    return table.append(
        exclude_existing_keys(df, table.read(), keys) if table.exists() else df
    )
