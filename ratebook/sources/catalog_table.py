"""A Spark catalog table in the session's default table format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebook.scratch import materialize
from ratebook.sources.table import empty_dataframe


class CatalogTable:
    """A :class:`~ratebook.sources.table.Sink` that can be queried by name through the catalog.

    Append atomicity depends on the table format, and the receipt is written to ``<name>_receipts``
    in a separate, later write. This is sufficient for staging loads, but not for the rate tables.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = name
        self._receipts = f"{name}_receipts"

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._name)

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def limits(self) -> StructType | None:
        return self.read().schema if self.exists() else None

    def receipts(self, schema: str) -> DataFrame:
        if self._spark.catalog.tableExists(self._receipts):
            return self._spark.table(self._receipts)
        return empty_dataframe(self._spark, schema)

    def append(self, df: DataFrame, receipt: DataFrame | None = None) -> int:
        # Materialize first so that evaluation errors are raised before the table is created.
        df = materialize(df)
        df.write.saveAsTable(self._name, mode="append")
        if receipt is not None:
            receipt.write.saveAsTable(self._receipts, mode="append")
        return df.count()
