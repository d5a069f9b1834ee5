"""An adapter for an existing table with its own column names, column order and constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratebook.operators.storage_types import conform_to_schema
from ratebook.sources.table import Table


class MappedTable:
    """Exposes a :class:`~ratebook.sources.table.Table` with the jobs' logical ``schema``.

    ``names`` maps logical column names to physical ones, where they differ. The underlying table is
    never created or altered, and any extra columns are null in new rows.
    """

    def __init__(self, table: Table, schema: str, names: Mapping[str, str]) -> None:
        self._table = table
        self._schema = StructType.fromDDL(schema)
        self._names = {name: names.get(name, name) for name in self._schema.names}
        if unknown := names.keys() - self._names.keys():
            raise ValueError(f"The mapping names unknown columns: {sorted(unknown)}")

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().select(
            *(self._shown(*pair) for pair in self._names.items())
        )

    def greatest(self, column: str, by: str) -> DataFrame:
        max_df = self._table.greatest(self._names[column], self._names[by])
        max_col = self._shown(column, "greatest").alias("greatest")
        return max_df.select(self._shown(by, self._names[by]), max_col)

    def limits(self) -> StructType:
        physical_fields = {field.name.lower(): field for field in self._stored_schema()}
        fields = {
            logical: physical_fields[physical.lower()]
            for logical, physical in self._names.items()
        }
        return StructType(
            [
                StructField(name, field.dataType, metadata=field.metadata)
                for name, field in fields.items()
            ]
        )

    def receipts(self, schema: str) -> DataFrame:
        return self._table.receipts(schema)

    def append(self, df: DataFrame, receipt: DataFrame | None = None) -> int:
        return self._table.append(self._stored(df), receipt)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        self._table.upsert(
            self._stored(df), [self._names[key] for key in keys], receipt
        )

    def delete(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        self._table.delete(
            self._stored(df), [self._names[key] for key in keys], receipt
        )

    def _shown(self, logical_name: str, physical_name: str) -> Column:
        return (
            F.col(physical_name)
            .cast(self._schema[logical_name].dataType)
            .alias(logical_name)
        )

    def _stored_schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(
                "A table with mapped columns must be created by its owner"
            )
        return self._table.limits()

    def _stored(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.toDF(*map(self._names.get, df.columns)), self._stored_schema()
        )
