"""The two target rate tables that bulletins are loaded into, and their combined long form."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.sources.datasets import SCHEMAS, has_table, read_table
from ratebook.sources.table import empty_dataframe


@dataclass(frozen=True)
class Target:
    """The definition of a target rate table.

    Attributes:
        name: the name used in audit rows and reports.
        dataset: the input table that holds its history.
        row_count: the report column that holds its row count.
        label: the column that holds the segment or rate name.
        rates: the columns that hold rates.
        extras: any additional columns extracted from the page.
    """

    name: str
    dataset: str
    row_count: str
    label: str
    rates: tuple[str, ...]
    extras: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The stored schema."""
        return SCHEMAS[self.dataset]

    @property
    def published(self) -> list[str]:
        """The columns extracted from the page."""
        return [self.label, *self.rates, *self.extras, "periodo"]

    @property
    def columns(self) -> list[str]:
        """All stored columns, in order."""
        return ["source_id", "page_id", *self.published, "fecha_carga"]


SEGMENT_RATES = Target(
    name="segment_rates",
    dataset="stored_segment_rates",
    row_count="segment_rows",
    label="segmento_credito",
    rates=("tasa_efectiva_maxima", "tasa_referencial"),
)
OTHER_RATES = Target(
    name="other_rates",
    dataset="stored_other_rates",
    row_count="other_rows",
    label="nombre_tasa",
    rates=("tasa_porcentual",),
    extras=("categoria",),
)
TARGETS = (SEGMENT_RATES, OTHER_RATES)

LONG_FORM_COLUMNS = (
    "target_name",
    "source_id",
    "page_id",
    "periodo",
    "label",
    "categoria",
    "tasa_efectiva_maxima",
    "tasa_referencial",
    "tasa_porcentual",
    "fecha_carga",
)

RateTables = Mapping[Target, DataFrame]


def read_stored_rates(spark: SparkSession, data_dir: str) -> RateTables:
    """Read the history of both rate tables from ``data_dir``, treating missing tables as empty."""

    def read_target(target: Target) -> DataFrame:
        if has_table(spark, data_dir, target.dataset):
            return read_table(spark, data_dir, target.dataset)
        return empty_dataframe(spark, target.schema)

    return {target: read_target(target) for target in TARGETS}


def transform_and_union(
    tables: RateTables, transform: Callable[[DataFrame, Target], DataFrame]
) -> DataFrame:
    """Transform each rate table, prepend a ``target_name`` column and union the results."""
    dfs = [
        transform(df, target).select(F.lit(target.name).alias("target_name"), "*")
        for target, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_long_form(tables: RateTables) -> DataFrame:
    """Union both rate tables, with a shared ``label`` column and nulls for missing columns."""
    combined_df = transform_and_union(
        tables, lambda df, target: df.withColumnRenamed(target.label, "label")
    )
    return combined_df.select(*LONG_FORM_COLUMNS)
