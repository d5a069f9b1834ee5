"""Rate table repairs for data skipped by the period filter and duplicates from repeated loads."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.balance import KeySet
from ratebook.jobs.load import change_records
from ratebook.jobs.warehouse import Warehouse
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import (
    one_page_per_month,
    to_target_rows,
    filter_valid_periods,
)
from ratebook.operators.compaction import compact, invalid_rows
from ratebook.operators.drift import recover_pages
from ratebook.operators.runs import reconcile_loads
from ratebook.scratch import materialize
from ratebook.sources.table import Table, append_new
from ratebook.targets import TARGETS, RateTables, Target
from ratebook.together import run_concurrently

MONTH_KEYS = ["source_id", "periodo"]


def _apply_to_targets(
    warehouse: Warehouse, operation: Callable[[Table, Target], object]
) -> list:
    def apply_to_target(target: Target) -> object:
        with warehouse.changing(target) as table:
            return operation(table, target)

    return run_concurrently(
        warehouse.spark, [partial(apply_to_target, target) for target in TARGETS]
    )


def backfill(extracted_df: DataFrame, warehouse: Warehouse) -> None:
    """Append each valid month that is entirely missing from a target, using its earliest page."""
    pages_df = materialize(filter_valid_periods(extracted_df))

    def backfill_target(table: Table, target: Target) -> None:
        existing_df = table.read().select(*MONTH_KEYS).distinct()
        earliest_df = one_page_per_month(pages_df, target, F.min)
        new_df = materialize(earliest_df.join(existing_df, MONTH_KEYS, "left_anti"))
        table.append(
            to_target_rows(new_df, target), change_records(new_df, target, "backfill")
        )

    _apply_to_targets(warehouse, backfill_target)


def backfill_from_quarantine(
    warehouse: Warehouse, layout: Layout = STANDARD_LAYOUT
) -> None:
    """Backfill from quarantined pages that parse once positions are inferred from their content."""
    backfill(recover_pages(warehouse.table("quarantine").read(), layout), warehouse)


def merge_corrections(extracted_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each valid month in full from its latest page, if newer than the stored data."""
    pages_df = materialize(filter_valid_periods(extracted_df))

    def merge_target(table: Table, target: Target) -> None:
        existing_df = (
            table.read()
            .groupBy(*MONTH_KEYS)
            .agg(F.max("fecha_carga").alias("loaded_at"), F.count("*").alias("n_held"))
        )
        updates_df = materialize(
            one_page_per_month(pages_df, target, F.max)
            .join(existing_df, MONTH_KEYS, "left")
            .filter(F.isnull("loaded_at") | (F.col("loaded_at") < F.col("fetched_at")))
        )
        audit_df = change_records(
            updates_df, target, "merge", deleted=F.zeroifnull("n_held")
        )
        table.upsert(to_target_rows(updates_df, target), MONTH_KEYS, audit_df)

    _apply_to_targets(warehouse, merge_target)


def roll_back_partial_loads(loads_df: DataFrame, warehouse: Warehouse) -> RateTables:
    """Delete and return the rows of pages that have fewer rows in a target than runs reported.

    The rows are first backed up to ``removed_<name>`` and can be restored by appending them again.
    """

    def roll_back_target(table: Table, target: Target) -> DataFrame:
        reconciled_df = reconcile_loads(loads_df, {target: table.read()})
        partial_page_ids = KeySet(
            reconciled_df.filter(F.col("verdict") == "short"), ["page_id"]
        )
        removed_df = materialize(
            partial_page_ids.keep(table.read()).select(*target.columns)
        )
        append_new(warehouse.files(f"removed_{target.name}"), removed_df, ["page_id"])
        audit_df = removed_df.groupBy(
            F.lit("rollback").alias("action"), *MONTH_KEYS, "page_id"
        ).agg(F.count("*").alias("deleted"), F.lit(0).cast("bigint").alias("inserted"))
        table.delete(removed_df, ["page_id"], audit_df)
        return removed_df

    return dict(zip(TARGETS, _apply_to_targets(warehouse, roll_back_target)))


def write_compacted(rates: RateTables, warehouse: Warehouse) -> RateTables:
    """Write ``compacted_<name>`` and ``invalid_<name>`` for both targets, and return the former.

    The target tables are not modified. To promote a result, ``replace`` the target with it.
    """
    compacted = {f"compacted_{t.name}": compact(df, t) for t, df in rates.items()}
    invalid = {f"invalid_{t.name}": invalid_rows(df, t) for t, df in rates.items()}
    return dict(zip(rates, warehouse.publish(compacted | invalid)))
