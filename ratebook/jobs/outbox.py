"""Mail queueing. The queue is owned by an external system, and queue errors never fail a load."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratebook.jobs.warehouse import OUTBOX, Warehouse
from ratebook.operators.mail import address_messages
from ratebook.scratch import materialize
from ratebook.sources.table import exclude_existing_keys

logger = logging.getLogger(__name__)

# The queue has no key, so each append records its run ids in a receipt for deduplication.
QUEUED_RUNS_SCHEMA = "run_id bigint"


class QueueReport(NamedTuple):
    """The number of messages queued, with the error message in ``problem`` if queueing failed."""

    queued: int
    problem: str | None = None


def queue_messages(
    df: DataFrame, sources_df: DataFrame, warehouse: Warehouse
) -> QueueReport:
    """Queue each run's message once if its source enables mail. A missing queue is not created."""
    try:
        outbox = warehouse.table(OUTBOX)
        if not outbox.exists():
            return _report_queue_failure("the mail queue does not exist")
        queued_df = outbox.receipts(QUEUED_RUNS_SCHEMA)
        pending_df = (
            df
            if queued_df.isEmpty()
            else exclude_existing_keys(df, queued_df, ["run_id"])
        )
        mail_df = materialize(address_messages(pending_df, sources_df))
        return QueueReport(
            outbox.append(mail_df.drop("run_id"), mail_df.select("run_id"))
        )
    except Exception as error:
        return _report_queue_failure(f"{type(error).__name__}: {error}")


def _report_queue_failure(reason: str) -> QueueReport:
    logger.warning("No mail was queued: %s", reason)
    return QueueReport(0, reason)
