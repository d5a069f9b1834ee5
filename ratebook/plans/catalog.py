"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratebook.plans.extraction import queries as extraction
from ratebook.plans.fetching import queries as fetching
from ratebook.plans.history import queries as history
from ratebook.plans.landed import queries as landed
from ratebook.plans.learning import queries as learning
from ratebook.plans.loading import queries as loading
from ratebook.plans.page_checks import queries as page_checks
from ratebook.plans.runs import queries as runs
from ratebook.plans.staging import queries as staging

SUBJECTS = (
    loading,
    landed,
    fetching,
    extraction,
    page_checks,
    staging,
    history,
    runs,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in SUBJECTS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
