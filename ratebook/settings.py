"""The settings of a deployment, read from a TOML file. See ``settings.example.toml``."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from ratebook.jobs.warehouse import Warehouse
from ratebook.layout import STANDARD_LAYOUT, Layout, Positions
from ratebook.operators.gate import DEFAULT_BASE_PERIOD
from ratebook.sources.jdbc_table import Database
from ratebook.sources.web import DEFAULT_POLICY, FetchPolicy

Section = Mapping[str, Any]


@dataclass(frozen=True)
class Settings:
    """Configuration for the polling cycle.

    Attributes:
        data_dir: the directory containing ``rate_sources`` and any historical seed data.
        output_dir: the warehouse directory.
        base_period: the initial watermark for a source with no stored rows or base period.
        fetch: the HTTP request policy for fetching pages.
        layout: the expected page layout.
        database: ``Database`` arguments for the rate tables, if they are stored in a database.
        mail_database: ``Database`` arguments for the mail queue, if it is stored separately.
        column_names: per-table mappings from job column names to an existing table's column names.
    """

    data_dir: str
    output_dir: str
    base_period: int = DEFAULT_BASE_PERIOD
    fetch: FetchPolicy = DEFAULT_POLICY
    layout: Layout = STANDARD_LAYOUT
    database: Section | None = field(default=None, repr=False)
    mail_database: Section | None = field(default=None, repr=False)
    column_names: Section = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> "Settings":
        """Read a settings file. A missing or unknown setting raises ``ValueError``."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        fetch, layout = (
            _lists_to_tuples(config.pop(section, {})) for section in ("fetch", "layout")
        )
        try:
            positions = Positions(**layout.pop("positions", {}))
            return cls(
                **config, fetch=FetchPolicy(**fetch), layout=Layout(positions, **layout)
            )
        except TypeError as error:
            raise ValueError(f"Bad settings in {path}: {error}") from error

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Build a warehouse from these settings."""
        rates_db, mail_db = (
            _database(spark, section) for section in (self.database, self.mail_database)
        )
        return Warehouse(spark, self.output_dir, rates_db, mail_db, self.column_names)


def _lists_to_tuples(section: Section) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in section.items()
    }


def _database(spark: SparkSession, section: Section | None) -> Database | None:
    """Build a database, expanding ``${NAME}`` env vars in properties to avoid storing passwords."""
    if section is None:
        return None
    properties = {
        name: Template(value).substitute(os.environ)
        for name, value in section.get("properties", {}).items()
    }
    return Database(spark, **{**section, "properties": properties})
