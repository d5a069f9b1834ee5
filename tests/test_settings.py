"""Tests for the settings file and the polling cycle it configures. All passwords are fake."""

import logging
import re
from pathlib import Path

import pytest

from ratebook.jobs.poll import run_cycle
from ratebook.layout import STANDARD_LAYOUT
from ratebook.settings import Settings
from ratebook.sources.database import private_database
from ratebook.sources.web import DEFAULT_POLICY
from tests.bulletins import make_bulletin
from tests.helpers import create_mail_queue, collect_sorted_rows, write_tables

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


@pytest.fixture
def read_settings(tmp_path):
    """Return a settings loader configured with one working source and one that returns 404."""
    sources = [
        {
            "source_id": source_id,
            "url": f"https://host.example/{path}",
            "notificar": True,
        }
        for source_id, path in enumerate(["rates", "gone"])
    ]
    data_dir = write_tables(tmp_path / "data", rate_sources=sources)

    def read(sections):
        path = tmp_path / "settings.toml"
        path.write_text(
            f'data_dir = "{data_dir}"\noutput_dir = "{tmp_path}/out"\n{sections}'
        )
        return Settings.read(str(path))

    return read


def make_stub_transport(html):
    return lambda url, *_: (
        (404, None, b"") if "gone" in url else (200, None, html.encode())
    )


def test_example_settings_match_defaults_and_do_not_expose_password(spark, monkeypatch):
    settings = Settings.read(str(EXAMPLE_SETTINGS_PATH))
    assert (settings.fetch, settings.layout) == (DEFAULT_POLICY, STANDARD_LAYOUT)
    monkeypatch.setenv("RATES_DB_PASSWORD", "not-a-real-one")
    warehouse = settings.warehouse(spark)
    assert warehouse.database.properties["password"] == "not-a-real-one"
    assert "not-a-real-one" not in repr(warehouse) + repr(settings)


@pytest.mark.parametrize("section", ["", "[fetch]", "[layout]", "[layout.positions]"])
def test_rejects_unknown_setting(spark, read_settings, section):
    with pytest.raises(ValueError, match="misspelt"):
        read_settings(f"{section}\nmisspelt = 1")


def test_cycle_applies_settings_and_logs_summary_last(spark, read_settings, caplog):
    caplog.set_level(logging.INFO, "ratebook")
    with private_database(spark) as rates_db, private_database(spark) as mail_db:
        create_mail_queue(mail_db, "CORREOS")
        settings = read_settings(f"""
            fetch.max_attempts = 1
            layout.months = ["january", "february"]
            [layout.positions]
            maximum_header = 4
            reference_header = 5
            term_pairs = 23
            other_pairs = 24
            [database]
            url = "{rates_db.url}"
            schema = "staging"
            table_names.segment_rates = "TOPES"
            [mail_database]
            url = "{mail_db.url}"
            table_names.mail_outbox = "CORREOS"
            """)
        transport = make_stub_transport(make_bulletin("February 2025", shift=1))
        for expected_appended in (2, 0):
            outcomes_df = run_cycle(spark, settings, transport)
            actual = collect_sorted_rows(
                outcomes_df, "source_id", "failure", "segment_rows"
            )
            assert actual == [(0, None, expected_appended), (1, "fetch_failed", 0)]
        assert rates_db.numbers("SELECT COUNT(*), MAX(PERIODO) FROM STAGING.TOPES") == [
            2,
            202502,
        ]
        assert mail_db.numbers("SELECT COUNT(*) FROM CORREOS") == [3]

    summaries = [
        message for message in caplog.messages if message.startswith("[RESUMEN]")
    ]
    detail = "1 of 2 polls failed"
    assert summaries[-1] == caplog.messages[-1]
    assert [
        re.sub(r"\d\d:\d\d:\d\d", "T", line).split(" | ")[1:] for line in summaries
    ] == [
        ["ERROR", tables, f"procesados=5 cargados={n} descartados={5 - n}", "T", detail]
        for tables, n in [("segment_rates, other_rates", 5), ("NINGUNA", 0)]
    ]


def test_unreachable_target_database_is_reported_before_raising(
    spark, read_settings, caplog
):
    caplog.set_level(logging.INFO, "ratebook")
    with private_database(spark) as mail_db:
        create_mail_queue(mail_db, "MAIL_OUTBOX")
        urls = (
            f'database.url = "jdbc:unknown:rates"\nmail_database.url = "{mail_db.url}"'
        )
        with pytest.raises(Exception, match="No suitable driver"):
            run_cycle(
                spark,
                read_settings(f"fetch.max_attempts = 1\n{urls}"),
                make_stub_transport(make_bulletin()),
            )
        alert_query = (
            "SELECT COUNT(*) FROM MAIL_OUTBOX WHERE CUERPO_CORREO LIKE '%load_failed%'"
        )
        assert mail_db.numbers(alert_query) == [1]
    assert caplog.messages[-1].startswith(
        "[RESUMEN] | ERROR | NINGUNA | procesados=5 cargados=0"
    )


def test_unreachable_mail_queue_does_not_fail_cycle(spark, read_settings, caplog):
    settings = read_settings(
        'fetch.max_attempts = 1\nmail_database.url = "jdbc:unknown:queue"'
    )
    outcomes_df = run_cycle(spark, settings, make_stub_transport(make_bulletin()))
    assert collect_sorted_rows(outcomes_df, "segment_rows") == [(0,), (2,)]
    assert "No mail was queued" in caplog.text
