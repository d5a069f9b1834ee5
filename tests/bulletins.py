"""Test data factories for bulletin pages and related rows."""

from datetime import datetime, timedelta

MAXIMUM_RATES = (("Consumo", "16,77"), ("Vivienda", "10,40"))
REFERENCE_RATES = (("Consumo", "15,99"), ("Vivienda", "9,85"))
TERM_PAIRS = ("POR PLAZO", "Plazo 30-60", "5,10", "Plazo 361 y más", "8,35")
OTHER_PAIRS = ("OTRAS", "Tasa Legal", "8,50")


def table(records):
    """Build an HTML table with one row per ``(key, *values)`` record."""
    rows = (
        f'<tr><td colspan="3">{key}</td>'
        + "".join(f"<td>{value}</td>" for value in values)
        + "</tr>"
        for key, *values in records
    )
    return f"<table>{''.join(rows)}</table>"


def make_bulletin(
    heading="Junio 2025",
    maximum=MAXIMUM_RATES,
    reference=REFERENCE_RATES,
    terms=TERM_PAIRS,
    others=OTHER_PAIRS,
    header=("Segmento", "% anual"),
    shift=0,
):
    """Build bulletin HTML in the standard layout, with ``shift`` extra rows before each header."""
    titles = [("Título",)] * (2 + shift)
    notes = [("Nota",)] * (16 - len(reference))
    first_table = [(heading,), *titles, header, ("",), *maximum]
    second_table = [
        ("Promedios",),
        ("",),
        *titles,
        header,
        ("",),
        *reference[:16],
        *notes,
    ]
    second_table += [terms, others, *reference[16:]]
    return f"<html><body>{table(first_table)}{table(second_table)}</body></html>"


def fetched_at(offset_minutes):
    """Return a fetch timestamp ``offset_minutes`` after a fixed base time."""
    return datetime(2025, 7, 1) + timedelta(minutes=offset_minutes)


def page(page_id, html, source_id=1, at=None):
    """Build a ``bulletin_pages`` row. By default, the fetch time increases with ``page_id``."""
    return (
        page_id,
        source_id,
        f"https://host.example/{source_id}",
        at or fetched_at(page_id),
        html,
    )


def make_response(
    poll_id, attempt=1, payload=None, status=200, source_id=1, **overrides
):
    """Build a ``fetch_responses`` row."""
    return {
        "poll_id": poll_id,
        "attempt": attempt,
        "source_id": source_id,
        "url": f"https://host.example/{source_id}",
        "requested_at": fetched_at(poll_id) + timedelta(seconds=attempt),
        "user_agent": "test",
        "http_status": status,
        "payload": payload,
        **overrides,
    }


def make_segment_rate_row(
    periodo, source_id=1, label="CONSUMO", rates=(16.0, 15.0), at=None, page_id=0
):
    """Build a ``stored_segment_rates`` row."""
    return source_id, page_id, label, *rates, periodo, at or datetime(2025, 6, 1)


def make_other_rate_row(
    periodo, source_id=1, label="TASA LEGAL", rate=8.0, at=None, page_id=0
):
    """Build a ``stored_other_rates`` row."""
    return (
        source_id,
        page_id,
        label,
        rate,
        "OTRAS TASAS",
        periodo,
        at or datetime(2025, 6, 1),
    )
