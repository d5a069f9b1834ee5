"""Small input tables containing nulls, ties, duplicates and extreme values.

All data is synthetic, including the identity numbers and the corrupted text.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.bulletins import make_bulletin, page, make_response

SOURCES = [1, 1, 1, 2, 3, 4, 5, 6, -7]
SEGMENTS = [
    "CONSUMO",
    "CONSUMO¹",
    "CONSUM",
    "CONSUN",
    "CRÉDITO",
    "CREDITO",
    "CAJA",
    "CASA",
    "",
    "12",
]
TERMS = [
    "PLAZO 15-45",
    "PLAZO 015",
    "PLAZO 76-150",
    "PLAZO 541 Y MÁS",
    "PLAZO 123456",
    "TASA",
    "2.5",
]
RATES = [
    5.5,
    5.5,
    7.25,
    9.125,
    12.34567,
    933.0,
    9335.0,
    0.0,
    -3.5,
    1e8,
    99999999.99999999,
    3e15,
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
PERIODS = [202311, 202312, 202401, 202402, 202405, 202411, 202412, 202501]
EDGE_CASE_PERIODS = [None, 0, 200, -5, 2403, 202400, 202413, 189912, 204209]
HEADINGS = [
    "Noviembre 2024",
    "DICIEMBRE 2024",
    "Enero 2025",
    "Márzo&nbsp;2025",
    "Mayo 2025",
]
EDGE_CASE_HEADINGS = [
    "Setiembre 2024",
    "Junio 25",
    "Junio de 2025",
    "Junio abc",
    "Mayo 2052",
    "",
]
LOG_LINES = [
    None,
    "",
    "  ",
    "Traceback (most recent call last):\r",
    "a | b",
    "2024-09-08 00:30:00 | INFO     | job | Respuesta de 512 caracteres",
    "2024-02-30 10:00:00 |  WARNING | job | a | b\r",
    "2024-09-08 00:30:00 | INFO | job",
    "2024-09-08 00:30:00 |  |  | ",
    "[RESUMEN]",
    "[RESUMEN] | OK",
    "[RESUMEN] | ERROR [RESUMEN] |\tOK  | A,   B | "
    + "procesados=9 cargados=7 descartados=2 | 00:00:03\r",
    "x [RESUMEN] | OK | NINGUNA | cargados=? cargados=1234567890 cargados=12 | 00:00:01",
    "[RESUMEN] | ERROR | NINGUNA | cargados=0 | 00:00:09 | 1. a | 'b'  c",
]


class EdgeCaseTableGenerator:
    """Generate all input tables from a single seeded random number generator."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, typical_values, edge_cases):
        return self.pick(edge_cases if self.random.random() < 0.12 else typical_values)

    def time(self):
        """Sample a timestamp from a small set to force ties. Some do not exist in the test session's time zone."""
        day = datetime(2024, 9, 8) + timedelta(
            days=self.pick([-60, 0, 0, 1, 25, 60, 200])
        )
        hours = self.pick([0, 0.5, 6, 12, 18.5])
        micros = self.pick([0, 0, 0, 1, 999999])
        return day + timedelta(hours=hours, microseconds=micros)

    def repeated(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 2)
        )
        self.random.shuffle(rows)
        return rows

    def html(self):
        def generate_rates():
            names = [
                "Consumo*",
                "consumo",
                "Crédito",
                "Credito 1",
                "a / b",
                "Straße",
                "",
                "¹",
            ]
            values = ["9,33", "9,33", "8,125"], [
                "9.33",
                "n.d.",
                "",
                "1e400",
                "-0,5",
                ",75",
                "30d",
            ]
            return [
                (self.pick(names), self.mostly(*values))
                for _ in range(self.pick([0, 3, 6]))
            ]

        edge_case_pairs = [
            ("",),
            ("Plazo", "1", "2", "3"),
            ("x", "Plazo", "Plazo", "Tasa", "Tasa"),
        ]
        html = make_bulletin(
            self.mostly(HEADINGS, EDGE_CASE_HEADINGS),
            generate_rates(),
            generate_rates(),
            self.mostly(
                [("P", "Plazo 30", "0,125", "", "Plazo 90", "8,345", "Plazo")],
                edge_case_pairs,
            ),
            self.mostly([("O", "nota", "Tasa Máx.", "9,5")], edge_case_pairs),
            self.mostly(
                [("Segmento", "% anual")],
                [("Valor1", "% anual", "Valor2", "3"), ("x",)],
            ),
            self.mostly([0], [1, 1, 2]),
        )
        mojibake = html.encode().decode("latin-1")
        invalid_colspan = html.replace('"3"', '"3px"', 1)
        truncated = html[: html.index("</table>")]
        return self.mostly(
            [html],
            [
                None,
                "",
                mojibake,
                invalid_colspan,
                truncated,
                html.replace("</td>", "", 9),
            ],
        )

    def rate_sources(self):
        base_periods = [None, 201912, 202412]
        return [
            (
                source_id,
                "https://host.example/",
                self.pick(base_periods),
                notify,
                None,
                " A@x.example &b&",
            )
            for source_id, notify in [
                (1, True),
                (2, False),
                (3, None),
                (4, True),
                (9, True),
            ]
        ]

    def bulletin_pages(self):
        return self.repeated(
            [
                page(page_id, self.html(), self.pick(SOURCES), self.time())
                for page_id in range(200)
            ]
        )

    def fetch_responses(self):
        urls = [
            "https://A.example/x",
            "http://a.example:8080",
            "https://b.example?u=c://d",
            "nowhere",
        ]

        def generate_payload():
            encoded = (self.html() or "").encode(
                self.pick(["utf-8", "utf-8-sig", "latin-1"])
            )
            return self.mostly(
                [encoded], [None, b"", b"\xef\xbb\xbf", b"\xed\xa0\x80", b"a\xc3"]
            )

        rows = [
            make_response(
                poll_id,
                attempt,
                generate_payload(),
                self.pick([200, 200, 399, 400, 429, None]),
                self.pick(SOURCES),
                url=self.pick(urls),
                requested_at=self.time(),
                error_text=self.mostly([None], ["", "reset"]),
                elapsed_ms=self.pick([None, -1, 0, 40, 40, 900, 70000, 2**31 - 1]),
            )
            for poll_id in range(70)
            for attempt in self.random.sample(range(1, 7), self.pick([1, 2, 5]))
        ]
        return self.repeated(rows)

    def _stored(self, labels, generate_values):
        rows = []
        for page_id in range(110):
            source_id = self.pick(SOURCES)
            period = self.mostly(PERIODS, EDGE_CASE_PERIODS)
            timestamp = self.time()
            for _ in range(self.pick([1, 4, 7])):
                rows.append(
                    (
                        source_id,
                        page_id,
                        self.mostly(labels, [None]),
                        *generate_values(),
                        period,
                        timestamp,
                    )
                )
        return rows

    def stored_segment_rates(self):
        rows = self._stored(
            SEGMENTS, lambda: [self.mostly(RATES, MISSING_VALUES) for _ in range(2)]
        )
        cross_source_duplicates = [
            (source_id, 900, label, 9.0, float(period), period, datetime(2024, 1, 1))
            for period, source_ids in {
                202001: (2, 3),
                202002: (3, 5),
                202003: (5, -7),
            }.items()
            for source_id in source_ids
            for label in ("A", "B", "C" * 4001)
        ]
        return self.repeated(rows + cross_source_duplicates)

    def stored_other_rates(self):
        categories = [None, "", "OTRAS TASAS"]
        return self.repeated(
            self._stored(
                TERMS,
                lambda: [self.mostly(RATES, MISSING_VALUES), self.pick(categories)],
            )
        )

    def scrape_runs(self):
        launchers = ["service", "shell"], ["manual"]
        return [
            (
                run_id,
                self.pick(SOURCES),
                self.mostly(*launchers),
                self.time(),
                self.mostly([self.time()], [None]),
            )
            for run_id in range(200)
        ]

    def _steps(self, n_runs):
        run_ids = self.random.sample(range(210), n_runs)
        return [
            (run_id, seq)
            for run_id in run_ids
            for seq in self.random.sample(range(12), self.pick([1, 3]))
        ]

    def run_loads(self):
        table_names = ["segment_rates", "other_rates", "elsewhere"]
        counts = [None, 0, 1, 4, -2, 1234567]
        rows = [
            (
                *step,
                self.random.randrange(120),
                self.pick(table_names),
                self.mostly(PERIODS, EDGE_CASE_PERIODS),
            )
            + (self.pick(counts), self.pick(counts))
            for step in self._steps(90)
        ]
        return self.repeated(rows)

    def run_errors(self):
        messages = [
            None,
            "",
            " a\tb ",
            "fila 4 de /tmp/x",
            "<td>\"x\" & 'y'</td> | z\n%s",
            "📈" * 600,
        ]
        error_types = [None, "", "ValueError"]
        return self.repeated(
            [
                (*step, self.pick(error_types), self.pick(messages))
                for step in self._steps(60)
            ]
        )

    def run_log_lines(self):
        line_numbers = [*range(1, 9), 16383, 16384, 40000, 2**40]
        return self.repeated(
            [
                (run_id, line_no, self.pick(LOG_LINES))
                for run_id in self.random.sample(range(210), 170)
                for line_no in self.random.sample(
                    line_numbers, self.pick([1, 2, 7, 11])
                )
            ]
        )

    def mail_outbox(self):
        recipients = [None, "", "&", "a& A &b", " B&c&"]
        rows = [
            (
                "x",
                self.pick(recipients),
                None,
                "y",
                self.pick([None, 0, 1]),
                self.pick([None, self.time()]),
            )
            for _ in range(30)
        ]
        return self.repeated(rows)

    def staged_loans(self):
        values_by_column = {
            "source_id": SOURCES,
            "ruc_entidad": [9900000000001, -5],
            "cedula_titular": ["0012", "1" * 25, ""],
            "estructura": [1, 8],
            "segmento": ["consumo*", " Crédito ", "credito", "***", "Straße"],
            "fecha_concesion": [date(2019, 1, 1), date(2024, 1, 31), date(2024, 9, 8)],
            "fecha_carga": [
                "2024-09-08 00:30:00",
                "2024-02-30 00:00:00",
                "2024-1-5 1:00:00",
                "ayer",
            ],
            "cuotas": [0, 255],
            "dias_mora": [-1, 1],
            "oficina": [32768],
            "saldo_centavos": [-(2**63), 7],
            "monto": [123456789.125, 0.0005, -2.0005, 1.00049, math.inf],
            "tasa_pactada": [5.5, 7.255, 30.5, math.nan, -math.inf],
            "comision": [Decimal("-24.5"), Decimal("0.125")],
            "glosa": ["a\u00a0\u2003b / c", "é" * 4001, "e\u0301\x1f"],
            "vigente": [True],
            "garantias": [[], ["a  b", None]],
        }
        rows = [
            {"loan_id": loan_id}
            | {
                name: self.mostly(values, [None])
                for name, values in values_by_column.items()
            }
            for loan_id in range(150)
        ]
        return self.repeated(rows)

    def foreign_responses(self):
        payloads = [None, b"", b"\xff", "ставка".encode("koi8-r"), "金利".encode()]
        url = "https://host.example/"
        timestamp = datetime(2024, 9, 8)
        return [
            (n, 1, url, timestamp, None, payload) for n, payload in enumerate(payloads)
        ] * 2

    def documents(self):
        return [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([None, "", "Año", "금리"])
        ]
