"""Generator for a small, adversarial lending dataset that conforms to the raw schemas. All values are synthetic.

IDs are drawn from small ranges so that duplicates, conflicts and orphan records are common. One customer,
one application, one loan, one installment and one agency file have enough rows to be treated as hot keys.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from loanstrata.sources.raw import AGENCY_LINES, LOSS_LEDGER
from loanstrata.tables import APPLICATIONS, CUSTOMERS, DISBURSEMENTS, INSTALLMENTS

BAD_DATES = [
    None,
    "",
    " ",
    "2025-2-3",
    "2025-02-30",
    "31/02/2025",
    "14/05/2025",
    " 2025-03-01",
    "2025-03-1 ",
    "2025-03-01 10:00:00",
    "2025-03-01\n",
    "2025-03-1T",
    "+202-03-01",
    "2025",
    "no date",
]
EDGE_DATES = [
    "2026-01-14",
    "2026-01-15",
    "2026-01-16",
    "2025-12-16",
    "2025-12-31",
    "2026-03-14",
    "2024-02-29",
    "2019-06-30",
    "2031-01-01",
]
EDGE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-12.5",
    " 75.25 ",
    "1.250E+04",
    "1250,00",
    "NaN",
    "nan",
    "Infinity",
    "-Infinity",
    "+Infinity",
    "inf",
    "1d",
    "0x1p3",
    "\t5",
    "5\n",
    ".5",
    "5.",
    "+7",
    "1e",
    "1 2",
    "n/a",
]
EDGE_INTEGERS = [
    None,
    "",
    "12.7",
    " 12 ",
    "+6",
    "-1",
    "0",
    "007",
    "2147483647",
    "2147483648",
    "1e1",
    "\t9",
    "tbd",
]
EDGE_LABELS = [
    None,
    "",
    "  ",
    "\u00a0",
    "ALL",
    "UNKNOWN",
    "cash ",
    "R\u00edo",
    "Ri\u0301o",
    'a, "b" \\',
    "two\nlines",
    "\uffee",
    "\U0001f4b0",
    "#1",
]
EDGE_LINES = [
    "",
    "   ",
    "\r",
    " \r",
    "\r\r",
    ",",
    '"',
    '""',
    'a"b',
    '"a"b',
    '"a""',
    '"a" ,b',
    "\ufeffx,y",
    '"a\nb",c',
]


class AdversarialDataGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of every raw table, keyed by table name."""
        generators = {
            CUSTOMERS: (self._customer, 400, 6000),
            APPLICATIONS: (self._application, 7000, 9000),
            DISBURSEMENTS: (self._disbursement, 7000, 900),
            INSTALLMENTS: (self._installment, 16000, 7000),
        }
        tables = {AGENCY_LINES: self._agency_lines()}
        for spec, (make_row, n_extract_rows, n_feed_rows) in generators.items():
            tables[spec.name] = self._with_copies(
                [make_row() for _ in range(n_extract_rows)]
            )
            feed_rows = [
                row
                for row in (make_row(for_feed=True) for _ in range(n_feed_rows))
                if row[0] is not None
            ]
            tables[spec.feed] = self._with_copies(
                [self._change(n) + row for n, row in enumerate(feed_rows)]
            )
        tables[LOSS_LEDGER] = self._with_copies(
            [self._ledger_entry(entry_id) for entry_id in range(6000)]
        )
        return tables

    def _mostly(self, default, edge_cases, edge_case_rate=0.12):
        return (
            self._random.choice(edge_cases)
            if self._random.random() < edge_case_rate
            else default
        )

    def _id(self, prefix: str, cardinality: int, hot_share: float = 0.0):
        valid_id = f"{prefix}{self._random.randrange(cardinality)}"
        if self._random.random() < hot_share:
            return f"{prefix}-hot"
        return self._mostly(
            valid_id, [None, "", valid_id.lower(), f"{valid_id} "], 0.04
        )

    def _date(self, start_date=date(2023, 10, 1), days=900):
        valid_date = str(start_date + timedelta(days=self._random.randrange(days)))
        return self._mostly(self._mostly(valid_date, EDGE_DATES), BAD_DATES)

    def _amount(self, upper_bound: int):
        return self._mostly(
            f"{self._random.randrange(4 * upper_bound) / 4:.2f}", EDGE_AMOUNTS
        )

    def _integer(self, min_value: int, max_value: int):
        return self._mostly(
            str(self._random.randint(min_value, max_value)), EDGE_INTEGERS
        )

    def _label(self, *valid_labels: str):
        return self._mostly(self._random.choice(valid_labels), EDGE_LABELS, 0.06)

    def _customer(self, for_feed=False):
        customer_id = (
            self._id("C", 420, hot_share=0.6)
            if for_feed
            else self._id("C", 300, hot_share=0.01)
        )
        birth_date = self._date(date(1940, 1, 1), 25000)
        return (
            customer_id,
            self._date(),
            birth_date,
            self._label("North", "South"),
            self._label("BASIC", "ELITE"),
        )

    def _application(self, for_feed=False):
        statuses = (
            ("APPROVED", "REJECTED", *["PENDING"] * 5)
            if for_feed
            else ("APPROVED", "REJECTED", "PENDING")
        )
        return (
            self._id("A", 5000 if for_feed else 4000, hot_share=0.002),
            self._id("C", 450, hot_share=0.5),
            self._date(),
            self._label("CASH", "CARD"),
            self._label("MOBILE", "BRANCH"),
            self._amount(3000),
            self._integer(1, 4),
            self._integer(280, 970),
            self._label(*statuses),
        )

    def _disbursement(self, for_feed=False):
        disbursement_id = self._id(
            "D", 4500 if for_feed else 4000, hot_share=0.0 if for_feed else 0.001
        )
        if disbursement_id == "D-hot":
            return disbursement_id, "A-hot", "2023-09-01", "900000", "0.5", "3"
        application_id = self._id("A", 5000, hot_share=0.45)
        return (
            disbursement_id,
            application_id,
            self._date(),
            self._amount(1500),
            self._amount(2),
            self._integer(1, 4),
        )

    def _installment(self, for_feed=False):
        due_date = self._date()
        days_late = self._random.choice([-40, -1, 0, 0, 0, 1, 29, 30, 31, 32, 100])
        is_valid_date = due_date not in BAD_DATES
        paid_at = (
            str(date.fromisoformat(due_date) + timedelta(days=days_late))
            if is_valid_date
            else self._date()
        )
        return (
            (
                self._id("I", 15000, hot_share=0.01)
                if for_feed
                else self._id("I", 12000, hot_share=0.25)
            ),
            self._id("D", self._mostly(1200, [4600]), hot_share=0.45),
            self._mostly(self._integer(1, 4), ["63", "64", "65", "128"], 0.05),
            due_date,
            self._amount(500),
            self._mostly(paid_at, [None, self._date()], 0.35),
            self._amount(500),
        )

    def _ledger_entry(self, entry_id: int):
        disbursement_id = self._id("D", 4600, hot_share=0.45)
        return (
            entry_id,
            disbursement_id,
            self._label("WRITE_OFF", "RECOVERY"),
            self._date(),
            self._amount(500),
        )

    def _change(self, sequence_no: int):
        """Generate change feed metadata. A six-hour grid makes timestamp ties and exact whole-day gaps common."""
        batch_index, batch_no = self._random.choice(list(enumerate([-2, 0, 7])))
        hours = 6 * self._mostly(
            self._random.randrange(56 * batch_index, 56 * batch_index + 57),
            range(56 * batch_index + 1),
            0.2,
        )
        jitter_us = self._mostly(
            0, [1, 999_999, self._random.randrange(6 * 3600 * 10**6)], 0.6
        )
        return (
            sequence_no,
            batch_no,
            datetime(2026, 2, 1) + timedelta(hours=hours, microseconds=-jitter_us),
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10)
        self._random.shuffle(rows)
        return rows

    def _csv_line(self, values) -> str:
        texts = [value or "" for value in values]
        quote_all = self._random.random() < 0.2
        fields = [
            '"' + t.replace('"', '""') + '"' if quote_all or "," in t or '"' in t else t
            for t in texts
        ]
        return ",".join(fields) + self._random.choice(["", "\r"])

    def _agency_lines(self) -> list[tuple]:
        columns = list(APPLICATIONS.columns)
        layouts = [
            columns,
            columns[::-1],
            columns[:-1],
            [*columns, "note"],
            ["status", *columns],
            ["", "product ", *columns[4:]],
        ]
        applications = [dict(zip(columns, self._application())) for _ in range(500)]
        lines = []
        for file_no in range(60):
            file_columns = self._mostly(columns, layouts, 0.5) if file_no else columns
            header = self._random.choice(["", "\ufeff"]) + self._csv_line(file_columns)
            file_lines = {
                1: (
                    self._mostly(header, [None, "\ufeff \r", '"application_id'], 0.2)
                    if file_no
                    else header
                )
            }
            for line_number in [
                0,
                *range(2, self._random.randrange(20) if file_no else 3500),
            ]:
                record = self._random.choice(applications)
                line = self._csv_line(record.get(name, "x") for name in file_columns)
                file_lines[line_number] = self._mostly(
                    line, [line[: len(line) // 2], f"x,{line}", *EDGE_LINES], 0.2
                )
            lines += [
                (f"file {file_no}.csv", number, text)
                for number, text in file_lines.items()
                if text is not None
            ]
        self._random.shuffle(lines)
        return lines
