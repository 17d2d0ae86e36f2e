"""Generate small source tables with frequent data quality issues of nearly every kind.

All ids, names and deliberately corrupted values are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random
from typing import Any

from earnspan.quality.rules import USE_CASES
from earnspan.sources.schemas import INVOICE_COLUMNS

HEADER = ",".join(INVOICE_COLUMNS)

BAD_DATES = ["", " ", "n/a", "2024-02-30", "0000-01-01", "2024-1-05"]
BAD_DATES += ["2024-01-05\n", "\t2024-01-05"]
BAD_AMOUNTS = [
    "",
    "USD 87.00",
    "87,00",
    "1e3",
    ".5",
    "5.",
    "1234567890123456",
    "٨٧",
    "87\n",
    "--1",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0.004",
    "0.005",
    "-0.005",
    "+12.345",
    " 87 ",
    "0.01",
    "007.50",
    "-0.01",
]
PRICES = [
    "87.00",
    "87",
    "34.00",
    "262.50",
    "1200.00",
    "108.75",
    "65.25",
    "-87.00",
    "-20.10",
]
COUNTRIES = [
    "Arven",
    "arven",
    "Arven ",
    "",
    "C\u00f4te",
    "Co\u0302te",
    "\uff5e",
    "\U0001f331",
]
NAMES = [
    "Plain",
    "",
    "NULL",
    'Say "hi", then',
    "back\\",
    " padded ",
    "a\nb",
    "a\r\nb",
    "#1",
    "学舎",
]


def generate_messy_tables(
    seed: int, n_invoices: int = 1500
) -> dict[str, list[dict[str, Any]]]:
    """Generate all seven tables, skewed to one customer, subscription, school and changed invoice."""
    return _MessyDataGenerator(seed, n_invoices).tables()


class _MessyDataGenerator:
    def __init__(self, seed: int, n_invoices: int) -> None:
        self.random = Random(seed)
        self.sizes = {
            "inv": n_invoices,
            "sub": n_invoices // 5,
            "cus": n_invoices // 10,
            "scl": n_invoices // 15,
            "prd": 6,
        }

    def tables(self) -> dict[str, list[dict[str, Any]]]:
        invoices = self.rows("inv", self.invoice)
        extremes = [
            {"billing_end_date": "2099-12-31"},
            {"billing_start_date": "1969-11-20", "billing_end_date": "1970-02-03"},
            {"amount_usd": "999999999999999.994"},
            {"amount_usd": "-999999999999999.995"},
        ]
        valid_period = {
            "billing_start_date": "2025-01-10",
            "billing_end_date": "2025-04-09",
        }
        invoices += [
            {**self.invoice(f"inv_x{i}"), **valid_period, **x}
            for i, x in enumerate(extremes)
        ]
        invoices += [
            {**row, "invoice_id": f"again_{i}"} for i, row in enumerate(invoices[:30])
        ]
        return {
            "invoices": invoices + [dict.fromkeys(INVOICE_COLUMNS)],
            "subscriptions": self.rows("sub", self.subscription),
            "customers": self.rows("cus", self.customer),
            "schools": self.rows("scl", self.school),
            "products": self.rows("prd", self.product) + [self.product("prd_5")],
            "invoice_changes": self.changes(),
            "invoice_csv_lines": self.lines(),
        }

    def rows(self, prefix: str, make_row) -> list[dict[str, Any]]:
        rows = [make_row(f"{prefix}_{i}") for i in range(self.sizes[prefix])]
        n_extra = max(1, len(rows) // 20)
        duplicates = self.random.choices(rows, k=n_extra)
        conflicts = [
            make_row(f"{prefix}_{self.random.randrange(1, len(rows))}")
            for _ in range(n_extra)
        ]
        return [
            *rows,
            *duplicates,
            *conflicts,
            make_row(None),
            make_row(None),
            make_row(""),
        ]

    def mostly(self, value: Any, *edge_cases: Any) -> Any:
        return (
            self.random.choice([None, *edge_cases])
            if self.random.random() < 0.06
            else value
        )

    def key(self, prefix: str) -> str | None:
        index = (
            0
            if self.random.random() < 0.3
            else self.random.randrange(self.sizes[prefix])
        )
        unmatched_keys = ["", "unknown", f"{prefix}_1 ", f"{prefix.upper()}_1"]
        return self.mostly(f"{prefix}_{index}", *unmatched_keys)

    def day(self) -> date:
        return date(2023, 11, 1) + timedelta(self.random.randrange(800))

    def written(self, day: date) -> str | None:
        return self.mostly(str(day), f" {day}  ", self.random.choice(BAD_DATES))

    def invoice(self, invoice_id: str | None) -> dict[str, Any]:
        start, choice = self.day(), self.random.choice
        duration_days = choice(
            [29, 30, 30, 30, 89, 90, 364, 365, 0, 1, 5, -1, -2, -40, 1096]
        )
        subscription_id = self.key("sub")
        # Most subscriptions keep one payer, so that customers do not all end up in one group.
        payer_id = f"cus_{Random(str(subscription_id)).randrange(self.sizes['cus'])}"
        return {
            "invoice_id": invoice_id,
            "customer_id": payer_id if self.random.random() < 0.9 else self.key("cus"),
            "subscription_id": subscription_id,
            "product_id": self.key("prd"),
            "invoice_date": self.written(
                start + timedelta(choice([0] * 9 + [-35, -1, 1, 400]))
            ),
            "billing_start_date": self.written(start),
            "billing_end_date": self.written(start + timedelta(duration_days)),
            "amount_usd": self.mostly(
                choice(PRICES * 4 + EDGE_CASE_AMOUNTS), choice(BAD_AMOUNTS)
            ),
        }

    def subscription(self, subscription_id: str | None) -> dict[str, Any]:
        choice = self.random.choice
        start = date(2024, 1, 1) + timedelta(60 * self.random.randrange(12))
        return {
            "subscription_id": subscription_id,
            "subscription_type": self.mostly("plan", "addon", ""),
            "school_id": self.key("scl"),
            "billing_method": self.mostly(choice(["credit_card", "wire"]), "voucher"),
            "status": self.mostly(
                choice(["active", "cancelled"]), "Active", "canceled", ""
            ),
            "start_date": self.written(start),
            "billed_until_date": self.written(
                start + timedelta(choice([59, 59, 119, 359, 0, -1]))
            ),
        }

    def customer(self, customer_id: str | None) -> dict[str, Any]:
        return {
            "customer_id": customer_id,
            "company_name": self.mostly(self.random.choice(NAMES)),
            "country": self.mostly(self.random.choice(COUNTRIES)),
            "default_billing_method": self.mostly("wire", "cash", ""),
        }

    def school(self, school_id: str | None) -> dict[str, Any]:
        return {
            "school_id": school_id,
            "school_name": self.mostly(self.random.choice(NAMES)),
            "use_case": self.mostly(self.random.choice(USE_CASES), "other", ""),
        }

    def product(self, product_id: str | None) -> dict[str, Any]:
        frequency = self.random.choice(
            ["monthly", "quarterly", "annual"] * 3 + ["Monthly", None]
        )
        return {
            "product_id": product_id,
            "product_name": self.random.choice(NAMES),
            "billing_frequency": frequency,
        }

    def changes(self) -> list[dict[str, Any]]:
        changes = []
        for change_id in self.random.sample(range(10**6), self.sizes["inv"] // 4):
            changed_at = datetime(2026, 1, 20) + timedelta(
                hours=18 * self.random.randrange(40)
            )
            delay = self.random.choice([-0.5, 2, 86400, 86400.000001, 1700000])
            changes.append(
                {
                    **self.invoice(self.key("inv") or f"new_{change_id % 9}"),
                    "change_id": change_id,
                    "changed_at": changed_at,
                    "received_at": changed_at + timedelta(seconds=delay),
                    "change_type": self.random.choice(
                        ["insert", "update", "delete", "Delete"]
                    ),
                }
            )
        return changes + self.random.choices(changes, k=len(changes) // 10)

    def lines(self) -> list[dict[str, Any]]:
        bom = "\N{BYTE ORDER MARK}"
        headers = [
            HEADER,
            f"{bom}{HEADER}\r",
            f"{HEADER}\r",
            f"{bom}{bom}{HEADER}",
            None,
        ]
        headers += [f"{HEADER}\r\r", HEADER.upper()]
        files = {
            f"file_{i}.csv": [
                header,
                *[self.line() for _ in range(self.sizes["inv"] // 20)],
            ]
            for i, header in enumerate(headers)
        }
        files["no_data.csv"] = [HEADER, "", "\r"]
        return [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for file_name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]

    def line(self) -> str:
        invoice_id = self.random.choice(
            [self.key("inv"), f"late_{self.random.randrange(60)}"]
        )
        fields = [
            (value or "").strip("\n") for value in self.invoice(invoice_id).values()
        ]
        fields[3] = (
            self.mostly(fields[3], '"a,b"', '"a ""b"""', '"open', 'in"side', '"a" ')
            or ""
        )
        if self.random.random() < 0.2:
            fields = ['"{}"'.format(field.replace('"', '""')) for field in fields]
        line = ",".join(fields)
        long_id = '"{}"'.format('x"",' * 20_000)
        edge_cases = [
            "",
            "# note",
            HEADER,
            f"{line},",
            line.partition(",")[2],
            f"{long_id},,,,,,,",
            "\r",
        ]
        return (self.mostly(line, *edge_cases) or "") + self.random.choice(["", "\r"])
