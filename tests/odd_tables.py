"""Small input tables of edge-case rows. All content, including the dirty data, is synthetic.

Tables are skewed, with one hot key holding about a third of the rows. Rows are stored in random
order, and delivery batches do not follow arrival order.
"""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.schemas import INPUT_TABLES, INVOICE_FIELDS
from tests.support import make_arrow_table

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

INVOICE_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "r7-2",
    "R7-2 ",
    "R7-10",
    "-5",
    "A-B-000000000000000009",
]
INVOICE_IDS += [
    "📦-1",
    "📦-4",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}-1",
    "#1",
    "X-1234567890123456789",
]
DATES = [
    None,
    " ",
    "sin fecha",
    "2024-02-30",
    "2024-13-01",
    "05/01/24",
    "1000-01-01",
    "9999-12-31",
]
DATES += [
    "2024-01-05",
    "2024/3/9 10:30",
    "20240212",
    "20.01.2024",
    "Jan-05-2024",
    "1582-10-10",
]
CUSTOMER_IDS = [None, "", " nan ", "c-1", "C-2", "C-3 ", "C-4", "c-5", "0006", "K" * 51]
CUSTOMER_NAMES = [
    None,
    "",
    " ",
    "NaN",
    "Unknown",
    "Ana",
    f"{NBSP}ANA\t",
    "Anna",
    "José",
    f"Jose{ACUTE}",
]
CUSTOMER_NAMES += ["Жук", "📦 sa", "n" * 201, 'El "Sol", S.A.', "back\\slash"]
ITEMS = [None, " ", "nan", "NAN", "unknown", "Caño", "caño", "CANO"]
ITEMS += [' Tubo 2", largo ', "a\nb", "N/A"]
QUANTITIES = [
    None,
    "1",
    "2",
    "2.9",
    "-3",
    "dos",
    "1e1",
    "7790001234567",
    " 4 ",
    "0",
    "2000000000",
]
AMOUNTS = [
    None,
    "0",
    "$5",
    "5.00",
    "USD 50",
    "12,50",
    "0.125",
    "-7.5",
    "1e2",
    "(5)",
    "0.4",
]
AMOUNTS += ["9999999999.995", "99999999999.99", "2000000000000015", "5.01"]
STATUSES = [
    None,
    "",
    "paid",
    " PAGADO ",
    "paid ",
    "Pago",
    "pending",
    "Pendiente",
    "Refunded",
]
STATUSES += ["canceled", "x" * 51]
REMARKS = [None, None, None, "", " spaced ", "line\r\nbreak", '"', "#1", "\\", "ok ✔"]

START = datetime.datetime(2026, 1, 1)


def generate_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    date_rows = _generate_dates(rng)
    tables = {
        "raw_invoices": _generate_raw_invoices(rng),
        "invoice_csv": _generate_invoice_csv(rng),
        "dim_customer": _generate_customers(rng),
        "dim_product": [
            (3 * n, rng.choice([*ITEMS, "Caño "]), None) for n in range(1, 16)
        ],
        "dim_date": date_rows,
        "fact_sales": _generate_facts(rng, [row[0] for row in date_rows]),
        "customer_edits": _generate_edits(rng, [f"C-{n}" for n in range(1, 45)]),
        "product_edits": _generate_edits(rng, list(range(3, 90, 3))),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _skewed_choice(rng: random.Random, hot_key, other_keys: list):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _generate_invoice_id(rng: random.Random) -> str | None:
    return _skewed_choice(
        rng,
        "S/N",
        [*INVOICE_IDS, *[None] * 20, *(f"F-{n:03d}" for n in range(0, 300, 2))],
    )


def _generate_invoice_fields(rng: random.Random) -> tuple:
    return (
        _generate_invoice_id(rng),
        rng.choice(DATES),
        _skewed_choice(rng, "C-1", CUSTOMER_IDS),
        rng.choice(CUSTOMER_NAMES),
        _skewed_choice(rng, "Bolsa", ITEMS),
        rng.choice(QUANTITIES),
        rng.choice(AMOUNTS),
        rng.choice(AMOUNTS),
        rng.choice(STATUSES),
        rng.choice(REMARKS),
    )


def _generate_raw_invoices(rng: random.Random) -> list[tuple]:
    timestamps = (
        START + datetime.timedelta(days=rng.randrange(0, 90, 5)) for _ in range(400)
    )
    messages = [(sent_at, *_generate_invoice_fields(rng)) for sent_at in timestamps]
    messages += rng.choices(messages, k=150)
    row_ids = rng.sample(range(-1000, 2**40), len(messages))
    return [
        (row_id, rng.choice([1, 2, 5]), *message)
        for row_id, message in zip(row_ids, messages)
    ]


def _generate_invoice_csv(rng: random.Random) -> list[tuple]:
    def format_record(fields) -> str:
        texts = [field or "" for field in fields]
        must_quote = [
            text.startswith('"') or "," in text or "\n" in text for text in texts
        ]
        quoted_texts = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            quoted_text if needs_quotes or rng.random() < 0.2 else text
            for text, quoted_text, needs_quotes in zip(texts, quoted_texts, must_quote)
        )

    def generate_records(count: int, n_fields: int) -> list[str]:
        field_counts = rng.choices(
            [n_fields, n_fields - 2, n_fields + 1], [10, 1, 1], k=count
        )
        return [
            format_record((*_generate_invoice_fields(rng), "True")[:n])
            for n in field_counts
        ]

    header = ",".join(INVOICE_FIELDS)
    files = {
        "a.csv": [
            header,
            *generate_records(90, 10),
            "",
            header,
            *generate_records(30, 10),
        ],
        "B año+1%.csv": [
            f"{text}\r"
            for text in [BOM + header, *generate_records(20, 10), "", BOM + header]
        ],
        "_odd/header.csv": [
            "",
            '"invoice_id",Status,"two\nlines",qty,qty',
            *generate_records(20, 5),
        ],
        "header only.csv": [BOM, header],
        "blank.csv": ["", "\r"],
    }
    return [
        (name, 10 * n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts)
    ]


def _generate_customers(rng: random.Random) -> list[tuple]:
    ids = [*(f"C-{n}" for n in range(1, 30, 2)), "c-1", "K" * 51, ""]
    names = [
        *filter(None, CUSTOMER_NAMES),
        "",
        "an",
        "naa",
        "n" * 200,
        "📪 sa",
        "a",
        "b",
    ]
    return [
        (customer_id, rng.choice(names), rng.choice([None, START]))
        for customer_id in ids
    ]


def _generate_dates(rng: random.Random) -> list[tuple]:
    days = [
        datetime.date(2024, 1, 5) + datetime.timedelta(n)
        for n in rng.sample(range(760), 30)
    ]
    rows = [(int(day.strftime("%Y%m%d")), day, day.month, day.year) for day in days]
    return [*rows, (1, None, 3, 2024), (2, days[0], None, 2024), (3, days[1], 1, None)]


def _generate_facts(rng: random.Random, date_ids: list[int]) -> list[tuple]:
    totals = [
        None,
        *map(Decimal, ["0", "5", "5", "-7.50", "0.01", "1234.56", "100000000"]),
    ]
    load_times = [
        None,
        datetime.datetime(2025, 10, 1),
        datetime.datetime(2025, 3, 9, 2, 30, 0, 1),
    ]
    sales = [
        (
            _generate_invoice_id(rng),
            _skewed_choice(
                rng,
                "C-1",
                [None, "", "c-1", "K" * 51, *(f"C-{n}" for n in range(2, 20))],
            ),
            _skewed_choice(rng, 6, [None, 1000, *range(3, 36, 3)]),
            _skewed_choice(rng, date_ids[0], [None, 99, *date_ids]),
            rng.choice([None, 0, 1, -2, 2_000_000_000]),
            rng.choice(totals),
            rng.choice(STATUSES),
        )
        for _ in range(350)
    ]
    sales += rng.choices(sales, k=60)
    sale_ids = rng.sample(range(2**40), len(sales))
    return [
        (sale_id, *sale, rng.choice(load_times))
        for sale_id, sale in zip(sale_ids, sales)
    ]


def _generate_edits(rng: random.Random, keys: list) -> list[tuple]:
    operations = [None, "Delete", "delete", "delete", "rekey", "rekey", "rekey"]
    edits = [
        (n, START, rng.choice(operations), *rng.choices([None, *keys], k=2))
        for n in range(90)
    ]
    return edits + rng.choices(edits, k=10)
