"""Generate small raw tables of edge-case values, skewed so one key has a third of the rows.

All names, addresses and malformed values are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime

from starclean.operators.columns import data_columns
from starclean.sources.tables import FEED_SCHEMAS, ORDER_FIELDS

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

TEXTS = [
    *(
        None,
        "",
        " \t",
        "nan",
        " None\xa0",
        "NONE",
        "Unknown",
        "unknown",
        "North",
        " north ",
    ),
    *(
        "wi-fi  box 2gb",
        "chef's\nknife",
        'é"È,\\',
        f"{IDEOGRAPHIC_SPACE}ร้านA b",
        "Zebra",
        "x" * 3000,
    ),
    *("\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"),
]
NUMBERS = [
    *(
        "1",
        "2",
        "3",
        "20",
        "0.25",
        "19.99",
        "50",
        "0.5",
        "2.5",
        "100",
        "892.905",
        " 4\xa0",
    ),
    *(
        None,
        "",
        "0",
        "-3",
        "21",
        "120",
        "+2",
        ".75",
        "5.",
        "5e-2",
        "1E1",
        "0.9996",
        "0.000001",
    ),
    *("nan", "inf", "1d", "10%", "1,000", "1000000000", "๑", "1.2.3"),
]
PRICES = ["฿1,250.50", "19.99", " 7 ฿", "-3.5", "0.005", None, "฿", "TBC", ""]
DATES = [
    *("2026-03-08", "2026/3/9", "02/03/2026", "03/09/2026", "12/12/2026", "25/02/2026"),
    *(
        "02-25-2026",
        "Mar 5, 2026",
        "5-mAR-2026 9:05",
        " 2026-03-08T02:30\t",
        "9/3/2026 0:00:01",
    ),
    *(
        "2026-03-10 00:00:00",
        "2026-03-10 00:00:00.000001",
        "29/02/2024",
        "0001-01-01",
        "1/1/2569",
    ),
    *(
        None,
        "",
        "  ",
        "1234",
        "31/02/2026",
        "2026-13-01",
        "2026-03-08 24:00",
        "2026-03-08T10:00Z",
    ),
]
LABELS = [
    *(
        None,
        "",
        "M",
        " male ",
        "หญิง",
        "Unknown",
        "Completed",
        "DONE\t",
        "cancel",
        "Returned",
    ),
    *("Credit Card", "bank account", "โอนเงิน", "COD", "cash", " prompt pay"),
]
CHANNELS = [None, None, " ", " web SHOP", "é"]
EMAILS = [
    None,
    None,
    "",
    "Unknown",
    " UNKNOWN",
    *(f"{n}@example.test" for n in "abcdefg"),
]
EMAILS += [" A@EXAMPLE.TEST"]
UPDATE_TIMESTAMPS = [None, *(datetime(2026, 3, 8, hour, 30) for hour in (1, 2, 3))]

# Row ranges for each feed's files: one empty file and two that overlap.
_FILE_ROW_RANGES = [(0, 0), (0, 60), (40, 150)]


def make_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate every raw table except the workbooks, each as an unordered list of rows."""
    rng = random.Random(seed)

    def make_skewed_ids(prefix, count):
        hot_keys = [f"{prefix}0"] * (count // 2)
        return [
            None,
            f" {prefix}1",
            f"{prefix.lower()}1",
            *hot_keys,
            *make_ids(prefix, count),
        ]

    def make_rows(count, **choices):
        rows = [
            {c: rng.choice(pool) for c, pool in choices.items()} for _ in range(count)
        ]
        return assign_line_numbers(rows + rng.choices(rows[:20], k=count // 10))

    def assign_line_numbers(rows):
        line_numbers = rng.sample(range(-50, 10**12), len(rows))
        return [
            {**row, "line_no": line_no}
            for row, line_no in zip(rows, line_numbers, strict=True)
        ]

    mostly_valid_numbers = NUMBERS[:12] * 6 + NUMBERS
    tables = {
        "shop_orders": make_rows(
            size,
            order_id=make_skewed_ids("W", 300),
            **dict.fromkeys(["customer_name", "product", "category"], TEXTS),
            email=EMAILS,
            order_date=DATES,
            quantity=[None, 1, 2, 5, -1],
            **dict.fromkeys(["unit_price", "amount"], PRICES),
        ),
        "store_logs": make_rows(
            size,
            sale_id=make_skewed_ids("T", 600),
            store_code=make_skewed_ids("B", 6),
            **dict.fromkeys(
                ["branch", "province", "region", "product_name", "category"], TEXTS
            ),
            sale_date=DATES,
            **dict.fromkeys(["quantity", "unit_price", "discount_percent"], NUMBERS),
        ),
        "web_transactions": make_rows(
            size,
            transaction_id=make_skewed_ids("X", 300),
            customer_id=make_skewed_ids("U", 200),
            **dict.fromkeys(["customer_name", "province"], [None, *TEXTS]),
            customer_email=EMAILS * 4 + [None] * 60 + make_ids("@example.test", 150),
            **dict.fromkeys(["gender", "payment_method", "order_status"], LABELS),
            **dict.fromkeys(["order_date", "load_timestamp"], DATES),
            **dict.fromkeys(
                ["quantity", "unit_price", "transaction_amount"], mostly_valid_numbers
            ),
            discount_rate=["0", "0.05", "0.5"] * 20 + NUMBERS,
            is_promotion=["Y", "N", "N", "y", " Y", None],
        ),
        "order_batches": make_rows(
            2 * size,
            batch_no=[2, 3, 10, 11],
            order_id=make_skewed_ids("R", 120),
            customer_id=make_skewed_ids("K", 24),
            product_id=make_skewed_ids("P", 24),
            **dict.fromkeys(["order_datetime", "order_date"], DATES[:16] * 2 + DATES),
            **dict.fromkeys(
                ["quantity", "unit_price", "discount_pct"], mostly_valid_numbers
            ),
            **dict.fromkeys(["payment_method", "sales_channel"], CHANNELS),
            updated_at=UPDATE_TIMESTAMPS,
        ),
        "batch_sheets": [
            {"batch_no": 2, "column_names": list(ORDER_FIELDS)},
            {"batch_no": 3, "column_names": ["order_id", None, "Discount_Pct"]},
            {"batch_no": 7, "column_names": []},
            {"batch_no": 10, "column_names": list(ORDER_FIELDS)},
        ],
        "customer_master": assign_line_numbers(
            [
                {"customer_id": key, "segment": rng.choice(TEXTS)}
                for key in make_ids("K", 20)
            ]
        ),
        "product_master": assign_line_numbers(
            [
                {
                    "product_id": key,
                    "product_name": rng.choice(TEXTS),
                    "category": category,
                }
                for key, category in zip(
                    make_ids("P", 22), [None, "a"] * 11, strict=True
                )
            ]
        ),
        "customer_additions": make_rows(
            12,
            customer_id=[None, "K0", "K20", "K21", "K22", " K1"],
            customer_name=TEXTS,
        ),
    }
    tables["order_repairs"] = make_rows(
        4 * size,
        order_line_no=[None, *(row["line_no"] for row in tables["order_batches"])],
        column_name=[None, "Quantity", *ORDER_FIELDS],
        new_value=[None, "", "2", "2", "K1", "P1", "R7", "2026-03-04"],
    )
    feed_tables = {
        "shop": "shop_orders",
        "store": "store_logs",
        "web": "web_transactions",
    }
    file_records = [
        (feed, tables[name][start:end])
        for feed, name in feed_tables.items()
        for start, end in _FILE_ROW_RANGES
    ]
    tables["csv_exports"] = [
        {
            "file_id": 10**15 - index,
            "feed": feed,
            "file_name": "export.csv",
            "content": make_csv_bytes(
                feed, records, "\r\n" if index % 2 else "\n", index % 3 == 0
            ),
        }
        for index, (feed, records) in enumerate(file_records)
    ]
    return tables


def make_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(count)]


def make_csv_bytes(
    feed: str, records: list[dict], line_terminator: str = "\n", mark: bool = False
) -> bytes:
    """Serialize raw records in the feed's CSV format, with a UTF-8 BOM if ``mark`` is set."""
    columns = data_columns(FEED_SCHEMAS[feed])
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(name.title() for name in columns)
    writer.writerows([record.get(name) for name in columns] for record in records)
    return buffer.getvalue().encode("utf-8-sig" if mark else "utf-8")
