"""A small set of extracts made up mostly of edge cases.

All data is synthetic, including the malformed text lines. Values are drawn from low-cardinality
domains, so that ties, duplicates, nulls and orphaned foreign keys occur in many combinations.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from sparkmart.functions.dates import date_range
from sparkmart.sources.schemas import LOOKUP_TABLES

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "Alder",
        "Alder ",
        " Alder",
        "ALDER",
        "Äldér",
        "No Colour",
        "\U0001f600",
    ),
    *(
        "Ａ",
        "a|b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "x" * 70,
    ),
]
EDGE_CASE_IDS = [-3, 0, 1, 2, 5, 14, 255, 256, 40_000, 2**40]
FOLDER_DATES = [
    *(date(2017, 2, 16), date(2017, 2, 20), date(2020, 4, 18), date(2020, 6, 22)),
    *date_range(date(2021, 4, 16), date(2021, 4, 19)),
    *(date(2021, 4, 25), date(2021, 4, 26), date(2021, 6, 22), date(2021, 8, 31)),
    *(date(2021, 12, 31), date(2022, 1, 1)),
]
CHANGE_FOLDER_DATES = [
    date(2021, 6, 15),
    date(2021, 6, 22),
    date(2021, 6, 29),
    date(2021, 12, 28),
]
BOUNDARY_DATES = [
    date(2012, 12, 31),
    date(2013, 1, 1),
    date(2099, 1, 1),
    date(2099, 1, 2),
]
PRICES = [
    None,
    *map(Decimal, ["0", "0.01", "-2.50", "19.99", "7", "9999999999999999.99"]),
]

INTEGER_TEXTS = [
    *(
        "1",
        "2",
        "5",
        "14",
        "1",
        "2",
        "5",
        "14",
        "255",
        "256",
        " 5 ",
        '"2"',
        "",
        '""',
        "-3",
        "-0",
    ),
    *(
        "0000000000000000000001",
        "2147483648",
        "9223372036854775808",
        "+1",
        "1.0",
        " ",
        "1\t",
    ),
]
PRICE_TEXTS = [
    *("2.675", "-2.675", "3", "10.004", " 0.005 ", "", "9999999999999999.994"),
    *("9999999999999999.995", ".5", "5.", "1e2"),
]
DATE_TEXTS = [
    *("2022-01-03", "2022-01-04", " 2020-02-29 ", "2012-01-01", ""),
    *("2022-02-30", "2022-1-3"),
]
TIME_TEXTS = [
    *("2022-01-03 10:00:00", "2022-01-03 10:00:00.1234569", "2021-12-01 23:59:59.5"),
    *(
        " 2022-01-09 00:00:00",
        "2022-01-03 24:00:00",
        "2022-01-03T10:00:00",
        "2022-01-03",
        "",
    ),
]
PLAIN_TEXTS = [
    "ab",
    "ab",
    "é",
    "A",
    " ",
    "",
    '""',
    '"|"',
    '""""',
    "a\\",
    "éa",
    "x" * 51,
]
FEED_COLUMNS = {
    "orders/OrderDatePartition={}": {
        "OrderID": INTEGER_TEXTS,
        "CustomerID": INTEGER_TEXTS,
        "OrderDate": DATE_TEXTS,
        "Comments": PLAIN_TEXTS,
    },
    "orderlines/OrderDate={}": {
        **dict.fromkeys(
            ["OrderLineID", "OrderID", "StockItemID", "Quantity"], INTEGER_TEXTS
        ),
        "UnitPrice": PRICE_TEXTS,
    },
    **{
        f"changes/{{}}/{entity.lower()}s": {
            f"{entity}ID": INTEGER_TEXTS,
            f"{entity}Name": PLAIN_TEXTS,
            f"{entity}CategoryID": INTEGER_TEXTS,
            "ValidFrom": TIME_TEXTS,
            "PaymentDays": INTEGER_TEXTS,
        }
        for entity in ("Supplier", "Customer")
    },
    "stateprovinces": {
        **dict.fromkeys(["StateProvinceID", "CountryID"], INTEGER_TEXTS),
        **dict.fromkeys(
            ["StateProvinceCode", "StateProvinceName", "SalesTerritory"], PLAIN_TEXTS
        ),
        "LatestRecordedPopulation": ["7", "8"] * 10 + ["many"],
    },
    "countries": {
        f"C{n}": INTEGER_TEXTS if n in (1, 7) else PLAIN_TEXTS for n in range(1, 11)
    },
}


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_fk() -> int | None:
        return pick([*EDGE_CASE_IDS, *EDGE_CASE_IDS, None, 7, 999])

    def jitter_date(day: date) -> date:
        if rng.random() < 0.1:
            return pick(BOUNDARY_DATES)
        return day - timedelta(pick([0, 0, 1, 7, 8, -2]))

    def pick_timestamp(day: date) -> datetime:
        return datetime.combine(
            jitter_date(day), pick([time(0), time(2, 30), time(23, 59, 59, 999_990)])
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def pick_folder_date(order_id: int) -> date:
        return FOLDER_DATES[(order_id + pick([0, 0, 0, 0, 1, -1])) % len(FOLDER_DATES)]

    orders = [
        (
            order_id,
            pick_fk(),
            maybe_null(jitter_date(day)),
            pick(EDGE_CASE_NAMES),
            maybe_null(pick_timestamp(day)),
            day,
        )
        for order_id in rng.choices([*range(-2, 120), 2**41], k=170)
        for day in [pick_folder_date(order_id)]
    ]
    lines = [
        (
            line_id,
            maybe_null(order_id),
            pick_fk(),
            quantity,
            pick(PRICES),
            maybe_null(pick_timestamp(day)),
            day,
        )
        for line_id in rng.choices(range(700), k=700)
        for order_id in [pick([line_id // 5, line_id // 5, line_id % 130, 2**41])]
        for quantity in [pick([None, 0, 1, 3, 12, -4, 2**31 - 1])]
        for day in [pick_folder_date(order_id)]
    ]
    changes = [
        (
            supplier_id,
            pick(EDGE_CASE_NAMES[:5]),
            pick_fk(),
            pick([None, 7]),
            pick_timestamp(day - lag),
            day,
        )
        for day in CHANGE_FOLDER_DATES
        for supplier_id in rng.choices([1, 14, 999, 2**40, *[5] * 5], k=45)
        for lag in [timedelta(rng.randrange(90) if supplier_id == 5 else 0)]
    ]
    calendar = [
        (
            int(f"{day:%Y%m%d}"),
            pick_timestamp(day),
            day.day,
            maybe_null(day.isoweekday()),
            pick(EDGE_CASE_NAMES),
        )
        + (
            maybe_null(day.month),
            pick(EDGE_CASE_NAMES),
            maybe_null((day.month + 2) // 3),
            maybe_null(day.year),
        )
        for day in date_range(date(2020, 6, 1), date(2021, 12, 31))
    ]
    return {
        "sales_orders": add_duplicates(orders),
        "sales_order_lines": add_duplicates(lines),
        "supplier_changes": add_duplicates(changes),
        "calendar_days": calendar,
        "landing_lines": _make_landing_lines(rng),
        "sales_customers": [
            (
                pk,
                pick(EDGE_CASE_NAMES),
                *(pick_fk() for _ in range(6)),
                maybe_null(FOLDER_DATES[0]),
                pick(PRICES),
                None,
            )
            for pk in EDGE_CASE_IDS
        ],
        "stock_items": [
            (
                pk,
                pick(EDGE_CASE_NAMES),
                pick([5, pick_fk()]),
                pick_fk(),
                pick_fk(),
                pick_fk(),
                maybe_null(300),
            )
            + (Decimal("15.125"), pick(PRICES), "")
            for pk in EDGE_CASE_IDS
        ],
        "purchasing_suppliers": [
            (pk, pick(EDGE_CASE_NAMES), pick_fk(), maybe_null(7))
            for pk in EDGE_CASE_IDS
        ],
        "lookup_names": [
            (pk, name, pick(EDGE_CASE_NAMES))
            for name in LOOKUP_TABLES[:-1]
            for pk in EDGE_CASE_IDS
        ],
        "cities": [
            (pk, pick(EDGE_CASE_NAMES), pick_fk(), pick_fk()) for pk in EDGE_CASE_IDS
        ],
        "state_provinces": [
            (
                pk,
                pick(EDGE_CASE_NAMES),
                pick(EDGE_CASE_NAMES),
                pick_fk(),
                pick(EDGE_CASE_NAMES[:7]),
                pick_fk(),
            )
            for pk in EDGE_CASE_IDS
        ],
        "countries": [
            (
                pk,
                *rng.choices(EDGE_CASE_NAMES, k=3),
                pick_fk(),
                *rng.choices(EDGE_CASE_NAMES[:7], k=3),
            )
            for pk in EDGE_CASE_IDS
        ],
        "stock_item_changes": add_duplicates(
            [
                (
                    item_id,
                    pick(EDGE_CASE_NAMES[:5]),
                    pick([5, pick_fk()]),
                    pick_fk(),
                    pick_fk(),
                    maybe_null(3),
                    pick(PRICES),
                )
                + (
                    pick_timestamp(
                        day - timedelta(rng.randrange(90) if item_id == 2 else 0)
                    ),
                    day,
                )
                for day in CHANGE_FOLDER_DATES
                for item_id in rng.choices([1, 14, 999, 2**40, *[2] * 5], k=45)
            ]
        ),
    }


def _make_landing_lines(rng: random.Random) -> list[tuple]:
    files = {}
    for folder, columns in FEED_COLUMNS.items():
        names = list(columns)
        headers = [
            names,
            names,
            names[::-1],
            names[:-1],
            [*names, "", names[0], '"Extra|One"'],
        ]
        for day in ("2022-01-03", "2022-01-04", "2022-02-30"):
            for index, header in enumerate(headers):
                files[f"{folder.format(day)}/{index}.csv"] = _make_file_lines(
                    rng, header, columns
                )
        folder = folder.format("2022-01-05")
        files[f"{folder}/header-only.csv"] = ["|".join(names)]
        files[f"{folder}/broken-header.csv"] = _make_file_lines(
            rng, ['"open', *names], columns
        )
        files[f"{folder}/no-header.csv"] = [
            None,
            *_make_file_lines(rng, names, columns)[1:],
        ]
        files[f"{folder}/old/deeper.csv"] = _make_file_lines(rng, names, columns)
        files[f"{folder}/partial.csv.tmp"] = _make_file_lines(rng, names, columns)
    files["changes/2022-01-03/short.csv"] = ["Only", "", "2022-01-03", "a|b"]
    files["top.csv"] = ["When|Price", *["2022-01-03 10:00:00|1.5"] * 9, "x|" + "9" * 50]
    return [
        (path, line_number, text)
        for path, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
        if text is not None
    ]


def _make_file_lines(
    rng: random.Random, header: list[str], columns: dict[str, list[str]]
) -> list[str]:
    lines = [
        "|".join(rng.choice(columns.get(name, PLAIN_TEXTS)) for name in header)
        for _ in range(14)
    ]
    malformed = [
        "",
        lines[0][:5],
        lines[1] + "|spare",
        lines[2] + '"',
        '"a"b' + lines[3],
    ]
    return ["|".join(header), *lines, lines[4], "|".join(header), *malformed]


TABLES = make_tables(seed=1)
