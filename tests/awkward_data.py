"""Small synthetic input tables with many ties, duplicates, nulls and other edge cases."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sellthrough import schemas

TABLE_SCHEMAS = {
    "raw_sales": schemas.RAW_SALES_SCHEMA,
    "raw_distributors": schemas.DISTRIBUTORS_SCHEMA,
    "sales_feed": schemas.SALES_FEED_SCHEMA,
    "sales_csv_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "distributor_csv_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "distributor_updates": schemas.DISTRIBUTOR_UPDATES_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BAD_DATES = [
    None,
    "",
    "31/02/2024",
    "2023-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 10:00:00",
    "0000-01-01",
]
CODES = [1, 1, 1, 1, 2, 3, 4, 5, 6, 99, -7, 0]
CUSTOMERS = [1] * 12 + list(range(2, 30)) + [-1, 2**62, 2**62 + 1]
SELLERS = [
    *["Ana"] * 6,
    *[
        " Ana ",
        "ANA",
        "Aná",
        "Ana\u0301",
        "Ana\t",
        "\u00a0Ana",
        "Anna",
        "Aan",
        "A",
        "B",
        "Bia  Luz",
        "Bia Luz",
    ],
    *[
        None,
        "",
        "   ",
        "\t",
        "Luz; Bia",
        'Caio "C" Reis',
        "back\\slash",
        "～",
        "\U0001f600",
        "Ana\U0001f600",
    ],
    *["Eva obs: " + "x" * 300, "Eva obs: " + "x" * 301],
]
NAMES = [
    "North",
    " North ",
    "north",
    "South",
    "East",
    "",
    "  ",
    None,
    'The "A"; B\\C',
    "\tTab\u00a0",
    "\U0001f600",
]
QUANTITIES = [
    1.0,
    1.0,
    2.0,
    2.5,
    0.1,
    0.2,
    -0.3,
    -1.0,
    0.0,
    -0.0,
    None,
    math.nan,
    math.inf,
]
AMOUNTS = [
    10.0,
    10.0,
    -10.0,
    25.5,
    -25.5,
    0.1,
    0.2,
    -0.3,
    1.005,
    -0.285,
    0.0,
    -0.0,
    12345678901.23,
    999.99,
]
NULL_OR_NON_FINITE_AMOUNTS = [None, None, math.nan, math.inf, -math.inf]
BAD_IDS = ["", " 2", "2 ", "7.0", "C7", "3000000000", "007", "+3", "-7", '""', '"4"']
BAD_NUMBERS = [
    "",
    "1,5",
    "$ 3",
    " 2.5 ",
    "1e2",
    ".5",
    "5.",
    "NaN",
    "Infinity",
    "-Inf",
    "12d",
    "n/i",
    " ",
    '""',
]


def write_tables(output_dir: Path, **table_rows: list[tuple]) -> str:
    """Write all six input tables and return the directory. Tables missing from ``table_rows`` are left empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in table_rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for `write_tables`, sampling from small value pools so that ties and duplicates are frequent."""
    rng = random.Random(seed)
    raw_sales = [
        _random_sale(rng, datetime.date(2022, 11, 20), 480) for _ in range(1500)
    ]
    raw_sales += [
        ("2023-09-03", 1, customer, "Ana", 1.0, 10.0) for customer in range(40)
    ]
    raw_sales += [
        _reformat_sale(sale) for sale in rng.choices(raw_sales, k=100)
    ] + rng.choices(raw_sales, k=100)

    feed_sales = [_random_sale(rng, datetime.date(2024, 2, 1), 120) for _ in range(500)]
    feed_sales += [
        (day, code, rng.randrange(60), *rest)
        for day, code, _, *rest in rng.choices(raw_sales, k=60)
    ]
    feed_sales += rng.choices(raw_sales, k=40) + [
        _reformat_sale(sale) for sale in rng.choices(feed_sales, k=80)
    ]
    ids = rng.sample(range(10_000), len(feed_sales))
    start = datetime.datetime(2024, 3, 1)
    feed = [
        (i, start + datetime.timedelta(hours=6 * rng.randrange(360)), *sale)
        for i, sale in zip(ids, feed_sales)
    ]

    distributors = [
        (1, "North"),
        (2, "South"),
        (3, "South"),
        (4, "East"),
        (4, "West"),
        (8, "Idle"),
        (5, "Two\nlines"),
    ]
    distributors += [
        (rng.choice([None, 0, 6, *range(10, 20)]), rng.choice(NAMES)) for _ in range(25)
    ]
    update_dates = [datetime.date(2023, month, 1) for month in range(1, 13, 2)]
    updates = [
        (
            update_id,
            rng.choice(update_dates),
            rng.choice([None, *range(2, 25)]),
            rng.choice(NAMES),
            rng.random() < 0.25,
        )
        for update_id in range(60)
    ]
    distributor_lines = [
        "code;name",
        "",
        ";",
        "5",
        "1;North;extra",
        "2; South ",
        "3;South",
        '4;"E;W"',
        "6;  ",
        '9;""',
    ]
    distributor_lines += [
        f"{rng.choice(BAD_IDS)};{_format_csv_field(rng.choice(NAMES))}"
        for _ in range(20)
    ]
    file_headers = {
        1: "\ufeffDATE;CODE;CUSTOMER;SELLER;QTY;VALUE",
        2: "2023-01-01;1;1;Header;1;1",
        3: "",
        7: "a;b",
    }
    return {
        "raw_sales": raw_sales,
        "raw_distributors": distributors,
        "sales_feed": feed + rng.choices(feed, k=30),
        "distributor_updates": updates,
        "distributor_csv_lines": [
            (1, line_no, line)
            for line_no, line in enumerate(distributor_lines, start=1)
        ],
        "sales_csv_lines": [
            (
                file_id,
                line_no,
                _csv_line(rng, rng.choice(raw_sales[:400])) if line_no > 1 else header,
            )
            for file_id, header in file_headers.items()
            for line_no in rng.sample(range(1, 200), 199)
        ],
    }


def _random_sale(rng: random.Random, start_date: datetime.date, num_days: int) -> tuple:
    day = start_date + datetime.timedelta(rng.randrange(num_days))
    return (
        (
            day.strftime(rng.choice(["%Y-%m-%d", "%d/%m/%Y"]))
            if rng.random() < 0.95
            else rng.choice(BAD_DATES)
        ),
        rng.choice(CODES) if rng.random() < 0.97 else None,
        rng.choice(CUSTOMERS) if rng.random() < 0.97 else None,
        rng.choice(SELLERS),
        rng.choice(QUANTITIES),
        rng.choice(AMOUNTS + NULL_OR_NON_FINITE_AMOUNTS),
    )


def _reformat_sale(sale: tuple) -> tuple:
    """Return the same sale with an ISO-formatted date and a leading space added to the seller name."""
    day, code, customer, seller, *measures = sale
    return (
        day and "-".join(reversed(day.split("/"))),
        code,
        customer,
        seller and f" {seller}",
        *measures,
    )


def _format_csv_field(value) -> str:
    text = (
        "" if value is None else str(value).replace("nan", "NaN").replace("inf", "Inf")
    )
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"' if set(text) & set(';"') else text


def _csv_line(rng: random.Random, sale: tuple) -> str:
    fields = [_format_csv_field(value) for value in sale]
    if rng.random() < 0.15:
        fields[rng.choice([1, 2])] = rng.choice(BAD_IDS)
    if rng.random() < 0.15:
        fields[rng.choice([4, 5])] = rng.choice(BAD_NUMBERS)
    malformed = [
        "",
        "   ",
        "\t",
        "-- page 2 --",
        "# note",
        ";;;;;",
        ";".join(fields[:4]),
        ";".join([*fields, "", "x"]),
    ]
    return rng.choice(malformed) if rng.random() < 0.15 else ";".join(fields)
