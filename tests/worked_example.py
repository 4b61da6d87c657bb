"""Two small synthetic CSV files with deliberate data quality issues, and their hand-calculated expected reports."""

from pathlib import Path

DISTRIBUTORS_FILE = """\
code;name
1;North
1; North
2;South
3;South
4;East
4;West
5;
;Ghost
6;Idle
"""

SALES_FILE = """\
date;code;customer;seller;quantity;amount
2023-02-10;1;100;Ana;1;10.00
10/02/2023;1;100; Ana ;1;10.00
2024-02-29;1;100;Ana;2;20.00
2024-02-05;1;101;Bia;1;30.00
2024-02-05;1;101;Bia;-1;-30.00
06/02/2024;1;101;Bia;1;0.00
2024-02-07;1;101;Bia;;30.00
2024-01-15;2;200;Caio;1;50.00
2024-04-15;3;200;Caio;1;5.00
2024-04-20;4;300;Davi;1;7.00
2024-04-21;99;400;Eva;1;9.00
2024-05-02;2;200;;;
2024-05-03;2;200;Caio;0;1,50
2024-05-04;2;200;Fabi;-1;-4.00
31/02/2024;1;100;Ana;1;1.00
2024-02-08;;100;Ana;1;1.00
2024-02-08;1;abc;Ana;1;1.00
"""

MATRIX_MONTHS = ["2023|02", "2024|01", "2024|02", "2024|04"]

REPORTS = {
    "new_customers": [
        ("North", 100, 1, 0, 0, 0),
        ("North", 101, 0, 0, 1, 0),
        ("South", 200, 0, 1, 0, 1),
        ("East", 300, 0, 0, 0, 1),
        ("West", 300, 0, 0, 0, 1),
        (None, 400, 0, 0, 0, 1),
    ],
    "selling_days": [
        (None, "2024|04", 30, 0, 30),
        ("East", "2024|04", 30, 1, 29),
        ("North", "2023|02", 28, 1, 27),
        ("North", "2024|02", 29, 3, 26),
        ("South", "2024|01", 31, 1, 30),
        ("South", "2024|04", 30, 1, 29),
        ("South", "2024|05", 31, 0, 31),
        ("West", "2024|04", 30, 1, 29),
    ],
}

RANKING_COLUMNS = ["period", "rank", "distributor", "seller", "revenue"]
RANKINGS = {
    "ranking_month": [
        (1, 1, "South", "Caio", 50.0),
        (2, 1, "North", "Ana", 30.0),
        (2, 2, "North", "Bia", 30.0),
        (4, 1, None, "Eva", 9.0),
        (4, 2, "East", "Davi", 7.0),
        (4, 3, "West", "Davi", 7.0),
        (4, 4, "South", "Caio", 5.0),
        (5, 1, "South", "Fabi", -4.0),
        (5, 2, "South", None, None),
        (5, 3, "South", "Caio", None),
    ],
    "ranking_quarter": [
        (1, 1, "South", "Caio", 50.0),
        (1, 2, "North", "Ana", 30.0),
        (1, 3, "North", "Bia", 30.0),
        (2, 1, None, "Eva", 9.0),
        (2, 2, "East", "Davi", 7.0),
        (2, 3, "West", "Davi", 7.0),
        (2, 4, "South", "Caio", 5.0),
        (2, 5, "South", "Fabi", -4.0),
        (2, 6, "South", None, None),
    ],
    "ranking_year": [
        (2023, 1, "North", "Ana", 10.0),
        (2024, 1, "South", "Caio", 55.0),
        (2024, 2, "North", "Bia", 30.0),
        (2024, 3, "North", "Ana", 20.0),
        (2024, 4, None, "Eva", 9.0),
        (2024, 5, "East", "Davi", 7.0),
        (2024, 6, "West", "Davi", 7.0),
        (2024, 7, "South", "Fabi", -4.0),
        (2024, 8, "South", None, None),
    ],
}

CONTROL_TOTALS = [
    ("sales", 13, 127.0),
    ("distributors", 6, 20.0),
    ("new_customers", 6, 7.0),
    ("new_customers_parquet", 6, 7.0),
    ("selling_days", 8, 8.0),
    ("selling_days_csv", 8, 8.0),
    ("ranking_month", 10, 134.0),
    ("ranking_quarter", 9, 134.0),
    ("ranking_year", 9, 134.0),
]


def write_input_files(input_dir: Path, sales_csv: str = SALES_FILE) -> tuple[str, str]:
    """Write the sales and distributors CSV files and return their paths in that order."""
    (input_dir / "sales.csv").write_text(sales_csv)
    (input_dir / "register.csv").write_text(DISTRIBUTORS_FILE, newline="\r\n")
    return str(input_dir / "sales.csv"), str(input_dir / "register.csv")
