"""Explicit input schemas. Schemas are never inferred, so a malformed file cannot change a column's type."""

SALE_COLUMNS = [
    "sale_date",
    "distributor_id",
    "customer_id",
    "seller",
    "quantity",
    "amount",
]
DISTRIBUTOR_COLUMNS = ["distributor_id", "distributor"]

# An account is one customer at one distributor ID; a seller is identified only by name within a distributor ID.
ACCOUNT_KEYS = ["distributor_id", "customer_id"]
SELLER_KEYS = ["distributor_id", "seller"]

# CSV fields are mapped by position. IDs in files are 32-bit, and the date remains a string until cleaning.
_CSV_COMMON_FIELDS = (
    "distributor_id int, customer_id int, seller string, quantity double, amount double"
)

SALES_CSV_SCHEMA = f"sale_date string, {_CSV_COMMON_FIELDS}"
CLEAN_SALES_CSV_SCHEMA = f"sale_date date, {_CSV_COMMON_FIELDS}"
DISTRIBUTORS_CSV_SCHEMA = "distributor_id int, distributor string"

_SALE_COMMON_FIELDS = "distributor_id bigint, customer_id bigint, seller string, quantity double, amount double"

RAW_SALES_SCHEMA = f"sale_date string, {_SALE_COMMON_FIELDS}"
SALES_SCHEMA = f"sale_date date, {_SALE_COMMON_FIELDS}"
SALES_FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {RAW_SALES_SCHEMA}"
DISTRIBUTORS_SCHEMA = "distributor_id bigint, distributor string"
DISTRIBUTOR_UPDATES_SCHEMA = (
    f"update_id bigint, effective_date date, {DISTRIBUTORS_SCHEMA}, removed boolean"
)
ARCHIVED_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
