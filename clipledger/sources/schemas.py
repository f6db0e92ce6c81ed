"""Table schemas and exchange file headers for the online and offline ledgers."""

# Exchange format: the null marker and each channel's file header.
NULL_MARKER = "null"
ONLINE_HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"
OFFLINE_HEADER = (
    "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date"
)

# Table column names for the same fields.
ONLINE_COLUMNS = (
    "user_id",
    "merchant_id",
    "action",
    "coupon_id",
    "discount_rate",
    "date_received",
    "date_used",
)
OFFLINE_COLUMNS = (
    "user_id",
    "merchant_id",
    "coupon_id",
    "discount_rate",
    "distance",
    "date_received",
    "date_used",
)
HEADER_NAMES = dict(zip(OFFLINE_COLUMNS, OFFLINE_HEADER.split(","), strict=True))

ID_COLUMNS = ("user_id", "merchant_id", "coupon_id")
DATE_COLUMNS = ("date_received", "date_used")

# A late-arriving update matches a receipt on its key columns and overwrites its state columns.
RECEIPT_KEY = (*ID_COLUMNS, "date_received")
RECEIPT_STATE = ("discount_rate", "distance", "date_used")


def text_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


LEDGER_SCHEMA = text_schema(*OFFLINE_COLUMNS)
UNLABELLED_SCHEMA = text_schema(*OFFLINE_COLUMNS[:-1])
UPDATES_SCHEMA = f"update_id bigint, reported_at timestamp_ntz, {LEDGER_SCHEMA}"
ONLINE_SCHEMA = f"user_id string, merchant_id int, {text_schema(*ONLINE_COLUMNS[2:])}"
LINES_SCHEMA = "file_name string, line_no bigint, line string"
