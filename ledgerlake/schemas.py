"""Feed declarations and the schemas of the silver and gold tables.

A feed is declared once: its source name, the name of its landed table, its
silver schema and its deduplication key. Adding a feed means adding a
declaration here; every builder takes the declaration as a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns every landed row carries: the landing file and the line in it.
SRC_FILE = "src_file"
LINE_NO = "line_no"
INGEST_ORDER = (SRC_FILE, LINE_NO)


@dataclass(frozen=True)
class Feed:
    """One raw feed: how it lands and what its silver table looks like."""

    name: str  # source name, e.g. "deposit"
    landed_table: str  # name of the landed (bronze) table
    schema: T.StructType  # silver schema, in column order
    keys: tuple[str, ...]  # deduplication key of the silver table
    landing_folder: str  # folder of its landing files: landing/<folder>/dt=YYYY-MM-DD/*.csv
    time_column: str | None = "event_timestamp"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """Schema from 'name TYPE, name TYPE, ...' (simple types only, all nullable)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


DEPOSIT = Feed(
    "deposit",
    "deposit_feed",
    _schema(
        "id BIGINT, event_timestamp TIMESTAMP, user_id STRING, amount DOUBLE, "
        "currency STRING, tx_status STRING"
    ),
    ("id",),
    "deposit",
)
WITHDRAWALS = Feed(
    "withdrawals",
    "withdrawal_feed",
    _schema(
        "id BIGINT, event_timestamp TIMESTAMP, user_id STRING, amount DOUBLE, "
        "interface STRING, currency STRING, tx_status STRING"
    ),
    ("id",),
    "withdrawal",
)
EVENT = Feed(
    "event",
    "user_event_feed",
    _schema("id BIGINT, event_timestamp TIMESTAMP, user_id STRING, event_name STRING"),
    ("id",),
    "event",
)
USER_ID = Feed("user_id", "user_registry", _schema("user_id STRING"), ("user_id",), "user_id", None)
USER_LEVEL = Feed(
    "user_level",
    "level_feed",
    _schema("user_id STRING, jurisdiction STRING, level INT, event_timestamp TIMESTAMP"),
    ("user_id", "event_timestamp"),
    "user_level",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (DEPOSIT, WITHDRAWALS, EVENT, USER_ID, USER_LEVEL)}

FACT_TRANSACTIONS = _schema(
    "transaction_id BIGINT, transaction_timestamp TIMESTAMP, entity_id STRING, "
    "amount DOUBLE, tx_status STRING, transaction_type STRING"
)
DIM_ENTITY = _schema(
    "entity_id STRING, entity_type STRING, jurisdiction STRING, user_level INT, "
    "event_timestamp TIMESTAMP, start_date DATE, end_date DATE, is_current BOOLEAN"
)
DIM_DATE = _schema("full_date DATE, day_of_week STRING, month INT, quarter INT, year INT")
WATERMARK = _schema("dataset STRING, watermark TIMESTAMP")

# Real keys of the gold tables.
FACT_KEY = ("transaction_id", "transaction_type")
DIM_ENTITY_KEY = ("entity_id", "event_timestamp")
DIM_DATE_KEY = ("full_date",)
