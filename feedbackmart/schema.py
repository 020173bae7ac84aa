"""The data model: column types, value domains, tables and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values accepted during cleaning; matching is case- and whitespace-sensitive.
ORDER_STATUSES = ("Shipped", "Delivered", "Cancelled", "Pending", "Returned")
SENTIMENT_SCORES = {"positive": 1, "neutral": 0, "negative": -1}
SENTIMENTS = tuple(SENTIMENT_SCORES)

# Valid ranges (inclusive).
RATING_RANGE = (1, 5)
AGE_RANGE = (18, 80)

# Storage limits: the maximum amount, and maximum string lengths in code points.
MAX_AMOUNT = Decimal("99999999.99")
TEXT_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone_number": 50,
    "gender": 10,
    "customer_location": 100,
    "category_name": 50,
    "order_status": 20,
    "product_name": 100,
    "product_category": 50,
    "sentiment": 20,
}

ID_COLUMNS = (
    "feedback_id",
    "customer_id",
    "category_id",
    "order_id",
    "product_id",
    "review_id",
)
DATE_COLUMNS = ("feedback_date", "order_date")
AMOUNT_COLUMNS = ("total_amount", "product_price")
CALENDAR_COLUMNS = ("cal_year", "cal_month", "cal_day", "cal_week", "cal_quarter")
CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "gender",
    "age",
    "customer_location",
)

# A column has the same type in every table that stores it.
COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys((*ID_COLUMNS, "date_id", "line_no", "file_id"), LongType()),
    **dict.fromkeys(
        (*CALENDAR_COLUMNS, "age", "rating", "category_number"), IntegerType()
    ),
    **dict.fromkeys((*TEXT_LENGTHS, "review_text"), StringType()),
    **dict.fromkeys(DATE_COLUMNS, DateType()),
    **dict.fromkeys(AMOUNT_COLUMNS, DecimalType(10, 2)),
    "received_at": TimestampNTZType(),
}


@dataclass(frozen=True)
class Table:
    """A named schema. In keyed tables the first column is the key."""

    name: str
    schema: StructType

    @classmethod
    def of(cls, name: str, *columns: str, **types: DataType) -> Table:
        """Declare a table from known columns; ``types`` overrides a type or appends a column."""
        column_types = {**COLUMN_TYPES, **types}
        names = dict.fromkeys((*columns, *types))
        return cls(
            name,
            StructType([StructField(column, column_types[column]) for column in names]),
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    def extended(self, *columns: str, **types: DataType) -> Table:
        """Return this table with audit columns appended; they read as null if files lack them."""
        audit_fields = Table.of(self.name, *columns, **types).schema.fields
        return Table(self.name, StructType([*self.schema.fields, *audit_fields]))


class ForeignKey(NamedTuple):
    """A reference from ``child`` to ``parent`` through a column named after the parent's key."""

    child: Table
    parent: Table


# Source feed records. Dates are unparsed strings and amounts have wider precision than in storage.
SOURCE_COLUMNS = (
    *ID_COLUMNS,
    *CUSTOMER_DETAILS,
    "category_name",
    "category_number",
    *DATE_COLUMNS,
    "order_status",
    "total_amount",
    "product_name",
    "product_category",
    "product_price",
    "review_text",
    "sentiment",
    "rating",
)
FEED = Table.of(
    "feedback_feed",
    "line_no",
    "file_id",
    "received_at",
    *SOURCE_COLUMNS,
    **dict.fromkeys(DATE_COLUMNS, StringType()),
    **dict.fromkeys(AMOUNT_COLUMNS, DecimalType(12, 2)),
)

RAW_CUSTOMER = Table.of("raw_customer", "customer_id", *CUSTOMER_DETAILS)
RAW_FEEDBACK = Table.of(
    "raw_feedback",
    "feedback_id",
    "customer_id",
    "feedback_date",
    "review_id",
    "review_text",
    "sentiment",
    "rating",
    "order_id",
    "order_date",
    "order_status",
    "total_amount",
    "category_id",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
)
RAW_CATEGORY = Table.of(
    "raw_category", "category_id", "category_number", "category_name"
)
RAW_TABLES = (RAW_CUSTOMER, RAW_FEEDBACK, RAW_CATEGORY)

# Ingestion times of raw rows. Rows with no entry or timestamp are treated as always present.
RAW_FEEDBACK_LOG = Table.of(
    "raw_feedback_log", "feedback_id", stored_at=TimestampNTZType()
)
RAW_CUSTOMER_LOG = Table.of(
    "raw_customer_log", "customer_id", stored_at=TimestampNTZType()
)

CUSTOMER_DIM = Table("customer_dim", RAW_CUSTOMER.schema)
CATEGORY_DIM = Table("category_dim", RAW_CATEGORY.schema)
DATE_DIM = Table.of("date_dim", "date_id", "feedback_date", *CALENDAR_COLUMNS)
ORDER_DIM = Table.of(
    "order_dim", "order_id", "order_date", "order_status", "total_amount"
)
PRODUCT_DIM = Table.of(
    "product_dim",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "category_id",
)
REVIEW_DIM = Table.of("review_dim", "review_id", "review_text", "sentiment")
FEEDBACK_FACT = Table.of(
    "feedback_fact",
    "feedback_id",
    "customer_id",
    "category_id",
    "date_id",
    "order_id",
    "product_id",
    "review_id",
    "rating",
)
DIMENSIONS = (CUSTOMER_DIM, CATEGORY_DIM, DATE_DIM, ORDER_DIM, PRODUCT_DIM, REVIEW_DIM)
STAR_TABLES = (*DIMENSIONS, FEEDBACK_FACT)

# Denormalised feedback schema, used for both cleaned and flattened rows.
WIDE_FEEDBACK = Table.of(
    "wide_feedback",
    *RAW_FEEDBACK.columns,
    *CUSTOMER_DETAILS,
    *RAW_CATEGORY.attributes,
    *CALENDAR_COLUMNS,
)

LEXICON = Table.of(
    "lexicon", word=StringType(), is_stop=BooleanType(), lemma=StringType()
)

FOREIGN_KEYS = (
    *(ForeignKey(FEEDBACK_FACT, dimension) for dimension in DIMENSIONS),
    ForeignKey(PRODUCT_DIM, CATEGORY_DIM),
    ForeignKey(RAW_FEEDBACK, RAW_CUSTOMER),
)
