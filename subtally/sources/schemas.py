"""Input table schemas and helpers that cast incoming data to match them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from subtally.functions.dates import to_utc_ntz

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE, CLOCK = DateType(), TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "users": columns(
        user_id=LONG,
        email=TEXT,
        country=TEXT,
        marketing_channel=TEXT,
        signup_date=DATE,
        created_at=CLOCK,
    ),
    "subscriptions": columns(
        subscription_id=LONG,
        user_id=LONG,
        plan_type=TEXT,
        start_date=DATE,
        status=TEXT,
        cancelled_at=DATE,
        created_at=CLOCK,
    ),
    "payments": columns(
        payment_id=LONG,
        subscription_id=LONG,
        amount=LONG,
        payment_date=DATE,
        status=TEXT,
        refund_flag=FLAG,
        created_at=CLOCK,
    ),
    "plan_prices": columns(plan_type=TEXT, monthly_price=INT),
    "plan_price_history": columns(
        price_id=LONG, plan_type=TEXT, monthly_price=INT, valid_from=DATE, valid_to=DATE
    ),
    "charge_results": columns(
        event_id=LONG,
        payment_id=LONG,
        subscription_id=LONG,
        amount=LONG,
        charge_date=DATE,
        outcome=TEXT,
        occurred_at=CLOCK,
        detail=TEXT,
    ),
    "cancellations": columns(
        request_id=LONG,
        subscription_id=LONG,
        cancel_date=DATE,
        reason=TEXT,
        requested_at=CLOCK,
    ),
    "signups": columns(
        signup_id=LONG,
        email=TEXT,
        country=TEXT,
        marketing_channel=TEXT,
        signup_date=DATE,
        plan_type=TEXT,
        submitted_at=CLOCK,
    ),
    "user_extracts": columns(
        extract_id=LONG,
        user_id=LONG,
        email=TEXT,
        country=TEXT,
        marketing_channel=TEXT,
        signup_date=DATE,
        extracted_at=CLOCK,
    ),
    "payment_exports": columns(line_id=LONG, exported_at=CLOCK, payload=TEXT),
}

# The operational database tables copied by the nightly run.
OPERATIONAL_TABLES = ("users", "subscriptions", "payments")

# The event date column of each operational table.
EVENT_DATE_COLUMNS = {
    "users": "signup_date",
    "subscriptions": "start_date",
    "payments": "payment_date",
}


class SchemaError(ValueError):
    """Raised when a table's schema is incompatible with the warehouse."""


def get_primary_key(table: str) -> str:
    """Return the primary key of an input table, which is always its first column."""
    return SCHEMAS[table].names[0]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to the types declared for ``table``; undeclared columns pass through.

    Numeric dates and timestamps are rejected: their unit is unknown, and guessing it could
    silently corrupt every downstream metric.
    """
    declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
    casts = {
        field.name: _cast_column(table, field, declared_types[field.name.lower()])
        for field in df.schema
        if declared_types.get(field.name.lower(), field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast_column(table: str, field: StructField, target_type: DataType) -> Column:
    column = col(field.name)
    if target_type in (DATE, CLOCK) and isinstance(field.dataType, NumericType):
        source_type = field.dataType.simpleString()
        raise SchemaError(
            f"{table}.{field.name} arrived as a number ({source_type}), not as a date"
        )
    if isinstance(field.dataType, TimestampType):
        column = to_utc_ntz(column)
    return column.cast(target_type)
