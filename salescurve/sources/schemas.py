"""Declared schemas of the input tables and of the outputs read by downstream systems."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(38, 2)


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


def _feed(channel_column: str) -> StructType:
    return build_schema(
        campaign_id=LONG,
        campaign_day_id=LONG,
        sale_date=STRING,
        tickets=LONG,
        **{channel_column: STRING},
        loaded_on=DATE,
    )


_TICKETS_SCHEMA = build_schema(
    ticket_no=LONG, draw_no=LONG, medium_id=LONG, status=LONG
)
_RECEIPTS_SCHEMA = build_schema(ticket_no=LONG, draw_no=LONG, registered_at=LOCAL_TIME)

INPUT_SCHEMAS = {
    "raffle_editions": build_schema(
        game_id=LONG,
        product_id=LONG,
        edition=LONG,
        alt_edition=LONG,
        campaign=STRING,
        issue_size=LONG,
        unit_price=PRICE,
        start_date=DATE,
        draw_date=DATE,
    ),
    "product_filters": build_schema(product_id=LONG, min_edition=LONG),
    "ledger_a_tickets": _TICKETS_SCHEMA,
    "ledger_b_tickets": _TICKETS_SCHEMA,
    "ledger_a_receipts": _RECEIPTS_SCHEMA,
    "ledger_b_receipts": _RECEIPTS_SCHEMA,
    "purchases": build_schema(
        purchase_id=LONG,
        product_id=LONG,
        edition=LONG,
        campaign=STRING,
        tickets=LONG,
        ticket_price=PRICE,
        channel=STRING,
        office_id=LONG,
        purchased_at=LOCAL_TIME,
        tag=STRING,
    ),
    "campaigns": build_schema(
        campaign_id=LONG,
        campaign=STRING,
        close_date=STRING,
        unit_price=PRICE,
        issue_size=LONG,
    ),
    "physical_feed": _feed("physical_channel"),
    "digital_feed": _feed("digital_channel"),
    "forecast_requests": build_schema(
        request_id=LONG,
        run_name=STRING,
        campaign=STRING,
        issue_size=LONG,
        draw_date=STRING,
        training=ArrayType(STRING),
    ),
}

CATALOG_EXTRACT_SCHEMA = build_schema(
    product_id=LONG,
    edition=LONG,
    campaign=STRING,
    issue_size=LONG,
    unit_price=PRICE,
    start_date=DATE,
    draw_date=DATE,
)

PHYSICAL_EXTRACT_SCHEMA = build_schema(
    campaign=STRING,
    medium_id=LONG,
    registered_at=LOCAL_TIME,
    tickets=LONG,
    revenue=MONEY,
)

DIGITAL_EXTRACT_SCHEMA = build_schema(
    product_id=LONG,
    edition=LONG,
    campaign=STRING,
    tickets=LONG,
    revenue=MONEY,
    office_member_tickets=LONG,
    sale_date=DATE,
)

CURVES_SCHEMA = build_schema(
    campaign=STRING,
    days_left=LONG,
    tickets=LONG,
    base_tickets=LONG,
    member_tickets=LONG,
    cum_base=LONG,
    cum_total=LONG,
    issue_size=LONG,
    campaign_id=LONG,
    progress_base=DOUBLE,
    progress_total=DOUBLE,
    elapsed=DOUBLE,
)

PUBLISHED_FORECAST_SCHEMA = build_schema(
    campaign_id=LONG,
    campaign_day_id=LONG,
    campaign=STRING,
    days_left=LONG,
    est_cum_tickets=DOUBLE,
    est_daily_tickets=DOUBLE,
    forecast_date=DATE,
)

REQUEST_FORECAST_SCHEMA = StructType(
    [*build_schema(request_id=LONG), *PUBLISHED_FORECAST_SCHEMA]
)


def require_columns(
    actual_columns: Iterable[str], schema: StructType, source_name: str
) -> None:
    """Raise `MissingColumnsError`, naming `source_name`, if any declared column is missing."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


def quoted_col(name: str) -> Column:
    """Return a column by its literal name, which may contain dots, spaces or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str = "the data"
) -> DataFrame:
    """Select the declared columns by name, in schema order, and cast them to their types."""
    require_columns(df.columns, schema, source_name)
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        *(
            quoted_col(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
