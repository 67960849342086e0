"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FUND_DATA = "fund_data"
COMPANY_DATA = "company_data"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The CSV record schema of each extract, with columns in file order.
RECORD_SCHEMAS = {
    FUND_DATA: _build_schema(
        fund_name=StringType(),
        fund_size=DoubleType(),
        transaction_type=StringType(),
        transaction_index=DoubleType(),
        transaction_date=DateType(),
        transaction_amount=DoubleType(),
        sector=StringType(),
        country=StringType(),
        region=StringType(),
    ),
    COMPANY_DATA: _build_schema(
        fund_name=StringType(),
        company_id=LongType(),
        company_name=StringType(),
        transaction_type=StringType(),
        transaction_index=LongType(),
        transaction_date=DateType(),
        transaction_amount=DoubleType(),
        sector=StringType(),
        country=StringType(),
        region=StringType(),
    ),
}

_DELIVERY_SCHEMA = _build_schema(
    source_filename=StringType(), landed_at=TimestampNTZType()
)

TABLE_SCHEMAS = {
    FUND_DATA: StructType([*RECORD_SCHEMAS[FUND_DATA], *_DELIVERY_SCHEMA]),
    COMPANY_DATA: StructType([*RECORD_SCHEMAS[COMPANY_DATA], *_DELIVERY_SCHEMA]),
    "landing_lines": _build_schema(
        source_filename=StringType(),
        line_no=LongType(),
        source_name=StringType(),
        line_text=StringType(),
    ),
    "country_map": _build_schema(
        raw_value=StringType(),
        country_standard=StringType(),
        iso2=StringType(),
        region=StringType(),
    ),
    "fx_rates": _build_schema(
        currency=StringType(),
        effective_date=DateType(),
        units_per_usd=DoubleType(),
        published_at=TimestampNTZType(),
    ),
}
