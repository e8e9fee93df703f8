"""Explicit schemas for the raw tables and their input sources."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The raw sales table: one row per sales line.
SALES = StructType(
    _struct_fields(
        order_id=STRING,
        order_date=DATE,
        customer_id=STRING,
        product_id=STRING,
        quantity=LONG,
        customer_name=STRING,
        email=STRING,
        country=STRING,
        coffee_type=STRING,
        roast_type=STRING,
        size=STRING,
        unit_price=DOUBLE,
        sales=DOUBLE,
    )
)

# The raw client table: one row per credit card client record.
CLIENTS = StructType(
    _struct_fields(
        clientnum=LONG,
        attrition_flag=STRING,
        customer_age=LONG,
        gender=STRING,
        dependent_count=LONG,
        education_level=STRING,
        marital_status=STRING,
        income_category=STRING,
        card_category=STRING,
        months_on_book=LONG,
        total_relationship_count=LONG,
        months_inactive_12_mon=LONG,
        contacts_count_12_mon=LONG,
        credit_limit=DOUBLE,
        total_revolving_bal=LONG,
        avg_open_to_buy=DOUBLE,
        total_amt_chng_q4_q1=DOUBLE,
        total_trans_amt=LONG,
        total_trans_ct=LONG,
        total_ct_chng_q4_q1=DOUBLE,
        avg_utilization_ratio=DOUBLE,
    )
)

CLIENT_MEASURES = tuple(
    f.name for f in CLIENTS if f.dataType != STRING and f.name != "clientnum"
)
CLIENT_CATEGORIES = tuple(
    f.name for f in CLIENTS if f.dataType == STRING and f.name != "attrition_flag"
)

# Lineage columns that identify the source file and record of a raw or curated row.
FILE_LINEAGE = "file_id bigint, record_key string"

SALES_FEED = StructType(
    _struct_fields(line_id=LONG, sent_at=TIMESTAMP_NTZ) + SALES.fields
)
CLIENT_FEED = StructType(
    _struct_fields(change_id=LONG, changed_at=TIMESTAMP_NTZ, is_deleted=BOOLEAN)
    + CLIENTS.fields
)

SHEET_ROWS = StructType(
    _struct_fields(
        sheet_id=LONG,
        row_no=LONG,
        date_serial=DOUBLE,
        date_text=STRING,
        date_time=TIMESTAMP_NTZ,
        order_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        quantity=LONG,
        unit_price=DOUBLE,
    )
)

WORKBOOK_ARCHIVE = StructType(
    _struct_fields(
        file_id=LONG, file_name=STRING, received_at=TIMESTAMP_NTZ, content=BinaryType()
    )
)
JSON_ARCHIVE = StructType(
    _struct_fields(
        file_id=LONG,
        file_name=STRING,
        received_at=TIMESTAMP_NTZ,
        layout=STRING,
        content=STRING,
    )
)
