"""Schemas for all inputs and for the tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(36, 2)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema with a string field for each name."""
    return build_schema(**dict.fromkeys(names, STRING))


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


# Topics

MESSAGE_ID = build_schema(msg_partition=INT, msg_offset=LONG)
ARRIVAL = build_schema(build_schema(arrived_at=TIMESTAMP), MESSAGE_ID)
MESSAGE = build_schema(
    MESSAGE_ID, topic=STRING, msg_key=STRING, msg_value=STRING, arrived_at=TIMESTAMP
)
REJECTED_MESSAGE = build_schema(MESSAGE_ID, reason=STRING, raw=STRING)
ROUTE = build_string_schema("table_name", "kind")
CONSUMER_OFFSET = build_schema(
    group_id=STRING, topic=STRING, msg_partition=INT, next_offset=LONG
)

# App activity

DEVICE = build_string_schema(
    "mid",
    "user_id",
    "province_id",
    "channel",
    "is_new",
    "model",
    "operate_system",
    "version_code",
    "brand",
)
PAGE = build_schema(
    build_string_schema("page_id", "last_page_id", "page_item", "page_item_type"),
    during_time=LONG,
    source_type=STRING,
)
PAGE_VIEW = build_schema(DEVICE, PAGE, ts=LONG)
PAGE_LOG = build_schema(build_schema(arrival_no=LONG), PAGE_VIEW, arrived_at=TIMESTAMP)

# Orders; "feight" matches the source database's misspelling of "freight".

ORDER_HEADER = build_schema(
    id=LONG,
    province_id=LONG,
    order_status=STRING,
    user_id=LONG,
    total_amount=MONEY,
    activity_reduce_amount=MONEY,
    coupon_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    feight_fee_reduce=MONEY,
    expire_time=STRING,
    refundable_time=STRING,
    create_time=STRING,
    operate_time=STRING,
)
ORDER_LINE = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=LONG,
    sku_name=STRING,
    create_time=STRING,
    split_total_amount=MONEY,
    split_activity_amount=MONEY,
    split_coupon_amount=MONEY,
)
ORDER_INFO = build_schema(ORDER_HEADER, arrived_at=TIMESTAMP)
ORDER_DETAIL = build_schema(ORDER_LINE, arrived_at=TIMESTAMP)

# Dimensions

USER = build_schema(id=LONG, gender=STRING, birthday=STRING)
PROVINCE = build_schema(
    id=LONG, name=STRING, iso_code=STRING, iso_3166_2=STRING, area_code=STRING
)

# Documents

MOVIE = build_schema(
    build_string_schema("id", "movie_name", "name"),
    score=DOUBLE,
    actor_list=ArrayType(build_string_schema("name")),
)
MOVIE_REQUEST = build_schema(build_schema(request_no=LONG, op=STRING), MOVIE)
