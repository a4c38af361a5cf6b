"""Names and schemas shared by the publisher, the topic, the consumer and the user table."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER_TOPIC = "users_created"
USER_NAMESPACE = "spark_streams"
USER_TABLE = "created_users"

# String fields of a user profile, in the order used by both the message and the table.
PROFILE_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
)
MESSAGE_FIELDS = ("id", *PROFILE_FIELDS)

# Columns that uniquely identify a message within its topic.
POSITION_COLUMNS = ("partition_id", "msg_offset")

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema from the given string columns followed by the explicitly typed columns."""
    columns = dict.fromkeys(string_columns, STRING) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USER_SCHEMA = build_schema(*MESSAGE_FIELDS, ingested_at=TIMESTAMP)

MESSAGE_SCHEMA = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    msg_ts=TIMESTAMP,
    ts_type=INT,
)
HEADERS_TYPE = ArrayType(build_schema("key", value=BINARY))

DEAD_LETTER_SCHEMA = build_schema(
    partition_id=LONG,
    msg_offset=LONG,
    msg_ts=TIMESTAMP,
    reason=STRING,
    msg_value=BINARY,
)

DUMP_LINE_SCHEMA = build_schema(
    record_id=LONG, source_file=STRING, landed_at=TIMESTAMP, body=STRING
)

RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    run_id=LONG,
    try_number=INT,
    scheduled_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
    status_code=INT,
    body=STRING,
)
