"""Profile the JSON in raw records and messages, including fields the fixed schemas ignore."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    flatten,
    floor,
    from_json,
    inline,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from rosterflow.functions.ids import sha256_digest
from rosterflow.functions.times import utc_date
from rosterflow.functions.variants import is_object, json_type, member, get_string_field
from rosterflow.operators.documents import (
    MAX_VARIANT_DEPTH,
    parse_variant,
    with_column_evaluated_once,
    with_parsed_json,
)
from rosterflow.operators.messages import message_text
from rosterflow.operators.records import READ_PATHS, filter_valid_records
from rosterflow.schemas import MESSAGE_FIELDS, POSITION_COLUMNS

MAX_AGE = 149

# Spark renders schema strings recursively, which is safe up to this nesting depth.
_MAX_PRINTABLE_DEPTH = 100


def profile_path_completeness(lines: DataFrame) -> DataFrame:
    """Count missing, null, empty and filled values per dump file and path in ``READ_PATHS``."""
    record, value = col("record"), col("value")
    path_values = array(
        *[
            struct(lit(p).alias("path"), member(record, p).alias("value"))
            for p in READ_PATHS
        ]
    )
    is_empty = get_string_field(value) == ""
    n_missing, n_null, n_empty = map(
        count_if, (value.isNull(), is_variant_null(value), is_empty)
    )
    return (
        _parse_json_objects(lines)
        .select("source_file", inline(path_values))
        .groupBy("source_file", "path")
        .agg(
            n_missing.alias("n_missing"),
            n_null.alias("n_null"),
            n_empty.alias("n_empty"),
            (count("*") - n_missing - n_null - n_empty).alias("n_filled"),
        )
    )


def build_path_inventory(lines: DataFrame) -> DataFrame:
    """Count the occurrences of every path and JSON type in the records, at any depth.

    Records with the same shape have the same paths, so only one record per shape is traversed.
    """
    record, shape = col("record"), col("shape")
    container_count = regexp_count("body", lit(r"[\[{]"))
    schema_string = when(
        container_count <= _MAX_PRINTABLE_DEPTH, schema_of_variant(record)
    )
    # Schema strings omit array lengths, so records with arrays are grouped by their body instead.
    shape_key = when(~shape.contains("ARRAY<"), shape).otherwise(col("body"))
    shapes = (
        with_column_evaluated_once(_parse_json_objects(lines), "shape", schema_string)
        .groupBy(sha256_digest(shape_key).alias("shape"))
        .agg(
            count("*").alias("records"),
            F.min("record_id").alias("first_record_id"),
            first(record).alias("record"),
        )
    )
    return (
        shapes.select(
            "shape", "records", "first_record_id", inline(_collect_nested_paths(record))
        )
        .groupBy("path", "json_type", "shape", "records", "first_record_id")
        .count()
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.sum(col("records") * col("count")).alias("occurrences"),
            F.min("first_record_id").alias("first_record_id"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Compare each day's top-level message fields and types with the declared schema."""
    payload = parse_variant(messages, message_text(), standard=False)
    fields = member(payload, as_type="map<string,variant>")
    schema_json = to_json(transform_values(fields, lambda _, value: json_type(value)))
    schema_counts = (
        messages.select(
            *POSITION_COLUMNS,
            utc_date("msg_ts").alias("msg_date"),
            schema_json.alias("layout")
        )
        .distinct()
        .groupBy("msg_date", "layout")
        .count()
    )
    status = (
        when(~col("member_name").isin(*MESSAGE_FIELDS), "undeclared")
        .when(col("json_type").isin("string", "null"), "ok")
        .otherwise("coerced")
    )
    field_types = explode(from_json("layout", "map<string,string>"))
    return (
        schema_counts.select(
            "msg_date", "count", field_types.alias("member_name", "json_type")
        )
        .groupBy("msg_date", "member_name", "json_type")
        .agg(F.sum("count").alias("messages"), status.alias("status"))
    )


def aggregate_demographics(records: DataFrame) -> DataFrame:
    """Count valid records by country, gender and ten-year age band (-1 for unknown ages)."""
    record = col("record")

    def get_or_unknown(path: str):
        return coalesce(nullif(get_string_field(record, path), lit("")), lit("unknown"))

    age = member(record, "dob.age", "double")
    is_valid_age = (json_type(member(record, "dob.age")) == "number") & age.between(
        0, MAX_AGE
    )
    counts = (
        filter_valid_records(records)
        .groupBy(
            get_or_unknown("location.country").alias("country"),
            get_or_unknown("gender").alias("gender"),
            when(is_valid_age, floor(age / 10) * 10)
            .otherwise(-1)
            .cast("int")
            .alias("age_band"),
        )
        .agg(count("*").alias("records"))
    )
    country_total = F.sum("records").over(Window.partitionBy("country"))
    return counts.withColumn("share_of_country", col("records") / country_total)


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    return with_parsed_json(lines, "record", col("body")).filter(
        is_object(col("record"))
    )


def _collect_nested_paths(record: Column) -> Column:
    """Collect the ``path`` and ``json_type`` of every value below the root, breadth-first."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = transform(
            map_entries(member(parent.value, as_type="map<string,variant>")),
            lambda entry: make_node(
                concat(parent.path, lit("."), entry.key), entry.value
            ),
        )
        elements = transform(
            member(parent.value, as_type="array<variant>"),
            lambda element: make_node(concat(parent.path, lit("[]")), element),
        )
        return coalesce(fields, elements, array())

    def make_state(paths: Column, level: Column) -> Column:
        return struct(paths.alias("found"), level.alias("level"))

    def to_typed_path(node: Column) -> Column:
        return struct(node.path.alias("path"), json_type(node.value).alias("json_type"))

    def visit_level(acc: Column, _: Column) -> Column:
        paths = concat(acc.found, transform(acc.level, to_typed_path))
        next_level = flatten(transform(acc.level, get_children))
        return when(size(acc.level) > 0, make_state(paths, next_level)).otherwise(acc)

    empty_paths = array().cast("array<struct<path: string, json_type: string>>")
    initial_state = make_state(empty_paths, get_children(make_node(lit("$"), record)))
    return aggregate(
        sequence(lit(1), lit(MAX_VARIANT_DEPTH)), initial_state, visit_level
    ).found
