"""Which fields and JSON types the payloads of a topic without a schema carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.messages import distinct_messages, with_parsed_value

_JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def json_type(name: Column, kind: Column, sent: Column) -> Column:
    """JSON type from the name and whole text of a variant's type and the number as it was sent.

    A variant stores whole numbers beyond 64 bits like fractions, so for large
    numbers the text decides."""
    large = name.isin("DOUBLE", "FLOAT") | ((name == "DECIMAL") & kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)"))
    found = F.when(large & sent.rlike("^-?[0-9]+$"), "integer")
    for variant_name, json_name in _JSON_TYPES.items():
        found = found.when(name == variant_name, json_name)
    return found.otherwise("decimal")


def payload_fields(msgs: DataFrame) -> DataFrame:
    """One row per distinct message whose value is an object: partition, offset, record_ts and fields.

    fields is a JSON array with the JSON type and the name of every top-level
    field, a space between them, whether or not any schema knows the field; a
    repeated field takes its last value.  A message stays one short row, so
    removing copies takes memory for messages, not for each of their fields."""
    parsed = with_parsed_value(msgs).where("is_object")
    sent = F.map_entries(F.from_json("value", "map<string,string>"))

    def with_kind(entry: Column) -> Column:
        kind = F.schema_of_variant(entry.value)
        return F.struct(entry.key.alias("key"), kind.alias("kind"), F.substring_index(F.substring_index(kind, "(", 1), "<", 1).alias("name"))

    def described(field: Column) -> Column:
        as_sent = F.element_at(F.filter(sent, lambda e: e.key == field.key), -1).value
        return F.concat_ws(" ", json_type(field["name"], field.kind, as_sent), field.key)

    kinds = F.transform(F.map_entries(F.variant_get("v", "$", "map<string,variant>")), with_kind)
    return distinct_messages(parsed.select("partition", "offset", "record_ts", F.to_json(F.transform(kinds, described)).alias("fields")))


def payload_field_types(msgs: DataFrame) -> DataFrame:
    """Messages, first and last message time of every field name and JSON type.

    Messages with the same fields are summed up first, since most are alike."""
    seen = [F.min("record_ts").alias("first_seen"), F.max("record_ts").alias("last_seen")]
    alike = payload_fields(msgs).groupBy("fields").agg(F.count(F.lit(1)).alias("messages"), *seen)
    return (
        alike.withColumn("field", F.explode(F.from_json("fields", "array<string>")))
        .groupBy(F.expr("substr(field, instr(field, ' ') + 1)").alias("field"), F.substring_index("field", " ", 1).alias("json_type"))
        .agg(F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    )
