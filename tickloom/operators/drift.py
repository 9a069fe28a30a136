"""Schema drift detection for the trade topic. The declared schema silently drops or nulls fields that don't match it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    reverse,
    when,
)

from tickloom import schemas
from tickloom.functions.strict_json import field_types, with_parsed_json

_JSON_TYPES = {
    "string": "string",
    "double": "number",
    "bigint": "number",
    "boolean": "boolean",
}
DECLARED_TYPES = {
    field.name: _JSON_TYPES[field.dataType.simpleString()] for field in schemas.TRADE
}


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the declared type, record count and time range for each top-level ``field`` and ``json_type``.

    Declared fields absent from an object have the type ``missing``. A value that is not a complete JSON object is
    ``unreadable`` and has a null field. Records are first counted by observed schema, so only the few distinct
    schemas are exploded.
    """
    json_text = make_valid_utf8(col("record_value").cast("string"))
    fields = when(isnotnull("message"), field_types(json_text))
    parsed = with_parsed_json(records, json_text, schemas.columns(), {"fields": fields})
    observed_schemas = parsed.groupBy("fields").agg(
        count("*").alias("record_count"),
        F.min("record_ts").alias("first"),
        F.max("record_ts").alias("last"),
    )
    reversed_fields = reverse("fields")
    position = array_position(reversed_fields["name"], col("field")).cast("int")
    observed_type = reversed_fields[position - 1]["type"]
    json_type = (
        when(isnull("fields"), "unreadable")
        .when(position == 0, "missing")
        .otherwise(observed_type)
    )
    declared_types = map_from_arrays(
        lit(list(DECLARED_TYPES)), lit(list(DECLARED_TYPES.values()))
    )
    return (
        observed_schemas.withColumn(
            "field",
            explode_outer(array_union("fields.name", lit(list(DECLARED_TYPES)))),
        )
        .groupBy("field", json_type.alias("json_type"))
        .agg(
            declared_types[col("field")].alias("declared_type"),
            F.sum("record_count").alias("record_count"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        )
    )
