"""Schema drift and type coercion checks for the listing API's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from coinstrata.bronze.responses import (
    FLOAT_FIELDS,
    INTEGER_FIELDS,
    LISTING_RECORD,
    parse_listing_records,
    successful_body,
)
from coinstrata.functions import payloads
from coinstrata.functions.times import utc_date
from coinstrata.schemas import TEXT
from coinstrata.session import repartition_to_all_cores

COERCION_OUTCOMES = ("missing", "number", "boolean", "text", "lost")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count coin records by day, top-level field and JSON type.

    A missing required field is counted under the type 'absent'.
    """
    json_objects = payloads.parse_json_objects(
        successful_body(), MapType(TEXT, VariantType()), "id"
    )
    records = repartition_to_all_cores(responses).select(
        utc_date("fetched_at").alias("fetch_date"),
        F.explode(json_objects).alias("record"),
    )
    missing_fields = F.array_except(F.lit(LISTING_RECORD.names), F.map_keys("record"))
    # Append the missing field names last so that arrays_zip pads their values with nulls.
    fields = F.arrays_zip(
        F.concat(F.map_keys("record"), missing_fields), F.map_values("record")
    )
    json_type = F.coalesce(payloads.json_type(F.col("value")), F.lit("absent"))
    return (
        records.select("fetch_date", F.inline(fields).alias("field", "value"))
        .groupBy("fetch_date", "field", json_type.alias("json_type"))
        .agg(F.count("*").alias("record_count"))
        .withColumn("is_required", F.col("field").isin(LISTING_RECORD.names))
    )


def _coercion_outcome(json_type: Column, numeric_text: Column) -> Column:
    """Classify how ingestion coerces a numeric field's value."""
    return (
        F.when(json_type.isin("number", "boolean"), json_type)
        .when(json_type.isNull() | (json_type == "null"), "missing")
        .when(numeric_text.isNotNull(), "text")
        .otherwise("lost")
    )


def audit_type_coercion(responses: DataFrame) -> DataFrame:
    """Count coercion outcomes and values that lose their fractional part, per numeric field."""
    numeric_fields = INTEGER_FIELDS + FLOAT_FIELDS
    value = F.col("value")
    numeric_text = F.col("digits")
    parsed_columns = {
        "sent_type": payloads.json_type(value),
        "digits": payloads.number_text(value),
    }
    loses_fraction = F.col("field").isin(INTEGER_FIELDS) & payloads.has_fraction(
        numeric_text
    )
    counts = (
        repartition_to_all_cores(responses)
        .select(F.inline(parse_listing_records(successful_body())))
        .unpivot([], numeric_fields, "field", "value")
        .withColumns(parsed_columns)
        .withColumn("outcome", _coercion_outcome(F.col("sent_type"), numeric_text))
        .groupBy("field")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in COERCION_OUTCOMES
            ],
            F.count_if(loses_fraction).alias("rounded_count"),
        )
    )
    all_fields = responses.sparkSession.tvf.explode(F.lit(numeric_fields)).toDF("field")
    return all_fields.join(counts, "field", "left").fillna(0)
