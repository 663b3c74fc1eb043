"""Parse and validate landed listing responses, and convert them to timestamped Bronze rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from coinstrata.functions import payloads
from coinstrata.functions.columns import evaluate_once
from coinstrata.functions.times import format_iso_timestamp, utc_date
from coinstrata.schemas import (
    DOUBLE,
    LISTING_FIELDS,
    LONG,
    TEXT,
    ListingField,
    build_schema,
)

ACCEPTED = "ok"
HTTP_OK = 200

LISTING_RECORD = build_schema(
    **{field.source: VariantType() for field in LISTING_FIELDS}
)
INTEGER_FIELDS = [field.source for field in LISTING_FIELDS if field.data_type == LONG]
FLOAT_FIELDS = [field.source for field in LISTING_FIELDS if field.data_type == DOUBLE]


def successful_body() -> Column:
    """Return the response body if the HTTP status is 200, otherwise null."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def parse_listing_records(body: Column) -> Column:
    """Parse a response body into coin records, or null if it is not a JSON array of objects."""
    return evaluate_once(
        body, lambda text: payloads.parse_json_objects(text, LISTING_RECORD, "id")
    )


def _missing_fields(records: Column) -> Column:
    """Return the required fields missing from every record, sorted and comma-separated."""
    field_names = sorted(LISTING_RECORD.names)
    return F.concat_ws(
        ",", *[F.when(F.forall(records[name], F.isnull), name) for name in field_names]
    )


def _has_integer_overflow(records: Column) -> Column:
    integer_arrays = [records[name] for name in INTEGER_FIELDS]
    return F.exists(F.concat(*integer_arrays), payloads.overflows_integer)


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``verdict``, ``record_count``, ``missing_fields`` and ``dt``.

    Each response is one extractor run and is accepted or rejected as a whole. ``verdict`` is the
    first failed validation check, or 'ok'. ``records`` holds the parsed coin records for accepted
    responses and is null otherwise.
    """
    records = F.col("records")
    verdict = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(records.isNull() & ~payloads.is_json(F.col("body")), "not_json")
        .when(records.isNull(), "not_a_list")
        .when(F.col("record_count") == 0, "empty")
        .when(F.col("missing_fields") != "", "missing_field")
        .when(_has_integer_overflow(records), "integer_overflow")
        .otherwise(ACCEPTED)
    )
    derived_columns = {
        "record_count": F.array_size(records).cast("long"),
        "missing_fields": _missing_fields(records),
        "dt": utc_date("fetched_at"),
    }
    reported_missing_fields = F.when(
        F.col("verdict") == "missing_field", F.col("missing_fields")
    )
    accepted_records = F.when(F.col("verdict") == ACCEPTED, records)
    body = payloads.with_numbers_quoted(successful_body(), INTEGER_FIELDS)
    return (
        responses_df.withColumn("records", parse_listing_records(body))
        .withColumns(derived_columns)
        .withColumn("verdict", verdict)
        .withColumns(
            {"missing_fields": reported_missing_fields, "records": accepted_records}
        )
    )


def _convert_numeric_fields(
    field_names: list[str], converter: Callable[[Column], Column]
) -> Column:
    """Convert the fields as one array, giving a much smaller query plan than converting each."""
    return F.transform(
        F.transform(F.array(*field_names), payloads.number_text), converter
    )


def _bronze_column(field: ListingField) -> Column:
    if field.data_type == LONG:
        return F.col("integers")[INTEGER_FIELDS.index(field.source)]
    if field.data_type == DOUBLE:
        return F.col("floats")[FLOAT_FIELDS.index(field.source)]
    text = F.col(field.source).cast(TEXT)
    return F.upper(text) if field.column == "symbol" else text


def to_bronze_rows(classified_df: DataFrame) -> DataFrame:
    """Explode accepted responses to one row per record, with the 22 Bronze columns and ``dt``."""
    time_columns = {
        "extracted_at": format_iso_timestamp("fetched_at"),
        "snapshot_date": F.col("dt").cast(TEXT),
    }
    numeric_columns = {
        "integers": _convert_numeric_fields(INTEGER_FIELDS, payloads.to_integer),
        "floats": _convert_numeric_fields(FLOAT_FIELDS, payloads.to_float),
    }
    # Add the time columns before exploding so that each run's timestamp is formatted only once.
    coins_df = classified_df.withColumns(time_columns).select(
        F.inline("records"), *time_columns, "dt"
    )
    return coins_df.withColumns(numeric_columns).select(
        *[_bronze_column(field).alias(field.column) for field in LISTING_FIELDS],
        *time_columns,
        "dt"
    )
