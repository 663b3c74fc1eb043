"""Raw data profiling: column statistics and the rows that deduplication discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import readable_date, readable_time
from coinstrata.schemas import DOUBLE, LONG, TEXT
from coinstrata.silver.rules import MARKETS

# Use one value column per data type so that large integers are never compared as doubles.
_VALUE_COLUMN_TYPES = {"text": TEXT, "whole": LONG, "real": DOUBLE}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and numeric range or string length.

    All metrics are derived from value frequencies computed in a single scan. Columns must be
    strings, 64-bit integers or doubles.
    """
    if unsupported := [
        f.name for f in df.schema if f.dataType not in _VALUE_COLUMN_TYPES.values()
    ]:
        raise ValueError(f"cannot profile the columns {unsupported}")
    typed_nulls = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _VALUE_COLUMN_TYPES.items()
    }
    value_structs = [
        F.struct(
            *[
                (
                    F.col(field.name)
                    if field.dataType == data_type
                    else typed_nulls[name]
                ).alias(name)
                for name, data_type in _VALUE_COLUMN_TYPES.items()
            ]
        )
        for field in df.schema
    ]
    frequencies = (
        df.select(F.posexplode(F.array(*value_structs)).alias("index", "cell"))
        .select("index", "cell.*")
        .groupBy("index", *_VALUE_COLUMN_TYPES)
        .agg(F.count("*").alias("rows"))
    )

    numeric_value = F.coalesce("real", F.col("whole").cast(DOUBLE))
    text_length = F.char_length("text").cast(LONG)
    is_null = numeric_value.isNull() & text_length.isNull()
    null_count = F.sum(F.when(is_null, F.col("rows")).otherwise(0))
    column_name = F.get(F.lit(df.columns), F.col("index"))
    profile = frequencies.groupBy(column_name.alias("column_name")).agg(
        null_count.alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.try_divide(
            F.sum(numeric_value * F.col("rows")), F.sum("rows") - null_count
        ).alias("mean_value"),
        F.min(text_length).alias("min_length"),
        F.max(text_length).alias("max_length"),
    )
    all_columns = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    return all_columns.join(profile, "column_name", "left").fillna(
        0, ["null_count", "distinct_count"]
    )


def find_duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Find (coin, date) keys with multiple valid rows and report their counts and price range.

    Aggregates exact duplicates first and extraction runs next, so a hot key (a coin polled all day)
    stays spread across many tasks until it is reduced to partial aggregates.
    """
    valid_rows = bronze.filter(
        MARKETS.has_content & readable_date("snapshot_date").isNotNull()
    )
    distinct_rows = valid_rows.groupBy(*bronze.columns).agg(
        F.count("*").alias("copies")
    )
    quote = F.struct(*map(readable_time, MARKETS.time_columns), "current_price")
    key_stats = (
        distinct_rows.withColumns(
            {"snapshot_date": readable_date("snapshot_date"), "quote": quote}
        )
        .groupBy(*MARKETS.key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("extracted_at").alias("run_count"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            F.min("quote")["current_price"].alias("first_price"),
            F.max("quote")["current_price"].alias("last_price"),
        )
    )
    return key_stats.filter(F.col("row_count") > 1)
