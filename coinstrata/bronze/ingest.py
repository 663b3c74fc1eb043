"""Exactly-once ingestion of listing responses into Bronze."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coinstrata.bronze.archive import read_bronze_with_archives
from coinstrata.bronze.responses import (
    ACCEPTED,
    LISTING_RECORD,
    to_bronze_rows,
    classify_responses,
)
from coinstrata.functions.times import utc_date
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.schemas import RESPONSE_LOG, build_schema
from coinstrata.session import checkpoint, repartition_to_all_cores
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import TIME_IS_GUESSED_COLUMN
from coinstrata.sources.merge import load_exactly_once, quarantine
from coinstrata.sources.table import Table, collect_distinct_dates

RESPONSE_KEY = ["response_id", "fetched_at"]


@dataclass(frozen=True)
class IngestReport:
    """Metrics for one load. Responses processed by an earlier load are not counted."""

    location: str
    accepted_responses: int
    refused_responses: int
    rows_added: int


def _is_rejected() -> Column:
    return F.col("verdict") != ACCEPTED


def _prepare_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate responses, keeping the raw body only for rejected ones."""
    classified_df = classify_responses(
        repartition_to_all_cores(responses_df.drop(TIME_IS_GUESSED_COLUMN))
    )
    return classified_df.withColumn("body", F.when(_is_rejected(), F.col("body")))


def _filter_new_responses(responses_df: DataFrame, log_table: Table) -> DataFrame:
    """Return the responses not yet logged, comparing only keys to avoid shuffling the bodies."""
    if not log_table.dates():
        return responses_df
    key = F.struct(*RESPONSE_KEY)
    log_df = log_table.read(
        collect_distinct_dates(responses_df, utc_date("fetched_at"))
    )
    new_keys_df = responses_df.select(key.alias("new")).subtract(log_df.select(key))
    if (
        TIME_IS_GUESSED_COLUMN in responses_df.columns
        and not responses_df.filter(TIME_IS_GUESSED_COLUMN).isEmpty()
    ):
        new_keys_df = new_keys_df.join(
            log_table.read(),
            F.col("new.response_id") == F.col("response_id"),
            "left_anti",
        )
    new_keys_df = checkpoint(new_keys_df)
    return responses_df.join(
        broadcast_if_small(new_keys_df, new_keys_df.count()),
        key == F.col("new"),
        "left_semi",
    )


def ingest_responses(responses_df: DataFrame, lake: Lake) -> IngestReport:
    """Append rows from new, valid responses to Bronze and log each new response's ``verdict``.

    Responses are deduplicated against the log, which is pruned to the partitions for their fetch
    dates. The load is idempotent and can be restarted after a failure at any point.
    """
    bronze_table = lake.bronze.open()
    log_table = lake.response_log.open()
    verdict_counts = Counter()

    def build_appends(classified_df: DataFrame) -> list[tuple[Table, DataFrame]]:
        verdict_counts.update(dict(classified_df.groupBy("verdict").count().collect()))
        return [
            (bronze_table, to_bronze_rows(classified_df)),
            (log_table, classified_df.drop("records")),
        ]

    schema = build_schema(RESPONSE_LOG, records=ArrayType(LISTING_RECORD))
    rows_added = load_exactly_once(
        log_table,
        schema,
        lambda: _prepare_responses(_filter_new_responses(responses_df, log_table)),
        build_appends,
    )
    accepted_count = verdict_counts[ACCEPTED]
    return IngestReport(
        bronze_table.path,
        accepted_count,
        verdict_counts.total() - accepted_count,
        rows_added[bronze_table.path],
    )


def validate_responses(responses_df: DataFrame, lake: Lake) -> DataFrame:
    """Validate responses without loading them, and quarantine rejected ones with their bodies."""
    classified_df = checkpoint(_prepare_responses(responses_df).drop("records"))
    quarantine(
        lake.response_quarantine,
        classified_df.filter(_is_rejected()),
        [*RESPONSE_KEY, "verdict"],
    )
    return classified_df.select(
        "response_id", "verdict", "record_count", "missing_fields"
    )


def ingestion_totals(lake: Lake) -> DataFrame:
    """Count accepted and rejected responses, Bronze rows and distinct coins per fetch date."""
    response_counts_df = (
        lake.response_log.read()
        .groupBy("dt")
        .agg(
            F.count_if(~_is_rejected()).alias("accepted_responses"),
            F.count_if(_is_rejected()).alias("refused_responses"),
        )
    )
    bronze_counts_df = (
        read_bronze_with_archives(lake)
        .groupBy("dt")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.isnotnull("coin_id") & (F.col("current_price") > 0)).alias(
                "valid_rows"
            ),
            F.count_distinct("coin_id").alias("coin_count"),
        )
    )
    return response_counts_df.join(bronze_counts_df, "dt", "left").fillna(0)
