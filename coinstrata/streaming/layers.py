"""Streaming jobs that update Bronze, Silver, the quality report and overview as files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coinstrata.bronze.ingest import ingest_responses
from coinstrata.functions.times import readable_date
from coinstrata.gold.overview import compute_market_totals
from coinstrata.quality.snapshots import compute_entity_stats
from coinstrata.schemas import DATE, DOUBLE, LONG, SILVER_MARKETS, TEXT, build_schema
from coinstrata.session import checkpoint, run_concurrently
from coinstrata.silver.load import load_new_keys
from coinstrata.silver.rules import MARKETS, get_latest_rows, get_valid_rows
from coinstrata.sources.lake import Lake
from coinstrata.sources.table import collect_distinct_dates
from coinstrata.streaming.runner import StreamJob

_SEEN_COINS_SCHEMA = build_schema(
    snapshot_text=TEXT, coin_id=TEXT, first_batch=LONG, snapshot_date=DATE
)
_BATCH_STATS_SCHEMA = build_schema(
    snapshot_text=TEXT,
    batch_id=LONG,
    rows_loaded=LONG,
    null_price_count=LONG,
    min_price=DOUBLE,
    max_price=DOUBLE,
    new_coins=LONG,
)

# Columns needed for the market totals, plus the preceding ones, which break ties between quotes.
_LIVE_COLUMNS = SILVER_MARKETS.names[
    : SILVER_MARKETS.names.index("price_change_pct_24h") + 1
]
_LIVE_QUOTES_SCHEMA = StructType(
    [
        SILVER_MARKETS[name]
        for name in (*_LIVE_COLUMNS, *MARKETS.time_columns, "snapshot_date")
    ]
)


def start_ingestion(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append landed responses to Bronze. Rejected ones are logged and do not stop the stream."""
    return StreamJob(lake, "ingestion").start(
        responses, lambda batch_df, _: ingest_responses(batch_df, lake), interval
    )


def start_silver_load(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Insert each batch's new keys into Silver, using the same rules as the daily load."""
    return StreamJob(lake, "silver_load").start(
        bronze, lambda batch_df, _: load_new_keys(batch_df, lake.silver), interval
    )


def _aggregate_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy("snapshot_text").agg(
        F.max("batch_id").alias("batch_id"),
        *[
            F.sum(name).alias(name)
            for name in ("rows_loaded", "null_price_count", "new_coins")
        ],
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def _compute_coin_stats(batch_df: DataFrame) -> DataFrame:
    stats_df = compute_entity_stats(batch_df).withColumnRenamed(
        "snapshot_date", "snapshot_text"
    )
    return stats_df.withColumn("snapshot_date", readable_date("snapshot_text"))


def _build_quality_report(stats_df: DataFrame) -> DataFrame:
    derived_columns = {
        "snapshot_date": readable_date("snapshot_text"),
        "duplicates_detected": F.col("rows_loaded") - F.col("new_coins"),
    }
    return stats_df.withColumns(derived_columns).drop("batch_id", "new_coins")


def start_quality_report(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.live_quality_report`` as the quality report of all data processed so far.

    Distinct coin counts are not additive across batches, but first-seen counts are. The job
    therefore tracks the batch in which each coin first appeared and keeps running aggregates per
    snapshot. Each aggregate stores its last batch ID, so a replayed batch is not double-counted.
    """
    job = StreamJob(lake, "quality_report")
    seen_table = job.state_table("seen_coins", _SEEN_COINS_SCHEMA, "snapshot_date")
    stats_table = job.state_table("tallies", _BATCH_STATS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch_df, readable_date("snapshot_date"))
        seen_df = seen_table.read(dates).drop("snapshot_date")
        coins_df = checkpoint(
            _compute_coin_stats(batch_df).join(
                seen_df, ["snapshot_text", "coin_id"], "left"
            )
        )
        batch_id_col = F.lit(batch_id).cast(LONG)
        unseen_df = coins_df.filter(F.isnotnull("coin_id") & F.isnull("first_batch"))
        first_seen_df = unseen_df.withColumn("first_batch", batch_id_col).select(
            *_SEEN_COINS_SCHEMA.names
        )
        is_new = F.isnotnull("coin_id") & (
            F.coalesce("first_batch", batch_id_col) == batch_id_col
        )
        batch_stats_df = coins_df.withColumns(
            {"batch_id": batch_id_col, "new_coins": is_new.cast(LONG)}
        )

        existing_df = stats_table.open().read()
        new_stats_df = _aggregate_stats(batch_stats_df).join(
            existing_df, ["snapshot_text", "batch_id"], "left_anti"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: seen_table.append(first_seen_df),
            lambda: stats_table.replace(
                _aggregate_stats(new_stats_df.unionByName(existing_df))
            ),
        )
        lake.live_quality_report.replace(_build_quality_report(stats_table.read()))

    source_df = bronze.select("snapshot_date", "coin_id", "current_price")
    return job.start(source_df, process_batch, interval)


def start_live_overview(
    bronze: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.live_overview``. Unlike in Silver, newer quotes overwrite older ones."""
    job = StreamJob(lake, "live_overview")
    latest_table = job.state_table(
        "newest_quotes", _LIVE_QUOTES_SCHEMA, "snapshot_date"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quotes_df = get_valid_rows(batch_df)
        dates = collect_distinct_dates(quotes_df, "snapshot_date")
        latest_table.rewrite_dates(
            get_latest_rows(quotes_df.unionByName(latest_table.open().read(dates))),
            dates,
        )
        lake.live_overview.replace_dates(
            compute_market_totals(latest_table.read(dates))
        )

    return job.start(bronze.select(*_LIVE_QUOTES_SCHEMA.names), process_batch, interval)
