"""Data lake layout: the location of every table under a single root directory."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.functions.run_files import DATASET
from coinstrata.session import new_work_dir
from coinstrata.sources.table import Table


@dataclass(frozen=True)
class Lake:
    """The Bronze, Silver and Gold tables under ``root``, a path or URI that Spark can write to.

    If ``database`` names an existing database, every table a job writes is also registered there
    for SQL users and dashboards, e.g. ``gold/coin_performance`` as ``gold_coin_performance``.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    def __post_init__(self) -> None:
        if not self.root or not self.root.strip():
            raise ValueError("a lake needs a destination folder")
        if self.database and not self.spark.catalog.databaseExists(self.database):
            raise ValueError(f"the catalog has no database {self.database}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared working directory."""
        return cls(spark, new_work_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        **options: Any,
    ) -> Table:
        """Return the table ``name``, which may not exist yet. See ``Table`` for ``options``."""
        if self.database:
            options["catalog_name"] = f"{self.database}.{name.replace('/', '_')}"
        return Table(self.spark, self.path(name), schema, partition_by, **options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    @property
    def bronze(self) -> Table:
        """Append-only raw snapshots, one row per coin and run."""
        schema = schemas.build_schema(schemas.BRONZE_MARKETS, dt=schemas.DATE)
        return self.table(f"bronze/{DATASET}", schema, "dt", announces_dates=True)

    @property
    def response_log(self) -> Table:
        """Validation status of every ingested response, including the body if rejected."""
        return self.table("bronze/response_log", schemas.RESPONSE_LOG, "dt")

    @property
    def response_quarantine(self) -> Table:
        """Deduplicated responses that failed validation, with their bodies."""
        return self.table("quarantine/responses", schemas.RESPONSE_LOG, "dt")

    @property
    def run_file_log(self) -> Table:
        """Ingestion status of every landed run file."""
        return self.table("bronze/run_file_log", schemas.RUN_FILE_LOG)

    @property
    def run_file_quarantine(self) -> Table:
        """Deduplicated rejected and conflicting run files, with their raw content."""
        return self.table("quarantine/run_files", schemas.REFUSED_RUN_FILES)

    @property
    def upload_quarantine(self) -> Table:
        """Rejected run file upload requests, deduplicated."""
        schema = schemas.build_schema(schemas.BRONZE_UPLOADS, status=schemas.TEXT)
        return self.table("quarantine/uploads", schema)

    @property
    def published_objects(self) -> Table:
        """Published run files, one row per file."""
        return self.table("bronze/published_objects", schemas.PUBLISHED_OBJECTS)

    @property
    def staged_runs(self) -> Table:
        """Typed rows from runs that passed the not-null check, before deduplication."""
        return self._history(
            "silver/staged_runs", schemas.SILVER_MARKETS, "coin_id", unique=False
        )

    @property
    def silver(self) -> Table:
        """Validated market history, one row per coin and day."""
        return self._history("silver/coins_markets", schemas.SILVER_MARKETS, "coin_id")

    @property
    def exchange_silver(self) -> Table:
        """Validated exchange history, one row per exchange and day."""
        return self._history(
            "silver/exchanges", schemas.SILVER_EXCHANGES, "exchange_id"
        )

    @property
    def exchange_quality_report(self) -> Table:
        """Row, invalid value and duplicate counts for each raw exchange snapshot."""
        return self.table(
            "silver/exchange_quality_report", schemas.EXCHANGE_QUALITY_REPORT
        )

    @property
    def exchange_overview(self) -> Table:
        """Trading activity aggregated across all exchanges, one row per day."""
        return self.table("gold/exchange_overview_daily", schemas.EXCHANGE_OVERVIEW)

    @property
    def quality_report(self) -> Table:
        """Row, invalid price and duplicate counts for each Bronze snapshot."""
        return self.table("silver/quality_report", schemas.QUALITY_REPORT)

    @property
    def overview(self) -> Table:
        """Market-wide aggregates, one row per day."""
        return self._daily("gold/market_overview_daily", schemas.MARKET_OVERVIEW)

    @property
    def performance(self) -> Table:
        """Derived performance metrics, one row per coin and day."""
        return self._history(
            "gold/coin_performance", schemas.COIN_PERFORMANCE, "coin_id"
        )

    @property
    def attempts(self) -> Table:
        """Start and outcome of every attempt of the scheduled job."""
        return self.table("operations/attempts", schemas.JOB_ATTEMPTS)

    @property
    def processed_days(self) -> Table:
        """Modification time of each Bronze partition when it was last processed downstream."""
        return self.table("operations/processed_days", schemas.PROCESSED_DAYS)

    @property
    def live_quality_report(self) -> Table:
        """Streaming version of the quality report, including each raw date string."""
        return self.table("silver/live_quality_report", schemas.LIVE_QUALITY_REPORT)

    @property
    def live_overview(self) -> Table:
        """Daily market totals computed from each coin's latest quote."""
        return self._daily("gold/live_overview", schemas.MARKET_TOTALS)

    @property
    def push_quotes(self) -> Table:
        """Deduplicated valid push feed messages, partitioned by publish date."""
        return self._feed("bronze/push_quotes", schemas.STORED_MESSAGES)

    @property
    def push_quarantine(self) -> Table:
        """Deduplicated invalid push feed messages, with the rejection reason."""
        return self._feed("quarantine/push_quotes", schemas.STORED_MESSAGES)

    @property
    def latest_quotes(self) -> Table:
        """Latest push feed quote for each coin."""
        return self._feed("gold/latest_quotes", schemas.LATEST_QUOTES)

    @property
    def enriched_quotes(self) -> Table:
        """Push feed quotes enriched with the change since the coin's last daily snapshot."""
        return self._feed("gold/enriched_quotes", schemas.ENRICHED_QUOTES)

    @property
    def hourly_candles(self) -> Table:
        """OHLC candles of push feed prices, per coin and hour."""
        return self._feed(
            "gold/hourly_candles", schemas.HOURLY_CANDLES, subpartition_by="hour"
        )

    @property
    def rolling_ranges(self) -> Table:
        """Push feed price range, per coin and sliding 24-hour window."""
        return self._feed("gold/rolling_ranges", schemas.ROLLING_RANGES)

    @property
    def price_alerts(self) -> Table:
        """Push feed quotes that triggered a price jump alert."""
        return self._feed("gold/price_alerts", schemas.PRICE_ALERTS)

    @property
    def feed_sessions(self) -> Table:
        """Push feed activity sessions per coin, partitioned by session end date."""
        return self._feed("gold/feed_sessions", schemas.FEED_SESSIONS)

    def _daily(self, name: str, schema: StructType) -> Table:
        return self.table(name, schema, partition_by="snapshot_date", row_per_date=True)

    def _feed(self, name: str, schema: StructType, **options: Any) -> Table:
        return self.table(
            name, schema, partition_by="dt", cluster_by=("coin_id",), **options
        )

    def _history(
        self, name: str, schema: StructType, id_column: str, unique: bool = True
    ) -> Table:
        return self.table(
            name,
            schema,
            partition_by="snapshot_date",
            cluster_by=(id_column,),
            unique_per_date=unique,
            not_null=(id_column, "snapshot_date"),
            repeats_text=False,
        )
