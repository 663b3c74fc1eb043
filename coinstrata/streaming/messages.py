"""Streaming jobs that store the push feed's deduplicated messages, latest and enriched quotes."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.analytics import feed
from coinstrata.analytics.feed import MESSAGE_KEY
from coinstrata.functions.times import date_literal, partition_date, utc_date
from coinstrata.operators.groups import deduplicate_by_key
from coinstrata.session import checkpoint, run_concurrently
from coinstrata.sources.lake import Lake
from coinstrata.sources.merge import insert_absent, replace_groups
from coinstrata.sources.table import Table, collect_distinct_dates
from coinstrata.streaming.runner import StreamJob

# Late-arriving quotes refer to earlier weeks, so compacted history is cached for this many weeks.
_COMPACTED_WEEKS = 3


def start_message_store(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each message once to ``lake.push_quotes``, or ``lake.push_quarantine`` if invalid.

    A redelivered message is an exact duplicate, so it maps to the original's partition however
    late it arrives. Deduplicating against that partition's IDs suffices and avoids unbounded state.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = checkpoint(batch_df.dropDuplicates(MESSAGE_KEY))
        dates = collect_distinct_dates(deduped_df, "dt")
        is_valid = F.col("status") == feed.STORED
        run_concurrently(
            batch_df.sparkSession,
            lambda: insert_absent(
                lake.push_quotes, deduped_df.filter(is_valid), MESSAGE_KEY, dates
            ),
            lambda: insert_absent(
                lake.push_quarantine, deduped_df.filter(~is_valid), MESSAGE_KEY, dates
            ),
        )

    routing_columns = {"dt": utc_date("published_at"), "status": feed.message_status()}
    return StreamJob(lake, "message_store").start(
        messages.withColumns(routing_columns), process_batch, interval
    )


def _lookup_stored_quotes(table: Table, coins_df: DataFrame) -> DataFrame:
    """Return the stored quote, if any, for each coin in ``coins_df``.

    An active coin's stored quote is in the partition of its new quote or the previous day. Other
    partitions are scanned only for new, late or previously inactive coins, and only by coin ID.
    """
    new_dates = collect_distinct_dates(coins_df, "dt")
    dates = table.dates()
    lookup_dates = {
        day for day in dates if any(0 <= (new - day).days <= 1 for new in new_dates)
    }
    other_dates = dates - lookup_dates
    unmatched_df = coins_df.join(table.read(lookup_dates), "coin_id", "left_anti")
    if other_dates and not unmatched_df.isEmpty():
        lookup_dates |= collect_distinct_dates(
            table.read(other_dates).join(unmatched_df, "coin_id", "left_semi"), "dt"
        )
    return table.read(lookup_dates).join(coins_df, "coin_id", "left_semi")


def start_latest_quotes(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert each coin's latest quote into ``lake.latest_quotes``, ignoring stale messages.

    The table is the only state. It is partitioned by quote date, and a batch rewrites only the
    partitions that lose or gain a quote, so inactive coins add no cost.
    """
    table = lake.latest_quotes
    order_by = ["last_updated", "message_id"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quotes_df = checkpoint(deduplicate_by_key(batch_df, ["coin_id"], order_by))
        existing_df = _lookup_stored_quotes(
            table.open(), quotes_df.select("coin_id", "dt")
        ).select(
            "coin_id",
            F.struct(*order_by).alias("stored"),
            F.col("dt").alias("stored_on"),
        )
        is_newer = F.isnull("stored") | (F.struct(*order_by) > F.col("stored"))
        updates_df = checkpoint(
            quotes_df.join(existing_df, "coin_id", "left").filter(is_newer)
        )
        if dates := collect_distinct_dates(
            updates_df, F.explode(F.array_compact(F.array("dt", "stored_on")))
        ):
            replace_groups(
                table,
                updates_df.select("coin_id"),
                updates_df.select(*quotes_df.columns),
                dates,
            )

    valid_df = feed.filter_valid_quotes(messages).drop("published_at")
    return StreamJob(lake, "latest_quotes").start(
        valid_df.withColumn("dt", partition_date("last_updated")),
        process_batch,
        interval,
    )


def _previous_week_start(day: date) -> date:
    return date.fromordinal(max(1, day.toordinal() - day.weekday() - 7))


@dataclass
class _SnapshotSource:
    """Daily snapshots for quote enrichment, from a static ``history`` if given, else ``silver``."""

    silver: Table
    history: DataFrame | None
    _condensed: dict[date, tuple[int, DataFrame]] = field(default_factory=dict)

    def relevant_to(self, start: date, end: date) -> DataFrame:
        """Return the snapshots needed to enrich quotes dated ``start`` to ``end``.

        Includes a full lookback of one to two weeks, plus each coin's latest snapshot before that.
        """
        cutoff = _previous_week_start(start)
        return self._between(cutoff, end).unionByName(self._last_before(cutoff))

    def _between(self, start: date, end: date) -> DataFrame:
        if self.history is None:
            df = self.silver.read(
                [day for day in self.silver.dates() if start <= day < end]
            )
        else:
            day = F.col("snapshot_date")
            df = self.history.filter(
                (day >= date_literal(start)) & (day < date_literal(end))
            )
        return df.select(*feed.SNAPSHOT_COLUMNS)

    def _last_before(self, cutoff: date) -> DataFrame:
        """Return each coin's latest snapshot before ``cutoff``, cached until input files change."""
        uncommitted_ids = self.silver.appends.unfinished()
        history_df = self._between(date.min, cutoff)
        uncommitted_ids += self.silver.appends.unfinished()
        committed_files = (
            uri
            for uri in history_df.inputFiles()
            if not any(write_id in uri for write_id in uncommitted_ids)
        )
        version = hash(frozenset(committed_files))
        if cutoff not in self._condensed or self._condensed[cutoff][0] != version:
            latest_df = checkpoint(
                deduplicate_by_key(history_df, ["coin_id"], ["snapshot_date"])
            )
            retained_cutoffs = sorted(self._condensed)[-_COMPACTED_WEEKS:]
            self._condensed = {day: self._condensed[day] for day in retained_cutoffs}
            self._condensed[cutoff] = version, latest_df
        return self._condensed[cutoff][1]


def start_quote_enrichment(
    messages: DataFrame,
    lake: Lake,
    interval: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Append each quote once to ``lake.enriched_quotes``, with its change since the last snapshot.

    Snapshots come from ``history`` if given, otherwise from the Silver table as of each batch.
    """
    snapshot_source = _SnapshotSource(lake.silver, history)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quotes_df = checkpoint(feed.deduplicate_quotes(batch_df))
        if dates := collect_distinct_dates(quotes_df, partition_date("last_updated")):
            snapshots_df = snapshot_source.relevant_to(min(dates), max(dates))
            enriched_df = feed.join_daily_snapshot_asof(quotes_df, snapshots_df)
            insert_absent(lake.enriched_quotes, enriched_df, MESSAGE_KEY, dates)

    return StreamJob(lake, "quote_enrichment").start(
        messages.select(*feed.QUOTE_COLUMNS), process_batch, interval
    )
