"""Listing history: rank tier turnover, listing spells, identity changes and coin ID lineage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.market import rank_tier
from coinstrata.operators.components import with_component_aggregates
from coinstrata.operators.joins import join_by_date, lookup_join
from coinstrata.operators.series import coin_window, snapshot_calendar
from coinstrata.session import checkpoint

ABSENT = "absent"


def _with_calendar(history: DataFrame) -> DataFrame:
    return join_by_date(history, snapshot_calendar(history), "snapshot_date")


def _in_adjacent_snapshot(offset: int) -> Column:
    """Check whether the coin also appears in the previous (-1) or next (1) snapshot."""
    return (
        F.lead("ordinal", offset)
        .over(coin_window())
        .eqNullSafe(F.col("ordinal") + offset)
    )


def _assign_period_numbers(
    df: DataFrame, is_period_start: Column, output_col: str
) -> DataFrame:
    """Number each coin's periods from 1, incrementing wherever ``is_period_start`` is true."""
    flagged = df.withColumn(output_col, is_period_start)
    return flagged.withColumn(output_col, F.count_if(output_col).over(coin_window()))


def compute_tier_turnover(history: DataFrame) -> DataFrame:
    """Count rank tier transitions between snapshots, including listing entries and exits."""

    def build_transition(date_col: str, from_tier: Column, to_tier: Column) -> Column:
        return F.struct(
            F.col(date_col).alias("snapshot_date"),
            from_tier.alias("from_tier"),
            to_tier.alias("to_tier"),
        )

    tier = F.col("tier")
    previous_tier = F.when(
        _in_adjacent_snapshot(-1), F.lag(tier).over(coin_window())
    ).otherwise(ABSENT)
    transition = F.when(
        F.isnotnull("previous_date"),
        build_transition("snapshot_date", previous_tier, tier),
    )
    exit_transition = F.when(
        ~_in_adjacent_snapshot(1), build_transition("next_date", tier, F.lit(ABSENT))
    )
    return (
        _with_calendar(history.withColumn("tier", rank_tier()))
        .select(transition.alias("arrival"), exit_transition.alias("departure"))
        .select(F.inline(F.array("arrival", "departure")))
        .filter(F.isnotnull("snapshot_date"))
        .groupBy("snapshot_date", "from_tier", "to_tier")
        .agg(F.count("*").alias("coin_count"))
    )


def compute_listing_spells(history: DataFrame) -> DataFrame:
    """Summarise each coin's runs of consecutive snapshots. Days with no snapshot are not gaps."""
    spell_rows = _assign_period_numbers(
        _with_calendar(history), ~_in_adjacent_snapshot(-1), "spell_number"
    )
    return spell_rows.groupBy("coin_id", "spell_number").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.count("*").alias("snapshot_count"),
        F.min("market_cap_rank").alias("best_rank"),
        F.bool_or(F.isnull("next_date")).alias("is_open"),
    )


def build_identity_scd(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per version of a coin's symbol and name."""
    identity = F.struct("symbol", "name")
    has_changed = ~identity.eqNullSafe(F.lag(identity).over(coin_window()))
    version_cols = ["coin_id", "version_number", "symbol", "name"]
    versions = (
        _assign_period_numbers(history, has_changed, "version_number")
        .groupBy(*version_cols)
        .agg(
            F.min("snapshot_date").alias("valid_from"), F.count("*").alias("row_count")
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("coin_id").orderBy("version_number")
    )
    return versions.select(
        *version_cols, "valid_from", valid_to.alias("valid_to"), "row_count"
    )


def compute_lineage_groups(history: DataFrame) -> DataFrame:
    """Group coin IDs that have shared a symbol and name, directly or transitively.

    Each ID is linked only to the smallest ID with the same symbol and name. This gives the same
    connected components as linking all pairs, with a linear number of edges.
    """
    identity_cols = ["symbol", "name"]
    identities = history.groupBy("coin_id", *identity_cols).agg(
        F.min("snapshot_date").alias("first_date")
    )
    identities = checkpoint(
        identities.withColumns(
            {column: F.lower(F.trim(column)) for column in identity_cols}
        )
    )

    valid_identities = identities.filter(
        (F.col("symbol") != "") & (F.col("name") != "")
    )
    shared_identities = (
        valid_identities.groupBy(*identity_cols)
        .agg(F.min("coin_id").alias("target"), F.max("coin_id").alias("other"))
        .filter(F.col("target") != F.col("other"))
    )
    edges = lookup_join(
        valid_identities, shared_identities, identity_cols, "inner"
    ).select("coin_id", "target")

    coins = identities.groupBy("coin_id").agg(F.min("first_date").alias("listed_on"))
    earliest_coin = F.min(F.struct("listed_on", "coin_id"))
    lineage_aggs = {
        "lineage_id": earliest_coin["coin_id"],
        "first_date": earliest_coin["listed_on"],
        "lineage_size": F.count("*"),
    }
    return with_component_aggregates(coins, "coin_id", edges, lineage_aggs).drop(
        "listed_on"
    )
