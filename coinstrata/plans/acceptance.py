"""Acceptance checks for a deployment of the daily job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.market import LISTING_SIZE
from coinstrata.plans.scheduled import run_daily_job
from coinstrata.schemas import BRONZE_MARKETS, diff_schemas
from coinstrata.sources.lake import Lake

# Plausible range for bitcoin's market dominance, in percent.
PLAUSIBLE_DOMINANCE_RANGE = (45, 60)


def check_stored_tables(
    lake: Lake, bronze_schema: StructType, rows_before_rerun: int
) -> DataFrame:
    """Count the violations of each check. A failed check is reported without stopping the others.

    Args:
        bronze_schema: The actual schema of the Bronze files.
        rows_before_rerun: The Silver row count before the last rerun on the same Bronze data.
    """
    silver = (
        lake.silver.read()
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_distinct("coin_id").alias("silver_keys"),
        )
    )
    is_plausible = F.col("btc_dominance_pct").between(*PLAUSIBLE_DOMINANCE_RANGE)
    overview = (
        lake.overview.read()
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("overview_rows"),
            F.count_if(is_plausible).alias("plausible_rows"),
        )
    )
    performance = (
        lake.performance.read()
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("performance_rows"))
    )
    daily_counts = silver.join(overview, "snapshot_date", "full").join(
        performance, "snapshot_date", "full"
    )

    silver_rows = F.col("silver_rows")
    violations = {
        "bronze_schema": F.lit(len(diff_schemas(bronze_schema, BRONZE_MARKETS))),
        "silver_key_unique": F.sum(silver_rows - F.col("silver_keys")),
        "rerun_adds_nothing": F.sum(silver_rows) - rows_before_rerun,
        "one_overview_row_per_day": F.count_if(
            (silver_rows > 0) & (F.col("overview_rows") != 1)
        ),
        "performance_matches_silver": F.count_if(
            silver_rows != F.col("performance_rows")
        ),
        "full_listing": F.count_if((silver_rows > 0) & (silver_rows < LISTING_SIZE)),
        "dominance_plausible": F.sum(F.col("overview_rows") - F.col("plausible_rows")),
    }
    violation_counts = daily_counts.fillna(0).agg(
        *[
            F.zeroifnull(count).cast("long").alias(name)
            for name, count in violations.items()
        ]
    )
    return violation_counts.unpivot(
        [], list(violations), "check_name", "violations"
    ).withColumn("passed", F.col("violations") == 0)


def run_acceptance(
    lake: Lake, bronze: DataFrame, bronze_schema: StructType
) -> DataFrame:
    """Run the daily job twice on the same Bronze data, then check the stored tables."""
    run_daily_job(lake, bronze)
    rows_before_rerun = lake.silver.read().count()
    run_daily_job(lake, bronze)
    return check_stored_tables(lake, bronze_schema, rows_before_rerun)
