"""Quality metrics for the push feed: duplicate deliveries and quote latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.analytics.feed import STORED, message_status
from coinstrata.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date


def build_feed_quality_report(
    deliveries: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count messages, redeliveries, unusable messages and late quotes per publish date.

    Delay is the time from ``last_updated`` to ``published_at``. It is null for unusable messages.
    """
    delay = F.when(
        message_status() == STORED, seconds_between("last_updated", "published_at")
    )
    messages = deliveries.groupBy(
        "message_id", utc_date("published_at").alias("dt"), delay.alias("delay")
    ).agg(F.count("*").alias("deliveries"))
    return messages.groupBy("dt").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(F.isnull("delay")).alias("unusable_messages"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_quotes"),
        F.max("delay").alias("max_delay_seconds"),
    )
