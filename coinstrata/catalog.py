"""Registry of the built-in queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics import queries as analytics
from coinstrata.bronze import queries as bronze
from coinstrata.gold import queries as gold
from coinstrata.models import queries as models
from coinstrata.plans import queries as plans
from coinstrata.quality import queries as quality
from coinstrata.silver import queries as silver
from coinstrata.streaming import alerts, layers, messages, sessions, windows
from coinstrata.streaming import queries as streaming

# Each query takes a SparkSession and a directory of input tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (bronze, silver, gold, plans, quality, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def _collect_query_options() -> dict[str, dict[str, object]]:
    options = {}
    for name, query in QUERIES.items():
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            options.setdefault(parameter.name, {})[name] = parameter.default
    return options


# Additional query parameters, as {parameter name: {query name: default value}}.
QUERY_OPTIONS = _collect_query_options()

# Maps each streaming job to its source table and start function.
STREAMS = {
    "ingestion": ("api_responses", layers.start_ingestion),
    "silver": ("bronze_markets", layers.start_silver_load),
    "quality-report": ("bronze_markets", layers.start_quality_report),
    "overview": ("bronze_markets", layers.start_live_overview),
    "messages": ("push_quotes", messages.start_message_store),
    "latest-quotes": ("push_quotes", messages.start_latest_quotes),
    "enriched-quotes": ("push_quotes", messages.start_quote_enrichment),
    "hourly-candles": ("push_quotes", windows.start_hourly_candles),
    "rolling-ranges": ("push_quotes", windows.start_rolling_ranges),
    "price-alerts": ("push_quotes", alerts.start_price_alerts),
    "feed-sessions": ("push_quotes", sessions.start_feed_sessions),
}
