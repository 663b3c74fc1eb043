"""Explicit schemas for the input tables and lake tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Extend ``base`` with ``columns``; existing columns keep their position but change type."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def diff_schemas(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each missing column, unexpected column or type mismatch."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'none')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]


class ListingField(NamedTuple):
    """Mapping from a field of the listing API's coin object to its Bronze column."""

    source: str
    column: str
    data_type: DataType


# The 20 required fields of a listing response, in Bronze column order.
LISTING_FIELDS = (
    ListingField("id", "coin_id", TEXT),
    ListingField("symbol", "symbol", TEXT),
    ListingField("name", "name", TEXT),
    ListingField("current_price", "current_price", DOUBLE),
    ListingField("market_cap", "market_cap", LONG),
    ListingField("market_cap_rank", "market_cap_rank", LONG),
    ListingField("total_volume", "total_volume", LONG),
    ListingField("high_24h", "high_24h", DOUBLE),
    ListingField("low_24h", "low_24h", DOUBLE),
    ListingField(
        "price_change_percentage_24h_in_currency", "price_change_pct_24h", DOUBLE
    ),
    ListingField(
        "price_change_percentage_7d_in_currency", "price_change_pct_7d", DOUBLE
    ),
    ListingField(
        "price_change_percentage_30d_in_currency", "price_change_pct_30d", DOUBLE
    ),
    ListingField("circulating_supply", "circulating_supply", DOUBLE),
    ListingField("total_supply", "total_supply", DOUBLE),
    ListingField("max_supply", "max_supply", DOUBLE),
    ListingField("ath", "ath", DOUBLE),
    ListingField("ath_change_percentage", "ath_change_percentage", DOUBLE),
    ListingField("atl", "atl", DOUBLE),
    ListingField("atl_change_percentage", "atl_change_percentage", DOUBLE),
    ListingField("last_updated", "last_updated", TEXT),
)

BRONZE_MARKETS = build_schema(
    **{field.column: field.data_type for field in LISTING_FIELDS},
    extracted_at=TEXT,
    snapshot_date=TEXT,
)

SILVER_MARKETS = build_schema(
    BRONZE_MARKETS, last_updated=TIMESTAMP, extracted_at=TIMESTAMP, snapshot_date=DATE
)

BRONZE_EXCHANGES = build_schema(
    exchange_id=TEXT,
    name=TEXT,
    country=TEXT,
    year_established=LONG,
    trust_score=LONG,
    trade_volume_24h_btc=DOUBLE,
    coin_ids=ArrayType(TEXT),
    extracted_at=TEXT,
    snapshot_date=TEXT,
)

SILVER_EXCHANGES = build_schema(
    BRONZE_EXCHANGES, extracted_at=TIMESTAMP, snapshot_date=DATE
)

API_RESPONSES = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)

RESPONSE_LOG = build_schema(
    API_RESPONSES, verdict=TEXT, record_count=LONG, missing_fields=TEXT, dt=DATE
)

BRONZE_UPLOADS = build_schema(
    upload_id=LONG, local_path=TEXT, size_bytes=LONG, requested_at=TIMESTAMP
)

PUBLISHED_OBJECTS = build_schema(
    BRONZE_UPLOADS, file_name=TEXT, dt=TEXT, object_path=TEXT
)

LANDING_FILES = build_schema(
    file_id=LONG, path=TEXT, landed_at=TIMESTAMP, content=BinaryType()
)

RUN_FILE_LOG = build_schema(
    LANDING_FILES[:-1],
    file_name=TEXT,
    sha256=TEXT,
    status=TEXT,
    reason=TEXT,
    row_count=LONG,
    dt=DATE,
)

REFUSED_RUN_FILES = build_schema(RUN_FILE_LOG, content=BinaryType())

TRANSFORM_RUNS = build_schema(
    run_id=LONG,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    started_by=TEXT,
    outcome=TEXT,
)

PUSH_QUOTES = build_schema(
    message_id=LONG,
    published_at=TIMESTAMP,
    coin_id=TEXT,
    current_price=DOUBLE,
    market_cap=LONG,
    total_volume=LONG,
    last_updated=TIMESTAMP,
)

QUALITY_REPORT = build_schema(
    snapshot_date=DATE,
    rows_loaded=LONG,
    null_price_count=LONG,
    duplicates_detected=LONG,
    min_price=DOUBLE,
    max_price=DOUBLE,
)

MARKET_TOTALS = build_schema(
    snapshot_date=DATE,
    total_market_cap=LONG,
    total_volume_24h=LONG,
    num_coins=LONG,
    btc_dominance_pct=DOUBLE,
    eth_dominance_pct=DOUBLE,
    avg_price_change_24h=DOUBLE,
)

MARKET_OVERVIEW = build_schema(
    MARKET_TOTALS,
    top_gainer_symbol=TEXT,
    top_gainer_pct_24h=DOUBLE,
    top_loser_symbol=TEXT,
    top_loser_pct_24h=DOUBLE,
)

COIN_PERFORMANCE = build_schema(
    snapshot_date=DATE,
    coin_id=TEXT,
    symbol=TEXT,
    name=TEXT,
    market_cap_rank=LONG,
    current_price=DOUBLE,
    market_cap=LONG,
    total_volume=LONG,
    price_change_pct_24h=DOUBLE,
    price_change_pct_7d=DOUBLE,
    price_change_pct_30d=DOUBLE,
    intraday_range_pct=DOUBLE,
    ath_change_percentage=DOUBLE,
    volume_to_mcap_ratio=DOUBLE,
)

EXCHANGE_QUALITY_REPORT = build_schema(
    snapshot_text=TEXT,
    snapshot_date=DATE,
    rows_loaded=LONG,
    null_volume_count=LONG,
    no_coins_count=LONG,
    duplicates_detected=LONG,
    min_volume=DOUBLE,
    max_volume=DOUBLE,
)

EXCHANGE_OVERVIEW = build_schema(
    snapshot_date=DATE,
    num_exchanges=LONG,
    total_volume_btc=DOUBLE,
    total_volume_usd=DOUBLE,
    price_date=DATE,
    top_exchange_id=TEXT,
    top_share_pct=DOUBLE,
)

JOB_ATTEMPTS = build_schema(
    attempt_id=TEXT, recorded_at=TIMESTAMP, outcome=TEXT, detail=TEXT
)

PROCESSED_DAYS = build_schema(dt=DATE, folder_time=LONG)

LIVE_QUALITY_REPORT = StructType([StructField("snapshot_text", TEXT), *QUALITY_REPORT])

STORED_MESSAGES = build_schema(PUSH_QUOTES, dt=DATE, status=TEXT)

LATEST_QUOTES = build_schema(
    coin_id=TEXT,
    message_id=LONG,
    last_updated=TIMESTAMP,
    current_price=DOUBLE,
    market_cap=LONG,
    total_volume=LONG,
    dt=DATE,
)

ENRICHED_QUOTES = build_schema(
    message_id=LONG,
    coin_id=TEXT,
    current_price=DOUBLE,
    snapshot_date=DATE,
    symbol=TEXT,
    snapshot_price=DOUBLE,
    change_pct=DOUBLE,
    dt=DATE,
)

HOURLY_CANDLES = build_schema(
    coin_id=TEXT,
    hour_start=TIMESTAMP,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    quote_count=LONG,
    dt=DATE,
    hour=LONG,
)

ROLLING_RANGES = build_schema(
    coin_id=TEXT,
    window_start=TIMESTAMP,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    last_price=DOUBLE,
    intraday_range_pct=DOUBLE,
    last_quote=build_schema(
        last_updated=TIMESTAMP, message_id=LONG, current_price=DOUBLE
    ),
    dt=DATE,
)

PRICE_ALERTS = build_schema(
    message_id=LONG,
    coin_id=TEXT,
    last_updated=TIMESTAMP,
    current_price=DOUBLE,
    previous_message_id=LONG,
    previous_price=DOUBLE,
    price_ratio=DOUBLE,
    hour_start=TIMESTAMP,
    dt=DATE,
)

FEED_SESSIONS = build_schema(
    coin_id=TEXT,
    session_start=TIMESTAMP,
    last_quote_at=TIMESTAMP,
    quote_count=LONG,
    low_price=DOUBLE,
    high_price=DOUBLE,
    batch_id=LONG,
    dt=DATE,
)
