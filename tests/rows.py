"""Builders for synthetic test input rows. Each builder returns a valid row by default."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coinstrata.schemas import LISTING_FIELDS
from coinstrata.sources.inputs import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)


def day(day_number: int) -> date:
    """Return the given day of March 2025; out-of-range values roll over into other months."""
    return BASE_TIMESTAMP.date() + timedelta(days=day_number - 1)


def make_timestamp(
    day_number: int, hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    """Return a UTC timestamp at the given offset from the start of ``day(day_number)``."""
    return BASE_TIMESTAMP + timedelta(
        days=day_number - 1, hours=hours, minutes=minutes, seconds=seconds
    )


def _make_quote(coin_id: str | None, price: float | None) -> dict:
    scale = price or 1.0
    return {
        "coin_id": coin_id,
        "symbol": (coin_id or "").upper(),
        "name": (coin_id or "").title(),
        "current_price": price,
        "market_cap": int(scale * 1_000),
        "market_cap_rank": 1,
        "total_volume": int(scale * 100),
        "high_24h": scale * 1.25,
        "low_24h": scale * 0.75,
        "price_change_pct_24h": 1.0,
        "price_change_pct_7d": 2.0,
        "price_change_pct_30d": 3.0,
        "circulating_supply": 1_000.0,
        "total_supply": 2_000.0,
        "max_supply": None,
        "ath": scale * 2,
        "ath_change_percentage": -50.0,
        "atl": scale / 2,
        "atl_change_percentage": 100.0,
    }


def raw(
    coin_id: str | None = "a", on: int = 1, price: float | None = 8.0, **changed
) -> dict:
    """Build a Bronze row for the 10:00 run on ``day(on)``."""
    time_fields = {
        "last_updated": f"{day(on)}T09:59:00Z",
        "extracted_at": f"{day(on)}T10:00:00Z",
        "snapshot_date": str(day(on)),
    }
    return _make_quote(coin_id, price) | time_fields | changed


def make_silver_row(
    coin_id: str | None = "a", on: int = 1, price: float = 8.0, **changed
) -> dict:
    """Build the Silver row corresponding to the Bronze row from ``raw``."""
    time_fields = {
        "last_updated": make_timestamp(on, 9, 59),
        "extracted_at": make_timestamp(on, 10),
        "snapshot_date": day(on),
    }
    return _make_quote(coin_id, price) | time_fields | changed


def make_price_series(coin_id: str, prices: Iterable[float | None]) -> list[dict]:
    """Build daily Silver rows starting at ``day(1)``, skipping days whose price is None."""
    return [
        make_silver_row(coin_id, day_number, price)
        for day_number, price in enumerate(prices, 1)
        if price is not None
    ]


def make_coin_payload(
    coin_id: str | None = "a", without: Sequence[str] = (), **changed
) -> dict:
    """Build a listing API payload for one coin, omitting the fields in ``without``."""
    payload = {
        field.source: raw(coin_id)[field.column] for field in LISTING_FIELDS
    } | changed
    return {name: value for name, value in payload.items() if name not in without}


def make_response(response_id: int, body: object, **changed) -> dict:
    """Build a successful API response row, JSON-encoding ``body`` unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = make_timestamp(1, 10, seconds=response_id)
    response = {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body_text,
    }
    return response | changed


def make_message(
    message_id: int, minute: float = 0, price: float | None = 8.0, **changed
) -> dict:
    """Build a streaming quote for coin 'a', last updated ``minute`` minutes into ``day(1)``."""
    return {
        "message_id": message_id,
        "published_at": make_timestamp(1, minutes=minute + 1),
        "coin_id": "a",
        "current_price": price,
        "market_cap": 8_000,
        "total_volume": 800,
        "last_updated": make_timestamp(1, minutes=minute),
    } | changed


def make_upload(upload_id: int, local_path: str, **changed) -> dict:
    """Build an upload request row for an existing local file."""
    metadata = {"size_bytes": 100, "requested_at": make_timestamp(1, 10, upload_id)}
    return {"upload_id": upload_id, "local_path": local_path} | metadata | changed


def make_exchange_row(
    exchange_id: str | None = "x", on: int = 1, volume: float | None = 4.0, **changed
):
    """Build a raw exchange snapshot row for the 10:00 run on ``day(on)``."""
    return {
        "exchange_id": exchange_id,
        "name": (exchange_id or "").title(),
        "country": "Nowhere",
        "year_established": 2020,
        "trust_score": 8,
        "trade_volume_24h_btc": volume,
        "coin_ids": ["bitcoin"],
        "extracted_at": f"{day(on)}T10:00:00Z",
        "snapshot_date": str(day(on)),
    } | changed


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a ``bronze_markets`` DataFrame from rows built with ``raw``."""
    return make_input_df(spark, "bronze_markets", rows)


def make_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a ``market_history`` DataFrame from rows built with ``make_silver_row``."""
    return make_input_df(spark, "market_history", rows)


def to_parquet_bytes(
    rows: Iterable[dict], transform: Callable[[pa.Table], pa.Table] = pa.table
) -> bytes:
    """Encode Bronze rows as Parquet bytes, optionally applying ``transform`` to the table first."""
    sink = pa.BufferOutputStream()
    pq.write_table(transform(_to_arrow_table("bronze_markets", rows)), sink)
    return sink.getvalue().to_pybytes()


def make_landing_file(
    file_id: int, path: str, content: bytes | None, minute: int = 0
) -> dict:
    """Build a row for a file that landed ``minute`` minutes into ``day(1)``."""
    return {
        "file_id": file_id,
        "path": path,
        "landed_at": make_timestamp(1, 0, minute),
        "content": content,
    }


def write_parquet_file(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write the rows as one Parquet file with the schema of the input table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return str(path)
