"""A whole set of input tables, made up for the tests and corrupted on purpose.

Values come from tiny pools, so that ties, nulls, repeats and exact boundaries are the rule rather
than the exception. Numbers are sums of powers of two, which both engines add without error.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.rows import (
    make_timestamp,
    make_coin_payload,
    day,
    make_exchange_row,
    make_message,
    raw,
    make_response,
    make_silver_row,
    make_upload,
)

COINS = ["bitcoin", "ethereum", "", " a", "a", "A", "ß", "😀", "\uffff", *"bcdefghijkl"]
PRICES = [0.25, 1.0, 1.03125, 1.0625, 2.0, 2.0, 2.0, 16.0]
BAD_PRICES = [None, 0.0, -1.0]
MARKET_CAPS = [None, 0, -5, 1_000, 1_000, 2_000, 16_000, 2**53 + 1]
PRICE_CHANGES = [None, 0.0, 0.5, 0.5, -3.25, -3.25, 100.0, -87.5]
LABELS = [None, "", " ", "X", " X ", "x", "Y", "É", "é"]
MALFORMED_DATES = [
    "",
    "2025",
    "2025-02-30",
    " 2025-03-01",
    "2025-03-01T00:00:00Z",
    "2025-03-01\n",
]
MALFORMED_TIMESTAMPS = [
    "",
    "?",
    "2025-03-01",
    "2025-03-01T25:00:00Z",
    "2025-03-01T10:00:00.1234567Z",
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "1970-01-01", "9999-12-31"]
PAYLOAD_VALUES = [
    None,
    0,
    7,
    2.5,
    3.5,
    -0.5,
    1e15,
    True,
    False,
    "12",
    " 1e3 ",
    "+.5",
    "7d",
    "NaN",
    "",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "{}",
    "[1]",
    "null",
    '[{"id": "a"',
    "[{}] []",
    "[null]",
]


def _generate_metrics(random: Random) -> dict:
    pick = random.choice
    return {
        "market_cap": pick(MARKET_CAPS),
        "market_cap_rank": pick([None, 1, 10, 11, 50, 51, 250, 251]),
        "total_volume": pick([None, 0, 100, 100, 100, 100, 300, 3_000]),
        **{
            name: pick([None, *PRICES])
            for name in ("high_24h", "low_24h", "ath", "atl")
        },
        **{
            f"price_change_pct_{horizon}": pick(PRICE_CHANGES)
            for horizon in ("24h", "7d", "30d")
        },
        **{
            f"{kind}_supply": pick([None, 0.0, 1_000.0, 1_000.0, 2_000.0])
            for kind in ("circulating", "total", "max")
        },
    }


def _history(random: Random) -> list[dict]:
    def row(coin: str, on: int) -> dict:
        changed = _generate_metrics(random) | {
            "extracted_at": random.choice([None, make_timestamp(on, 10)])
        }
        if random.random() < 0.06:
            changed |= {"symbol": random.choice(LABELS), "name": random.choice(LABELS)}
        return make_silver_row(
            coin, on, 2.0 if coin == "b" else random.choice(PRICES), **changed
        )

    days = [on for on in range(-65, 3) if on not in (-20, -7, -6)]
    presence = {coin: random.choice([0.95, 0.95, 0.7, 0.1]) for coin in COINS} | {
        "bitcoin": 0.95
    }
    return [
        row(coin, on)
        for coin in COINS
        for on in days
        if random.random() < presence[coin]
    ]


def _generate_time_fields(random: Random) -> dict:
    on = random.choice([-30, 1, 2, 3, 4, 7, 9])
    instant = make_timestamp(
        on, random.choice([0, 10, 10, 10.5, 23]), seconds=random.choice([0, 0, 0.5])
    )
    times = [
        instant.isoformat().replace("+00:00", "Z"),
        instant.astimezone(timezone(timedelta(hours=-4.5))).isoformat(),
        instant.replace(tzinfo=None).isoformat(" "),
    ]
    dates = [str(day(on)), f"2025-{day(on).month}-{day(on).day}"]
    return {
        "extracted_at": random.choice(times * 12 + MALFORMED_TIMESTAMPS),
        "snapshot_date": random.choice(dates * 60 + MALFORMED_DATES),
    }


def _generate_bronze_rows(random: Random) -> list[dict]:
    rows = [
        raw(
            random.choice([None, *COINS, *["bitcoin"] * 10]),
            price=random.choice(PRICES + BAD_PRICES),
            symbol=random.choice([None, "X", "x"]),
            last_updated=random.choice(
                [None, None, _generate_time_fields(random)["extracted_at"]]
            ),
            **_generate_metrics(random),
            **_generate_time_fields(random),
        )
        for _ in range(900)
    ]
    rows += [
        raw(snapshot_date=text, extracted_at=f"{text}T00:00:00Z")
        for text in EXTREME_DATES
    ]
    return rows + random.sample(rows, 100)


def _generate_responses(random: Random) -> list[dict]:
    def coin() -> dict:
        sent = {
            name: random.choice(PAYLOAD_VALUES)
            for name in ("current_price", "market_cap", "total_volume", "ath")
        }
        rare = [
            {"market_cap_rank": 2**63},
            {"roi": {"id": 1}},
            {"tags": []},
            {"symbol": "ßx"},
        ]
        absent = random.sample(
            ["id", "max_supply", "atl"], random.choice([0, 0, 0, 1, 2])
        )
        return make_coin_payload(
            random.choice(COINS), absent, **sent, **random.choice(rare + [{}] * 12)
        )

    def body() -> str | None:
        coins = [coin() for _ in range(random.randint(1, 4))]
        return random.choice([json.dumps(coins)] * 20 + MALFORMED_BODIES)

    return [
        make_response(
            number,
            body(),
            http_status=random.choice([200] * 10 + [None, 429]),
            fetched_at=make_timestamp(
                random.choice([9, 10, 11]), seconds=random.choice([0, 0.25, 86_399.5])
            ),
        )
        for number in range(150)
    ]


def _generate_uploads(random: Random) -> list[dict]:
    def path() -> str:
        instant = make_timestamp(
            random.choice([1, 2, 3, 5, 7]), random.choice([0, 10, 23])
        )
        name = f"coins_markets_{instant:%Y%m%dT%H%M%S}Z.parquet"
        wrong = [
            f"{name}.bak",
            f"{name}/",
            name.upper(),
            "coins_markets_20259999T990000Z.parquet",
        ]
        return random.choice(["", "out/dt=1999-01-01/"]) + random.choice(
            [name] * 8 + wrong
        )

    return [
        make_upload(
            number,
            path(),
            size_bytes=random.choice([None, 0, 100, 100]),
            requested_at=make_timestamp(
                random.randint(1, 8), random.choice([0.5, 10.5, 11])
            ),
        )
        for number in range(40)
    ]


def _generate_transform_runs(random: Random) -> list[dict]:
    return [
        {
            "run_id": number,
            "started_at": make_timestamp(on, 10.5),
            "finished_at": random.choice([None, make_timestamp(on, 11)]),
            "started_by": "schedule",
            "outcome": "failed" if on in (3, 10) else "succeeded",
        }
        for number, on in enumerate([7, 2, 1, 2, 3, 10])
    ]


def _generate_messages(random: Random) -> list[dict]:
    def sent(number: int) -> dict:
        minute = random.choice([0, 1_440, 2_880, 11_520]) + random.randint(-8, 45) * 15
        coin = random.choice([None, "unknown", "", "a", *["bitcoin"] * 3])
        row = make_message(
            number, minute, random.choice(PRICES * 2 + BAD_PRICES), coin_id=coin
        )
        return row | random.choice(
            [{"last_updated": None}, {"market_cap": None}] + [{}] * 10
        )

    rows = [sent(number) for number in range(400)]
    for number, text in enumerate(EXTREME_DATES, len(rows)):
        rows.append(
            make_message(
                number, last_updated=datetime.fromisoformat(f"{text}T00:00:00Z")
            )
        )
    rows += random.choices(rows, k=80)
    return random.sample(rows, len(rows))


def _generate_exchanges(random: Random) -> list[dict]:
    lists = [
        None,
        [],
        [None],
        ["bitcoin"],
        ["bitcoin", "bitcoin", None, "a"],
        ["", "unknown"],
    ]
    rows = [
        make_exchange_row(
            random.choice([None, "", "x", "X", "y"]),
            volume=random.choice(PRICES + BAD_PRICES),
            trust_score=random.choice([None, 6, 7]),
            coin_ids=random.choice(lists),
            **_generate_time_fields(random),
        )
        for _ in range(200)
    ]
    return rows + random.sample(rows, 20)


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """The rows of every input table. The same seed gives the same rows."""
    random = Random(seed)
    return {
        "market_history": _history(random),
        "bronze_markets": _generate_bronze_rows(random),
        "api_responses": _generate_responses(random),
        "bronze_uploads": _generate_uploads(random),
        "transform_runs": _generate_transform_runs(random),
        "push_quotes": _generate_messages(random),
        "bronze_exchanges": _generate_exchanges(random),
    }
