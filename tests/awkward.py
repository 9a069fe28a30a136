"""Generate a small, random synthetic capture that exercises edge cases.

It includes skew (a hot symbol and a heavily duplicated row), ties, nulls, deliberately corrupted
messages, windows not aligned to 30 seconds, activity spanning midnight, and multi-day gaps.
"""

import json
import random

from tests.builders import (
    timestamp_at,
    make_feed_frame,
    epoch_ms_at,
    payload,
    make_record,
    trade,
    window,
)

DAY = 86_400
SYMBOL_POOL = ["VORNQZD"] * 4 + [
    "AB",
    "AB",
    "CD",
    "CD",
    "ab",
    "AB ",
    "",
    "岚QZD",
    "\U0001d538",
    "Ａ",
    "12",
    "LONG" * 5,
]
# Each burst of activity is centred on one of these offsets.
BURST_OFFSETS_SECONDS = [0, 3600, DAY, 2 * DAY, 7 * DAY, 8 * DAY, 30 * DAY]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "keepalive",
    '{"symbol": "AB"',
    '{"symbol": "AB"} x',
    "{'symbol': 'AB'}",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trades = [
        _random_trade(rng, centre + rng.randrange(-1200, 1200) / 2)
        for centre in BURST_OFFSETS_SECONDS
        for _ in range(400)
    ]
    windows = [
        row
        for symbol in dict.fromkeys(SYMBOL_POOL)
        for centre in BURST_OFFSETS_SECONDS
        for row in _windows(rng, symbol, centre)
    ]
    tables = {
        "raw_trades": trades
        + rng.choices(trades, k=100)
        + [trade(5, 100.5, 2.0, "VORNQZD")] * 1400,
        "raw_metrics": windows
        + rng.choices(windows, k=100)
        + [window(60, 100.0, 102.0, "CD")] * 600,
        "trade_records": _random_trade_records(rng),
        "metric_records": _random_metric_records(rng, windows),
        "exchange_frames": _random_frames(rng),
        "tracked_pairs": [
            {"pair": pair, "stream_name": f"{pair}@trade"}
            for pair in ("ab", "aB", "岚qzd", "éz", "12")
        ],
    }
    return tables | {
        "run_metrics": tables["raw_metrics"],
        "run_metric_records": tables["metric_records"],
    }


def _random_price(rng: random.Random) -> float:
    return (
        rng.choice([0.0, -3.0, 2**-24, 640.0])
        if rng.random() < 0.03
        else 100 + rng.randrange(-128, 128) / 128
    )


def _inject_nulls(rng: random.Random, row: dict, keep: tuple[str, ...] = ()) -> dict:
    return {
        name: None if name not in keep and rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _random_trade(rng: random.Random, seconds: float) -> dict:
    ingested_at = (
        timestamp_at(seconds + rng.randrange(-2, 40) / 8)
        .replace(tzinfo=None)
        .isoformat()
    )
    fields = {
        "event_time": epoch_ms_at(seconds + rng.choice([0, 0, 0.001, 2])),
        "is_buyer_market_maker": rng.random() < 0.5,
        "ingested_at": rng.choice(
            [ingested_at] * 6
            + ["", "unknown", "2025-02-30T00:00:00", ingested_at + "Z"]
        ),
    }
    quantity = rng.choice([0.0, -1.0, 0.25, 1.0, 1.0, 2.0, 3.5, 64.0, 2**-7])
    return _inject_nulls(
        rng,
        trade(
            seconds // 5 * 5,
            _random_price(rng),
            quantity,
            rng.choice(SYMBOL_POOL),
            **fields,
        ),
    )


def _windows(rng: random.Random, symbol: str, centre: float) -> list[dict]:
    steps_per_side = rng.choice([0, 1, 2, 14, 14])
    drift = rng.choice([-0.5, 0, 0.5])
    rows = []
    for step in [
        step
        for step in range(-steps_per_side, steps_per_side)
        for _ in range(rng.choice([0] + [1] * 12 + [2]))
    ]:
        metrics = {
            "vwap": _random_price(rng),
            "volume": rng.choice([0.0, 0.0000005, 1.5, 20.0, 310.0]),
            "trade_count": rng.randrange(4),
            "price_min": _random_price(rng) - 0.5,
            "price_max": _random_price(rng) + 0.5,
            "price_change_pct": rng.choice(
                [-0.75, -0.5, -0.00005, 0.0, 0.1, 0.5, 0.75, 2.0]
            ),
        }
        end = centre + 30 * step + rng.choice([0] * 30 + [0.0005, 7])
        row = window(
            end,
            _random_price(rng) + drift * step,
            _random_price(rng) + drift * step,
            symbol,
            **metrics,
        )
        rows.append(
            _inject_nulls(rng, row, keep=("trade_count", "window_start", "window_end"))
        )
    return rows


def _maybe_corrupt(rng: random.Random, value: dict) -> dict | str | bytes | None:
    if rng.random() < 0.04:
        return rng.choice([*MALFORMED_PAYLOADS, b'{"symbol": "\xff"}'])
    if rng.random() < 0.08:
        return value | {
            rng.choice(list(value)): rng.choice(["1", [1], {"price": 1}, 1.5, True])
        }
    return value


def _random_trade_records(rng: random.Random) -> list[dict]:
    rows, offsets = [], [0, 2**24 - 300, 2**40]
    for _ in range(1200):
        seconds = rng.randrange(-250, 400) * 10
        partition = rng.randrange(3)
        value = _maybe_corrupt(rng, _random_trade(rng, seconds))
        for _ in range(rng.choice([1] * 9 + [2])):
            offsets[partition] += rng.choice([1] * 150 + [2, 3, 64, 2**25])
            sent_seconds = seconds + rng.choice([0] * 7 + [45, 75, 1800])
            row = make_record(
                offsets[partition], value, sent_seconds, partition_id=partition
            )
            rows.append(
                row
                | (
                    {"record_key": rng.choice([None, b"\xff", b"cd"])}
                    if rng.random() < 0.03
                    else {}
                )
            )
    return rows


def _random_metric_records(rng: random.Random, windows: list[dict]) -> list[dict]:
    base_windows = rng.choices(windows, k=60) + [
        window(40 * DAY + 30 * step) for step in range(20)
    ]
    versions = [
        _maybe_corrupt(rng, rng.choice(base_windows) | {"vwap": _random_price(rng)})
        for _ in range(250)
    ]
    return [
        make_record(i // 2, value, rng.randrange(3), partition_id=i % 2)
        for i, value in enumerate(versions)
    ]


def _random_frames(rng: random.Random) -> list[dict]:
    rows = []
    for frame_id in rng.sample(range(10_000), 700):
        seconds = rng.randrange(-40, 40) * 5
        quantities = ["1", " 2.5 ", "5e-1", 4, "+.25", "0"]
        data = {
            "s": rng.choice(SYMBOL_POOL),
            "p": str(_random_price(rng)),
            "q": rng.choice(quantities),
        }
        if rng.random() < 0.15:
            data[rng.choice("spqTEm")] = rng.choice(
                [None, "", "NaN", "1e999", "1,5", "7", 1.5, True, [1], {}]
            )
        text = payload(seconds, without=rng.choice("spqTEme" + " " * 90), **data)
        variants = [
            json.dumps(json.loads(text), indent=1),
            text[:-1],
            text + "}",
            rng.choice(MALFORMED_PAYLOADS),
        ]
        text = rng.choice([text] * 30 + variants)
        rows.append(make_feed_frame(frame_id, text, seconds + rng.choice([0, 0.1234])))
    return rows
