"""Small edge-case tables for migration tests. All values are synthetic, many deliberately invalid."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from windlass.plans.migration import TABLE_SCHEMAS

DATASETS = ["spot", "spot", "spot", "Spot", "spot ", "", "ünï/=%", "quiet"]
TICK = timedelta(microseconds=1)

# Window boundaries, the New York DST gap, pre-epoch times, and far-past and far-future dates.
BOUNDARY_TIMES = [
    datetime(2025, 1, 1),
    datetime(2025, 1, 8),
    datetime(2025, 1, 29),
    datetime(2025, 2, 1),
    datetime(2025, 2, 10, 6),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 15),
    datetime(2025, 4, 1),
]
EXTREME_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1500, 3, 1),
    datetime(9999, 6, 1),
]

NUMBERS = [
    None,
    "0",
    "1.5",
    "2",
    "-3.25",
    "0.000000005",
    "-1.000000005",
    "0.000000004999999999",
]
EDGE_NUMBERS = [
    "9999999999.999999994",
    "9999999999.999999995",
    "999999999999999999.999999995",
]

TIME_TEXTS = [
    None,
    "",
    "2025-01-08",
    " 2025-02-03 04:05:06 ",
    "2025-03-09T02:30:00",
    "2025-01-01T02:00:00+02:00",
    "2024-12-31T23:59:59.9999999Z",
    "2025-03-31T23:30:00-00:30",
    "2025-01-05T00:00:00+18:00",
    "2025-01-05T00:00:00+18:01",
    "2025-01-05T24:00:00",
    "2025-01-05T23:59:60",
    "2025-01-05Z",
    "2025-01-05t01:02:03",
    "2025-01-05T01:02",
    "2025-01-05T01:02:03.",
    "\t2025-01-05",
    "2025-02-29",
    "0000-01-01",
    "0001-01-02",
    "２０２５-01-05",
    "1736899200",
]
NUMBER_TEXTS = [
    *NUMBERS,
    *EDGE_NUMBERS,
    *[
        "",
        " 7. ",
        ".5",
        "+1",
        "-3.5E-9",
        "1e10",
        "12e-1",
        "0e99",
        "1e-400",
        "1e400",
        ".",
        "e5",
    ],
    *["NaN", "Infinity", "1,5", "1d", "0x10", "٣", "1 000", "--1"],
]

BOUND_TEXTS = [
    "2025-01-01T00:00:00Z",
    "2025-01-20 12:00:00Z",
    "2025-02-10T06:00:00.25Z",
    "2025-03-09T02:30:00Z",
    "2025-04-01T00:00:00.0000009Z",
    "2024-02-29T23:59:59.999999Z",
]
BAD_BOUND_TEXTS = [None, "", "Z", "2025-01-01T00:00:00+00:00", "2025-02-30T00:00:00Z"]
TEMPLATES = [
    None,
    "",
    "a {start} %s $1 \\ {end}",
    "{{{start}}} {{end}}\nä",
    "{start",
    "{}",
    "}}}",
]

CSV_HEADERS = [
    "dataset,symbol,trade_timestamp,price,volume",
    '"volume","a,""b""",trade_timestamp,price,price',
    "dataset,,trade_timestamp, price,symbol",
    "dataset,symbol,TRADE_TIMESTAMP,price,volume",
    'dataset,"symbol,trade_timestamp,price,volume',
    "",
    None,
]
ROUTES = [None, {"gateway": None, "hops": None}, {"gateway": "g", "hops": 1}]
BROKEN_QUOTING = ['a"b', '"a"b', '"']
CSV_TEXTS = ["spot", " x ", "", '""', '"a,b"', '"say ""hi"""', "back\\"]
CSV_TEXTS += [*BROKEN_QUOTING, "x" * 9000]

POINT_SERIES_KEYS = [
    "trades",
    "trades,dataset=spot,symbol=A\\ B\\,C\\=D",
    "trades,symbol=first,dataset=back\\slash,symbol=last",
    "trades,dataset=,my\\,symbol=x",
    'trades,dataset="a b"',
    "trades,dataset",
    "trades,dataset=a=b",
    "trades\\,x,dataset=spot",
    "quotes,dataset=spot",
    "#trades",
    "",
]
POINT_FIELDS = [
    "price=1.5,trade_id=42i,volume=3",
    "volume=1e-9,price=1,price=bad,trade_id=-7i",
    "trade_id=42,price=1e10,volume=\\ 1",
    "trade_id=99999999999999999999i,Price=2",
    "price",
    "",
]
POINT_TIMES = [
    "1736899200000000999",
    "1735689600000000000",
    "1735689599999999999",
    "1736899200000",
]
BAD_POINT_TIMES = ["", "soon", "-1", "9223372036854775808", "1736899200000000000 "]


def _random_datetime(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return rng.choice(BOUNDARY_TIMES) + rng.choice([-1, 0, 0, 0, 1]) * TICK
    return datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(-2000, 132_000))


def _random_timestamp(rng: random.Random) -> datetime | None:
    draw = rng.random()
    if draw < 0.06:
        return None
    return (
        rng.choice(EXTREME_TIMES) if draw < 0.08 else _random_datetime(rng)
    ).replace(tzinfo=timezone.utc)


def _number(rng: random.Random, timestamp: datetime | None) -> Decimal | None:
    is_march = timestamp is not None and timestamp.month == 3
    text = rng.choice(NUMBERS + EDGE_NUMBERS if is_march else NUMBERS)
    return text and Decimal(text)


def _generate_trades(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        timestamp = _random_timestamp(rng)
        is_on_time = timestamp is not None and rng.random() < 0.85
        row = {
            "trade_id": rng.randrange(-5, 220),
            "dataset": rng.choice(DATASETS),
            "symbol": rng.choice([None, "", "ABC", "abc", "ABC "]),
            "trade_timestamp": timestamp,
            "dispatcher_time": timestamp if is_on_time else _random_timestamp(rng),
            "price": _number(rng, timestamp),
            "volume": _number(rng, timestamp),
            "flags": rng.choice([None, [], [None], ["a", "b"]]),
            "route": rng.choice(ROUTES),
            "note": rng.choice([None, "", "two\nlines"]),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    burst_trade = rows[0] | {
        "dataset": "spot",
        "trade_timestamp": _as_utc(datetime(2025, 1, 20, 5)),
    }
    return rows + [burst_trade] * 30


def _as_utc(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=timezone.utc)


def _generate_lake_rows(rng: random.Random, trades: list[dict]) -> list[dict]:
    def to_lake_decimal(number: Decimal | None, limit: float) -> Decimal | None:
        rounded = (
            None
            if number is None
            else number.quantize(Decimal("1e-8"), "ROUND_HALF_UP")
        )
        return rounded if rounded is not None and abs(rounded) < limit else None

    rows = []
    for trade in trades:
        price = to_lake_decimal(trade["price"], 1e10)
        volume = to_lake_decimal(trade["volume"], 1e18)
        row = trade | {"price": price, "volume": volume}
        draw = rng.random()
        if draw < 0.05:
            row["price"], row["volume"] = None, row["price"]
        elif draw < 0.1:
            row["dataset"] = "gone"
        elif draw < 0.15:
            row["trade_timestamp"] = _random_timestamp(rng)
        elif row["dataset"] == "Spot" and row["trade_timestamp"]:
            row["trade_timestamp"] -= timedelta(hours=1)
        if row["dataset"] != "quiet":
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 2])
    return rows


def _generate_ledger_keys(rng: random.Random) -> list[dict]:
    keys = set()
    for _ in range(140):
        start = _random_datetime(rng)
        hours = rng.choice([-24, 0, 1, 5, 24, 24, 168, 168, 400])
        end = (
            _random_datetime(rng)
            if rng.random() < 0.1
            else start + timedelta(hours=hours)
        )
        for job_id in rng.sample(["a", "b", "B", "é", ""], rng.choice([1, 1, 2])):
            keys.add((job_id, rng.choice([*DATASETS, "unseen"]), start, end))
    key_columns = ("job_id", "dataset", "range_start", "range_end")
    return [dict(zip(key_columns, key)) for key in sorted(keys)]


def _random_error(rng: random.Random) -> str | None:
    return rng.choice(
        [None, None, "", " Boom 12 ", "boom 3\nat line 4", "ÉCHEC ٣", "\nlater"]
    )


def _generate_ledger_entry(rng: random.Random, key: dict) -> dict:
    started_at = _random_timestamp(rng)
    duration = timedelta(seconds=rng.choice([-1, 0, 1, 1, 2.5, 90]))
    return key | {
        "status": rng.choice(
            ["DONE"] * 5 + ["PENDING", "FAILED", "RUNNING", "done", "FAILED "]
        ),
        "fingerprint": rng.choice([None, "old"]),
        "started_at": started_at,
        "finished_at": started_at and started_at + duration,
        "src_row_count": rng.choice([None, 0, 0, 1, 7]),
        "dst_row_count": rng.choice([None, 0, 0, 1]),
        "last_error": _random_error(rng),
    }


def _calls(rng: random.Random, keys: list[dict]) -> list[dict]:
    return [
        rng.choice(keys[::3])
        | {
            "call_id": call_id,
            "call_type": rng.choice(
                ["claim"] * 3 + ["done", "failed", "failed", "CLAIM"]
            ),
            "called_at": _as_utc(_random_datetime(rng)),
            "worker": rng.choice([None, "w1", "w2"]),
            "fingerprint": rng.choice([None, f"f{call_id}"]),
            "src_row_count": rng.choice([None, 3]),
            "dst_row_count": rng.choice([None, 4]),
            "error_text": _random_error(rng),
        }
        for call_id in rng.sample(range(-20_000, 20_000), 400)
    ]


def _generate_job_spec(rng: random.Random, spec_id: int) -> dict:
    def sample_value(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    return {
        "spec_id": spec_id,
        "job_id": sample_value(rng.choice(["a", "b"]), None, ""),
        "dataset": sample_value(rng.choice(DATASETS), None, "unseen"),
        "window_mode": sample_value("monthly_chunks", None, "daily"),
        "start_text": sample_value(rng.choice(BOUND_TEXTS), *BAD_BOUND_TEXTS),
        "end_text": sample_value(rng.choice(BOUND_TEXTS), *BAD_BOUND_TEXTS),
        "chunk_days": rng.choice([None, None, 1, 10, 30, 45, 2**31 - 1, 0, -7]),
        "source_type": sample_value("jdbc", None, "JDBC"),
        "jdbc_url": sample_value("jdbc:none:%d", None, ""),
        "db_user": sample_value("reader", None, ""),
        "driver": rng.choice([None, "some.Driver"]),
        "fetch_size": rng.choice([None, 0, 500]),
        "query_template": rng.choice(TEMPLATES),
        "target_table": sample_value("a.b.c", None, "a.b", "a..c", "a.b.c.d", " . .\n"),
        "write_mode": sample_value(
            rng.choice([None, "append", "overwrite_partitions"]), "", "merge"
        ),
    }


def _staged(rng: random.Random, row_id: int) -> dict:
    return {
        "row_id": row_id,
        "trade_id": rng.choice([None, rng.randrange(200, 260)]),
        "dataset": rng.choice(DATASETS),
        "symbol": rng.choice([None, " ABC"]),
        "trade_timestamp": rng.choice([*TIME_TEXTS, "2025-01-05\n"]),
        "dispatcher_time": rng.choice(TIME_TEXTS),
        "price": rng.choice([*NUMBER_TEXTS, "1\n"]),
        "volume": rng.choice(NUMBER_TEXTS),
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    lines = [
        {"file_name": "only-header.csv", "line_no": 1, "line_text": CSV_HEADERS[0]}
    ]
    for file_index, header in enumerate(CSV_HEADERS):
        texts = [header, "", CSV_HEADERS[0]]
        for _ in range(80):
            value_pools = (TIME_TEXTS[:9], NUMBER_TEXTS, NUMBERS)
            timestamp, price, volume = [rng.choice(pool) or "" for pool in value_pools]
            fields = [
                rng.choice(CSV_TEXTS),
                rng.choice(CSV_TEXTS),
                timestamp,
                price,
                f'"{volume}"',
                "x",
            ]
            texts.append(",".join(fields[: rng.choice([4, 5, 5, 5, 5, 6])]))
        lines += [
            {
                "file_name": f"file {file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(texts, 1)
            if text is not None
        ]
    return lines


def _generate_point_lines() -> list[dict]:
    texts = ["", "trades", "trades price=1"] + [
        f"{series_key} {fields} {timestamp}"
        for series_key in POINT_SERIES_KEYS
        for fields in POINT_FIELDS
        for timestamp in POINT_TIMES + BAD_POINT_TIMES
    ]
    return [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]


def _generate_float_tables(rng: random.Random) -> dict[str, pa.Table]:
    floats = [
        None,
        float("nan"),
        float("-inf"),
        1e10,
        1e18,
        0.1,
        2.000000005,
        -5e-9,
        1234.56,
    ]
    dates = [
        None,
        datetime(1994, 12, 31),
        datetime(2002, 1, 1),
        datetime(1999, 4, 4, 2, 30),
    ]
    dates += [
        datetime(1995, 1, 1) + timedelta(days=rng.randrange(2557)) for _ in range(40)
    ]

    def sample(values: list) -> list:
        return rng.choices(values, k=150)

    return {
        "events": pa.table(
            {"event_id": sample([1, 2]), "ts": sample(dates), "value": sample(floats)}
        ),
        "lineitem": pa.table(
            {
                "l_quantity": sample(floats),
                "l_extendedprice": sample(floats),
                "l_shipdate": sample(dates),
            }
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all migration tables as Parquet. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    keys = _generate_ledger_keys(rng)
    rows_by_table = {
        "trades": trades,
        "lake_trades": _generate_lake_rows(rng, trades),
        "job_specs": [_generate_job_spec(rng, spec_id) for spec_id in range(120)],
        "load_ledger": [
            _generate_ledger_entry(rng, key) for key in keys if rng.random() < 0.85
        ],
        "ledger_calls": _calls(rng, keys),
        "staged_trades": [_staged(rng, row_id) for row_id in range(400)],
        "csv_lines": _generate_csv_lines(rng),
        "point_lines": _generate_point_lines(),
    }
    tables = {
        name: pa.Table.from_pylist(rows_by_table[name], to_arrow_schema(schema))
        for name, schema in TABLE_SCHEMAS.items()
    }
    for name, table in (tables | _generate_float_tables(rng)).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
