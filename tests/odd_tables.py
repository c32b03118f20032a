"""Generate small input tables of edge-case rows. All data, including the corrupted text, is synthetic.

The ``HOT`` series is a skewed key with over a third of every table's rows and a permanent level shift. Other cases
include a constant series, many duplicate rows, empty and non-ASCII IDs, and arrival times out of ``seq`` order.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import at, body

SERIES = ["HOT"] * 7 + [
    "FLAT",
    "FLAT",
    "A",
    "A",
    "B",
    "a",
    "A ",
    "",
    "Ω😀",
    "LATE",
    "NEVER",
]
FEEDS = ["trade"] * 6 + ["quote"] * 3 + ["snapshot"] * 3 + ["Trade", None]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
BAD_TIMES = [
    None,
    "",
    "2024-03-06 10:00:00",
    "2024-03-06T10:00:00Z",
    "2024-03-06T10:00:00\n",
    " 2024-03-06T10:00:00",
    "2024-03-06T24:00:00",
    "2024-03-06T10:00:60",
    "2024-02-30T10:00:00",
    "2024-03-06T10:00:00.1234567",
    "2024-03-06T10:00:00.",
    "２０２４-03-06T10:00:00",
]
TRAILING_JUNK = ['{"a": 1} x', "{}{}", "{},{}", "{}]"]
NON_OBJECT_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"{}"',
    "ping",
    "{'a': 1}",
    *TRAILING_JUNK,
    "[{}]",
]
EXTREME_TIMES = [
    "0001-01-01T00:00:00",
    "1969-12-31T23:59:59.9995",
    "9999-12-31T23:59:59.999999",
]
NOW_SECONDS = 18 * 3600


def _generate_timestamps(rng: Random, count: int) -> list[datetime]:
    """Generate sorted timestamps spanning two days, with bursts at noon and around ``NOW_SECONDS``."""
    periods = [
        (-30 * 3600, NOW_SECONDS),
        (NOW_SECONDS - 400, NOW_SECONDS + 60),
        (12 * 3600, 12 * 3600 + 900),
    ]
    return sorted(
        at(round(rng.uniform(*rng.choice(periods)), rng.choice([0, 3, 6])))
        for _ in range(count)
    )


def _price(rng: Random, sensor_id: str | None, progress: float) -> float:
    if sensor_id == "FLAT":
        return 0.1
    mean_price = (
        100 + 6 * progress + (40 if sensor_id == "HOT" and progress > 0.8 else 0)
    )
    return round(rng.gauss(mean_price, 1), 2) * rng.choice(
        [1] * 200 + [0, -1, 10, 1.08, 1.05]
    )


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_landed_rows(rng: Random) -> list[tuple]:
    rows = []
    for seq, now in enumerate(_generate_timestamps(rng, 3000)):
        sensor_id = _maybe_edge_case(rng, rng.choice(SERIES), [None])
        ts = now - timedelta(seconds=_maybe_edge_case(rng, 0, [1, 90_000, -120]))
        landed_at = now.replace(second=59, microsecond=0)
        price = _maybe_edge_case(rng, _price(rng, sensor_id, seq / 3000), BAD_NUMBERS)
        flag = "true" if seq < 250 else _maybe_edge_case(rng, None, ["false", "True"])
        ts_str = _maybe_edge_case(rng, ts.isoformat(), BAD_TIMES)
        rows.append(
            (
                seq * 3 - 50,
                sensor_id,
                ts_str,
                price,
                rng.choice(FEEDS),
                flag,
                f"{landed_at}",
                landed_at,
            )
        )
    rows += [
        (
            9000 + i,
            "B",
            at(NOW_SECONDS).isoformat(),
            104.5,
            None,
            None,
            "copies",
            at(NOW_SECONDS),
        )
        for i in range(600)
    ]
    rows += [(9900, "BROKEN", None, 1.0, None, None, "last", at(NOW_SECONDS))]
    rows += [
        (
            9901,
            "ONCE",
            at(NOW_SECONDS).isoformat(),
            1.0,
            None,
            None,
            "last",
            at(NOW_SECONDS),
        )
    ]
    rows += [
        (
            9902,
            "PRICELESS",
            at(NOW_SECONDS).isoformat(),
            None,
            None,
            None,
            "last",
            at(NOW_SECONDS),
        )
    ]
    for seq, ts_str in zip((-(2**63), 9903, 2**63 - 1), EXTREME_TIMES):
        rows.append((seq, "AGELESS", ts_str, -0.0, None, None, "last", at(NOW_SECONDS)))
    rng.shuffle(rows)
    return rows


def _generate_archived_rows(rng: Random, landed_rows: list[tuple]) -> list[tuple]:
    rows = []
    for i, ts in enumerate(_generate_timestamps(rng, 600)):
        sensor_id = rng.choice(SERIES)
        partition_date = min(ts + timedelta(hours=3), at(NOW_SECONDS)).date()
        price = _maybe_edge_case(rng, _price(rng, sensor_id, i / 600), [math.nan])
        rows.append(
            (
                sensor_id,
                _maybe_edge_case(rng, ts.isoformat(), BAD_TIMES),
                price,
                rng.choice(FEEDS),
                partition_date,
            )
        )
    rows += [("HOT", "2024-03-06T12:05:00.50", 103.0, None, date(2024, 3, 6))] * 400
    rows += [
        ("HOT", "2024-03-06T12:05:00.5", price, "trade", date(2024, 3, 6))
        for price in (102.0, 101.0)
    ]
    rows += [
        ("AGELESS", ts_str, 0.0, None, date(2024, 3, 6)) for ts_str in EXTREME_TIMES
    ]
    return rows + [
        (*row[1:5], date(2024, 3, 6))
        for row in landed_rows[:40]
        if row[1] is not None and row[3] is not None
    ]


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for seq, now in enumerate(_generate_timestamps(rng, 3400)):
        sensor_id = (
            "LATE"
            if seq % 3 == 0
            else _maybe_edge_case(rng, rng.choice(SERIES), [None, 17])
        )
        ts = now - timedelta(seconds=_maybe_edge_case(rng, 0.0005, [1, 90_000, -120]))
        price = _price(rng, sensor_id, seq / 3400)
        payload = body(sensor_id, ts, price, source=rng.choice(FEEDS))
        variants = [
            body(
                sensor_id,
                ts,
                rng.choice([*BAD_NUMBERS, "12.5", True, [1], {"temp": 1}]),
            ),
            body(sensor_id, ts, None)[:-1] + f', "price": {price}}}',
            body(sensor_id, ts, "n/a")[:-1] + f', "price": {price}}}',
            body(sensor_id, ts, price, timestamp=rng.choice([*BAD_TIMES, 5])),
            body(
                sensor_id,
                ts,
                int(price),
                trace={"temp": 1, "sensor_id": "X"},
                is_calibration=True,
                seq="x",
                TEMP=1,
            ),
            json.dumps(json.loads(payload), indent="\t").replace("\n", "\r\n") + "\n",
            payload[: rng.randrange(len(payload))],
            rows[-1][2] if rows else payload,
            rng.choice(rows)[2] if rows else payload,
            rng.choice([*NON_OBJECT_JSON, "{}", " { } "]),
        ]
        received_at = now + timedelta(seconds=_maybe_edge_case(rng, 0, [-30, 30]))
        rows.append(
            (seq * 2, received_at, _maybe_edge_case(rng, payload, variants, 0.1))
        )
    for i, ts_str in enumerate(EXTREME_TIMES):
        rows.append(
            (
                2**63 - 1 - i,
                at(NOW_SECONDS + 100),
                body("A", at(0), 105, timestamp=ts_str),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_payloads(rng: Random) -> list[tuple]:
    rows = []
    edge_case_amounts = [
        None,
        "",
        "n/a",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        " 1.5e2 ",
        "+.5",
        "-3.",
        99,
        True,
    ]
    for seq, now in enumerate(_generate_timestamps(rng, 1500)):
        name = rng.choice(["hot"] * 6 + ["flat", "a", "b", "alias", "stray"])
        feed = rng.choice(FEEDS[:-1])
        price = _price(rng, name.upper(), seq / 1500)
        amount = _maybe_edge_case(rng, str(price), edge_case_amounts, 0.1)
        symbol = None
        if feed == "quote":
            symbol = _maybe_edge_case(
                rng, f"{name.upper()}-USD", [None, "hot-usd", "HOT-USD "]
            )
            payload = json.dumps(
                {"data": _maybe_edge_case(rng, {"amount": amount}, [None, [], 1])}
            )
        elif feed == "snapshot":
            second_entry = rng.choice(
                [
                    '{"usd": 101}',
                    '{"usd": "1"}',
                    '{"usd": NaN}',
                    '{"eur": 1}',
                    "3",
                    "null",
                ]
            )
            payload = f'{{"{name}": {{"usd": {price}}}, "{rng.choice(["a", "alias", "Hot", "x.y"])}": {second_entry}}}'
        else:
            epoch_ms = (now - datetime(1970, 1, 1)) // timedelta(seconds=4) * 4000
            event = {
                "e": _maybe_edge_case(rng, "trade", ["Trade", None]),
                "s": f"{name.upper()}USD",
                "p": amount,
            }
            event["E"] = _maybe_edge_case(
                rng, epoch_ms, [-1, 10**18, str(epoch_ms), 1.5, None]
            )
            payload = json.dumps({"data": event})
        rows.append(
            (
                seq,
                now,
                feed,
                symbol,
                _maybe_edge_case(rng, payload, [payload[:-1], *NON_OBJECT_JSON]),
            )
        )
    return rows


def _generate_model_entries(rng: Random) -> list[tuple]:
    rows = [
        ("HOT", at(-25 * 3600 + step * 600), 100 + rng.random(), 2.0, None, 15)
        for step in range(150)
    ]
    for hour in (-20, -3, 9):
        for sensor_id in ("A", "B", "", "Ω😀", "SILENT"):
            statistics = [
                _maybe_edge_case(rng, default, [*BAD_NUMBERS, 0.0, -4.0], 0.3)
                for default in (102.0, 2.5, 6.25)
            ]
            rows.append(
                (
                    sensor_id,
                    at(hour * 3600),
                    *statistics,
                    rng.choice([None, -3, 9, 10, 500]),
                )
            )
    return rows + [
        ("FLAT", at(0), 0.1, 0.0, 0.0, 50),
        ("LATE", at(NOW_SECONDS + 50), 103.0, 2.0, 4.0, 20),
    ]


def _generate_model_files() -> list[tuple]:
    documents = [
        '{"A": {"mean": 1, "std_dev": 3, "count": 4}, "B": {}, "C": 5, "": {"variance": 0, "std_dev": 2}}',
        '{"A": {"mean": 1}, "A": {"mean": "2", "variance": NaN, "std_dev": 1.5, "count": 4.5}, "B": {}, "B": null}',
        '{"a.b": {"mean": -1e3, "count": -2}, "Ω😀": {"count": true}, "D": "{}"}',
        "{}",
        '{"A": {"mean": 1',
        *NON_OBJECT_JSON,
    ]
    return [(f"model_{i}.json", at(i // 2), text) for i, text in enumerate(documents)]


def _generate_summaries(rng: Random) -> list[tuple]:
    rows = []
    for sensor_id in [*sorted(set(SERIES)), *(f"S{i}" for i in range(30))]:
        for days_ago in rng.sample(range(12), 9):
            base_metrics = [round(rng.gauss(103, 1), 2) for _ in range(6)] + [0]
            base_metrics += [rng.choice([20.0, 30.0, 50.5, 70.0, 80.0]), 105.0, 101.0]
            base_metrics += [float(rng.randint(-4, 4)) for _ in range(3)]
            metrics = [
                _maybe_edge_case(rng, value, [*BAD_NUMBERS, 0.0], 0.15)
                for value in base_metrics
            ]
            metrics[6] = rng.choice([None, -1, 0, 1, 7, 7, 300])
            rows.append(
                (
                    sensor_id,
                    date(2024, 3, 6) - timedelta(days_ago),
                    *metrics,
                    "2024-03-06T00:00:00Z",
                )
            )
    return rows


def _generate_counter_files() -> list[tuple]:
    counts = '{"total_clean": 5, "total_discarded": 2, "total_processed": 9}'
    return [
        ("stats_2024-03-06.json", json.dumps(json.loads(counts), indent=2)),
        ("date=2024-03-05/part-00001.json", '{"total_clean": 1}'),
        ("date=2024-03-05/part-00000.json", f"\n  \n{counts}\r\n{{}}\n"),
        ("date=2024-03-05/_SUCCESS", ""),
        ("stats_2024-03-04.json", counts[:-1]),
        ("date=2024-03-04/part-00000.json", counts),
        (
            "stats_2024-03-03.json",
            '{"total_clean": "5", "total_discarded": 2.5, "total_processed": -1}',
        ),
        ("date=2024-03-02/part-0.json", None),
        ("date=2024-03-02/part-1.json", counts),
        ("stats_2023-12-31.json", counts),
        ("stats_2024-02-30.json", counts),
        ("old/stats_2024-03-01.json", counts),
    ]


def _generate_container_stats(rng: Random) -> list[tuple]:
    rows = []
    for poll, now in enumerate(_generate_timestamps(rng, 600)):
        tx_bytes = poll * 131_072 % 30_000_000
        networks = [
            {"iface": "eth0", "rx_bytes": poll * 131_072, "tx_bytes": tx_bytes},
            {"rx_bytes": 0, "tx_bytes": 0},
        ]
        percpu_usage = _maybe_edge_case(rng, [1, 1], [None, []], 0.1)
        cpu_usage = {
            "total_usage": _maybe_edge_case(rng, 1000 + poll, [None, 0], 0.1),
            "percpu_usage": percpu_usage,
        }
        rows.append(
            (
                poll,
                rng.choice(["busy", "busy", "idle", ""]),
                now.replace(second=0, microsecond=0),
                _maybe_edge_case(
                    rng, {"usage": poll * 131_072}, [None, {"usage": None}], 0.1
                ),
                _maybe_edge_case(
                    rng, networks, [None, [], [None], [{"rx_bytes": 1}]], 0.2
                ),
                _maybe_edge_case(
                    rng,
                    {"cpu_usage": cpu_usage, "system_cpu_usage": 8500},
                    [None, {"system_cpu_usage": 500}],
                ),
                _maybe_edge_case(
                    rng,
                    {"cpu_usage": {"total_usage": 1000}, "system_cpu_usage": 500},
                    [None],
                ),
            )
        )
    return rows + rows[:50]


def _generate_served_rows(rng: Random, messages: list[tuple]) -> list[tuple]:
    keys = {(rng.choice(SERIES[:-1]), ts) for ts in _generate_timestamps(rng, 700)}
    keys |= {
        ("HOT", received_at - timedelta(microseconds=500))
        for _, received_at, _ in messages[:100]
    }
    keys |= {("SILENT", at(seconds)) for seconds in (-21_600, -19_800, -17_999.999)}
    truncated_keys = sorted(
        {
            (sensor_id, ts.replace(microsecond=ts.microsecond // 1000 * 1000))
            for sensor_id, ts in keys
        }
    )
    return [
        (*key, _maybe_edge_case(rng, _price(rng, key[0], 0.5), BAD_NUMBERS, 0.1))
        for key in truncated_keys
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    landed_rows = _generate_landed_rows(rng)
    messages = _generate_messages(rng)
    series_by_name = {"hot": "HOT", "alias": "HOT", "flat": "FLAT", "a": "A", "b": "B"}
    return {
        "landed_ticks": landed_rows,
        "archived_ticks": _generate_archived_rows(rng, landed_rows),
        "tick_messages": messages,
        "served_ticks": _generate_served_rows(rng, messages),
        "feed_payloads": _generate_payloads(rng),
        "feed_symbols": [
            (symbol, series)
            for name, series in series_by_name.items()
            for symbol in (name, f"{name}usd", f"{name.upper()}-USD")
        ],
        "series_roster": [
            ("HOT", 'A "hot" \\ coin ', "T"),
            ("A", None, "T"),
            ("Ω😀", "Ω😀\n", None),
            ("SILENT", "", "S"),
            ("ABSENT", "Absent", "X"),
        ],
        "model_entries": _generate_model_entries(rng),
        "model_files": _generate_model_files(),
        "stored_summaries": _generate_summaries(rng),
        "counter_files": _generate_counter_files(),
        "container_stats": _generate_container_stats(rng),
    }
