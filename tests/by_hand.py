"""Row-by-row Python reference implementation of the batch path, for results that are hard to express in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from fractions import Fraction
from itertools import pairwise
from statistics import fmean, stdev

from tickloom.operators.summaries import METRIC_COLUMNS


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_ticks(rows: Iterable[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["ts"], row["seq"], row.get("symbol")))


def day_of(row: dict) -> tuple:
    return row["sensor_id"], row["ts"].date()


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


class Baseline:
    """Exact running sums used to compute the count, mean and population variance."""

    def __init__(self, n: int = 0, mean: float = 0.0, variance: float = 0.0) -> None:
        self.n = n
        self.total = n * Fraction(mean)
        self.squares = n * (Fraction(variance) + Fraction(mean) ** 2)
        self._start = n, mean, variance

    def learn(self, price: float) -> None:
        self.n, self.total, self.squares = (
            self.n + 1,
            self.total + Fraction(price),
            self.squares + Fraction(price) ** 2,
        )

    def moments(self) -> tuple[int, float, float]:
        if not self.n:
            return self._start
        mean = self.total / self.n
        return self.n, float(mean), float(self.squares / self.n - mean**2)


def filter_rows(
    rows: Iterable[dict],
    model: dict[str, Baseline],
    chunk_size: int = 200,
    learns: Callable = lambda row: True,
) -> tuple[list[dict], list[dict]]:
    """Return the accepted rows and the rejected outliers, updating ``model`` in place."""
    accepted, rejected = [], []
    keyed_rows = (
        row for row in rows if row["sensor_id"] is not None and row["ts"] is not None
    )
    for sensor_id, series in group_rows(
        keyed_rows, lambda row: row["sensor_id"]
    ).items():
        baseline = model.setdefault(sensor_id, Baseline())
        for index, row in enumerate(sort_ticks(series)):
            if index % chunk_size == 0:
                n, mean, variance = baseline.moments()
            if not is_finite(row["price"]):
                continue
            if (
                n >= 10
                and variance > 0
                and abs(row["price"] - mean) > 3.5 * math.sqrt(variance)
            ):
                rejected.append(row)
                continue
            accepted.append(row)
            if learns(row):
                baseline.learn(row["price"])
    return accepted, rejected


def update_moving_band(
    n: int, mean: float, variance: float, price: float
) -> tuple[int, float, float]:
    """Return the count and the exponentially weighted mean and variance after adding ``price``."""
    alpha = 0.1 if n > 20 else 0.5
    delta = price - mean
    return (
        n + 1,
        alpha * price + (1 - alpha) * mean,
        max((1 - alpha) * (variance + alpha * delta * delta), 0.0001),
    )


def sigma_clip(prices: list[float]) -> list[float]:
    """Repeatedly remove prices more than 3.5 standard deviations from the mean and return the rest."""
    if len(prices) < 10 or min(prices) == max(prices):
        return prices
    mean = fmean(prices)
    max_deviation = 3.5 * stdev(prices)
    inliers = [price for price in prices if abs(price - mean) <= max_deviation]
    return prices if len(inliers) == len(prices) else sigma_clip(inliers)


def _summarise_prices(prices: list[float]) -> dict:
    deltas = [0.0] + [current - previous for previous, current in pairwise(prices)]
    rsi_values = []
    upper_bands = []
    lower_bands = []
    momentum_values = []
    for end, price in enumerate(prices, start=1):
        recent_deltas, window = (
            deltas[max(0, end - 15) : end],
            prices[max(0, end - 21) : end],
        )
        gains = sum(d for d in recent_deltas if d > 0)
        losses = -sum(d for d in recent_deltas if d < 0)
        rsi_values.append(100 - 100 / (1 + (gains / losses if losses else 100)))
        if end > 1:
            mean = fmean(window)
            half_width = 2 * stdev(window)
            upper_bands.append(mean + half_width)
            lower_bands.append(mean - half_width)
        lagged_price = prices[end - 11] if end > 10 else 0
        momentum_values.append(
            100 * (price - lagged_price) / lagged_price if lagged_price > 0 else 0.0
        )
    is_single_tick = len(prices) == 1
    change = prices[-1] - prices[0]
    return {
        "open_price": prices[0],
        "close_price": prices[-1],
        "min_price": min(prices),
        "max_price": max(prices),
        "mean_price": fmean(prices),
        "volatility": None if is_single_tick else stdev(prices),
        "tick_count": len(prices),
        "avg_rsi": fmean(rsi_values),
        "bollinger_upper": None if is_single_tick else fmean(upper_bands),
        "bollinger_lower": None if is_single_tick else fmean(lower_bands),
        "avg_momentum": fmean(momentum_values),
        "daily_change": change,
        "daily_change_pct": 100 * change / prices[0] if prices[0] > 0 else 0.0,
        "runs": 1,
    }


def summarise(rows: Iterable[dict]) -> dict[tuple, dict]:
    """Compute a summary for each series and day, excluding calibration ticks."""
    groups = group_rows((row for row in rows if not row.get("calibration")), day_of)
    return {
        key: _summarise_prices([row["price"] for row in sort_ticks(ticks)])
        for key, ticks in groups.items()
    }


def index_stored_summaries(rows: Iterable[dict]) -> dict[tuple, dict]:
    """Normalize stored summaries for merging and index them by series and date."""
    summaries = {}
    for row in rows:
        summary = {
            name: row[name] if is_finite(row[name]) else None for name in METRIC_COLUMNS
        }
        summary.update(tick_count=max(row["tick_count"] or 0, 0), runs=0)
        summary["avg_rsi"] = 50.0 if summary["avg_rsi"] is None else summary["avg_rsi"]
        summaries[row["sensor_id"], row["summary_date"]] = summary
    return summaries


def _merge_daily_summary(old: dict, new: dict) -> dict:
    merged = dict(
        new, tick_count=old["tick_count"] + new["tick_count"], runs=old["runs"] + 1
    )
    for name, aggregate in (
        ("open_price", lambda values: values[0]),
        ("min_price", min),
        ("max_price", max),
    ):
        merged[name] = aggregate(
            [summary[name] for summary in (old, new) if summary[name] is not None]
        )
    for name in ("mean_price", "volatility", "avg_rsi", "avg_momentum"):
        if new[name] is None:
            merged[name] = old[name]
        elif old[name] is not None:
            merged[name] = fmean(
                [old[name], new[name]], [old["tick_count"], new["tick_count"]]
            )
    merged["daily_change"] = merged["close_price"] - merged["open_price"]
    if merged["open_price"] > 0:
        merged["daily_change_pct"] = 100 * merged["daily_change"] / merged["open_price"]
    return merged


def merge(stored: dict[tuple, dict], updates: dict[tuple, dict]) -> dict[tuple, dict]:
    """Return the stored summaries with ``updates`` upserted, dropping series with a null or empty id."""
    merged = stored | {
        key: _merge_daily_summary(stored[key], new) if key in stored else new
        for key, new in updates.items()
    }
    return {key: summary for key, summary in merged.items() if key[0]}


def summaries_to_rows(summaries: dict[tuple, dict], columns: list[str]) -> list[tuple]:
    """Convert summaries to tuples of ``columns``. The first two columns are the key."""
    return [
        (*key, *(summary[name] for name in columns[2:]))
        for key, summary in summaries.items()
    ]
