"""Recurrences that depend on their own previous output and cannot be expressed as Spark window functions.

Each function makes one pass over the Arrow batches of a partition that Spark has grouped into blocks
and sorted, keeping only one batch and bounded state in memory. The module is pickled by value and
shipped to the executors with the tasks, so it must not import anything from this package.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
BeforeAndAfter = tuple[np.ndarray, np.ndarray]
Moments = tuple[int, float, float]

# The logarithm of a weight that underflows to zero in float64.
_LOG_UNDERFLOW = math.log(math.ulp(0.0)) - 1

_EMPTY_MOMENTS: Moments = (0, 0.0, 0.0)
_MOMENTS_ARROW_TYPE = pa.struct(
    [("n", pa.int64()), ("mean", pa.float64()), ("variance", pa.float64())]
)


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _build_output_batch(
    batch: pa.RecordBatch, kept: Sequence[str], new_columns: dict
) -> pa.RecordBatch:
    return pa.record_batch({**{name: batch[name] for name in kept}, **new_columns})


def _scan(weight: np.ndarray, offset: np.ndarray, floor: float | None) -> np.ndarray:
    """Evaluate ``y = max(weight * y + offset, floor)`` as a prefix scan. A weight of 0 resets the recurrence.

    Two consecutive steps compose into one of the same form. Each pass composes every row's step with the one
    a stride earlier and doubles the stride, until all earlier rows have zero weight.
    """
    weight, offset = weight.copy(), offset.copy()
    lower_bound = None if floor is None else np.full_like(offset, floor)
    has_overflowed = not np.isfinite(np.abs(offset).sum())

    def apply_step(values: np.ndarray) -> np.ndarray:
        lagged = (
            np.where(weight[stride:] > 0, values[:-stride], 0)
            if has_overflowed
            else values[:-stride]
        )
        return weight[stride:] * lagged + offset[stride:]

    stride = 1
    while weight[stride:].any():
        if lower_bound is not None:
            np.maximum(
                apply_step(lower_bound), lower_bound[stride:], out=lower_bound[stride:]
            )
        offset[stride:] = apply_step(offset)
        weight[stride:] = weight[stride:] * weight[:-stride]
        stride *= 2
    return offset if lower_bound is None else np.maximum(offset, lower_bound)


class _DecayRecurrence:
    """The recurrence ``y = max(decay * (y + increment), floor)``, with state carried across batches.

    Steps that still have nonzero weight are rescanned with the next batch, so results are bitwise identical
    regardless of batch boundaries.
    """

    def __init__(self, floor: float | None = None) -> None:
        self._floor = floor
        self._value = math.nan
        self._recent = np.empty((2, 0))

    def run(
        self,
        decay: np.ndarray,
        increment: np.ndarray,
        reset: np.ndarray,
        start: np.ndarray | float,
    ) -> BeforeAndAfter:
        """Return the values before and after each row. Where ``reset`` is true, ``y`` restarts from ``start``."""
        steps = np.hstack(
            [
                self._recent,
                [
                    np.where(reset, 0, decay),
                    decay * (np.where(reset, start, 0) + increment),
                ],
            ]
        )
        values = np.append(self._value, _scan(*steps, self._floor)[-len(decay) :])
        lookback = 1 << math.ceil(_LOG_UNDERFLOW / math.log(decay.max())).bit_length()
        last_reset = np.flatnonzero(steps[0] == 0).max(initial=0)
        self._value, self._recent = values[-1], steps[:, last_reset:][:, -lookback:]
        return np.where(reset, start, values[:-1]), values[1:]


class _ExponentialMovingMean:
    """An exponentially weighted mean, with state carried across batches.

    The decay is applied to the distance between the mean and the price, so the mean converges exactly to a
    constant price. Updating the mean directly would leave it a few rounding errors above or below.
    """

    def __init__(self) -> None:
        self._distance = _DecayRecurrence()
        self._last_price = math.nan

    def run(
        self, price: np.ndarray, alpha: np.ndarray, reset: np.ndarray, start: np.ndarray
    ) -> BeforeAndAfter:
        """Return the mean before and after each price. Where ``reset`` is true, it restarts from ``start``."""
        previous = np.where(reset, start, np.append(self._last_price, price[:-1]))
        self._last_price = price[-1]
        before, after = self._distance.run(1 - alpha, price - previous, reset, 0.0)
        return previous - before, price - after


def moving_moments(
    batches: Batches, kept: Sequence[str], variance_floor: float
) -> Batches:
    """Compute the exponentially weighted mean and variance before and after each ``price``, with per-row ``alpha``."""
    mean = _ExponentialMovingMean()
    variance = _DecayRecurrence(variance_floor)
    for batch in filter(len, batches):
        price, alpha, reset = (
            _column_to_numpy(batch, name) for name in ("price", "alpha", "opens_block")
        )
        means = mean.run(price, alpha, reset, _column_to_numpy(batch, "seed_mean"))
        variances = variance.run(
            1 - alpha,
            alpha * (price - means[0]) ** 2,
            reset,
            _column_to_numpy(batch, "seed_variance"),
        )
        names = ("pre_mean", "ema_mean", "pre_variance", "ema_variance")
        yield _build_output_batch(batch, kept, dict(zip(names, means + variances)))


def forecast_errors(
    batches: Batches, kept: Sequence[str], alphas: Sequence[float]
) -> Batches:
    """Add ``error_<i>`` for each of ``alphas``: the absolute error of the one-step-ahead EMA forecast of ``price``."""
    emas = [(_ExponentialMovingMean(), alpha) for alpha in alphas]
    for batch in filter(len, batches):
        price, reset = _column_to_numpy(batch, "price"), _column_to_numpy(
            batch, "opens_block"
        )
        forecasts = (
            ema.run(price, np.full_like(price, alpha), reset, price)[0]
            for ema, alpha in emas
        )
        yield _build_output_batch(
            batch,
            kept,
            {
                f"error_{i}": np.abs(price - forecast)
                for i, forecast in enumerate(forecasts)
            },
        )


def _unpack_moments(column: pa.Array | pa.ChunkedArray) -> list[Moments]:
    return list(zip(*(field.to_pylist() for field in column.flatten())))


def _compute_moments(prices: np.ndarray) -> Moments:
    if not len(prices):
        return _EMPTY_MOMENTS
    # Shift by the first price so that identical prices give a variance of exactly 0.
    offsets = prices - prices[0]
    mean_offset = offsets.sum() / len(prices)
    return (
        len(prices),
        float(prices[0] + mean_offset),
        float(np.square(offsets - mean_offset).sum()) / len(prices),
    )


def _merge_moments(old: Moments, new: Moments) -> Moments:
    (old_n, old_mean, old_variance), (new_n, new_mean, new_variance) = old, new
    if not new_n or not old_n:
        return new if new_n else old
    n, delta = old_n + new_n, new_mean - old_mean
    old_weight, new_weight = old_n / n, new_n / n
    variance = (
        old_weight * old_variance
        + new_weight * new_variance
        + old_weight * new_weight * delta * delta
    )
    return n, old_mean + new_weight * delta, variance


def learn_from_chunks(
    batches: Batches, kept: Sequence[str], threshold: float, min_ticks: int
) -> Batches:
    """Merge each chunk's non-outlier ``prices`` into a baseline initialised from the block's ``start``.

    Adds the baseline ``before`` and ``after`` the chunk, and ``gained``, the cumulative moments of the prices
    accepted in the block.
    """
    baseline = block_moments = _EMPTY_MOMENTS
    for batch in batches:
        prices = batch["prices"].values.to_numpy(zero_copy_only=False)
        offsets = batch["prices"].offsets.to_pylist()
        outputs = {"before": [], "after": [], "gained": []}
        for row, (reset, start) in enumerate(
            zip(batch["opens_block"].to_pylist(), _unpack_moments(batch["start"]))
        ):
            if reset:
                baseline, block_moments = start, _EMPTY_MOMENTS
            outputs["before"].append(baseline)
            n, mean, variance = baseline
            chunk = prices[offsets[row] : offsets[row + 1]]
            if n >= min_ticks and variance > 0:
                chunk = chunk[np.abs(chunk - mean) <= threshold * math.sqrt(variance)]
            chunk_moments = _compute_moments(chunk)
            baseline = _merge_moments(baseline, chunk_moments)
            block_moments = _merge_moments(block_moments, chunk_moments)
            outputs["after"].append(baseline)
            outputs["gained"].append(block_moments)
        yield _build_output_batch(
            batch,
            kept,
            {
                name: pa.array(values, _MOMENTS_ARROW_TYPE)
                for name, values in outputs.items()
            },
        )


def restart_blocks(blocks: pa.Table) -> pa.Table:
    """Recompute ``start`` for each block of one series.

    The new value is the first block's ``start`` merged with the ``gained`` moments of all preceding blocks.
    ``is_stale`` flags the blocks whose start has changed.
    """
    blocks = blocks.sort_by("block")
    old_starts = _unpack_moments(blocks["start"])
    new_starts = list(
        accumulate(
            _unpack_moments(blocks["gained"])[:-1],
            _merge_moments,
            initial=old_starts[0],
        )
    )
    is_stale = [
        not np.array_equal(old, new, equal_nan=True)
        for old, new in zip(old_starts, new_starts)
    ]
    updated = blocks.drop_columns("start").append_column(
        "start", pa.array(new_starts, _MOMENTS_ARROW_TYPE)
    )
    return updated.append_column("is_stale", pa.array(is_stale))


@dataclass(frozen=True)
class FlushChain:
    """Computes the sequence of flush positions across blocks of ``block_rows`` messages.

    Each block also includes the next ``max_lines`` messages as lookahead. Rows have a ``position`` in the
    stream and a timestamp in ``micros``.
    """

    max_lines: int
    max_wait: int
    block_rows: int

    def _successors(self, block: pa.Table) -> np.ndarray:
        """For a flush at each non-lookahead row, return the next flush's index, or an index past the end if none."""
        micros = block.sort_by("position")["micros"].to_numpy()
        indices = np.arange(min(len(micros), self.block_rows))
        return np.clip(
            np.searchsorted(micros[1:], micros[indices] + self.max_wait) + 1,
            indices + 1,
            indices + self.max_lines,
        )

    def exits(self, block: pa.Table) -> pa.Table:
        """Map each possible entry offset (the block's first flush) to the next block's entry offset, or -1 if none."""
        successors = self._successors(block)
        jumps = np.append(successors, np.arange(len(successors), len(block) + 1))
        for _ in range(len(successors).bit_length()):
            jumps = jumps[jumps]
        exits = np.where(jumps < len(block), jumps - self.block_rows, -1)[
            : self.max_lines
        ]
        return pa.table({"block": block["block"][:1], "exits": [exits]})

    @staticmethod
    def entries(batches: Batches) -> Batches:
        """Resolve each block's ``entry`` offset by following ``exits`` in block order until the chain ends."""
        entry = 0
        for batch in batches:
            entry_offsets = []
            for exits in batch["exits"]:
                if entry >= 0:
                    entry_offsets.append(entry)
                    entry = exits[entry].as_py()
            yield pa.record_batch(
                {
                    "block": batch["block"][: len(entry_offsets)],
                    "entry": pa.array(entry_offsets, pa.int64()),
                }
            )

    def flushes(self, block: pa.Table) -> pa.Table:
        """Return the position of each ``flush`` whose ``previous`` flush is in the block, starting from ``entry``."""
        successors = self._successors(block)
        flush_rows = [block["entry"][0].as_py()]
        while flush_rows[-1] < len(successors) and successors[flush_rows[-1]] < len(
            block
        ):
            flush_rows.append(successors[flush_rows[-1]])
        positions = block["block"][0].as_py() * self.block_rows + np.array(flush_rows)
        return pa.table({"previous": positions[:-1], "flush": positions[1:]})
