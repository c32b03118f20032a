"""Batch and streaming queries for indicators that do not reset at day boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators, signals
from tickloom.operators.ticks import get_market_ticks
from tickloom.scratch import new_scratch_path
from tickloom.sources.inputs import read_table, stream_table
from tickloom.streaming.indicators import enriched_table, start_indicators


def _read_market_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_market_ticks(read_table(spark, data_dir, "landed_ticks"))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change and relative strength index (RSI) for each tick."""
    return indicators.with_indicators(
        _read_market_ticks(spark, data_dir), [indicators.Rsi()]
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation and Bollinger bands for each tick."""
    return indicators.with_indicators(
        _read_market_ticks(spark, data_dir), [indicators.Bollinger()]
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's percent change over the last ten ticks."""
    return indicators.with_indicators(
        _read_market_ticks(spark, data_dir), [indicators.Momentum()]
    )


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks where the price breaks out of its Bollinger bands."""
    return indicators.band_breakouts(_read_market_ticks(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a series' RSI stays above 70 or below 30."""
    return indicators.find_rsi_episodes(_read_market_ticks(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series hit rates of RSI and momentum signals against the price five minutes later."""
    return signals.backtest_signals(_read_market_ticks(spark, data_dir))


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of ticks enriched with indicators and return the table."""
    scratch_dir = new_scratch_path(spark, "enriched-ticks")
    table = enriched_table(spark, f"{scratch_dir}/table")
    messages = stream_table(spark, data_dir, "tick_messages")
    start_indicators(messages, table, f"{scratch_dir}/progress").awaitTermination()
    return table.read()
