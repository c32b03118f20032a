"""Parse and normalize the raw payloads of the three market feeds into a common tick schema.

- ``trade``: pushed events, ``{"data": {"e": "trade", "E": <epoch ms>, "s": <symbol>, "p": <price>}}``.
- ``quote``: the polled price of the requested pair, ``{"data": {"amount": <price>}}``.
- ``snapshot``: polled prices of many assets, ``{<symbol>: {"usd": <price>}, ...}``.

Polled prices have no event time, so their receipt time is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.documents import (
    as_amount,
    as_integer,
    as_number,
    members,
    get_text,
    get_variant,
    with_parsed_json,
)
from tickloom.operators.lookups import join_lookup
from tickloom.operators.spans import ARRIVAL_ORDER, apply_bounded_window
from tickloom.scratch import pin

TRADE, QUOTE, SNAPSHOT = FEEDS = ("trade", "quote", "snapshot")
MAX_EPOCH_MILLIS = 253_402_300_799_999


def is_trade() -> Column:
    """Return whether a row comes from the trade feed."""
    return F.col("feed") == TRADE


def _build_entry(symbol: Column, ts: Column, price: Column) -> Column:
    return F.struct(symbol.alias("symbol"), ts.alias("ts"), price.alias("price"))


def _parse_trade_entries(document: Column) -> Column:
    epoch_millis = as_integer(get_variant(document, "data.E"))
    ts = F.when(
        epoch_millis.between(0, MAX_EPOCH_MILLIS), F.timestamp_millis(epoch_millis)
    )
    entry = _build_entry(
        F.lower(get_text(document, "data.s")),
        ts,
        as_amount(get_text(document, "data.p")),
    )
    return F.when(get_text(document, "data.e") == TRADE, F.array(entry))


def _parse_quote_entries(document: Column) -> Column:
    entry = _build_entry(
        F.col("symbol"),
        F.col("received_at"),
        as_amount(get_text(document, "data.amount")),
    )
    return F.when(document.isNotNull(), F.array(entry))


def _parse_snapshot_entries(document: Column) -> Column:
    def parse_asset(asset: Column) -> Column:
        return _build_entry(
            asset["key"],
            F.col("received_at"),
            as_number(get_variant(asset["value"], "usd")),
        )

    return F.filter(
        F.transform(members(document), parse_asset),
        lambda entry: entry["price"].isNotNull(),
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Explode each payload into one row per symbol, with ``ts`` and ``price`` where they can be parsed.

    A payload with no symbols yields one row of nulls. ``entry`` is the zero-based row index within a payload.
    """
    document, feed = F.col("document"), F.col("feed")
    entries = (
        F.when(feed == TRADE, _parse_trade_entries(document))
        .when(feed == QUOTE, _parse_quote_entries(document))
        .when(feed == SNAPSHOT, _parse_snapshot_entries(document))
    )
    metadata_cols = ["seq", "received_at", "feed", "is_well_formed"]
    return (
        with_parsed_json(payloads_df, "payload")
        .withColumn("is_well_formed", document.isNotNull())
        .select(*metadata_cols, F.posexplode_outer(entries).alias("entry", "fields"))
        .select(
            *metadata_cols, F.coalesce("entry", F.lit(0)).alias("entry"), "fields.*"
        )
    )


def resolve_symbols(entries_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Add the ``sensor_id`` that each feed symbol maps to, or null if the symbol is not in the lookup table."""
    return join_lookup(entries_df, symbols_df.select("symbol", "sensor_id"), ["symbol"])


def normalize_payloads(payloads_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Convert payloads from any mix of feeds to ticks, parsing each payload once.

    Trades require a timestamp and a mapped symbol. Those with a null price are kept because deduplication still
    treats them as the previous trade. Polled ticks require a price and get a null ``sensor_id`` if unmapped.
    """
    is_valid_trade = F.col("ts").isNotNull() & F.col("sensor_id").isNotNull()
    return (
        resolve_symbols(parse_payloads(payloads_df), symbols_df)
        .filter(
            F.when(is_trade(), is_valid_trade).otherwise(F.col("price").isNotNull())
        )
        .select("seq", "symbol", "sensor_id", "ts", "price", "feed", "received_at")
    )


def drop_repeated_trades(ticks_df: DataFrame) -> DataFrame:
    """Deduplicate consecutive trades with the same timestamp in each series, then drop those with a null price.

    Ticks from the polled feeds pass through unchanged.
    """

    def with_previous_ts(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_ts", F.lag("ts").over(window))

    trades_df = (
        apply_bounded_window(
            ticks_df.filter(is_trade()), with_previous_ts, rows=1, order=ARRIVAL_ORDER
        )
        .filter(
            ~F.col("ts").eqNullSafe(F.col("previous_ts")) & F.col("price").isNotNull()
        )
        .drop("previous_ts")
    )
    return ticks_df.filter(~is_trade()).unionByName(trades_df)


def merge_feeds(payloads_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Return all ticks that ingest publishes: deduplicated trades and polled ticks, not reconciled across feeds."""
    return drop_repeated_trades(pin(normalize_payloads(payloads_df, symbols_df)))


def feed_health(payloads_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Count total, malformed and ``barren`` (well-formed but no tick) payloads, ticks and series per feed and hour."""
    is_tick = (
        F.col("sensor_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("price").isNotNull()
    )
    is_first_entry = F.col("entry") == 0
    is_well_formed = F.col("is_well_formed")
    num_payloads_with_ticks = F.count_distinct(F.when(is_tick, F.col("seq")))
    return (
        resolve_symbols(parse_payloads(payloads_df), symbols_df)
        .groupBy("feed", F.date_trunc("hour", "received_at").alias("hour_start"))
        .agg(
            F.count_if(is_first_entry).alias("payloads"),
            F.count_if(~is_well_formed).alias("malformed"),
            (
                F.count_if(is_first_entry & is_well_formed) - num_payloads_with_ticks
            ).alias("barren"),
            F.count_if(is_tick).alias("ticks"),
            F.count_distinct(F.when(is_tick, F.col("sensor_id"))).alias("series"),
        )
    )


def unmapped_symbols(payloads_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Return feed symbols missing from the lookup table, with payload counts and first and last seen times."""
    return (
        parse_payloads(payloads_df)
        .filter(F.col("symbol").isNotNull())
        .groupBy("feed", "symbol")
        .agg(
            F.count("*").alias("payloads"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .join(symbols_df, "symbol", "left_anti")
        .select("feed", "symbol", "payloads", "first_seen", "last_seen")
    )
