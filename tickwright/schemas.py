"""Explicit schemas of the input tables and of the main outputs.

Inputs are read with these schemas instead of inference, so a changed file
fails loudly rather than silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_sched = T.ArrayType(T.StructType([
    T.StructField("open", T.LongType()),
    T.StructField("close", T.LongType()),
]))

TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("active_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_CANDLES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("active_id", T.LongType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("bar_id", T.LongType()),
    T.StructField("start_epoch", T.LongType()),
    T.StructField("end_epoch", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

STORED_CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.IntegerType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("saved_at", T.TimestampType()),
])

WS_MESSAGES = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

OPTION_ORDERS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("balance_id", T.LongType()),
    T.StructField("active_id", T.LongType()),
    T.StructField("instrument_type", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("duration_min", T.IntegerType()),
    T.StructField("instrument_id", T.StringType()),
    T.StructField("entry_price", T.DoubleType()),
    T.StructField("stop_loss", T.DoubleType()),
    T.StructField("leverage", T.IntegerType()),
])

INSTRUMENT_CATALOG = T.StructType([
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("catalog", T.StringType()),
    T.StructField("active_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("is_suspended", T.BooleanType()),
    T.StructField("commission", T.IntegerType()),
    T.StructField("schedule", _sched),
    T.StructField("leverage_tiers", T.ArrayType(T.IntegerType())),
    T.StructField("overnight_fee", T.DoubleType()),
])

TRADERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("currency", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("country_id", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

PRICE_ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("active_id", T.LongType()),
    T.StructField("instrument_type", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("activations", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("deleted_at", T.TimestampType()),
])

RUN_REPORTS = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("data_version", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("mae_perc", T.DoubleType()),
    T.StructField("rmse_perc", T.DoubleType()),
    T.StructField("scale_metrics", T.StringType()),
])

TABLES = {
    "ticks": TICKS,
    "feed_candles": FEED_CANDLES,
    "stored_candles": STORED_CANDLES,
    "ws_messages": WS_MESSAGES,
    "option_orders": OPTION_ORDERS,
    "instrument_catalog": INSTRUMENT_CATALOG,
    "traders": TRADERS,
    "countries": COUNTRIES,
    "price_alerts": PRICE_ALERTS,
    "run_reports": RUN_REPORTS,
}

# Candle history, the common input of the feature jobs.
CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])
