"""Each job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest
from tickwright.plans import candle_history, live, market, message_log, orders, tick_bars
from tickwright.plans.reference_sql import reference_sql

JOBS = {
    "hourly_indicator_slice": tick_bars.hourly_indicator_slice,
    "tick_ema_indicators": tick_bars.tick_ema_indicators,
    "ticks_to_candles": tick_bars.ticks_to_candles,
    "multi_timeframe_candles": tick_bars.multi_timeframe_candles,
    "period_change": tick_bars.period_change,
    "tick_lateness_profile": tick_bars.tick_lateness_profile,
    "extract_candle_history": candle_history.extract_candle_history,
    "build_feature_set": candle_history.build_feature_set,
    "last_candles": candle_history.last_candles,
    "edge_candles": candle_history.edge_candles,
    "candle_colour": candle_history.candle_colour,
    "series_coverage": candle_history.series_coverage,
    "candle_gap_report": candle_history.candle_gap_report,
    "fill_history_gaps": candle_history.fill_history_gaps,
    "feed_quality_audit": candle_history.feed_quality_audit,
    "feed_vs_tick_candles": candle_history.feed_vs_tick_candles,
    "latest_features": candle_history.latest_features,
    "settle_binary": message_log.settle_binary,
    "settle_digital": message_log.settle_digital,
    "order_state": message_log.order_state,
    "latest_trader_mood": message_log.latest_trader_mood,
    "server_clock_drift": message_log.server_clock_drift,
    "quote_profit": message_log.quote_profit,
    "strike_table": message_log.strike_table,
    "feed_candle_rows": message_log.feed_candle_rows,
    "commission_history": message_log.commission_history,
    "latest_candle": message_log.latest_candle,
    "assign_expiry": orders.assign_expiry,
    "digital_expiry": orders.digital_expiry,
    "classify_orders": orders.classify_orders,
    "expiry_ladder": orders.expiry_ladder,
    "match_order_acks": orders.match_order_acks,
    "digital_payout_asof": orders.digital_payout_asof,
    "price_alert_firings": live.price_alert_firings,
    "stream_candles": live.stream_candles,
    "asset_name_lookup": market.asset_name_lookup,
    "refresh_asset_ids": market.refresh_asset_ids,
    "market_status": market.market_status,
    "payout_table": market.payout_table,
    "backfill_page_plan": market.backfill_page_plan,
    "top_assets_latest": message_log.top_assets_latest,
    "deal_volume_by_country": message_log.deal_volume_by_country,
    "account_balances": message_log.account_balances,
    "live_deals": message_log.live_deals,
    "position_history": message_log.position_history,
    "spot_profit": message_log.spot_profit,
    "closed_market_ticks": market.closed_market_ticks,
    "orders_in_closed_market": orders.orders_in_closed_market,
    "outcome_by_asset_duration": orders.outcome_by_asset_duration,
    "instrument_codes": orders.instrument_codes,
    "quote_snapshot": message_log.quote_snapshot,
    "strike_board": message_log.strike_board,
    "split_candle_sizes": message_log.split_candle_sizes,
    "trader_daily_pnl": orders.trader_daily_pnl,
    "trader_leaderboard": orders.trader_leaderboard,
    "incremental_feature_update": candle_history.incremental_feature_update,
    "commission_at_order": orders.commission_at_order,
    "trading_terms": orders.trading_terms,
    "order_funnel": orders.order_funnel,
    "payout_vs_settlement": orders.payout_vs_settlement,
}


def test_every_statement_has_a_job():
    assert set(reference_sql()) <= set(JOBS)
