"""Streams equal batch: several micro-batches, and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from tickwright.plans.message_log import candle_updates
from tickwright.schemas import TICKS, WS_MESSAGES
from tickwright.sources.messages import decode_log, messages
from tickwright.sources.tables import read_table
from tickwright.streaming.candle_buffer import buffer_batch, buffer_stream, latest_snapshot
from tickwright.streaming.log_stream import latest_stream, read_log_stream, read_routed, run_decoder
from tickwright.streaming.tick_stream import bars_stream, closed_bars_batch

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def stage_stream_source(spark, df, folder, n_files, order_cols):
    """Files of a stream source: one parquet file per chunk, named in arrival order."""
    import pyarrow.parquet as pq
    table = df.orderBy(*order_cols).toArrow()
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-table.num_rows // n_files))
    base = 1_700_000_000
    for i, start in enumerate(range(0, table.num_rows, size)):
        path = os.path.join(folder, f"chunk-{i:04d}.parquet")
        pq.write_table(table.slice(start, size), path)
        os.utime(path, (base + i, base + i))  # the file source reads files in modification-time order
    return folder


def test_quarantine_reasons(spark):
    # Made-up malformed log lines, one per rejection reason.
    raws = ["", "null", '{"name": 5}', '{"name":"x","msg":{', "plain text", '{"msg":{"a":1}}', "[1, 2]", '{"name":""}',
            '{"name":"ok","msg":{"a":1}}']
    ws = spark.createDataFrame([("s", i, T0, r) for i, r in enumerate(raws)], WS_MESSAGES)
    log = decode_log(ws)
    reasons = {r["seq"]: r["reason"] for r in log.quarantine.collect()}
    assert reasons == {0: "empty", 1: "null", 2: "name_not_string", 3: "not_json", 4: "not_json",
                       5: "missing_name", 6: "not_object", 7: "empty_name"}
    good = log.messages.collect()
    assert [(g["name"], json.loads(g["msg"])) for g in good] == [("ok", {"a": 1})]


def test_log_stream_with_restart_equals_batch(spark, sf001, tmp_path):
    ws = read_table(spark, sf001, "ws_messages")
    src = stage_stream_source(spark, ws, str(tmp_path / "src"), 6, ["received_at", "session", "seq"])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = sorted(os.listdir(src))
    hidden = [f for f in files[3:]]
    for f in hidden:
        os.rename(os.path.join(src, f), os.path.join(str(tmp_path), f))
    run_decoder(spark, src, out, ckpt, max_files_per_trigger=1)
    for f in hidden:
        os.rename(os.path.join(str(tmp_path), f), os.path.join(src, f))
    run_decoder(spark, src, out, ckpt, max_files_per_trigger=2)
    streamed = read_routed(spark, out).toPandas()
    batch = decode_log(ws).messages.toPandas()
    key = ["session", "seq"]
    s = streamed.sort_values(key).reset_index(drop=True)
    b = batch.sort_values(key).reset_index(drop=True)
    assert len(s) == len(b)
    assert (s["seq"].to_numpy() == b["seq"].to_numpy()).all()
    assert (s["name"].to_numpy() == b["name"].to_numpy()).all()
    assert [json.loads(m) if m else None for m in s["msg"]] == [json.loads(m) if m else None for m in b["msg"]]


def test_latest_state_stream_equals_batch(spark, sf001, tmp_path):
    ws = read_table(spark, sf001, "ws_messages")
    src = stage_stream_source(spark, ws, str(tmp_path / "src"), 5, ["received_at", "session", "seq"])
    raw = read_log_stream(spark, src, max_files_per_trigger=1)
    m = messages(raw, ["traders-mood-changed"])
    from tickwright.sources.messages import vget
    rows = m.select("received_at", "session", "seq", vget("$.msg.asset_id", "bigint").alias("asset_id"),
                    vget("$.msg.instrument").alias("instrument"), vget("$.msg.value", "double").alias("value"))
    q = latest_stream(rows, ["asset_id", "instrument"], ["value", "received_at"]).writeStream.outputMode("complete") \
        .format("memory").queryName("mood_state").option("checkpointLocation", str(tmp_path / "ck")) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.sql("select * from mood_state").toPandas().sort_values(["asset_id", "instrument"]).reset_index(drop=True)
    from tickwright.plans.message_log import latest_trader_mood
    batch = latest_trader_mood(spark, sf001).toPandas().sort_values(["asset_id", "instrument"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(streamed[batch.columns], batch, check_dtype=False)


def test_candle_buffer_example_batch_and_stream(spark, tmp_path):
    starts = [60, 120, 180, 120, 240, 0]
    rows = [(1, 60, T0 + dt.timedelta(seconds=s), 1.0, 1.0, 1.0, float(i), 1.0, i + 1, T0 + dt.timedelta(seconds=i), "s")
            for i, s in enumerate(starts)]
    df = spark.createDataFrame(rows, "active_id long, size int, ts timestamp, open double, high double, low double, "
                                     "close double, volume double, seq long, received_at timestamp, session string")
    got = buffer_batch(df, capacity=3).orderBy("ts").collect()
    assert [int(r["ts"].timestamp() - T0.timestamp()) for r in got] == [0, 180, 240]
    assert [r["close"] for r in got] == [5.0, 2.0, 4.0]
    src = stage_stream_source(spark, df, str(tmp_path / "src"), 3, ["received_at", "seq"])
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = buffer_stream(stream, capacity=3).writeStream.outputMode("update").format("memory").queryName("buf") \
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    final = latest_snapshot(spark.table("buf")).orderBy("ts").collect()
    assert [int(r["ts"].timestamp() - T0.timestamp()) for r in final] == [0, 180, 240]


def test_candle_buffer_stream_equals_batch_on_the_log(spark, sf001, tmp_path):
    updates = candle_updates(messages(read_table(spark, sf001, "ws_messages"), ["candle-generated"]))
    batch = buffer_batch(updates, capacity=5).toPandas()
    src = stage_stream_source(spark, updates, str(tmp_path / "src"), 4, ["received_at", "session", "seq"])
    stream = spark.readStream.schema(updates.schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = buffer_stream(stream, capacity=5).writeStream.outputMode("update").format("memory").queryName("buf2") \
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    final = latest_snapshot(spark.table("buf2")).toPandas()
    key = ["active_id", "size", "ts"]
    pd.testing.assert_frame_equal(final.sort_values(key).reset_index(drop=True)[batch.columns],
                                  batch.sort_values(key).reset_index(drop=True), check_dtype=False)


def test_stream_candles_equal_batch(spark, sf001, tmp_path):
    ticks = read_table(spark, sf001, "ticks").filter(F.col("active_id").isin([4, 5, 17]))
    batch = closed_bars_batch(ticks, 60, 600).toPandas()
    src = stage_stream_source(spark, ticks, str(tmp_path / "src"), 4, ["received_at", "tick_id"])
    stream = spark.readStream.schema(TICKS).option("maxFilesPerTrigger", 1).parquet(src)
    q = bars_stream(stream, 60, 600).writeStream.outputMode("update").format("memory").queryName("bars") \
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    upd = spark.table("bars").toPandas()
    key = ["active_id", "ts"]
    final = upd.groupby(key, as_index=False).last()
    got = final.sort_values(key).reset_index(drop=True)
    want = batch.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_live_deals_stream_delivers_each_deal_once(spark, sf001, tmp_path):
    from tickwright.operators.catalog import asset_names
    from tickwright.plans.message_log import live_deals
    from tickwright.streaming.log_stream import deliver_deals
    ws = read_table(spark, sf001, "ws_messages")
    src = stage_stream_source(spark, ws, str(tmp_path / "src"), 4, ["received_at", "session", "seq"])
    out = str(tmp_path / "deals")

    def sink(batch, batch_id):
        batch.write.mode("errorifexists").parquet(os.path.join(out, f"batch={batch_id}"))

    names = asset_names(read_table(spark, sf001, "instrument_catalog"))
    deliver_deals(spark, src, names, sink, str(tmp_path / "ck"), max_files_per_trigger=1)
    deliver_deals(spark, src, names, sink, str(tmp_path / "ck"), max_files_per_trigger=1)  # restart: nothing new
    got = spark.read.parquet(out).drop("batch").toPandas()
    want = live_deals(spark, sf001).toPandas()
    key = ["session", "seq"]
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[want.columns],
                                  want.sort_values(key).reset_index(drop=True), check_dtype=False)


def test_closed_bars_are_emitted_once_in_append_mode(spark, sf001, tmp_path):
    from tickwright.streaming.tick_stream import run_bar_streams
    ticks = read_table(spark, sf001, "ticks").filter(F.col("active_id").isin([4, 5]))
    src = stage_stream_source(spark, ticks, str(tmp_path / "src"), 3, ["received_at", "tick_id"])
    stream = spark.readStream.schema(TICKS).option("maxFilesPerTrigger", 1).parquet(src)
    run_bar_streams(stream, str(tmp_path / "closed"), "live_bars", str(tmp_path / "ck"))
    closed = spark.read.parquet(str(tmp_path / "closed")).toPandas()
    key = ["active_id", "ts"]
    assert not closed.duplicated(key).any()
    batch = closed_bars_batch(ticks, 60, 600).toPandas()
    merged = closed.merge(batch, on=key, suffixes=("", "_b"))
    assert len(merged) == len(closed) and len(closed) > 0
    assert (merged["close"] == merged["close_b"]).all() and (merged["ticks"] == merged["ticks_b"]).all()
    assert spark.table("live_bars").count() >= len(closed)


def test_finished_stream_writes_its_last_bars_once(spark, sf001, tmp_path):
    from tickwright.streaming.tick_stream import append_missing_bars, run_bar_streams
    ticks = read_table(spark, sf001, "ticks").filter(F.col("active_id").isin([4, 5]))
    src = stage_stream_source(spark, ticks, str(tmp_path / "src"), 3, ["received_at", "tick_id"])
    stream = spark.readStream.schema(TICKS).option("maxFilesPerTrigger", 1).parquet(src)
    path = str(tmp_path / "closed")
    run_bar_streams(stream, path, "finished_bars", str(tmp_path / "ck"), finished_ticks=ticks)
    want = closed_bars_batch(ticks, 60, 600)
    append_missing_bars(want, path)  # nothing is missing any more
    key = ["active_id", "ts"]
    got, want = (df.toPandas().sort_values(key).reset_index(drop=True) for df in (spark.read.parquet(path), want))
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def assert_same_acks(got, want):
    got, want = (df.toPandas().sort_values("request_id").reset_index(drop=True) for df in (got, want))
    assert not got["request_id"].duplicated().any()
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_reply_matching_stream_equals_batch(spark, sf001, tmp_path):
    from tickwright.plans.orders import match_order_acks
    from tickwright.streaming.acks_stream import read_acks, run_acks
    o_src = stage_stream_source(spark, read_table(spark, sf001, "option_orders"), str(tmp_path / "orders"), 3,
                                ["sent_at", "request_id"])
    l_src = stage_stream_source(spark, read_table(spark, sf001, "ws_messages"), str(tmp_path / "log"), 3,
                                ["received_at", "session", "seq"])
    run_acks(spark, o_src, l_src, str(tmp_path / "out"), str(tmp_path / "ck"), 1)
    streamed = spark.read.parquet(str(tmp_path / "out" / "streamed"))
    want = match_order_acks(spark, sf001)
    assert streamed.count() >= 0.95 * want.count()
    assert_same_acks(read_acks(spark, str(tmp_path / "out")), want)


def test_late_requests_and_replies_are_matched(spark, tmp_path):
    from tickwright.plans.orders import order_acks
    from tickwright.schemas import OPTION_ORDERS
    from tickwright.sources.messages import messages
    from tickwright.streaming.acks_stream import read_acks, run_acks
    import pyarrow.parquet as pq

    def reply(request, seconds, seq):  # made-up order replies
        raw = json.dumps({"name": "option", "request_id": request, "msg": {"id": seq}})
        return "s", seq, T0 + dt.timedelta(seconds=seconds), raw

    def order(request, seconds):
        return tuple({"request_id": request, "sent_at": T0 + dt.timedelta(seconds=seconds)}.get(f.name) for f in OPTION_ORDERS)

    orders, log = tmp_path / "orders", tmp_path / "log"
    orders.mkdir(), log.mkdir()
    steps = [([order("a", 0), order("b", 1)], [reply("b", 2, 1)]),
             ([order("c", 3600)], [reply("c", 3601, 2)]),
             ([order("late", 5), order("d", 7200)], [reply("a", 1, 3), reply("late", 6, 4), reply("d", 7201, 5)]),
             ([order("e", 9000)], [reply("e", 9001, 6)])]
    for i, (o, m) in enumerate(steps):
        pq.write_table(spark.createDataFrame(o, OPTION_ORDERS).toArrow(), str(orders / f"{i}.parquet"))
        pq.write_table(spark.createDataFrame(m, WS_MESSAGES).toArrow(), str(log / f"{i}.parquet"))
        run_acks(spark, str(orders), str(log), str(tmp_path / "out"), str(tmp_path / "ck"))
        want = order_acks(spark.read.schema(OPTION_ORDERS).parquet(str(orders)),
                          messages(spark.read.schema(WS_MESSAGES).parquet(str(log)), None))
        assert_same_acks(read_acks(spark, str(tmp_path / "out")),
                         want.select("request_id", "status", "order_id", "reason", "latency_ms"))
    final = {r["request_id"]: r["status"] for r in read_acks(spark, str(tmp_path / "out")).collect()}
    assert final == dict.fromkeys(["a", "b", "c", "d", "e", "late"], "accepted")
