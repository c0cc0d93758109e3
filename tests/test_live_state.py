"""Streams that keep their state in tables: any batch sizes and a restart give what a plain version gives.

All ticks, alerts and messages here are made up.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwright.operators.features import build_features
from tickwright.schemas import PRICE_ALERTS, TICKS, WS_MESSAGES
from tickwright.streaming.alerts import fire_alerts, read_fired, run_alerts
from tickwright.streaming.live_caches import cache_entries, cached_quotes, read_caches, run_caches
from tickwright.streaming.live_features import LIVE_COLUMNS, read_features, run_features
from tickwright.streaming.settling import dropped_ticks
from tickwright.streaming.state_tables import StateTables
from tickwright.streaming.tick_stream import closed_bars_batch, read_tick_stream

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LATENESS = 600


def second(n: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=n)


def feed(spark, rows, schema, folder, batches, run):
    """Hand the rows to ``run`` in files of equal size, with a stop and a restart half way."""
    table = spark.createDataFrame(rows, schema).coalesce(1).toArrow()
    folder.mkdir()
    size = -(-table.num_rows // batches)
    for i in range(batches):
        name = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in the order of their times
        if i == batches // 2:
            run()
    run()


def made_up_ticks(seed: int, n: int) -> list[tuple]:
    """Two assets; some ticks are late, some too late, some repeated and some without a price."""
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        at = i * 7 + dice.choice([0, 0, 0, 3])
        lag = dice.choices([0.1, 200, 599, 601, 2000], [20, 3, 2, 1, 1])[0]
        price = dice.choices([round(dice.uniform(9, 11), 1), None, float("nan"), 0.0], [30, 1, 1, 1])[0]
        rows.append((i, dice.choice([1, 1, 2]), "A", second(at), price, dice.choice([None, 1, 5]), second(at + lag)))
    rows += dice.sample(rows, n // 20)
    return sorted(rows, key=lambda r: (r[6], r[0]))


def made_up_alerts(seed: int, n: int, span: int) -> list[tuple]:
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        born = dice.randrange(-100, span)
        gone = dice.choice([None, None, born + dice.randrange(1, 3000)])
        rows.append((i, 100 + i, dice.choice([1, 2, 3]), "digital-option", "price", round(dice.uniform(8.9, 11.1), 1), dice.choice([0, 1, 1, 1, 2]),
                     second(born), None if gone is None else second(gone)))
    return rows


def plain_firings(ticks: list[tuple], alerts: list[tuple]) -> set[tuple]:
    unique = {t[0]: t for t in ticks if t[4] is not None and t[4] > 0 and (t[6] - t[3]).total_seconds() <= LATENESS}
    fired = set()
    for alert_id, user, asset, _, _, level, activations, born, gone in alerts:
        before = None
        for t in sorted((t for t in unique.values() if t[1] == asset), key=lambda t: (t[3], t[0])):
            hit = t[4] == level or (before is not None and (before < level < t[4] or t[4] < level < before))
            if activations and t[3] > born and (gone is None or t[3] < gone) and hit:
                fired.add((alert_id, user, asset, t[3].replace(tzinfo=None), t[6].replace(tzinfo=None), t[0], t[4]))
                break
            before = t[4]
    return fired


def rows_of(table) -> set[tuple]:
    return {tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in table.collect()}


@pytest.mark.parametrize("block", [60, 3600])
def test_alerts_match_a_tick_by_tick_version(spark, block):
    ticks, alerts = made_up_ticks(1, 900), made_up_alerts(2, 250, 6000)
    counted = [t for t in ticks if (t[6] - t[3]).total_seconds() <= LATENESS]
    found = fire_alerts(spark.createDataFrame(counted, TICKS), spark.createDataFrame(alerts, PRICE_ALERTS), block)
    found = found.select("alert_id", "user_id", "active_id", "fired_at", "received_at", "tick_id", "price")
    assert rows_of(found) == plain_firings(ticks, alerts)


@pytest.mark.parametrize("batches", [2, 5])
def test_streamed_alerts_put_late_ticks_in_order(spark, tmp_path, batches):
    ticks, alerts = made_up_ticks(3, 500), made_up_alerts(4, 120, 3500)
    table = spark.createDataFrame(alerts, PRICE_ALERTS)
    state = StateTables(spark, str(tmp_path / "state"))

    def run():
        stream = read_tick_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        run_alerts(stream, table, state.path, str(tmp_path / "checkpoint"), LATENESS)

    feed(spark, ticks, TICKS, tmp_path / "in", batches, run)
    assert len(state.commits()) == batches
    assert rows_of(read_fired(state, table)) == plain_firings(ticks, alerts)
    assert rows_of(read_fired(state)) <= plain_firings(ticks, alerts)
    assert dropped_ticks(state) == len({t[0] for t in ticks if (t[6] - t[3]).total_seconds() > LATENESS})


def test_streamed_features_equal_those_of_the_whole_history(spark, tmp_path):
    ticks = made_up_ticks(5, 3000)
    state = StateTables(spark, str(tmp_path / "state"))

    def run():
        run_features(read_tick_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), state.path, str(tmp_path / "checkpoint"))

    feed(spark, ticks, TICKS, tmp_path / "in", 4, run)
    found = {(r["active_id"], r["ts"]): r for r in read_features(state, ended_timeframe=60).collect()}
    counted = spark.createDataFrame(ticks, TICKS).where("price > 0 and not isnan(price)")
    bars = closed_bars_batch(counted).withColumn("symbol", F.col("active_id").cast("string")).withColumn("timeframe", F.lit(60))
    whole = build_features(bars).collect()
    assert len(found) == len(whole) > 400
    same = lambda x, y: x == y or (None not in (x, y) and x == pytest.approx(y, rel=1e-9, abs=1e-9))
    wrong = [(name, row["symbol"], row["ts"], live[name], row[name]) for row in whole for live in [found[int(row["symbol"]), row["ts"]]]
             for name in LIVE_COLUMNS[2:] if not same(live[name], row[name])]
    assert not wrong, wrong[:5]


def made_up_messages() -> list[tuple]:
    dice = random.Random(6)
    quotes = lambda: [{"symbols": dice.sample(["x", "y", "z"], dice.randint(1, 3)), "price": {"ask": dice.choice([None, 0, 40.5, 80]), "bid": 1}} for _ in range(dice.randint(0, 3))]
    kinds = {
        "candle-generated": lambda: {"active_id": dice.choice([1, 2, 9, None]), "close": dice.random()},
        "instrument-quotes-generated": lambda: {"active": dice.choice([1, 2]), "expiration": {"period": dice.choice([60, 300, None]), "timestamp": dice.randrange(9)}, "quotes": quotes()},
        "traders-mood-changed": lambda: {"asset_id": 1, "instrument": dice.choice(["turbo", "binary"]), "value": dice.random()},
        "top-assets-updated": lambda: {"instrument_type": dice.choice(["cfd", "forex", None]), "data": []},
        "heartbeat": lambda: 5,
    }
    rows = []
    for i in range(300):
        name = dice.choice(list(kinds))
        raw = json.dumps({"name": name, "msg": kinds[name]()})
        rows.append((dice.choice("ab"), i, second(i // 3 + dice.choice([0, 0, 40])), dice.choices([raw, raw[:20], None], [20, 1, 1])[0]))
    return rows + dice.sample(rows, 20)


def plain_caches(rows: list[tuple]) -> dict:
    caches = {}
    for session, seq, at, raw in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        try:
            message = json.loads(raw or "")
        except ValueError:
            continue
        msg = message["msg"]
        key = {"candle-generated": lambda: (msg["active_id"],), "traders-mood-changed": lambda: (msg["asset_id"], msg["instrument"]),
               "instrument-quotes-generated": lambda: (msg["active"], msg["expiration"]["period"]), "top-assets-updated": lambda: (msg["instrument_type"],)}
        key = key.get(message["name"], lambda: (None,))()
        if None not in key and not (message["name"] == "candle-generated" and key[0] == 9):
            caches[(message["name"], *key)] = (session, seq, msg)
    return caches


@pytest.mark.parametrize("batches", [2, 7])
def test_caches_hold_the_newest_message_per_key(spark, tmp_path, batches):
    rows = made_up_messages()
    random.Random(7).shuffle(rows)  # a message may be read after one that arrived later
    catalog = spark.createDataFrame([(1,), (2,), (2,)], "active_id long")
    path = str(tmp_path / "state")
    feed(spark, rows, WS_MESSAGES, tmp_path / "in", batches,
         lambda: run_caches(spark, str(tmp_path / "in"), path, str(tmp_path / "checkpoint"), catalog, max_files_per_trigger=1))
    want = plain_caches(rows)
    for entries in (read_caches(spark, path), cache_entries(spark.createDataFrame(rows, WS_MESSAGES), catalog)):
        found = {}
        for r in entries.collect():
            part = int(r["part"]) if r["name"].startswith("instrument") else r["part"]
            found[(r["name"], *(x for x in (r["active_id"], part) if x is not None))] = (r["session"], r["seq"], json.loads(r["msg"]))
        assert found == want
    quotes = {}
    for key, (session, seq, msg) in want.items():
        for quote in msg["quotes"] if key[0].startswith("instrument") else []:
            for symbol in quote["symbols"]:
                ask = quote["price"]["ask"]
                quotes[(*key[1:], symbol)] = (ask, (100 - ask) * 100 / ask if ask else None, session, seq)
    found = cached_quotes(read_caches(spark, path)).collect()
    assert {(r["active_id"], r["period"], r["symbol"]): (r["ask"], r["profit"], r["session"], r["seq"]) for r in found} == quotes


def test_an_unfinished_batch_leaves_no_trace(spark, tmp_path):
    tables = StateTables(spark, str(tmp_path / "state"))
    one, two = (spark.createDataFrame([(i,)], "n int") for i in (1, 2))
    tables.commit(0, {"s": one}, {"l": one})
    two.write.parquet(os.path.join(tables.path, "log", "l", "1.broken"))
    two.write.parquet(os.path.join(tables.path, "state", "1.broken", "s"))
    assert [r[0] for r in tables.state("s", "n int").collect()] == [1] == [r[0] for r in tables.log("l", "n int").collect()]
    assert set(tables.commits()) == {0}


def test_state_is_picked_by_many_tasks_and_written_in_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickwright.streaming.state_tables.FILE_ROWS", 30)
    tables = StateTables(spark, str(tmp_path / "state"))
    tables.commit(0, {"s": spark.range(0, 100, 1, 4).withColumn("task", F.spark_partition_id())}, {})
    state = tables.state("s", "id long, task int")
    assert state.count() == 100 and state.select("task").distinct().count() == 4
    assert len(state.inputFiles()) == 4
