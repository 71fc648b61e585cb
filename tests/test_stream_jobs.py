"""Jobs that stream into stored tables: stops, restarts, replays and arrival order change nothing."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.text import is_json_object
from reelrank.operators import catalog
from reelrank.plans import runs
from reelrank.streaming import  trends

NOW = {"availableNow": True}
T0 = dt.datetime(2026, 5, 1)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def body(user, item=7, rating=3.5, ts=1_777_000_000):
    return json.dumps({"userId": user, "movieId": item, "rating": rating, "timestamp": ts})


def put(spark, folder, **tables):
    """Write made-up tables; a list of lists becomes a folder with one file each."""
    for name, rows in tables.items():
        parts = rows if rows and isinstance(rows[0], list) else [rows]
        for part in parts:
            spark.createDataFrame(part, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_exactly_one_json_object(spark):
    good = ['{"a": 1}', ' {"a": {"b": [1, 2]}}\n', "{}", '{"a": "} , {"}']
    bad = ['{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1}, "b": 2', '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}] x {}',
           "[1]", "1", "", " ", '{"a": ', "null", "text", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r.t for r in rows.where(is_json_object(F.col("t"))).collect()} == set(good)


def test_late_ratings_correct_the_trend_of_their_day(spark, scratch):
    day = 86_400
    rows = [(u, i % 14, float(1 + u % 5), day * (20_000 + u % 2) + u) for u in range(40) for i in range(u)]
    rows += [(1, 3, None, day * 20_000), (1, 3, 2.0, day * 20_000 + 9), (5, None, 3.0, day), (6, 1, 3.0, None), (6, 1, 3.0, 10**15),
             (7, 99, None, -day)]
    events = spark.createDataFrame(rows, "user_id long, item_id long, rating float, ts long").withColumn("part", F.crc32(F.col("user_id").cast("string").cast("binary")) % 3)
    for out, order in (("a", (0, 1, 2, 2)), ("b", (2, 0, 1, 1))):
        for batch_id, part in enumerate(order[:3]):
            trends.update_trends(events.where(F.col("part") == part), batch_id, f"{scratch}/{out}")
        trends.update_trends(events.where(F.col("part") == order[3]), 2, f"{scratch}/{out}")  # the last batch is replayed
    movies = spark.createDataFrame([(3, "Quiet Harbor, The (1995)", None)], schemas.MOVIES)
    plain = {}
    for user, item, rating, ts in rows:
        if item is not None and ts is not None and ts < 10**12:
            plain.setdefault(dt.date(1970, 1, 1) + dt.timedelta(ts // day), {}).setdefault(item, []).append((user, rating))
    expected = set()
    for date, items in plain.items():
        best = sorted(items, key=lambda i: (-len({u for u, _ in items[i]}), i))[:10]
        for rank, item in enumerate(best, 1):
            given = [r for _, r in items[item] if r is not None]
            expected.add((date, rank, item, "The Quiet Harbor" if item == 3 else None, len({u for u, _ in items[item]}),
                          round(sum(given) / len(given), 9) if given else None))
    for out in ("a", "b"):
        found = trends.read_trends(spark, f"{scratch}/{out}", movies).collect()
        assert {(*r[:5], None if r[5] is None else round(r[5], 9)) for r in found} == expected and len(found) == len(expected)
