import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from orderflow.operators.sequences import latest_marker, previous_value
from orderflow.operators.sketches import heavy_hitters

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)


def _timeline(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = [(f"k{rng.randint(1, 3)}", T0 + timedelta(seconds=rng.uniform(0, 5 * 3600)), f"id{i}", rng.random() < 0.3)
            for i in range(n)]
    return rows, spark.createDataFrame(rows, "k string, t timestamp, id string, mark boolean")


def test_previous_value_matches_sorted_scan(spark):
    rows, df = _timeline(spark)
    got = {r.id: r.prev for r in previous_value(df, ["k"], "t", "t", tie=["id"], bucket_s=600, out="prev").collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for before, row in zip([None] + seq[:-1], seq):
            assert got[row[2]] == (before[1].replace(tzinfo=None) if before else None)


def test_latest_marker_matches_sorted_scan(spark):
    rows, df = _timeline(spark)
    out = latest_marker(df, ["k"], "t", F.when(F.col("mark"), F.col("id")), tie=["id"], bucket_s=600)
    got = {r.id: r.latest for r in out.collect()}
    for key in {r[0] for r in rows}:
        last = None
        for row in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if row[3]:
                last = row[2]
            assert got[row[2]] == last


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    items = [f"p{min(int(rng.paretovariate(1.1)), 500)}" for _ in range(20000)]
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(7)
    truth = Counter(items)
    total = len(items)
    got = {r.item: r["count"] for r in heavy_hitters(df, share=0.01, error=0.005).collect()}
    for item, n in truth.items():
        if n >= 0.01 * total:
            assert item in got
    for item, est in got.items():
        assert truth[item] >= 0.005 * total
        assert truth[item] <= est <= truth[item] + 0.005 * total
