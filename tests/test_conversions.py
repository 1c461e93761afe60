import random
from collections import Counter

from pyspark.sql import functions as F

from orderflow.operators import conversions as conv
from orderflow.operators.envelope import parse_envelope

from helpers import event, records

VIEW, ORDER = "PRODUCT_VIEWED", "ORDER_CREATED"


def _count(spark, values, window_s=30.0):
    return conv.conversions(parse_envelope(records(spark, values)), window_s).count()


def test_bounds_are_inclusive(spark):
    assert _count(spark, [event(VIEW, 0), event(ORDER, 0)]) == 1
    assert _count(spark, [event(VIEW, 0), event(ORDER, 30)]) == 1
    assert _count(spark, [event(VIEW, 0), event(ORDER, 30.000001)]) == 0
    assert _count(spark, [event(VIEW, 1), event(ORDER, 0)]) == 0


def test_one_row_per_pair_and_exact_keys(spark):
    assert _count(spark, [event(VIEW, 0), event(VIEW, 2), event(ORDER, 10)]) == 2
    assert _count(spark, [event(VIEW, 0), event(VIEW, 0), event(ORDER, 5)]) == 2
    assert _count(spark, [event(VIEW, 0, customer="CUST-1"), event(ORDER, 5, customer="cust-1")]) == 0
    assert _count(spark, [event(VIEW, 0, product="P-1"), event(ORDER, 5, product="P-2")]) == 0
    assert _count(spark, [event(VIEW, 0, customer=None), event(ORDER, 1, customer=None)]) == 0


def test_window_is_a_parameter(spark):
    values = [event(VIEW, 0), event(ORDER, 90)]
    assert _count(spark, values) == 0
    assert _count(spark, values, window_s=120) == 1


def test_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    values = []
    for i in range(400):
        kind = VIEW if rng.random() < 0.6 else ORDER
        values.append(event(kind, rng.uniform(0, 600), customer=f"C{rng.randint(1, 3)}",
                            product=f"P{rng.randint(1, 3)}", event_id=f"id{i}"))
    env = parse_envelope(records(spark, values))
    got = Counter(tuple(r) for r in conv.conversions(env).collect())
    rows = env.select("event_type", "customer_id", "product_id", "event_time").collect()
    views = [r for r in rows if r.event_type == VIEW]
    orders = [r for r in rows if r.event_type == ORDER]
    want = Counter((o.customer_id, o.product_id, o.event_time) for v in views for o in orders
                   if v.customer_id == o.customer_id and v.product_id == o.product_id
                   and 0 <= (o.event_time - v.event_time).total_seconds() <= 30)
    assert got == want
    inputs = conv.join_inputs(env)
    matched = conv.matched_views(inputs).count()
    unmatched = conv.unmatched_views(inputs).count()
    assert matched + unmatched == len(views)


def test_views_without_order_keeps_null_keys(spark):
    values = [event(VIEW, 0, customer=None), event(VIEW, 0), event(ORDER, 3)]
    inputs = conv.join_inputs(parse_envelope(records(spark, values)))
    out = conv.unmatched_views(inputs).collect()
    assert len(out) == 1 and out[0]["customer_id"] is None


def test_encoding_truncates_to_milliseconds(spark):
    values = [event(VIEW, 0), event(ORDER, 1.743999)]
    enc = conv.encode_conversions(conv.conversions(parse_envelope(records(spark, values)))).first()
    assert enc["key"] == '{"customer_id":"CUST-1"}'
    assert enc["value"].startswith('{"customer_id":"CUST-1","product_id":"PROD-1","event_time":"2026-09-01T10:00:01.743Z"')


def test_order_flags_for_funnel(spark):
    values = [event(VIEW, 0), event(ORDER, 10), event(ORDER, 100), event("ORDER_SHIPPED", 5)]
    env = parse_envelope(records(spark, values)).withColumn("side", conv.side_of())
    flagged = conv.flag_pairs(env.select("side", "customer_id", "product_id", "event_time", "event_type"),
                              anchor="order", keep_partners=True)
    got = {(r.event_type, r.converted) for r in flagged.collect()}
    assert (ORDER, True) in got and (ORDER, False) in got and (VIEW, False) in got
    assert flagged.where(F.col("event_type") == VIEW).count() == 1
