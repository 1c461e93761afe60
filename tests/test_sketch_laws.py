"""The approximate queries obey their stated error bounds on the small tables."""

from pyspark.sql import functions as F

from orderflow.operators.envelope import parse_envelope
from orderflow.operators.events import distinct_events
from orderflow.plans import sketch_queries
from orderflow.sources.tables import load_records


def test_distinct_viewers_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.product_id: r.approx_viewers for r in sketch_queries.approx_distinct_viewers(spark, folder).collect()}
    env = parse_envelope(load_records(spark, folder))
    exact = {r.product_id: r.n for r in env.where((F.col("event_type") == "PRODUCT_VIEWED")
                                                  & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    within_10 = 0
    for product, n in exact.items():
        err = abs(approx[product] - n)
        if n < 20:
            assert err <= 2
        assert err <= 0.25 * max(n, 1)
        within_10 += err <= 0.10 * max(n, 1)
    assert within_10 >= 0.95 * len(exact)


def test_quantiles_obey_rank_law(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = sketch_queries.approx_order_amount_quantiles(spark, folder).collect()
    orders = distinct_events(load_records(spark, folder), ["event_type", "store_id", "amount"])
    amounts = {}
    for r in orders.where((F.col("event_type") == "ORDER_CREATED") & F.col("amount").isNotNull()).collect():
        amounts.setdefault(r.store_id, []).append(r.amount)
    for row in got:
        values = amounts[row.store_id]
        assert row.orders == len(values)
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(v < p for v in values) / len(values)
            at_or_below = sum(v <= p for v in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01
