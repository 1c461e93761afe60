"""Property test: the bucketed window join equals brute-force pair enumeration."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow.operators import conversions as conv

T0 = datetime(2026, 9, 1, tzinfo=timezone.utc)

row = st.tuples(
    st.sampled_from(["view", "order"]),
    st.sampled_from(["c1", "c2", None]),
    st.sampled_from(["p1", "p2"]),
    # Offsets on a coarse grid so that exact 0 s and 30 s gaps and bucket edges occur.
    st.one_of(st.none(), st.integers(min_value=0, max_value=240).map(lambda x: x * 2.5)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_pairs_equal_brute_force(spark, rows):
    data = [(side, c, p, None if t is None else T0 + timedelta(seconds=t)) for side, c, p, t in rows]
    df = spark.createDataFrame(data, "side string, customer_id string, product_id string, event_time timestamp")
    got = Counter((r.customer_id, r.product_id, r.o_event_time) for r in conv.pairs(df).collect())
    want = Counter()
    for vs, vc, vp, vt in data:
        for os_, oc, op, ot in data:
            if vs == "view" and os_ == "order" and vc is not None and vc == oc and vp == op \
                    and vt is not None and ot is not None and 0 <= (ot - vt).total_seconds() <= 30:
                want[(oc, op, ot.replace(tzinfo=None))] += 1
    assert got == want
    views = sum(1 for r in data if r[0] == "view")
    assert conv.matched_views(df).count() + conv.unmatched_views(df).count() == views
