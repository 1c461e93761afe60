import numpy as np
import pytest

from orderflow.llm import threshold_search
from orderflow.llm.threshold_search import SortedLists, top_k, whole_numbers


def brute_force(ids, rows, query, k, own_id):
    scored = sorted((-int(r @ query), int(i)) for i, r in zip(ids, rows) if i != own_id)
    return [(i, -s) for s, i in scored[:k]]


@pytest.mark.parametrize("spread", [2, 1000])  # many ties, few ties
def test_the_search_of_a_block_is_exact_and_may_end_early(spread):
    rng = np.random.default_rng(spread)
    rows = rng.integers(-spread, spread + 1, (3000, 6))
    rows[:800] = rows[0]
    ids = rng.permutation(3000)
    lists = SortedLists(ids, rows)
    for query in [*rows[:20], *rows[-20:], np.zeros(6, np.int64), np.array([0, 0, 5, 0, 0, 0])]:
        got = lists.best(query, 10, int(ids[0]))
        assert list(zip(*(a.tolist() for a in got))) == brute_force(ids, rows, query, 10, ids[0])
    assert [len(SortedLists(ids[:3], rows[:3]).best(rows[0], 10)[0])] == [3]


def test_all_blocks_are_searched(spark, monkeypatch):
    monkeypatch.setattr(threshold_search, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(threshold_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[50:150] = vectors[7]
    table = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(400, None, 1), (500, [1.0, None], 1), (600, [float("nan")], 1), (700, [float("inf")], 1), (None, [1.0], 1)]
    rows = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, score int")
    numbers = rows.select("vec_id", "score", whole_numbers("embedding", 1024).alias("numbers"))
    found = top_k(numbers.where("vec_id % 10 = 0"), numbers, "vec_id", "numbers", 5).collect()
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    want = {(q, n + 1, i, s) for q in range(0, 400, 10) for n, (i, s) in enumerate(brute_force(range(400), whole, whole[q], 5, q))}
    assert {tuple(r) for r in found} == want and len(found) == 200
    assert top_k(numbers.where("false"), numbers, "vec_id", "numbers", 5).count() == 0
    assert top_k(numbers, numbers.where("false"), "vec_id", "numbers", 5).count() == 0
