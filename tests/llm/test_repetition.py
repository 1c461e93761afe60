import random

import numpy as np
import pytest

from orderflow.llm import repetition


def brute_force(words, least_words):
    """Every maximal stretch of three periods or more, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least_words, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("least_words", [6, 9, 24])
def test_runs_are_those_of_a_brute_force_search(least_words):
    chance = random.Random(least_words)
    texts = [[], [b"a"], [b"a"] * 100]
    for _ in range(150):
        words = [b"%d" % chance.randrange(chance.choice([2, 3, 50])) for _ in range(chance.randrange(80))]
        for _ in range(chance.randrange(4)):  # some stretches are repeated, also inside others
            at, period = chance.randrange(len(words) + 1), chance.randrange(1, 12)
            words[at:at] = (words[at:at + period] * 12)[:chance.randrange(3, 70)]
        texts.append(words)
    got = repetition.runs_of_batch(texts, least_words)
    assert [sorted(r) for r in got] == [brute_force(w, least_words) for w in texts]
    assert sum(map(len, got)) > 100


def test_long_texts_take_few_steps():
    words = np.random.default_rng(0).integers(0, 5000, 30_000).tolist()
    words[10_000:20_000] = (words[:2500] * 4)
    assert repetition.runs_of_batch([[b"%d" % w for w in words]])[0] == [(10_000, 10_000, 2500)]


def test_texts_are_collapsed_to_one_period(spark):
    texts = [None, "", " \n", "a  b\xa0c\td", "x " + "to be or " * 9 + "not", "x " + "to be or " * 9 + "not", "w " * 100_000, "no " * 23]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, runs int")
    rows = [r for r in docs.select("id", repetition.word_runs("text").alias("f")).select("f.*", repetition.most_repeated("f.runs").alias("best"), "id")
            .orderBy("id").collect()]
    assert [r.collapsed for r in rows[:7]] == ["", "", "", "a b\xa0c d", "x to be or not", "x to be or not", "w"]
    assert [tuple(r.best) if r.best else None for r in rows] == [None] * 4 + [(1, 27, 3)] * 2 + [(0, 100_000, 1), None]
    assert docs.where("false").select(repetition.word_runs("text")).count() == 0
