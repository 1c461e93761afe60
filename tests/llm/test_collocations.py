import random
import re
from collections import Counter, defaultdict

import pytest

from orderflow.llm.collocations import collocations, frequent_phrases

PHRASES = "lang string, words int, phrase string, n long"


def counted(docs, min_count, max_words):
    """All frequent phrases and the number of words of each language, by counting every phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang or "und", k, " ".join(words[i:i + k])) for i in range(len(words) - k + 1))
    return {(*key, n) for key, n in counts.items() if n >= min_count} | {(lang, 0, "", n) for lang, n in totals.items()}


def ranked(phrases, top, percent):
    count = {(lang, p): n for lang, _, p, n in phrases}
    found = defaultdict(list)
    for lang, words, phrase, a in phrases:
        if words < 2:
            continue
        w = phrase.split(" ")
        cuts = [(count[lang, " ".join(w[:k])], count[lang, " ".join(w[k:])]) for k in range(1, words)]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        held = [n for other, _, p, n in phrases if other == lang and p != phrase and f" {phrase} " in f" {p} "]
        if not any(100 * n >= percent * a for n in held):
            found[lang].append((-score, -a, phrase.encode(), *cuts[k]))
    return {(lang, i + 1, p.decode(), -a, l, r, count[lang, ""], -s) for lang, rows in found.items()
            for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize(("share", "max_words"), [(0.25, 3), (0.01, 4)])  # the small sample misses nearly everything
def test_phrases_are_those_of_a_full_count(spark, share, max_words):
    chance = random.Random(max_words)
    docs = [(None, None), ("en", ""), (None, "No\xa0break  no\xa0break, É é\x0bX"), ("en", "so so " * 200)]
    for _ in range(300):
        words = [f"w{int(chance.expovariate(0.05))}" for _ in range(40)]
        words[5:5] = chance.choice(["New York City", "Rio de Janeiro", "ad hoc."]).split(" ")
        docs.append((chance.choice(["en", "de"]), chance.choice([" ", "\t", " "]).join(words) + chance.choice(["", "!\nEnd", ", and"])))
    docs += [docs[9]] * 12
    rows = spark.createDataFrame([(*d, "x", i) for i, d in enumerate(docs)], "lang string, text string, phrase string, n int")
    phrases = frequent_phrases(rows, min_count=10, max_words=max_words, sample_share=share)
    got = {tuple(r) for r in phrases.collect()}
    want = counted(docs, 10, max_words)
    assert phrases.count() == len(got) and got == want
    assert {tuple(r) for r in collocations(phrases, 30).collect()} == ranked(want, 30, 50)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 7
    phrases = spark.createDataFrame([("en", 0, "", 10**13), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)], PHRASES)
    assert [tuple(x) for x in collocations(phrases).collect()] == [("en", 1, "x y", a, l, r, 10**13, 10**6 * a * a // (l * r))]


def test_no_documents(spark):
    phrases = frequent_phrases(spark.createDataFrame([], "lang string, text string"))
    assert phrases.count() == collocations(phrases).count() == 0
