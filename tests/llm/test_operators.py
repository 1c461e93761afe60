"""Corpus operators on small made-up rows, odd ones included, against plain or brute-force versions."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from orderflow.llm import (fingerprints, html_text, language_model, licenses, mixing, preferences, quality, secrets, simhash)
from orderflow.llm.components import component_roots
from orderflow.llm.queries import tokenizer_file

PROSE = " ".join(f"word{i % 97} and{i % 31}" for i in range(40))
TOKENIZER = tokenizer_file()
DOCS = "doc_id long, text string, lang string, source string, quality string"


def odd_docs(spark):
    """Nulls in every column, an empty and a long text, repeated rows, and a column named like a result."""
    rows = [(i, f"{PROSE} number {i}", "en", "a" if i % 3 else "b", "x") for i in range(20)]
    rows += [(None, None, None, None, None), (21, "", "en", "a", ""), (22, "long " * 30_000, "de", None, "x"), rows[3], rows[3], (None, PROSE, "en", "a", "x")]
    return spark.createDataFrame(rows, DOCS)


# Secrets. All credentials here are made up for the test.

def found(text):
    return [(secrets.KINDS[k], text[a:b]) for a, b, k in secrets.secret_spans(text)]


def test_secret_patterns_and_their_limits():
    assert found('Api_Key": "abc-123" token=short secret: a=b=cd') == [("assign", 'Api_Key": "abc-123'), ("assign", "secret: a=b=cd")]
    assert found("AKIA" + "A" * 15) == [] and found("AKIA" + "A" * 16) == [("access", "AKIA" + "A" * 16)]
    assert found("f" * 23) == [] and found("g" + "0f" * 12) == [("hex", "0f" * 12)]
    assert found("ſecret: abcdefgh") == []  # a long s is no letter of the pattern
    assert found(None) == found("") == []


def test_a_constant_is_found_under_the_sensitive_name_it_reaches():
    text = 'part = "q9Zx1"\nwhole = part + "81kdLp02"\ndb_password = whole\ncolour = "abc123def456"'
    assert found(text) == [("literal", "q9Zx1"), ("literal", "81kdLp02")]
    assert secrets.redacted(text, "#") == 'part = "#"\nwhole = part + "#"\ndb_password = whole\ncolour = "abc123def456"'


@pytest.mark.parametrize("text", [
    'password: str = "q9Zx81kdLp02"', 'var token string = "q9Zx81kdLp02"', 'const apiKey: string = "q9Zx81kdLp02"', 'pwd: Dict[str, str] = "q9Zx81kdLp02"',
    'x = "-----BEGIN RSA PRIVATE KEY-----\nq9Zx81kdLp02\n-----END RSA PRIVATE KEY-----"', 'password = """\nq9Zx81kdLp02\n"""', 'signing_key =\n    "q9Zx81kdLp02"',
    '<add key="signing_key" value="q9Zx81kdLp02"/>', '- name: DB_PWD\n  value: q9Zx81kdLp02', 'ERROR: db_pwd = "q9Zx81kdLp02"',
    'a = "' + "k" * 5000 + '"\ndb_pwd = a + "part1" + "q9Zx81kdLp02"'])
def test_secrets_are_redacted_however_they_are_assigned(text):
    assert "q9Zx81kdLp02" not in secrets.redacted(text, "#")


def test_passphrases_are_secrets_and_messages_are_none():
    assert found('passphrase = "correct horse battery staple"') == [("literal", "correct horse battery staple")]
    assert found('password_error = "Wrong again, try later"') == found('pwd = "Enter your password"') == []


def test_patterns_match_a_plain_search_of_every_start():
    def plain(text, whole):
        spans, at = [], 0
        while at < len(text):
            ends = [end for end in range(at + 1, len(text) + 1) if whole(text[at:end])]
            if ends:
                spans.append((at, max(ends)))
            at = max(ends, default=at + 1)
        return spans

    rng = np.random.default_rng(4)
    parts = ["token", "API_key", '"', "'", " ", ":", "=", "abc-12", "x/", "AKIA", "A" * 9, "0F", "0f" * 7, "é", "\n"]
    for _ in range(150):
        text = "".join(rng.choice(parts, 14))
        got = secrets.secret_spans(text)
        assert [(a, b) for a, b, k in got if k == 1] == plain(text, lambda t: re.fullmatch("AKIA[A-Z0-9]+", t) and len(t) >= 20)
        assert [(a, b) for a, b, k in got if k == 2] == plain(text, lambda t: re.fullmatch("[0-9a-f]+", t) and len(t) >= 24)


# Preference pairs. The chat turns are made up for the test.

def test_pairs_share_one_prompt_and_join_to_whole_conversations(spark):
    kind = "array<struct<role:string,text:string>>"
    same, good, bad = ("user", "Hi <|im_end|>"), ("assistant", "Good"), ("assistant", "Bad")
    pairs = spark.createDataFrame([(1, [same, good], [same, bad], "x"), (2, [same], [same, bad], "x"), (3, None, [bad], None), (4, [], [], "")],
                                  f"id long, chosen {kind}, rejected {kind}, prompt string")
    rows = {r.id: r for r in preferences.format_pairs(pairs).collect()}
    assert [rows[i].shared_turns for i in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert rows[1].prompt == "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n"
    assert [s.text for s in rows[1].chosen.segments if s.learned] == ["Good<|im_end|>\n"]
    assert rows[2].chosen.text == "" and rows[2].rejected.text == rows[1].rejected.text == rows[3].rejected.text


# Near-duplicates

def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the Quick brown\tfox jumps É over".replace("Q", "q").split()
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), seed=42).intdigest() for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash("the Quick brown\tfox jumps É over".encode(), 3) % 2**64 == want
    assert simhash.simhash(None, 3) == simhash.simhash(b" \n", 3) == 0


@pytest.mark.parametrize("bucket_rows", [20_000, 20])
def test_near_links_join_the_groups_of_a_brute_force_search(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(3)
    codes = sorted({int(base) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 6))))
                    for base in rng.integers(0, 2**62, 12) for _ in range(25)})
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    roots = component_roots(simhash.near_links(spark.createDataFrame([(c,) for c in signed], "code long"), 3))
    got = {r.node: r.root for r in roots.collect()}
    least = {g: min(s for s, h in zip(signed, group) if h == g) for g in set(group)}
    assert [got.get(s, s) for s in signed] == [least[g] for g in group]


def test_one_document_of_each_group_stays(spark):
    kept = simhash.one_of_each(odd_docs(spark), "doc_id")
    assert kept.columns == odd_docs(spark).columns
    groups = simhash.near_duplicates(odd_docs(spark), "doc_id")
    assert groups.count() == 26 and kept.count() == groups.select("component").distinct().count()


# Language model

def test_model_is_normalised_and_beats_word_counts_where_order_matters(spark):
    docs = spark.createDataFrame([(i, " ".join(["a b c d", "x y z w"][(i + k) % 2] for k in range(60))) for i in range(150)] + [(None, None)], "doc_id long, text string")
    rows = language_model.score(docs, "doc_id", F.col("doc_id") % 5 == 1).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == 151 and len(held_out) == 30
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    counts = Counter(w for d, t in docs.collect() if d is None or d % 5 != 1 for w in [*(t or "").split(), ""])
    total = sum(counts.values())
    want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*docs.first().text.split(), ""])
    assert min(abs(r.base_score - want) for r in rows) < 1e-6
    model = language_model.LogBilinear.start(np.log(np.full(30, 1 / 30)))
    outputs, last, before = (a.ravel() for a in np.indices((30, 30, 30)))
    assert len(model.classes) < 10
    assert np.allclose(np.exp(model.log_probabilities(outputs, last, before)).reshape(30, -1).sum(0), 1, atol=1e-5)


def test_model_learns_the_order_of_all_words_that_are_frequent_enough(spark):
    common, content = [f"c{i}" for i in range(600)], [f"w{i}" for i in range(40)]
    rng = np.random.default_rng(0)
    texts = [" ".join([*common, *rng.permutation(common), *content]) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, " ".join(content)), (-2, " ".join(content[::-1]))], "doc_id long, text string")
    rows = {r.id: r for r in language_model.score(docs, "doc_id", F.col("doc_id") < 0).where("held_out").collect()}
    assert abs(rows[-1].base_score - rows[-2].base_score) < 1e-6
    assert rows[-1].score > rows[-2].score + 10


def test_a_large_batch_of_texts_is_worked_on_in_portions(monkeypatch):
    monkeypatch.setattr(language_model, "PORTION_BYTES", 10)
    batch = pd.DataFrame({"id": range(5), "text": [b"aaaa bbbb", None, b"cccc", b"d" * 30, b"e"]})
    parts = list(language_model.portions(iter([batch, batch[:0]])))
    assert [len(part) for part in parts] == [2, 1, 2] and pd.concat(parts).equals(batch)


def test_stored_parameters_are_read_a_few_at_a_time(tmp_path):
    table = pd.DataFrame({"block": range(10), "values": [b"abcd"] * 10})
    table.to_parquet(tmp_path / "part.parquet")
    parts = list(language_model.stored_rows(str(tmp_path), 4))
    assert max(map(len, parts)) <= 4 and pd.concat(parts, ignore_index=True).equals(table)


def test_tasks_get_few_texts_at_a_time_while_a_model_works(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows = spark.conf.get(name), spark.range(2500).coalesce(1)
    with language_model.small_batches(spark):
        sizes = rows.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(batch)]}) for batch in batches), "n long").collect()
    assert [r.n for r in sizes] == [1000, 1000, 500] and spark.conf.get(name) == before


def test_words_are_counted_in_texts_with_any_space_and_bytes(monkeypatch):
    monkeypatch.setattr(language_model, "PORTION_BYTES", 8)
    monkeypatch.setattr(language_model, "COUNTED_BYTES", 30)
    texts = [b" A\tb\x0ba ", None, b"", b"\xff\xc3 \xc3\x84\x1cB\r\n", "\u2003 \u00c4b".encode()]
    rows = pd.concat(language_model.count_words(iter([pd.DataFrame({"text": texts}), pd.DataFrame({"text": texts[:0]})])))
    assert rows.groupby("word")["n"].sum().to_dict() == Counter(w for text in texts for w in language_model.words_of(text))


def test_scores_too_large_for_plain_exponentials_are_shifted():
    context, vectors = np.float32([[100, 0], [0, 100], [-100, -100]]), np.float32([[2, 0], [1, 1], [0, 2]])
    logs = language_model.log_choices(context, vectors, np.array([0, 0, 1]))
    np.testing.assert_allclose(logs, [0, -200, -np.log(3)], atol=1e-5)


def test_changes_of_the_same_row_are_added_up():
    rows, values = np.array([5, 2, 5, 0, 2, 5]), np.arange(12, dtype=np.float32).reshape(6, 2)
    found, sums = language_model.sums_by_row(rows, values, np.empty(6, np.int64))
    assert {r: tuple(v) for r, v in zip(found.tolist(), sums.tolist())} == {0: (6, 7), 2: (10, 12), 5: (14, 17)}


def test_contexts_do_not_reach_into_the_text_before():
    tokens, starts = language_model.tokens_of([b"A b c", None, b"d"])
    assert tokens == [b"a", b"b", b"c", b"", b"", b"d", b""]
    last, before = language_model.contexts(np.array([1, 2, 3, 0, 0, 4, 0]), starts, 0)
    assert last.tolist() == [0, 1, 2, 3, 0, 0, 4] and before.tolist() == [0, 0, 1, 2, 0, 0, 0]


def test_choices_are_scored_alike_in_blocks_of_any_size(monkeypatch):
    rng = np.random.default_rng(1)
    context, vectors, chosen = rng.normal(0, 3, (7, 4)), rng.normal(0, 3, (5, 4)), rng.integers(0, 5, 7)
    odds = np.exp(context @ vectors.T)
    expected = np.log(odds[np.arange(7), chosen] / odds.sum(1))
    for scores in (1, 12, 1000):
        monkeypatch.setattr(language_model, "SCORES", scores)
        np.testing.assert_allclose(language_model.log_choices(context, vectors, chosen), expected, rtol=1e-4, atol=1e-5)


def test_texts_have_scores_without_any_training_text(spark):
    docs = spark.createDataFrame([(1, "some new words"), (2, None), (3, "")], "doc_id long, text string")
    rows = language_model.score(docs, "doc_id", F.lit(True)).collect()
    assert [(r.train_tokens, r.n_known) for r in rows] == [(0, 0)] * 3
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) and r.score <= 1e-9 for r in rows)


# Quality rules

def test_counts_follow_their_definitions():
    text = "a b c\n\na b c\n# x a b c\n \n"
    assert quality.text_counts(text) == (11, 11, 1, 3, 1, 9)
    assert quality.text_counts(None) == (0, 0, 0, 0, 0, 0)


def test_outliers_go_and_regular_documents_stay(spark):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"w{n}" for n in rng.integers(0, 10**6, 80 + i)), "en", "a", "x") for i in range(150)]
    rows += [(900, " ".join(f"w{n}###" for n in range(90)), "en", "a", "x"), (901, "few words", "en", "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    verdicts = {r.doc_id: r.quality for r in quality.assess(docs, docs.columns).collect()}
    assert {d for d, v in verdicts.items() if not v.kept} == {900, 901}
    assert verdicts[901].base_failed and not verdicts[900].base_failed


def test_a_small_source_of_another_style_is_kept(spark):
    rng = np.random.default_rng(1)
    prose = [(i, " ".join("w" * (n % 6) + str(n) for n in rng.integers(100, 999, 120)), "en", f"prose{i % 3}", "x") for i in range(240)]
    code = [(1000 + i, " ".join(f"$x{n}|{n + i}" for n in rng.integers(0, 10**6, 120)), "en", "code", "x") for i in range(60)]
    verdicts = {r.doc_id: r.quality.kept for r in quality.assess(spark.createDataFrame(prose + code, DOCS), ["doc_id"]).collect()}
    assert len(verdicts) == 300 and all(verdicts.values())


def test_a_repetitive_text_goes_where_no_other_repeats(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "\n".join(" ".join(f"w{n}" for n in rng.integers(0, 10**6, 10)) for _ in range(30)), "en", "a", "x") for i in range(150)]
    lines = rows[0][1].split("\n")
    rows.append((900, "\n".join(lines + ["the same five words again"] * 30), "en", "a", "x"))  # a third of its words, and half of its lines
    verdicts = {r.doc_id: r.quality for r in quality.assess(spark.createDataFrame(rows, DOCS), ["doc_id"]).collect()}
    assert {d for d, v in verdicts.items() if not v.kept} == {900} and not verdicts[900].base_failed


# Web pages. The markup is deliberately broken for the test.

def test_pages_keep_their_visible_layout():
    html = ("<title>t</title><p>One<p>two &amp; <b hidden>no</b>three<ul><li>a<li>b</ul><table><tr><td>long cell<td>1<tr><td>x<td>2</table>"
            "<script>if (a < b) '<p>'</script><!-- c --><div style='display:none'>gone</div>end <unfinished")
    assert html_text.page_text(html) == "One\n\ntwo & three\n\n- a\n- b\n\nlong cell  1\nx          2\n\nend"
    assert html_text.page_text(None) == html_text.page_text("<!-- open") == ""
    assert html_text.page_text("a < b") == "a < b"
    assert html_text.page_text("<p>a</p><pre>b  c</pre><p>d") == "a\n\nb  c\n\nd"


def test_depth_and_wide_cells_do_not_change_what_is_shown():
    assert html_text.page_text("<font>" * 600 + "seen<script>var hidden=1;</script>") == "seen"
    wide = "w" * 60
    assert html_text.page_text(f"<table><tr><td>{wide}<td>1<tr><td>x<td>2</table>") == f"{wide}  1\n{'x':62}2"
    assert html_text.page_text("a<br><br>b") == "a\n\nb"
    assert html_text.page_text("<ul><li>x" * 3000).count("x") == 3000


def test_cells_over_several_columns_and_rows_keep_the_others_aligned():
    html = "<table><tr><td colspan=2>wide one<td>z<tr><td>a<td>b<td>c<tr><td rowspan=2>r<td>long cell<td>3<tr><td>q<td>4</table>"
    assert html_text.page_text(html) == "wide one      z\na  b          c\nr  long cell  3\n   q          4"


# Licenses

def test_versions_clauses_and_denials_decide_the_license(spark):
    bsd = "Copyright 2020 Somebody\n\n" + licenses.BSD_CONDITIONS
    files = {"lgpl/COPYING": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\nCopyright", "two/LICENSE": f"{bsd}\n\n{licenses.BSD_DISCLAIMER}",
             "three/LICENSE": f"{bsd}\n\n{licenses.BSD_ENDORSEMENT}\n\n{licenses.BSD_DISCLAIMER}", "mpl/LICENSE": "Mozilla Public License Version 2.0\n====\n\n1. Definitions",
             "cc/LICENSE": "Creative Commons Attribution 4.0 International Public License\n\nBy exercising", "code/x.py": "".join(f"# {line}\n" for line in f"{bsd}\n\n{licenses.BSD_ENDORSEMENT}".split("\n")) + "import os",
             "no/x.py": "# This file is not released under the MIT License."}
    rows = licenses.scan(spark.createDataFrame([("r", *f, 5) for f in files.items()], "repo string, path string, text string, of int")).collect()
    assert {r.path.split("/")[0]: r.license for r in rows} == {
        "lgpl": "LGPL-2.1-only", "two": "BSD-2-Clause", "three": "BSD-3-Clause", "mpl": "MPL-2.0", "cc": "CC-BY-4.0", "code": "BSD-3-Clause", "no": None}
    assert {r.of for r in rows} == {5}


def test_only_texts_of_notices_are_shuffled(spark):
    notices = spark.createDataFrame([("r", "a", "Released under the MIT License."), ("r", "a", "Some other license")], "repo string, path string, notice string")
    found = licenses.notice_matches(notices, licenses.TEMPLATES)
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning(repo" in line]
    assert len(shuffles) == 1 and [tuple(r) for r in found.collect()] == [("r", "a", "MIT", 1.0)]


def test_files_take_the_license_of_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("r", "LICENSE", "Released under the MIT License.", 1), ("r", "a/b/COPYING", "Licensed under the GNU General Public License, version 3.", 2),
        ("r", "a/b/c/x.py", "code", 3), ("r", "a/y.py", None, 4), ("r", "a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode", 5),
        ("other", "a/x.py", "code", 6), (None, None, None, 7)], "repo string, path string, text string, cosine int")
    got = {(r.repo, r.path): (r.license, r.found_in) for r in licenses.scan(files).collect()}
    assert got == {("r", "LICENSE"): ("MIT", "file"), ("r", "a/b/COPYING"): ("GPL-3.0-only", "file"), ("r", "a/b/c/x.py"): ("GPL-3.0-only", "a/b"),
                   ("r", "a/y.py"): ("MIT", ""), ("r", "a/b/z.py"): ("Apache-2.0", "file"), ("other", "a/x.py"): (None, None), ("", ""): (None, None)}


def test_wrapped_notices_tags_and_license_headings_are_read(spark):
    mit = ("# Copyright 2020 Somebody\n#\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "# of this software and associated documentation files (the \"Software\"), to deal\n"
           "# in the Software without restriction, including without limitation the rights\n"
           "# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "# copies of the Software, and to permit persons to whom the Software is\n"
           "# furnished to do so, subject to the following conditions:\nimport os\nprint(os.name)\n")
    gpl = ("/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint main() {}")
    heading = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991\n"
    shown = "\n                     END OF TERMS AND CONDITIONS\n\n" + gpl
    files = {"a.py": mit, "b.c": gpl, "c.rs": "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}", "d.h": "/* SPDX-License-Identifier: GPL-2.0-only */",
             "e.html": "<!-- SPDX-License-Identifier: Zlib-->", "old/COPYING": heading + shown, "old/x.c": "int x;"}
    rows = licenses.scan(spark.createDataFrame([("r", *f) for f in files.items()], "repo string, path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {"a.py": "MIT", "b.c": "GPL-2.0-or-later", "c.rs": "MIT OR Apache-2.0", "d.h": "GPL-2.0-only",
                                                 "e.html": "Zlib", "old/COPYING": "GPL-2.0-only", "old/x.c": "GPL-2.0-only"}


# Fingerprints

def test_likeness_is_near_the_shared_part_of_shingles(spark):
    words = [f"w{i}" for i in range(1200)]
    pairs = [(" ".join(words[:900]), " ".join(words[300:])), ("", None), ("a b", "a b"), (" ".join(words[:300]), " ".join(words[600:]))]
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.minhash("a").alias("a"), fingerprints.minhash("b").alias("b"))
    near = [r[0] for r in rows.select(fingerprints.likeness("a", "b")).collect()]
    assert abs(near[0] - 0.5) < 0.15 and near[1] == near[2] == 1 and near[3] < 0.05
    assert all(re.fullmatch("[0-9a-f]{256}", r[0]) for r in rows.select(fingerprints.packed("a")).collect())


# Mixing

def test_sources_are_repeated_up_to_their_budget(spark):
    rows = [(i, "one two three four", "en", "big" if i < 800 else "small", "x") for i in range(1000)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), "doc_id", TOKENIZER, repetition_limit=1.5)
    used = {r.source: (r.n, r.ids) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert used["big"] == (800, 800) and used["small"][1] == 200 and abs(used["small"][0] - 300) <= 1


def test_odd_and_missing_documents_are_mixed_and_judged(spark):
    docs = odd_docs(spark)
    assert {r.doc_id for r in mixing.mix(docs.withColumn("end", F.lit(1)), "doc_id", TOKENIZER).collect()} == {r.doc_id for r in docs.collect()}
    assert quality.assess(docs, docs.columns).count() == 26
    assert docs.select(secrets.find_secrets("text")).count() == 26
    empty = docs.where("false")
    assert mixing.mix(empty, "doc_id", TOKENIZER).count() == quality.assess(empty, ["doc_id"]).count() == simhash.near_duplicates(empty, "doc_id").count() == 0
    assert language_model.score(empty, "doc_id", F.lit(False)).count() == 0
