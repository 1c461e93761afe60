import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderflow.llm.packing import LengthPlan, WordIds, cut, pack

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("text", [
    "It's  a test,\n\n we'll see... 42 x_y __ é ü!  ", "", " ", "\n", "½ and ² and Ⅷ", "日本語 text 123", "a\x1cb\x85c", "<|endoftext|>", "one<|endoftext|>two",
    "é combining", "🙂 emoji", "'sold 'tis I'VE", "tabs\t\tand\r\nlines \n x", "ſ µ ª º"])
def test_word_ids_are_the_tokenizers(text):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = np.frombuffer(WordIds(VOCABULARY).of_text(text), np.uint32).tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_only_the_first_piece_of_a_long_text_is_short():
    assert cut(7, 10) == [(0, 7)]
    assert cut(10, 10) == [(0, 10)]
    assert cut(25, 10) == [(0, 5), (5, 10), (15, 10)]


def test_plan_fills_gaps_exactly_with_up_to_three_lengths():
    counts = np.zeros(11, int)
    counts[[10, 7, 3, 6, 1]] = [2, 3, 3, 1, 4]  # 10, 10, 7+3 three times, and 6+1+1+1+1
    plan = LengthPlan(counts, 10)
    assert (plan.used == counts).all()
    assert plan.sequences == 6


def test_every_piece_is_placed_once_and_without_gaps(spark):
    texts = [None, "", "word " * 400, *["short text"] * 30, *(f"number {i} " * (i % 37 + 1) for i in range(60))]
    docs = spark.createDataFrame([(i % 90 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    placed = pack(docs, "doc_id", VOCABULARY, capacity=128).toPandas()
    assert len(placed) >= len(texts) and (placed["piece"] == 0).sum() == len(texts)
    placed = placed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 128
    assert placed["sequence_id"].nunique() <= -(-placed["length"].sum() // 128) + 1


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), "doc_id", VOCABULARY).count() == 0
