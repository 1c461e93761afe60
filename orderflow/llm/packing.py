"""Packing tokenized documents into sequences of a fixed length.

A document's tokens are followed by one end token. Only documents longer than
a sequence are cut. Which lengths share a sequence is planned on the counts of
each length, a table no larger than a sequence; the pieces are then placed by
their rank among pieces of their length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm.tables import written

#: How byte-level BPE vocabularies split a text before merging; merges never cross these splits.
WORD_SPLIT = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters outside Latin script and its punctuation, on which regular expressions may differ from the tokenizer.
UNUSUAL = re.compile("[^\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]")
END = array("I", [0]).tobytes()
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
RANK_ROWS = 100_000


def byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary: visible ones for themselves, others from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordIds(dict):
    """Token ids of words, as bytes, computed once while there is room."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.characters = self.tokenizer.model, byte_characters()

    def __missing__(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.characters))
        ids = array("I", [token.id for token in tokens]).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """Ids of a whole text and the end token, 4 bytes each."""
        text = text or ""
        if UNUSUAL.search(text) or any(token in text for token in self.added):  # an added token is no word
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + END
        return b"".join(map(self.__getitem__, WORD_SPLIT.findall(text))) + END


TOKENIZERS: dict[str, WordIds] = {}  # one for each vocabulary file, kept between the tasks of a worker


def word_ids_of(tokenizer_file: str) -> WordIds:
    if tokenizer_file not in TOKENIZERS:
        TOKENIZERS[tokenizer_file] = WordIds(tokenizer_file)
    return TOKENIZERS[tokenizer_file]


def n_tokens(text: Column | str, tokenizer_file: str) -> Column:
    """Tokens of a whole text, without an end token; null and empty texts have none."""
    def count(texts: pd.Series) -> pd.Series:
        word_ids = word_ids_of(tokenizer_file)
        return pd.Series([len(word_ids.of_text(t)) // 4 - 1 for t in texts], dtype="int64")
    return F.pandas_udf(count, "long")(text)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: whole sequences, after a first one that may be shorter."""
    first = n_tokens % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, id_column: str, text: str, tokenizer_file: str, capacity: int) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)`` of every piece of every document."""
    kind = docs.schema[id_column].dataType.simpleString()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids = word_ids_of(tokenizer_file)
        for batch in batches:
            rows = []
            for row_id, content in zip(batch["id"], batch["text"]):
                ids = word_ids.of_text(content)
                rows += [(row_id, i, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for i, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"]).astype({"id": batch["id"].dtype})

    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInPandas(
        pieces, f"id {kind}, piece int, start long, length long, ids_crc32 long")


class LengthPlan:
    """Which lengths share sequences: runs ``(length, first rank, count, first sequence, offset)``.

    A run places the next ``count`` pieces of a length in consecutive
    sequences, all at one offset.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64)
        self.used = np.zeros_like(self.left)
        self.capacity, self.sequences, self.runs = capacity, 0, []
        for length in range(capacity, 0, -1):  # exact fills first, largest pieces first
            while self.left[length] and (rest := self.complement(length)) is not None:
                self.fill([length, *rest])
        for length in range(capacity, 0, -1):
            while self.left[length]:
                self.fill([length, *self.best_fit(length)])

    def fill(self, lengths: list[int]) -> None:
        """Open as many sequences of these lengths as there are pieces for."""
        distinct, times = np.unique(lengths, return_counts=True)
        count = int((self.left[distinct] // times).min())
        offset = 0
        for length in lengths:
            self.runs.append((length, int(self.used[length]), count, self.sequences, offset))
            self.used[length] += count
            self.left[length] -= count
            offset += length
        self.sequences += count

    def complement(self, length: int) -> list[int] | None:
        """One, two or three available lengths that fill the gap beside ``length`` exactly, or none.

        The available lengths serve as an index of single sums; looking up what
        is missing to the gap finds pairs and triples.
        """
        gap, left = self.capacity - length, self.left.copy()
        left[length] -= 1
        if gap == 0:
            return []
        if left[gap] > 0:
            return [gap]
        sizes = np.flatnonzero(left[:gap] > 0)[::-1]
        sizes = sizes[sizes > 0]
        pairs = sizes[(left[gap - sizes] > 0) & ((2 * sizes != gap) | (left[sizes] > 1))]
        if len(pairs):
            return [int(pairs[0]), int(gap - pairs[0])]
        for first in sizes:
            left[first] -= 1
            others = sizes[sizes < gap - first]
            others = others[(left[others] > 0) & (left[gap - first - others] > 0)
                            & ((2 * others != gap - first) | (left[others] > 1))]
            left[first] += 1
            if len(others):
                return [int(first), int(others[0]), int(gap - first - others[0])]
        return None

    def best_fit(self, length: int) -> list[int]:
        """The largest available lengths that still fit beside ``length``, one after another."""
        left, gap, chosen = self.left.copy(), self.capacity - length, []
        left[length] -= 1
        while gap and len(fitting := np.flatnonzero(left[:gap + 1] > 0)):
            size = int(fitting[-1])
            chosen.append(size)
            left[size] -= 1
            gap -= size
        return chosen


def pack(docs: DataFrame, id_column: str, tokenizer_file: str, text: str = "text", capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Gaps are filled by one, two or three lengths that complete a sequence
    exactly, as long as the counts of these lengths allow; what is left is
    placed by best fit. Sequences have no gaps between pieces. Null and empty
    texts are a lone end token; repeated rows and null ids are packed like any
    others; an empty table gives no rows.
    """
    pieces = token_pieces(docs, id_column, text, tokenizer_file, capacity)
    # Pieces of one length may be a large share of all, so they are numbered in shares of bounded size.
    pieces = written(pieces.withColumn("share_key", F.xxhash64("ids_crc32", "id")), "pieces")
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    most = counts.agg(F.max("n")).first()[0] or 0
    share = F.pmod(F.col("share_key"), F.lit(most // RANK_ROWS + 1))
    pieces = pieces.withColumn("share", share)
    shares = pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    shares = written(shares.select("length", "share", "n", before.alias("before")), "piece-shares")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in shares.groupBy("length").agg(F.sum("n")).collect():  # a row for each length
        histogram[length] = n
    runs = pd.DataFrame(LengthPlan(histogram, capacity).runs, columns=["length", "rank", "count", "sequence", "offset"])
    runs = runs.sort_values(["length", "rank"]).to_numpy(np.int64).reshape(-1, 5)

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        start = np.searchsorted(runs[:, 0], length)
        end = np.searchsorted(runs[:, 0], length, side="right")
        low, high, rank = start, end, rank.to_numpy()
        while (high - low > 1).any():  # the last run of the length that starts at or before the rank
            middle = (low + high) // 2
            at_or_after = runs[middle.clip(max=len(runs) - 1), 1] <= rank
            open_ = high - low > 1
            low, high = np.where(open_ & at_or_after, middle, low), np.where(open_ & ~at_or_after, middle, high)
        run = runs[low]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank - run[:, 1], "offset": run[:, 4]})

    in_share = F.row_number().over(Window.partitionBy("length", "share").orderBy("share_key", "piece"))
    ranked = (pieces.withColumn("in_share", in_share).join(shares.drop("n"), ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("in_share") - 1))
    placed = ranked.withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")("length", "rank"))
    return placed.select("id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
