"""Phrases whose words belong together, mined per language by sampling with a negative border.

A phrase can be frequent only if the shorter phrases inside it are. So the
documents needn't be searched level by level: a sample proposes the phrases that
look frequent, under a lowered threshold, and one pass over all documents counts
these and their border, which is every phrase that wasn't proposed while all
shorter phrases inside it were. Should a phrase of the border prove frequent,
longer phrases around it may be, too: it joins the proposals, and another pass
counts what the border gains, until it holds no more surprises. The sample
therefore decides how much is counted at a time and never what is found.

Most phrases of the border are rare, so these passes count hashes. The phrases
that they find frequent are then counted once more by their text, which is exact
even where hashes agree. Proposals are kept as bits of a table of fixed size that
every task gets. Phrases that share a bit are counted without need, which does no
harm: in a corpus that fills the table, a pass counts more, but finds the same.

Texts are split at ``. , ; : ! ?`` and line ends into pieces, and those at spaces
and tabs into words; the letters A to Z count as small ones. No phrase reaches over
the end of a piece. A null text is empty, and a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import written

MIN_COUNT = 10  # occurrences of a phrase in its language
MAX_WORDS = 3
TOP = 2000  # phrases of a language
CONTAINED_PERCENT = 50  # a phrase is dropped if so many of its occurrences are in one longer phrase
SAMPLE_SHARE = 0.25
SAMPLE_MARGIN = 0.8  # of the count that a frequent phrase would have in the sample
TABLE_BITS = 27  # 16 MB
RANGE_BITS = 10  # at least 1024 ranges of hashes that are added up together, and one for each task
BUCKET = 32_768  # bits that one row of Spark's bitmap functions holds
CHUNK_BYTES = 6_000_000  # of text that a task counts at a time; a longer text is a chunk of its own
PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Chunk:
    """Some texts of one language."""

    def __init__(self, lang: str):
        self.lang, self.parts, self.size = lang, [], 0

    def add(self, text: bytes) -> None:
        self.parts.append(text.translate(PREPARED))
        self.size += len(text) + 1

    def numbered(self, max_words: int) -> np.ndarray:
        """The words of all texts as numbers of ``names``; 0 ends a piece, and some follow the last word."""
        text = np.frombuffer(b"\n".join([*self.parts, b"\n"]), np.uint8)
        self.parts.clear()
        ends_piece = text == ord("\n")
        letter = ~ends_piece & (text != ord(" "))
        edges = np.diff(letter, prepend=False).nonzero()[0]  # every word begins at one and ends before the next
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        places = np.append(0, np.cumsum(sizes))
        buffers = [None, pa.py_buffer(places), pa.py_buffer(text[letter])]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        self.names = pa.concat_arrays([pa.array([b""], pa.large_binary()), words.dictionary])
        gaps = np.diff(np.cumsum(ends_piece)[starts], prepend=0) > 0
        at = np.arange(len(starts)) + np.cumsum(gaps)
        ids = np.zeros((at[-1] + 1 if len(at) else 0) + max_words, np.int64)
        ids[at] = words.indices.to_numpy() + 1
        return ids

    def visited(self, ids: np.ndarray, proposed: np.ndarray | None, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per phrase length the places of phrases whose shorter phrases are all ``proposed``, and the hashes of these phrases."""
        seed = xxhash.xxh32_intdigest(self.lang.encode())
        word = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.names.to_pylist()], np.uint64)[ids]
        places, hashes = np.flatnonzero(ids), word.copy()
        yield 1, places, hashes[places]
        for words in range(2, max_words + 1):
            inside = np.zeros(len(ids), bool)
            inside[places if proposed is None else places[has(proposed, hashes[places])]] = True
            places = np.flatnonzero(inside[:-1] & inside[1:])
            mixed = (hashes[places] + np.uint64(words)) * np.uint64(0x9E3779B97F4A7C15) ^ word[places + words - 1]
            hashes[places] = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            yield words, places, hashes[places]


def has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which phrases have their bit set in a table."""
    bits = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    chunks: dict[str, Chunk] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            chunk = chunks.get(lang) or chunks.setdefault(lang, Chunk(lang))
            held -= chunk.size
            chunk.add((text or "").encode())
            held += chunk.size
            if held >= CHUNK_BYTES:
                largest = chunks.pop(max(chunks, key=lambda name: chunks[name].size))
                held -= largest.size
                yield largest
    yield from chunks.values()


def _table(hashes: DataFrame, table: np.ndarray | None = None) -> np.ndarray:
    """A table with the bits of the phrases in column ``hash`` set, besides those of an earlier table."""
    number = F.shiftrightunsigned("hash", 64 - TABLE_BITS) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    out = np.zeros((1 << TABLE_BITS) // 8, np.uint8) if table is None else table.copy()
    for row in rows.toLocalIterator():
        at = (row.bucket - 1) * BUCKET // 8
        out[at:at + BUCKET // 8] |= np.frombuffer(row.bits, np.uint8)
    return out


def _hash_counts(texts: DataFrame, proposed: np.ndarray | None, before: np.ndarray | None, max_words: int, min_count: int) -> DataFrame:
    """Frequent hashes among the proposals and their border, without phrases that were counted with the table ``before``.

    ``surprising`` tells phrases of the border that a longer phrase may hold. A
    task hands on sorted hashes in blocks, one for each range of hashes; there are
    as many ranges as tasks, so that a range is never larger than what a task counts.
    """
    context = texts.sparkSession.sparkContext
    now, then = context.broadcast(proposed), context.broadcast(before)
    bits = max(RANGE_BITS, texts.rdd.getNumPartitions().bit_length())
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            ids = chunk.numbered(max_words)
            known = np.ones(len(ids), bool)  # places of phrases that were proposed before, at first those of no words
            for words, places, hashes in chunk.visited(ids, now.value, max_words):
                if then.value is not None:
                    counted = known[places] & known[places + 1]
                    known = np.zeros(len(ids), bool)
                    known[places[counted & has(then.value, hashes)]] = True
                    hashes = hashes[~counted]
                # The last bit marks the longest phrases.
                hashes, counts = np.unique(hashes & ~np.uint64(1) | np.uint64(words == max_words), return_counts=True)
                cuts = [0, *np.searchsorted(hashes, starts).tolist(), len(hashes)]
                blocks = [(r, hashes[i:j].tobytes(), counts[i:j].astype(np.uint32).tobytes()) for r, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
                if blocks:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["range", "hashes", "counts"])

    def add(blocks: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.uint64)
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        counts = np.add.reduceat(np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.uint32)[order], first, dtype=np.int64)
        hashes, counts = hashes[first][counts >= min_count], counts[counts >= min_count]
        border = np.zeros(len(hashes), bool) if now.value is None else ~has(now.value, hashes) & (hashes & np.uint64(1) == 0)
        return pa.table({"hash": hashes.view(np.int64), "surprising": border})

    return texts.mapInArrow(count, "range long, hashes binary, counts binary").groupBy("range").applyInArrow(add, "hash long, surprising boolean")


def _phrase_counts(texts: DataFrame, frequent: np.ndarray, max_words: int) -> DataFrame:
    """Exact counts, by text, of the phrases in a table, and of all words of each language."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            ids = chunk.numbered(max_words)
            names = chunk.names.cast(pa.large_string()).cast(pa.string())
            yield rows(chunk.lang, 0, pa.array([""]), [np.count_nonzero(ids)])
            rank = np.zeros(len(ids), np.int64)
            for words, places, hashes in chunk.visited(ids, table.value, max_words):
                places = places[has(table.value, hashes)]
                kinds, keys = pd.factorize(rank[places] * len(names) + ids[places + words - 1])
                rank[places] = kinds
                first = np.empty(len(keys), np.int64)
                first[kinds] = places
                parts = [names.take(pa.array(ids[first + i])) for i in range(words)]
                yield rows(chunk.lang, words, pc.binary_join_element_wise(*parts, " "), np.bincount(kinds, minlength=len(keys)))

    def rows(lang: str, words: int, phrases: pa.Array, counts: Sequence[int]) -> pa.RecordBatch:
        size = len(phrases)
        return pa.RecordBatch.from_arrays([pa.array([lang] * size, pa.string()), pa.array([words] * size, pa.int32()), phrases,
                                           pa.array(counts, pa.int64())], ["lang", "words", "phrase", "n"])

    counts = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of every phrase of up to ``max_words`` words that occurs ``min_count`` times.

    All contiguous occurrences count, overlapping ones included. A row of no
    ``words`` has the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    lowered = max(1, int(SAMPLE_MARGIN * sample_share * min_count))
    proposed, before, frequent = _table(_hash_counts(texts.sample(sample_share, seed=1), None, None, max_words - 1, lowered)), None, None
    while True:
        found = written(_hash_counts(texts, proposed, before, max_words, min_count), "phrase_hashes")
        frequent = _table(found, frequent)
        surprises = found.where("surprising")
        if surprises.isEmpty():
            break
        before, proposed = proposed, _table(surprises, proposed)
    return written(_phrase_counts(texts, frequent, max_words).where((F.col("n") >= min_count) | (F.col("words") == 0)), "phrases")


def _part(first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def collocations(phrases: DataFrame, top: int = TOP, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    ``phrases`` are those of :func:`frequent_phrases`. A phrase with ``a``
    occurrences, cut into parts with ``l`` and ``r``, scores a*a/(l*r) in
    millionths, rounded down; its weakest cut counts, the first of equal ones. A
    phrase goes if one longer phrase holds ``contained_percent`` of its occurrences.
    Equal scores rank by count and then by the bytes of the phrase.
    """
    totals = phrases.where("words = 0").select("lang", F.col("n"))
    phrases = phrases.where("words > 0").select("lang", "words", "phrase", F.col("n").alias("a"))
    longer = phrases.where("words > 1")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("cast(1000000 * cast(a as decimal(16)) * cast(a as decimal(16)) as decimal(38)) div "
                   "cast(cast(l as decimal(16)) * cast(r as decimal(16)) as decimal(38))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = longer.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("k"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("k") + 1)).alias("first"))
    holders = inner.groupBy("lang", _part(F.col("first"), F.col("k")).alias("phrase")).agg(F.max("a").alias("held"))
    free = scored.join(holders, ["lang", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < contained_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
