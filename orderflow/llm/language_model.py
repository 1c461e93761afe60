"""Scores of whole texts under a small neural language model.

A log-bilinear model predicts each word from the two before it. It knows every
word that is frequent enough to learn from, so its vocabulary grows with the
training texts, and has one output for all rarer words. A word's probability
is that of its class, times its own within the class; so it is normalised
exactly without adding up the whole vocabulary. Rare words share their output's
probability by their counts, so a text's probability covers all of its words.
Word counts are taken over all training texts; every task knows those of the
frequent words, and the counts of others reach the texts by a join.

Both the frequent words and the model's parameters are tables in the shared
checkpoint folder. Tasks read them there and write what they learned, so neither
passes through the driver, however large they become.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import written
from orderflow.session import new_work_dir

END = b""                  # the token after a text's last word
LEARNED_COUNT = 100        # the model knows all words that occur this often in training
LEARNED_WORDS = 511        # and at least so many of the most frequent ones
DIMENSIONS = 24
DICTIONARY = 100_000       # frequent words whose counts every task knows, besides those of the model
WARM_UP_TOKENS = 2_000_000 # about this many tokens give all tasks a common start
ROUNDS = 2                 # the training texts are divided among rounds; tasks' models are averaged after each
BATCH, NOISE, RATE = 4096, 64, 0.1
SCORED_TOKENS = 65_536     # tokens whose probabilities are computed together
SCORES = 262_144           # scores of words that are computed together, few enough for a core's cache
LARGE_SCORE = 80           # exponentials of larger scores may not fit single precision
PORTION_BYTES = 4_000_000  # about this much text is turned into numbers at a time
COUNTED_BYTES = 32_000_000 # memory of words that are counted at a time
BATCH_ROWS = 1000          # texts that Spark hands to a task at a time
BLOCK_ROWS = 512           # rows of parameters that are averaged together
BLOCKS_READ = 64           # blocks of parameters that a task reads at a time


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of a part of the texts, given out whenever the words take much memory."""
    def counted() -> pd.DataFrame:
        counts = pa.chunked_array(words, pa.binary()).value_counts()
        found, n = counts.field("values"), counts.field("counts")
        inside = pc.not_equal(found, END)  # space around a text leaves empty words
        return pd.DataFrame({"word": [*found.filter(inside).to_pylist(), END], "n": np.r_[n.filter(inside).to_numpy(), ends]})

    words, ends = [], 0
    for part in portions(batches):
        texts = pa.array(part["text"], pa.binary()).view(pa.string())  # only their ASCII characters are looked at
        words.append(pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten().view(pa.binary()))
        ends += len(part)
        if sum(some.nbytes for some in words) >= COUNTED_BYTES:
            yield counted()
            words, ends = [], 0
    if ends:
        yield counted()


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, in parts of bounded text size, however many texts a batch holds."""
    for batch in batches:
        size = batch["text"].map(lambda text: len(text or b"")).cumsum()
        for _, part in batch.groupby(size // PORTION_BYTES):
            yield part


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark hands at most ``BATCH_ROWS`` rows at a time to Python: whole texts make its usual batches large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tokens_of(texts: Iterable[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """The tokens of all texts, one text after the other, and where each text starts."""
    tokens = [words_of(text) for text in texts]
    return list(chain.from_iterable(tokens)), np.cumsum([0, *map(len, tokens[:-1])])


@dataclass
class Vocabulary:
    """Frequent words by falling count, and totals over all training tokens."""

    words: list[bytes]
    counts: np.ndarray
    n_tokens: int
    n_words: int

    def __post_init__(self):
        learned = max(LEARNED_WORDS, int((self.counts >= LEARNED_COUNT).sum()))
        self.n_outputs = min(learned, len(self.words)) + 1  # the last one stands for all other words
        self.in_order = pa.array(self.words, pa.binary())
        self.rank_of_end = self.words.index(END)
        known = self.counts[:self.n_outputs - 1]
        self.other_tokens, self.other_words = self.n_tokens - int(known.sum()), self.n_words - int((known > 0).sum())

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The ranks of words, -1 outside the dictionary; all words of a portion are looked up at once."""
        return pc.index_in(pa.array(words, pa.binary()), self.in_order).fill_null(-1).to_numpy().astype(np.int64)

    def outputs(self, ranks: np.ndarray) -> np.ndarray:
        return np.where((ranks < 0) | (ranks >= self.n_outputs), self.n_outputs - 1, ranks)

    def log_shares(self) -> np.ndarray:
        """Log shares of the model's outputs among the training tokens."""
        tokens = np.r_[self.counts[:self.n_outputs - 1], self.other_tokens].astype(float) + 0.5
        return np.log(tokens / tokens.sum())


@dataclass(frozen=True)
class Stored:
    """Where the frequent words and the parameters lie, and totals over all training tokens."""

    words: str
    n_tokens: int
    n_words: int
    parameters: str | None = None  # none: the model has learned nothing yet


def stored_rows(path: str, at_once: int) -> Iterator[pd.DataFrame]:
    """A table of the shared folder, read by a task in parts of ``at_once`` rows or fewer."""
    place = urlparse(path)
    files, path = (LocalFileSystem(), place.path) if place.scheme in ("", "file") else FileSystem.from_uri(path)
    table = ds.dataset(path, filesystem=files, format="parquet")
    for batch in table.to_batches(batch_size=at_once, batch_readahead=1, fragment_readahead=1):
        yield batch.to_pandas()
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def known_words(words: str, n_tokens: int, n_words: int) -> Vocabulary:
    top = pd.concat(stored_rows(words, DICTIONARY)).sort_values(["n", "word"], ascending=[False, True])
    words, counts = top["word"].to_list(), top["n"].to_numpy(np.int64)
    if END not in words:  # no training text
        words, counts = [*words, END], np.r_[counts, 0]
    return Vocabulary(words, counts, n_tokens, n_words)


def frequent_words(word_counts: DataFrame) -> Stored:
    """Store the words of the model and the dictionary."""
    n_tokens, n_words = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    rarer = 0  # the count below the dictionary's words, so that no task sends more than its share of them
    if n_words > DICTIONARY:
        rarer = word_counts.agg(F.percentile_approx("n", 1 - DICTIONARY / n_words, 10 * n_words // DICTIONARY + 10_000)).first()[0]
        rarer = min(rarer, LEARNED_COUNT - 1)
    path = new_work_dir(word_counts.sparkSession, "frequent-words")
    word_counts.where(F.col("n") > rarer).write.parquet(path)
    return Stored(path, int(n_tokens), int(n_words))


def class_starts(shares: np.ndarray) -> np.ndarray:
    """The first output of each class, and the number of outputs.

    Classes are runs of about ``1 / sqrt(share)`` words of similar frequency,
    which makes the sums over classes and over a class's words shortest on
    average. The last output is a class of its own.
    """
    place = np.r_[0, np.cumsum(np.sqrt(shares[:-1]))][:-1].astype(int)
    return np.r_[0, np.flatnonzero(np.diff(place)) + 1, len(shares) - 1, len(shares)]


def may_be_large(context: np.ndarray, vectors: np.ndarray) -> bool:
    """Whether some score, by the lengths of the vectors, may be too large or too small for a plain exponential."""
    longest = [np.einsum("ij,ij->i", rows, rows).max(initial=0) for rows in (context, vectors)]
    return not longest[0] * longest[1] < LARGE_SCORE ** 2


def log_choices(context: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-probability of the chosen one of ``vectors`` for each row of ``context``."""
    logs, step, large = np.empty(len(context), np.float32), max(1, SCORES // len(vectors)), may_be_large(context, vectors)
    for start in range(0, len(context), step):
        part = slice(start, start + step)
        scores = vectors @ context[part].T
        if large:
            scores -= scores.max(0)
        picked = scores[chosen[part], np.arange(scores.shape[1])]
        logs[part] = picked - np.log(np.exp(scores, out=scores).sum(0))
    return logs


def sums_by_row(rows: np.ndarray, values: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows``, and the sum of the ``values`` of each; ``place`` is scratch space with an entry for every row."""
    number, width = np.arange(len(rows)), values.shape[1]
    place[rows] = number
    chosen = place.take(rows)  # one of the places where the same row stands
    distinct = chosen == number
    group = (distinct.cumsum() - 1).take(chosen)
    sums = np.zeros(int(distinct.sum()) * width, values.dtype)
    np.add.at(sums, (group[:, None] * width + np.arange(width)).ravel(), values.ravel())
    return rows[distinct], sums.reshape(-1, width)


class LogBilinear:
    """Parameters in one matrix: vectors of the last word, of the one before, and of predicted words and classes with their biases."""

    def __init__(self, parameters: np.ndarray, starts: np.ndarray):
        self.all, self.starts, n = parameters, starts, starts[-1]
        self.last, self.before, self.target, self.classes = np.split(parameters, [n, 2 * n, 3 * n])
        self.class_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    @classmethod
    def start(cls, log_shares: np.ndarray) -> LogBilinear:
        n, shares = len(log_shares), np.exp(log_shares)
        starts = class_starts(shares)
        parameters = np.random.default_rng(0).normal(0, 0.1, (3 * n + len(starts) - 1, DIMENSIONS + 1))
        parameters[:2 * n, -1] = 1.0  # so that a product of vectors holds the bias
        parameters[2 * n:, -1] = np.r_[log_shares, np.log(np.add.reduceat(shares, starts[:-1]))]
        return cls(parameters.astype(np.float32), starts)

    def context(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        context = self.last.take(last, 0)
        context += self.before.take(before, 0)
        context[:, -1] = 1.0
        return context

    def class_changes(self, context: np.ndarray, came: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the likelihood of the classes that came changes with each context, and with each class."""
        to_context, to_classes = np.empty_like(context), np.zeros_like(self.classes)
        large, block = may_be_large(context, self.classes), max(1, SCORES // len(self.classes))
        for low in range(0, len(came), block):
            part = slice(low, low + block)
            errors = self.classes @ context[part].T
            if large:
                errors -= errors.max(0)
            total = np.exp(errors, out=errors).sum(0)
            errors[came[part], np.arange(len(total))] -= total  # what was expected less what came, times the total
            scale = (-1 / total)[:, None]
            np.multiply(errors.T @ self.classes, scale, out=to_context[part])
            to_classes += errors @ (context[part] * scale)
        return to_context, to_classes

    def train(self, outputs: np.ndarray, last: np.ndarray, before: np.ndarray, log_shares: np.ndarray, squares: np.ndarray,
              rng: np.random.Generator) -> None:
        """One pass: tell the words that came from words drawn by their shares, and predict the classes that came.

        The first is noise-contrastive estimation, whose cost doesn't depend on
        the number of words; classes are few enough for their exact likelihood.
        """
        order = rng.permutation(len(outputs))
        up_to, n, log_shares = np.exp(log_shares).cumsum(), len(log_shares), log_shares.astype(np.float32)
        log_noise = float(np.log(NOISE))  # a plain number leaves the arrays in single precision
        place = np.empty(len(self.all), np.int64)
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            word, a, b = outputs[rows], last[rows], before[rows]
            noise = np.minimum(up_to.searchsorted(rng.random(NOISE) * up_to[-1], side="right"), n - 1)
            context, target, others = self.context(a, b), self.target.take(word, 0), self.target.take(noise, 0)
            true = np.einsum("ij,ij->i", context, target) - log_shares[word] - log_noise
            false = context @ others.T
            false -= log_shares[noise] + log_noise
            pull, push = 1 / (1 + np.exp(true)), np.exp(np.negative(false, out=false), out=false)
            push += 1
            np.divide(-1, push, out=push)
            to_context, to_classes = self.class_changes(context, self.class_of[word])
            to_context += pull[:, None] * target
            to_context += push @ others
            to_context[:, -1] = 0.0
            touched = np.r_[a, b + n, word + 2 * n, noise + 2 * n, np.arange(3 * n, len(self.all))]
            change = np.concatenate([to_context, to_context, pull[:, None] * context, push.T @ context, to_classes])
            touched, change = sums_by_row(touched, change, place)
            sums = squares.take(touched, 0)
            sums += change * change
            squares[touched] = sums
            sums += 1e-8
            change /= np.sqrt(sums, out=sums)
            change *= RATE
            change += self.all.take(touched, 0)
            self.all[touched] = change

    def log_probabilities(self, outputs: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-probability of each output after its two words: of its class, and of itself within the class."""
        found, classes = np.empty(len(outputs)), self.class_of[outputs]
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes, np.arange(len(self.starts)), sorter=order)
        for number, (first, end) in enumerate(zip(self.starts, self.starts[1:])):
            for low in range(ends[number], ends[number + 1], SCORED_TOKENS):
                part = order[low:min(low + SCORED_TOKENS, ends[number + 1])]
                context = self.context(last[part], before[part])
                found[part] = log_choices(context, self.classes, classes[part])
                if end - first > 1:
                    found[part] += log_choices(context, self.target[first:end], outputs[part] - first)
        return found


def contexts(outputs: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token of texts that begin at ``starts``, the one before it and the one before that; ends stand before a text."""
    last = np.r_[end, outputs[:-1]]
    last[starts] = end
    before = np.r_[end, last[:-1]]
    before[starts] = end
    return last, before


def model_of(stored: Stored) -> tuple[LogBilinear, np.ndarray]:
    """The stored model, or an untrained one, and the squares of its changes; both may be changed."""
    log_shares = known_words(stored.words, stored.n_tokens, stored.n_words).log_shares()
    if stored.parameters is None:
        model = LogBilinear.start(log_shares)
        return model, np.ones_like(model.all)
    starts = class_starts(np.exp(log_shares))
    model = LogBilinear(np.empty((3 * len(log_shares) + len(starts) - 1, DIMENSIONS + 1), np.float32), starts)
    squares = np.empty_like(model.all)
    for blocks in stored_rows(stored.parameters, BLOCKS_READ):
        for block, values in zip(blocks["block"], blocks["values"]):
            rows = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
            model.all[rows], squares[rows] = np.hsplit(np.frombuffer(values, np.float32).reshape(-1, 2 * (DIMENSIONS + 1)), 2)
    return model, squares


@lru_cache(maxsize=1)
def finished_model(stored: Stored) -> LogBilinear:
    """The stored model for all scoring tasks of a worker."""
    return model_of(stored)[0]


def fit(texts: DataFrame, stored: Stored) -> Stored:
    """The model after every row of ``texts`` (``text``, ``round``) was learned from once.

    One task first learns from a small sample, since models that start apart
    can't be averaged. In each round one task for each core then trains on its
    own texts from the common parameters, and the results are averaged by
    tokens, block by block.
    """
    spark = texts.sparkSession

    def average(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(seen * np.frombuffer(values, np.float32).astype(float) for seen, values in zip(parts["seen"], parts["values"]))
        return pd.DataFrame({"block": parts["block"][:1], "values": [(total / parts["seen"].sum()).astype(np.float32).tobytes()]})

    def learned(part: DataFrame, start: Stored) -> Stored:
        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words, (model, squares), seen = known_words(start.words, start.n_tokens, start.n_words), model_of(start), 0
            end, log_shares = min(words.rank_of_end, words.n_outputs - 1), words.log_shares()
            rng = np.random.default_rng(0)
            for batch in portions(batches):
                tokens, starts = tokens_of(batch["text"])
                outputs = words.outputs(words.ranks(tokens))
                del tokens  # they take more memory than the numbers
                model.train(outputs, *contexts(outputs, starts, end), log_shares, squares, rng)
                seen += len(outputs)
            for block, row in enumerate(range(0, len(squares) if seen else 0, BLOCK_ROWS)):
                both = np.hstack([model.all[row:row + BLOCK_ROWS], squares[row:row + BLOCK_ROWS]])
                yield pd.DataFrame({"block": [block], "seen": [float(seen)], "values": [both.tobytes()]})

        path = new_work_dir(spark, "language-model")
        trained = part.select("text").coalesce(spark.sparkContext.defaultParallelism).mapInPandas(train, "block long, seen double, values binary")
        trained.groupBy("block").applyInPandas(average, "block long, values binary").write.parquet(path)
        return start if spark.read.parquet(path).isEmpty() else replace(start, parameters=path)

    stored = learned(texts.sample(min(1.0, WARM_UP_TOKENS / max(stored.n_tokens, 1)), seed=0).repartition(1), stored)
    for number in range(ROUNDS):
        stored = learned(texts.where(F.col("round") == number), stored)
    return stored


def score(docs: DataFrame, id_column: str, held_out: Column, text: str = "text") -> DataFrame:
    """Log10 probabilities of every text: ``score`` by the model and ``base_score`` by word counts alone.

    Both learn only from rows where ``held_out`` is not true. Also returns the
    id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training)
    and ``train_tokens``. A word seen ``c`` times among ``N`` tokens of ``V``
    words has probability ``(c + 0.5) / (N + 0.5 (V + 1))``; all unseen words
    count as one. Null and empty texts are a lone end token; repeated rows are
    scored alike; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text"),
                       F.pmod(F.xxhash64(F.col(id_column)), F.lit(ROUNDS)).alias("round"))
    training = rows.where(~F.col("held_out"))
    with small_batches(docs.sparkSession):
        counts = written(training.select("text").mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        stored = fit(training, frequent_words(counts))
    kind = docs.schema[id_column].dataType.simpleString()
    all_mass = np.log10(stored.n_tokens + 0.5 * (stored.n_words + 1))

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, model = known_words(stored.words, stored.n_tokens, stored.n_words), finished_model(stored)
        log_counts, others = np.log10(words.counts + 0.5), words.n_outputs - 1
        other_mass = np.log10(words.other_tokens + 0.5 * (words.other_words + 1))
        end = min(words.rank_of_end, others)
        for batch in portions(batches):
            tokens, starts = tokens_of(batch["text"])
            ranks = words.ranks(tokens)
            outputs, in_dictionary = words.outputs(ranks), ranks >= 0
            rare = np.flatnonzero(~in_dictionary)
            bounds = np.searchsorted(rare, np.r_[starts, len(tokens)])
            rare, n_tokens = [[tokens[i] for i in rare[low:high]] for low, high in zip(bounds, bounds[1:])], np.diff(starts, append=len(tokens))
            del tokens  # they take more memory than the numbers
            base = np.where(in_dictionary, log_counts[ranks], 0.0)
            logs = model.log_probabilities(outputs, *contexts(outputs, starts, end)) / np.log(10)
            logs += np.where(outputs == others, base - other_mass, 0.0)
            yield batch[["id", "held_out"]].assign(
                n_tokens=n_tokens, n_known=np.add.reduceat(in_dictionary & (words.counts[ranks] > 0), starts, dtype=np.int64),
                base=np.add.reduceat(base, starts), model=np.add.reduceat(logs, starts), rare=rare)

    scored = rows.select("id", "held_out", "text").mapInPandas(
        frequent, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<binary>")
    with small_batches(docs.sparkSession):
        scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(stored.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * F.lit(float(all_mass))).alias("base_score"), (F.col("model") + rare_log).alias("score"))
