"""Quality rules: fixed limits, then robust outliers among documents of a kind.

Each document gets counts over its whole text. Two fixed rules reject texts
that are too short or repeat themselves. The others are compared with their
kind (same language and source): a minimum-covariance-determinant estimate
gives the centre and spread of the kind's regular documents, and a document is
rejected when its Mahalanobis distance from that centre is too large.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.tables import written

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
COUNT_TYPE = ", ".join(f"{name} long" for name in COUNTS)

FEATURES = (
    "word_length",     # log of the mean characters of a word
    "symbol_share",    # symbols for each word
    "dup_line_share",  # lines that equal an earlier one
    "repeat_share",    # words in repeated three-word windows
)
PASSAGE = 10          # repeated words come in passages of about so many
FINEST_WORDS = 1000   # longer texts aren't measured more finely than one of so many words
FINEST_LINES = 100
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one whole text; words are runs of anything but ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def chi2_cdf(x: float, dof: int) -> float:
    """Chi-squared distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dof // 2))


def chi2_quantile(p: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_cdf(middle, dof) < p else (low, middle)
    return high


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbol_share": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
    }


def _noise() -> Column:
    """Variances of the features that chance alone may cause in a text of this length.

    A share of ``n`` parts has a standard error of at most ``0.5 / sqrt(n)``,
    and so has the mean word length if words vary by half of it.
    """
    words = F.least(F.greatest("n_words", F.lit(1)), F.lit(FINEST_WORDS))
    lines = F.least(F.greatest("n_lines", F.lit(1)), F.lit(FINEST_LINES))
    return F.array(*[F.lit(0.25) / parts for parts in (words, words, lines, words / PASSAGE)])


def distances(off: pd.Series, covariance: pd.Series, noise: pd.Series) -> pd.Series:
    """Squared Mahalanobis distances, with each text's noise added to the covariance of its kind."""
    if off.empty:
        return pd.Series(dtype=float)
    off, noise = np.stack(off.to_list()), np.stack(noise.to_list())
    matrices = np.stack(covariance.to_list()).reshape(-1, len(FEATURES), len(FEATURES)) + noise[:, :, None] * np.eye(len(FEATURES))
    return pd.Series((off * np.linalg.solve(matrices, off[:, :, None])[:, :, 0]).sum(1))


def _distance() -> Column:
    """Squared distance of the feature columns from ``centre``; null without a centre."""
    k = len(FEATURES)
    off = F.array(*[F.coalesce(F.col(n) - F.col("centre")[i], F.lit(0.0)) for i, n in enumerate(FEATURES)])
    covariance = F.coalesce("covariance", F.array_repeat(F.lit(0.0), k * k))
    return F.when(F.col("centre").isNotNull(), F.pandas_udf(distances, "double")(off, covariance, "noise"))


def _estimate(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and covariance of each kind's rows."""
    return rows.groupBy("kind").agg(
        F.array(*[F.avg(n) for n in FEATURES]).alias("centre"),
        F.array(*[F.covar_pop(a, b) * scale for a in FEATURES for b in FEATURES]).alias("covariance"))


def with_kind(rows: DataFrame, min_rows: int) -> DataFrame:
    """Add ``kind``: language and source, or the language alone, or everything, whichever first has ``min_rows``."""
    levels = [F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("{}")]
    rows = rows.withColumn("kind", levels[0])
    for wider in levels[1:]:
        small = (rows.groupBy("kind").agg(F.count(F.lit(1)).alias("in_kind")).where(F.col("in_kind") < min_rows)
                 .select("kind", F.lit(True).alias("small")))
        rows = rows.join(small, "kind", "left").withColumn("kind", F.when(F.col("small"), wider).otherwise(F.col("kind"))
                                                           ).drop("small")
    return rows


def fit_kinds(rows: DataFrame, regular_share: float = 0.75, steps: int = 5) -> DataFrame:
    """Minimum-covariance-determinant estimates: ``(kind, centre, covariance)``.

    ``rows`` has ``kind``, ``noise`` and the feature columns. The start is each kind's
    medians and quartile ranges. A concentration step keeps the share of rows
    nearest to the current centre and estimates again from those, which never
    raises the covariance determinant; a last step takes every row that the
    result calls regular. All rows of a kind take part in each step, as sums
    and sketches combined before they are shuffled.
    """
    names, dof = FEATURES, len(FEATURES)
    quartiles = rows.groupBy("kind").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names])
    spread = [F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) for n in names]
    model = quartiles.select(
        "kind", F.array(*[F.col(n)[1] for n in names]).alias("centre"),
        F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(dof) for j in range(dof)]).alias("covariance"))
    cut = chi2_quantile(regular_share, dof)
    truncated = regular_share / chi2_cdf(cut, dof + 2)  # a truncated normal sample looks this much too narrow
    for _ in range(steps):
        model = written(model, "quality-model")
        placed = rows.join(model, "kind").withColumn("distance", _distance())
        limit = placed.groupBy("kind").agg(F.percentile_approx("distance", regular_share).alias("limit"))
        model = _estimate(placed.join(limit, "kind").where(F.col("distance") <= F.col("limit")), truncated)
    model = written(model, "quality-model")
    regular = rows.join(model, "kind").where(_distance() <= chi2_quantile(0.975, dof))
    return written(_estimate(regular, 1.0), "quality-model")


def assess(docs: DataFrame, carry: list[str], text: str = "text", outlier_p: float = 1e-6,
           min_rows: int = 100, result: str = "quality") -> DataFrame:
    """``carry`` columns of every document, and ``result``: its counts and verdict.

    ``docs`` has ``text``, ``lang`` and ``source``. ``result`` is a struct of the
    ``COUNTS``, ``base_failed`` (under 50 words, or over half of them repeated),
    ``distance`` and ``kept``; it replaces a carried column of that name. A
    document is an outlier if a regular one of its kind lies as far off with a
    probability below ``outlier_p``. Every source is judged around its own
    medians; one under ``min_rows`` documents shares the spread of its
    language's small sources, and small languages share theirs.

    A null text counts as empty and fails; null languages and sources are kinds
    of their own; equal rows get equal verdicts; an empty table gives none.
    """
    carried = [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carry)]
    counted = docs.select(*carried, F.col("lang").alias("lang"), F.col("source").alias("source"),
                          F.pandas_udf(count_texts, COUNT_TYPE)(text).alias("counts"))
    rows = counted.select("*", "counts.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = written(rows.drop("counts").withColumns({**_features(), "noise": _noise(), "base_failed": base_failed}), "quality-counts")
    judged = rows.where(~F.col("base_failed")).select("lang", "source", "noise", *FEATURES)
    medians = F.array(*[F.percentile_approx(n, 0.5) for n in FEATURES])
    own = written(judged.groupBy(F.col("lang").alias("own_lang"), F.col("source").alias("own_source")).agg(medians.alias("own")), "quality-centres")
    same_source = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    off_own = [(F.col(n) - F.col("own")[i]).alias(n) for i, n in enumerate(FEATURES)]
    fitted_on = written(with_kind(judged.join(own, same_source).select("lang", "source", "noise", *off_own), min_rows), "quality-features")
    model = fit_kinds(fitted_on)
    kinds = fitted_on.select("lang", "source", "kind").distinct().join(model, "kind").join(own, same_source)
    kinds = written(kinds.select("own_lang", "own_source", F.zip_with("centre", "own", lambda c, o: c + o).alias("centre"), "covariance"), "quality-kinds")
    placed = rows.join(kinds, same_source, "left").withColumn("distance", _distance())
    usual = F.coalesce(F.col("distance") <= chi2_quantile(1 - outlier_p, len(FEATURES)), F.lit(True))
    verdict = F.struct(*COUNTS, "base_failed", "distance", (~F.col("base_failed") & usual).alias("kept"))
    return placed.select(*[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry) if c != result],
                         verdict.alias(result))
