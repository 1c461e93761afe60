"""Mixing sources to target weights.

Each source's share of the tokens is raised to one exponent between 0 (all
sources alike) and 1 (as they are). The exponent is the one that meets a target
entropy, or else the most even one under which no source is repeated too often.
A source is then used in passes. Each pass visits its blocks of documents in
another order, and the last one stops where the source's token budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.packing import n_tokens
from orderflow.llm.tables import written

BLOCK_BITS, LEVELS = 12, 3                 # a position has 12 bits for the block and 24 for the place inside it
POSITIONS = 1 << BLOCK_BITS * LEVELS
GRID = 16                                  # parts into which a search step divides the exponent's range


def source_weights(shares: DataFrame, target_entropy: float | None, repetition_limit: float) -> DataFrame:
    """``(source, tokens, repeats)``: how often to go through each source of ``shares(source, tokens)``.

    Every source is used whole at least once, so the total follows from the
    exponent. All candidates of a search step are compared in one pass over the
    sources, of which only sums and extremes reach the driver.
    """
    total = shares.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(6):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        power = F.pow(share, F.col("exponent"))
        scores = (shares.withColumn("exponent", F.explode(F.array(*map(F.lit, grid)))).groupBy("exponent")
                  .agg(F.sum(power).alias("z"), F.sum(power * F.log(share)).alias("s"),
                       (F.max(power / share) / F.min(power / share)).alias("repetition")))
        met = (F.log("z") - F.col("exponent") * F.col("s") / F.col("z") <= target_entropy) if target_entropy is not None \
            else F.col("repetition") <= repetition_limit
        first = scores.agg(F.min(F.when(met, F.col("exponent")))).first()[0]
        high = high if first is None else first
        low = max([low, *(x for x in grid if x < high)])
    boost = F.pow(share, F.lit(high - 1))
    least = shares.agg(F.min(boost)).first()[0]
    return shares.select("source", "tokens", F.round(boost / F.lit(least), 9).alias("repeats"))


def _position(key: Column, visit: Column) -> Column:
    """Place of a document in a pass: its block by that pass's permutation of blocks, then a fresh order inside."""
    blocks = 1 << BLOCK_BITS
    step, start = F.pmod(F.xxhash64(visit), F.lit(blocks)).bitwiseOR(F.lit(1)), F.pmod(F.xxhash64(visit, F.lit("start")), F.lit(blocks))
    block = F.pmod(F.pmod(key, F.lit(blocks)) * step + start, F.lit(blocks))
    return block * (POSITIONS // blocks) + F.pmod(F.xxhash64(key, visit), F.lit(POSITIONS // blocks))


def budget_ends(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, repeats, end)``: the position at which each source's last, partial pass stops.

    Token sums are taken by blocks, then inside the block that crosses the
    budget, and so on, so that no step orders more than 4096 sums of a source.
    """
    full = F.floor("repeats")
    ends = weights.select("source", "repeats", ((F.col("repeats") - full) * F.col("tokens")).alias("budget"),
                          F.lit(0).cast("long").alias("end"))
    for level in reversed(range(LEVELS)):
        width = 1 << BLOCK_BITS * level
        placed = rows.join(_as_key(ends), F.col("source").eqNullSafe(F.col("in_source"))).withColumn("position", _position(F.col("key"), full))
        inside = placed.where((F.col("position") >= F.col("end")) & (F.col("position") < F.col("end") + (width << BLOCK_BITS)))
        sums = inside.groupBy("source", F.floor(F.col("position") / width).alias("slot")).agg(F.sum("tokens").alias("tokens"))
        so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("slot"))
        kept = (sums.withColumn("so_far", so_far).join(_as_key(ends), F.col("source").eqNullSafe(F.col("in_source")))
                .groupBy("source", "repeats", "budget", "end")
                .agg(F.min(F.when(F.col("so_far") > F.col("budget"), F.col("slot"))).alias("crossed"),
                     F.max(F.when(F.col("so_far") <= F.col("budget"), F.col("so_far"))).alias("spent")))
        ends = written(kept.select("source", "repeats", (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
                                   F.coalesce(F.col("crossed") * width, F.col("end") + (width << BLOCK_BITS)).alias("end")), "mix-ends")
    return ends.select("source", "repeats", "end")


def _as_key(ends: DataFrame) -> DataFrame:
    return ends.withColumnRenamed("source", "in_source")


def mix(docs: DataFrame, id_column: str, tokenizer_file: str, source: str = "source", text: str = "text",
        target_entropy: float | None = None, repetition_limit: float = 2.0, result: str = "mix") -> DataFrame:
    """Documents as often as the mix uses them, with a struct ``result`` of ``visit``, ``due`` and ``repeats``.

    ``visit`` numbers the passes over the source from 0, and ``due`` from 0 to 1
    is the document's place in the whole mix: in its order, any stretch holds
    the sources in their weights. ``target_entropy`` is in nats over sources.

    Tokens are those of a tokenizer's vocabulary file. Documents without tokens
    are used in every full pass. A null source is a source like others; repeated
    rows are used alike; only a column named like ``result`` is replaced; an
    empty table gives no rows.
    """
    key = F.xxhash64(F.col(id_column), F.lit("mix"))
    counted = docs.select(F.col(source).alias("source"), key.alias("key"), n_tokens(text, tokenizer_file).alias("tokens"))
    rows = written(counted, "mix-tokens")
    shares = written(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-shares")
    ends = budget_ends(rows, source_weights(shares.where("tokens > 0"), target_entropy, repetition_limit))
    repeats = F.coalesce("repeats", F.lit(1.0))
    full = F.floor(repeats)
    last = F.when(_position(F.col("key"), full) < F.col("end"), full).otherwise(full - 1)
    visits = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda visit: F.struct(
        visit.alias("visit"), ((visit + _position(F.col("key"), visit) / POSITIONS) / repeats).alias("due"), repeats.alias("repeats")))
    columns = [c for c in docs.columns if c != result]
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"), F.col(source).alias("source"), key.alias("key"))
    return (whole.join(_as_key(ends), F.col("source").eqNullSafe(F.col("in_source")), "left")
            .select(*[F.col(f"row.`{c}`") for c in columns], F.explode(visits).alias(result)))
