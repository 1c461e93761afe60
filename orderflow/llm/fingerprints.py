"""Document fingerprints by one-permutation MinHash, in column expressions only.

Each five-word shingle is hashed once. The hash's top bits choose one of 128
bins, which keeps its smallest hash; an empty bin borrows from a full one. The
low-order bits of the bins are the fingerprint. Two fingerprints agree in a bin
with the probability of the shingle sets' likeness, or else by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS, LOW_BITS, SHINGLE = 7, 8, 5
BINS = 1 << BIN_BITS
VALUE_BITS = 64 - BIN_BITS
LARGEST = (1 << VALUE_BITS) - 1
#: One entry for each bin, larger than any hash there, in the order of signed numbers.
EMPTY_BINS = [(b << VALUE_BITS) + LARGEST for b in range(-BINS // 2, BINS // 2)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, VALUE_BITS)


def _is_empty(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(LARGEST)) == LARGEST


def shingle_hashes(text: Column) -> Column:
    """A hash of each run of five words; of all words if there are fewer."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))


def minhash(text: Column | str) -> Column:
    """Fingerprint of a string column: the low bits of each bin's smallest hash, as an array of small numbers.

    The sorted hashes hold each bin's smallest one first. An empty bin takes
    over the full bin that comes first in an order of its own, the same for all
    texts, so that equal sets still agree there. Null, empty and blank texts
    have one fingerprint, and equal texts always have equal ones.
    """
    text = F.col(text) if isinstance(text, str) else text
    ordered = F.sort_array(F.concat(shingle_hashes(text), F.array(*[F.lit(e).cast("long") for e in EMPTY_BINS])))
    smallest = _let(ordered, lambda s: F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))

    def densified(bins: Column) -> Column:
        def low_bits(hashed: Column, i: Column) -> Column:
            lent = F.array_min(F.transform(full_of(bins), lambda y: F.struct(F.xxhash64(i, _bin(y)).alias("turn"), y.alias("hash"))))
            kept = F.when(_is_empty(hashed), lent["hash"]).otherwise(hashed)
            return (kept.bitwiseAND(F.lit((1 << LOW_BITS) - 1)) - (1 << LOW_BITS - 1)).cast("tinyint")
        return F.transform(bins, low_bits)

    def full_of(bins: Column) -> Column:
        return F.filter(bins, lambda h: ~_is_empty(h))

    return _let(smallest, densified)


def packed(fingerprint: Column | str) -> Column:
    """The fingerprint as text: two hexadecimal digits for each bin."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lower(F.lpad(F.hex(v.cast("int") + (1 << LOW_BITS - 1)), 2, "0"))), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard likeness of two texts' shingle sets, from 0 to 1.

    Low-order bits also agree by chance, which the estimate corrects.
    """
    agreeing = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 2.0 ** -LOW_BITS
    return F.greatest((agreeing - chance) / (1 - chance), F.lit(0.0))
