"""Periodic runs: stretches of words that repeat themselves, found in linear-logarithmic time.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that holds q at least three times and that no neighbouring word
extends. A suffix automaton holds every stretch of a text once; its suffix links
lead from each prefix to all stretches that end there. Appending a word exposes
that path, as a link-cut tree does: the path falls into segments that last ended
at the same earlier word, and afterwards all of it ends at the new one. A segment
whose longest stretch is no shorter than the distance between the two ends is a
square, and with its whole length a run.

Most words of ordinary text are in no run. Every run repeats many of its groups
of four words in a row, so only the surroundings of such places go through the
automaton; that leaves no run out.

A null or empty text has no words and no runs. Equal texts have equal runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 24  # of a run
LEAST_REPEATS = 3  # of its period; the search relies on three at least
GROUP = 4  # words in a row that are looked up to find repeating places
BATCH_WORDS = 500_000  # words of which a task keeps numbers at a time, and the longest text above that
RUN = "struct<start:long,length:long,period:long>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Per state its longest stretch and its suffix link, and the state of every prefix; state 1 is the empty stretch."""
    moves, longest, link = [{}, {}], [0, 0], [0, 0]
    last, prefixes = 1, []
    for word in words:
        state, at = len(moves), last
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        while at and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at:
            target = moves[at][word]
            if longest[target] > longest[at] + 1:  # only its shorter stretches end here, too
                shorter = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = shorter
                while at and moves[at].get(word) == target:
                    moves[at][word] = shorter
                    at = link[at]
                target = shorter
            link[state] = target
        last = state
        prefixes.append(state)
    return longest, link, prefixes


class EndingPaths:
    """The paths of suffix links, each kept as a splay tree of the states that last ended at one word."""

    def __init__(self, link: list[int]):
        self.up = list(link)  # parent in the splay tree, or for its top the state above the path
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.end = [-1] * len(link)  # of the whole path, at its top

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        above = up[parent]
        if left[above] == parent:
            left[above] = x
        elif right[above] == parent:
            right[above] = x
        if left[parent] == x:
            inner = left[parent] = right[x]
            right[x] = parent
        else:
            inner = right[parent] = left[x]
            left[x] = parent
        if inner:
            up[inner] = parent
        up[parent], up[x] = x, above
        self.end[x] = self.end[parent]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            parent = up[x]
            if left[parent] != x and right[parent] != x:
                return
            above = up[parent]
            if left[above] == parent or right[above] == parent:
                self._rotate(parent if (left[above] == parent) == (left[parent] == x) else x)
            self._rotate(x)

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Let the whole path up from ``state`` end at ``end``; yields the last end and the longest state of each segment before."""
        below = 0
        while state:
            self._splay(state)
            yield self.end[state], state
            cut = self.right[state]
            if cut:
                self.end[cut] = self.end[state]
            self.right[state] = below
            below, state = state, self.up[state]
        self.end[below] = end


def runs_within(words: list[int], start: int, stop: int, least_words: int = LEAST_WORDS) -> set[tuple[int, int, int]]:
    """Runs of ``words`` that have at least ``LEAST_REPEATS`` periods between ``start`` and ``stop``, as (start, length, period)."""
    part = words[start:stop]
    longest, link, prefixes = suffix_automaton(part)
    paths, found = EndingPaths(link), set()
    for end, state in enumerate(prefixes):
        for earlier, segment in paths.access(state, end):
            period = end - earlier
            if earlier < 0 or longest[segment] < (LEAST_REPEATS - 1) * period:
                continue
            if end + 1 < len(part) and part[end + 1] == part[end + 1 - period]:
                continue  # goes on
            first, last = start + end - longest[segment] - period + 1, start + end
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                last += 1
            if last - first + 1 >= least_words:
                found.add((first, last - first + 1, period))
    return found


def repeating_places(words: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Parts of a word sequence that together hold every run and a word on either side of it."""
    in_row = least_words - least_words // LEAST_REPEATS - GROUP + 1  # groups that a shortest run repeats
    if in_row < 1:
        raise ValueError("runs of fewer than 6 words may not repeat a whole group of words")
    if len(words) < least_words:
        return []
    pairs = np.unique(words[:-1] * (words.max() + 1) + words[1:], return_inverse=True)[1].astype(np.int64)
    groups = pairs[:-2] * (pairs.max() + 1) + pairs[2:]
    seen = np.ones(len(groups) + 2, np.int8)
    seen[np.unique(groups, return_index=True)[1] + 1] = 0
    seen[0] = seen[-1] = 0
    change = np.diff(seen)
    starts, stops = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    wide = stops - starts >= in_row
    # A run repeats its length less a period and a group in a row: its first period is at most half as long.
    return [(max(0, a - (b - a + GROUP) // 2 - 1), min(len(words), b + GROUP)) for a, b in zip(starts[wide].tolist(), stops[wide].tolist())]


def runs_of_batch(texts: list[list[bytes]], least_words: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as words, by start and then period."""
    number, ids = count(), []
    bounds = [0]
    for words in texts:  # words of different texts get different numbers
        ids.extend(map(defaultdict(number.__next__).__getitem__, words))
        bounds.append(len(ids))
    found: dict[int, set] = defaultdict(set)
    places = repeating_places(np.array(ids, np.int64), least_words)
    owners = np.searchsorted(bounds, [b - GROUP for _, b in places], side="right") - 1
    for owner, (a, b) in zip(owners.tolist(), places):
        first, last = bounds[owner], bounds[owner + 1]
        words = ids[first:last]
        found[owner] |= runs_within(words, max(a - first, 0), min(b, last) - first, least_words)
    return [sorted(found[i], key=lambda run: (run[0], run[2])) if i in found else [] for i in range(len(texts))]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are in no run after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _described(texts: list[list[bytes]]) -> pd.DataFrame:
    runs = runs_of_batch(texts)
    kept = [b" ".join(without_repeats(w, r) if r else w).decode() for w, r in zip(texts, runs)]
    return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs], "collapsed": kept})


def _word_runs(texts: pd.Series) -> pd.DataFrame:
    done, waiting, words = [], [], 0
    for text in texts:
        waiting.append((text or "").encode().split())
        words += len(waiting[-1])
        if words >= BATCH_WORDS:
            done.append(_described(waiting))
            waiting, words = [], 0
    return pd.concat([*done, _described(waiting)], ignore_index=True)


def word_runs(text: Column | str) -> Column:
    """``runs`` of a text's words (start from 0, length, period) and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space; the collapsed text joins them by
    single spaces. A null or empty text gives no runs and an empty text.
    """
    return F.pandas_udf(_word_runs, f"runs array<{RUN}>, collapsed string")(text)


def most_repeated(runs: Column | str) -> Column:
    """The run with the most periods, the first of equal ones; null without runs."""
    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(RUN), better)
