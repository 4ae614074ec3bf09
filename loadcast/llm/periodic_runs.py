"""Find stretches of a text that repeat themselves periodically, and keep one period of each.

Internal pattern matching: every text is divided into blocks of 4, 8, 16, ... words. A run of a given period
contains a whole block that recurs one period later, so each block asks where it occurs next in its
neighbourhood. A wavelet tree over the suffix array answers that: it finds the least position from a given one
on in the stretch of the array that holds the block's occurrences. Occurrences close to each other form an
arithmetic progression, which gives all its candidate periods at once. Candidates are then extended in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.repeated_passages import BlockWords, kept_text
from loadcast.llm.words import U64, WORDS, list_array, map_text, mix

LEAST_LENGTH = 12  # words of a run
SMALLEST_BLOCK = 4
NOWHERE = np.iinfo(np.int64).max
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletTree:
    """Numbers below ``len(values)`` in a fixed order, by their binary digits from the highest on."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(1, self.n.bit_length()))):
            ones = (values >> shift & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -self.n % 64, bool)), bitorder="little").view(U64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((shift, packed, before, self.n - int(np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` digits of a level are 1."""
        word = at >> 6
        below = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return before[word] + np.bitwise_count(packed[word] & below)

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The least value of at least ``least`` at the places from ``low`` to ``high`` (exclusive), or NOWHERE."""
        smaller = np.zeros(len(low), np.int64)
        a, b, bound = low, high, np.minimum(least, self.n)
        for shift, packed, before, zeros in self.levels:
            ones_a, ones_b = self._ones(packed, before, a), self._ones(packed, before, b)
            one = (bound >> shift & 1).astype(bool)
            smaller += np.where(one, (b - ones_b) - (a - ones_a), 0)
            a, b = np.where(one, zeros + ones_a, a - ones_a), np.where(one, zeros + ones_b, b - ones_b)
        some = np.flatnonzero(smaller < high - low)
        a, b, rank, value = low[some], high[some], smaller[some], np.zeros(len(some), np.int64)
        for shift, packed, before, zeros in self.levels:
            ones_a, ones_b = self._ones(packed, before, a), self._ones(packed, before, b)
            left = (b - ones_b) - (a - ones_a)
            one = rank >= left
            rank -= np.where(one, left, 0)
            value += one.astype(np.int64) << shift
            a, b = np.where(one, zeros + ones_a, a - ones_a), np.where(one, zeros + ones_b, b - ones_b)
        found = np.full(len(low), NOWHERE)
        found[some] = value
        return found


def suffix_array(symbols: np.ndarray, block_starts) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The starts of all suffixes in sorted order, and where in it the recurring blocks of each size occur.

    The latter are tuples of block size, starts of blocks, and first and end place of their occurrences.
    ``block_starts`` gives the starts of the blocks of a size. Sorted lengths double in each round; only suffixes
    that still equal another one are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    rank = np.empty(n, np.int64)
    blocks, size = [], 1
    group = _group_starts(symbols[order])
    rank[order] = group
    place = np.arange(n)  # in the order, of those that are still equal to others
    while True:
        count = np.bincount(group, minlength=n)
        if size >= SMALLEST_BLOCK:
            at = block_starts(size)
            at = at[count[rank[at]] > 1]
            blocks.append((size, at, rank[at], rank[at] + count[rank[at]]))
        tied = count[group] > 1
        place, group = place[tied], group[tied]
        if not len(place):
            return order, blocks
        suffixes = order[place]
        beyond = suffixes + size
        then = np.where(beyond < n, rank[np.minimum(beyond, n - 1)] + 1, 0)
        key = group * (n + 1) + then
        by_key = np.argsort(key)
        order[place] = suffixes[by_key]
        group = place[_group_starts(key[by_key])]
        rank[order[place]] = group
        size *= 2


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values, the place of the first equal one."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)[np.cumsum(new) - 1] if len(values) else np.zeros(0, np.int64)


class Extensions:
    """How far two places of one text agree to their right and left, by hashes of 64 bits."""

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        self.begins, self.ends = begins, ends  # of the text that each word belongs to
        self.total = np.zeros(len(symbols) + 1, U64)
        self.powers = np.full(len(symbols) + 1, U64(WORDS.base))
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)
        np.cumsum(mix(symbols.astype(U64) + U64(1)) * self.powers[:-1], out=self.total[1:])

    def _reach(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        reach, shift = np.zeros(len(first), np.int64), self.powers[second - first]
        for digit in reversed(range(int(limit.max(initial=0)).bit_length())):
            more = reach + (1 << digit)
            some = np.flatnonzero(more <= limit)
            i, j, have, want = first[some], second[some], reach[some], more[some]
            a, b = (-want, -have) if back else (have, want)
            same = (self.total[i + b] - self.total[i + a]) * shift[some] == self.total[j + b] - self.total[j + a]
            reach[some[same]] = want[same]
        return reach

    def around(self, first: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``first`` and one period on in which words recur after ``period``."""
        second = first + period
        right = self._reach(first, second, self.ends[first] - second, back=False)
        left = self._reach(first, second, first - self.begins[first], back=True)
        return first - left, second + right


def _candidates(
    tree: WaveletTree, extensions: Extensions, size: int, at: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Places and possible periods of the runs that contain the given blocks.

    A run of period q repeats at least max(12 - q, q) words. That many contain a block of ``size`` words, which begin
    at every half block, if they are at least 1.5 * size - 1; so each size covers the periods up to twice that number.
    """
    smallest = size == SMALLEST_BLOCK
    nearest, farthest = 1 if smallest else 3 * size // 2 - 1, 3 * size - 2
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(block: np.ndarray, period: np.ndarray) -> None:
        fits = (period >= nearest) & (period <= farthest) & (block + period + size <= extensions.ends[block])
        places.append(block[fits])
        periods.append(period[fits])

    found = tree.successor(low, high, at + nearest)
    while True:
        here = found <= at + farthest
        at, low, high, found = at[here], low[here], high[here], found[here]
        if not len(at):
            return np.concatenate(places), np.concatenate(periods)
        following = tree.successor(low, high, found + 1)
        step = following - found
        dense = step <= size // 2
        add(at[~dense], (found - at)[~dense])
        # Occurrences at most half a block apart continue at that distance to the end of a periodic stretch.
        block, first, step = at[dense], found[dense], step[dense]
        begin, end = extensions.around(block, step)
        other_begin, other_end = extensions.around(first, step)
        last = first + (other_end - size - first) // step * step
        same = (begin == other_begin) & (end == other_end)
        if smallest:
            add(block[same], (first - block)[same])
        # Ends of the two stretches may correspond. Otherwise a run ends where they do, so it must be long enough for that.
        block, first, step, begin, end, other_begin, other_end, until = (
            x[~same] for x in (block, first, step, begin, end, other_begin, other_end, last)
        )
        add(block, other_begin - begin)
        add(block, other_end - end)
        longest = np.minimum.reduce([end - begin, (other_end - begin) // 2, other_end - other_begin, until - block])
        longest = np.minimum(longest, farthest)
        terms = np.where(end >= other_begin, (longest - (first - block)) // step + 1, 0).clip(0)
        term = np.arange(terms.sum()) - np.repeat(np.cumsum(terms) - terms, terms)
        add(np.repeat(block, terms), np.repeat(first - block, terms) + term * np.repeat(step, terms))
        if dense.any():
            following[dense] = tree.successor(low[dense], high[dense], last + 1)
        found = following


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs of several texts, sorted; ``first``: where the texts' words begin in ``hashes``."""
    none = np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    symbols = mix(hashes + mix(row.astype(U64)))  # words of different texts differ
    # A run repeats at least six words in a row, so texts without such a repetition have none.
    half = LEAST_LENGTH // 2
    windows = WORDS.windows(symbols, half)
    by_value = np.argsort(windows)
    again = np.flatnonzero(windows[by_value[1:]] == windows[by_value[:-1]])
    held = np.zeros(len(first) - 1, bool)
    held[row[by_value[again]]] = True
    if not held.any():
        return none, none, none
    where = np.flatnonzero(held[row])
    sizes = np.diff(first)[held]
    ends = np.repeat(np.cumsum(sizes), sizes)
    begins = ends - np.repeat(sizes, sizes)
    symbols = np.unique(symbols[where], return_inverse=True)[1]

    def block_starts(size: int) -> np.ndarray:
        at = np.arange(0, len(symbols), size // 2)
        return at[at + size + 1 <= ends[at]]

    order, blocks = suffix_array(symbols, block_starts)
    tree, extensions = WaveletTree(order), Extensions(symbols, begins, ends)
    runs = []
    for size, at, low, high in blocks:
        place, period = _candidates(tree, extensions, size, at, low, high) if len(at) else (none, none)
        if len(place):
            start, end = extensions.around(place, period)
            whole = end - start >= np.maximum(LEAST_LENGTH, 2 * period)
            runs.append(np.unique(np.stack([start[whole], end[whole], period[whole]]), axis=1))
    if not runs:
        return none, none, none
    start, end, period = np.concatenate(runs, axis=1)
    by_start = np.lexsort((period, end, start))
    start, end, period = start[by_start], end[by_start], period[by_start]
    least = np.ones(len(start), bool)  # a stretch with one period has its multiples too
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    by_start = np.lexsort((period, start))
    start, end, period = start[by_start], end[by_start], period[by_start]
    return where[start], where[end - 1] + 1, period


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed_text``.

    A run is a stretch of at least 12 words in which each word equals the one a ``period`` before, for the smallest
    such period, at least two periods long and not part of a longer one. ``runs`` holds word number, length and
    period of each, by start and period. ``collapsed_text`` has the words outside runs and the first period of each
    run, unless another run drops it, with single spaces. Words are runs of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return. Null and empty texts have no words and no runs. Each row is judged
    on its own, repeated or not. Existing columns with the new names are replaced.
    """

    def run(texts: pa.Array) -> list:
        words = BlockWords(texts)
        start, end, period = find_runs(words.hashes, words.first)
        row = np.searchsorted(words.first, start, "right") - 1
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        columns = [pa.array(x, pa.int64()) for x in (start - words.first[row], end - start, period)]
        found = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        return [
            pa.array(np.diff(words.first), pa.int64()),
            list_array(found, np.bincount(row, minlength=len(texts))),
            kept_text(words, np.cumsum(edges)[:-1] > 0),
        ]

    return map_text(docs, run, f"n_words bigint, {RUNS}, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, for each row of ``docs``."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # The longest run; of equally long ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
