"""Find and remove passages of benchmark items in documents.

A generalised suffix automaton holds every run of words of the items. Each task streams its
documents' words through it and tracks the longest match that ends at each word. Wherever the match
contains a whole window of an item (ten consecutive words, or a shorter item as a whole), those words
are contaminated. Documents never move: the automaton goes to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.words import LETTER_OR_DIGIT, LOWER, find_words, map_text, text_slices

# Benchmark text held by one automaton; a larger benchmark is matched in several passes.
AUTOMATON_CHARS = 1_000_000


class SuffixAutomaton:
    """All substrings of several sequences of integers; each state has transitions, a suffix link and a length."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(moves)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, p: int, c: int, q: int) -> int:
        """A copy of state ``q`` for the shorter strings that reach it from ``p``."""
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = copy
            p = self.link[p]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for c in sequence:
            p = last
            known = self.next[p].get(c)
            if known is not None:
                last = known if self.length[known] == self.length[p] + 1 else self._split(p, c, known)
                continue
            last = self._state(self.length[p] + 1, {}, 0)
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = last
                p = self.link[p]
            if p >= 0:
                q = self.next[p][c]
                self.link[last] = q if self.length[q] == self.length[p] + 1 else self._split(p, c, q)

    def step(self, state: int, matched: int, c: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``c``."""
        while state and c not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        to = self.next[state].get(c)
        return (0, 0) if to is None else (to, matched + 1)


class BenchmarkIndex:
    """The automaton of some items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        parts = [find_words(data, at, LETTER_OR_DIGIT, LOWER) for _, _, data, at in text_slices(texts)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *[p[2] for p in parts]]))
        words = [np.searchsorted(self.vocabulary, h[a:b]) for _, _, h, at in parts for a, b in zip(at, at[1:], strict=False)]
        self.window = window
        self.automaton = SuffixAutomaton()
        for w in words:
            self.automaton.add(w.tolist())
        pairs = [w[:-1] * len(self.vocabulary) + w[1:] for w in words if len(w) > 1]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.shortest = min((min(window, len(w)) for w in words if len(w)), default=0)
        self.ends: dict[tuple[int, int], set[str]] = {}
        for (item, _), w in zip(items, words, strict=True):
            size, state, matched = min(window, len(w)), 0, 0
            for c in w.tolist():
                state, matched = self.automaton.step(state, matched, c)
                state, matched = self._shorten(state, min(matched, size))
                if matched == size:
                    self.ends.setdefault((state, size), set()).add(item)
        self.sizes = sorted({size for _, size in self.ends}, reverse=True)
        self.seen: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}

    def _shorten(self, state: int, matched: int) -> tuple[int, int]:
        while state and self.automaton.length[self.automaton.link[state]] >= matched:
            state = self.automaton.link[state]
        return state, matched

    def windows_at(self, state: int, matched: int) -> tuple[int, frozenset[str]]:
        """Length of the longest window that ends here, 0 if none, and the items of all such windows."""
        key = (state, min(matched, self.window))
        if key not in self.seen:
            longest, items = 0, set()
            for size in self.sizes:
                if size <= key[1]:
                    state, _ = self._shorten(state, size)
                    if found := self.ends.get((state, size)):
                        longest = longest or size
                        items |= found
            self.seen[key] = (longest, frozenset(items))
        return self.seen[key]

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(first word, end word, items) of each window that ends at some word, in order of its end."""
        if not len(hashes) or not self.shortest:
            return
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        # Two neighbours that no item has side by side end every match, so only chains of known pairs
        # at least as long as the shortest window go through the automaton.
        both = np.flatnonzero(known[:-1] & known[1:])
        pair = at[both] * len(self.vocabulary) + at[both + 1]
        linked = np.zeros(len(hashes) + 1, bool)  # linked[i]: word i continues word i - 1
        if len(self.pairs):
            linked[both[self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair] + 1] = True
        linked[first] = False
        starts = np.flatnonzero(known & ~linked[:-1])
        ends = np.flatnonzero(known & ~linked[1:]) + 1
        long = ends - starts >= self.shortest
        step, windows_at = self.automaton.step, self.windows_at
        for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            state = matched = 0
            for i, c in enumerate(at[a:b].tolist(), a + 1):
                state, matched = step(state, matched, c)
                size, items = windows_at(state, matched)
                if size:
                    yield i - size, i, items


def _add_run(runs: list[list[int]], a: int, b: int) -> None:
    """Add words a to b, which end last of all so far or lie inside, to runs that neither overlap nor touch."""
    while runs and a <= runs[-1][1]:
        start, end = runs.pop()
        a, b = min(a, start), max(b, end)
    runs.append([a, b])


def _kernel(held, cut: bool):
    """What map_text runs: word count, hit words as (start, end) pairs, items, and, if asked, the text without them."""

    def run(texts: pa.Array, spans_before: pa.Array | None = None, items_before: pa.Array | None = None) -> list:
        index: BenchmarkIndex = held.value
        earlier = list(zip(spans_before.to_pylist(), items_before.to_pylist(), strict=True)) if spans_before else None
        counts, spans, items, clean = [], [], [], []
        for _, _, data, offsets in text_slices(texts):
            starts, ends, hashes, first = find_words(data, offsets, LETTER_OR_DIGIT, LOWER)
            by_doc: dict[int, tuple[list[list[int]], set[str]]] = {}
            for a, b, found in index.hits(hashes, first):
                runs, names = by_doc.setdefault(int(np.searchsorted(first, a, "right")) - 1, ([], set()))
                _add_run(runs, a, b)
                names |= found
            counts.append(np.diff(first))
            for doc in range(len(offsets) - 1):
                runs, names = by_doc.get(doc, ((), ()))
                if earlier:
                    old, old_names = earlier[len(spans)]
                    both = sorted([*runs, *([x["start"] + int(first[doc]), x["end"] + int(first[doc])] for x in old)])
                    runs, names = [], {*names, *old_names}
                    for a, b in both:
                        _add_run(runs, a, b)
                spans.append([{"start": a - int(first[doc]), "end": b - int(first[doc])} for a, b in runs])
                items.append(sorted(names))
                if cut:
                    cuts = [int(offsets[doc]), *[int(x) for a, b in runs for x in (starts[a], ends[b - 1])], int(offsets[doc + 1])]
                    left = b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True)) if runs else None
                    clean.append(left)
        made = [pa.array(np.concatenate(counts), pa.int64()), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))]
        if not cut:
            return made
        touched = pa.array([c is not None for c in clean])
        return [*made, pc.if_else(touched, pa.array(clean, pa.binary()).cast(pa.string()), texts) if any(c is not None for c in clean) else texts]

    return run


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word positions, end exclusive) and ``hit_items``.

    With ``cut``, the hit words, and what lies between them, are taken out of ``text``.

    ``benchmark`` has ``item_id`` and ``text``. Words are digits, lower-cased letters and all characters
    beyond ASCII. Null and empty texts have no words and no hits; so has everything if the benchmark is
    empty. Existing columns with these names are replaced; repeated rows each get their result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // AUTOMATON_CHARS
    added = "n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>, hit_items array<string>"
    for k in range(passes):
        # Each pass holds a bounded part of the items and adds to what the passes before it found.
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        held = spark.sparkContext.broadcast(BenchmarkIndex([(r.item_id, r.text) for r in part], window))
        last = cut and k == passes - 1
        docs = map_text(
            docs,
            _kernel(held, last),
            added + (", text string" if last else ""),
            also=("hit_spans", "hit_items") if k else (),
        )
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, and without the documents that consist of them.

    Every passage of ``window`` or more benchmark words is cut from the text; a document of whose words
    more than the share ``max_coverage`` are hit is left out. Columns stay as they are.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    # The other columns travel in one, so that none clashes with a new one; the text goes to the worker and back once.
    matched = match_benchmark(docs.select(F.struct(*others).alias("_row"), "text"), benchmark, window, cut=True)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = matched.where(hit <= max_coverage * F.col("n_words"))
    return kept.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    matched = match_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return matched.select(
        "doc_id",
        "n_words",
        F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
        "hit_items",
    )
