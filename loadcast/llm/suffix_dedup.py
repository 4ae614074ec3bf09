"""Remove byte strings of a given length that occur earlier in the corpus, by suffix arrays.

Every window of 100 bytes is dealt out by its anchor, the 32 bytes in it with the least hash, so that equal
windows meet in one shard wherever they stand. Stretches whose anchor is unique in the corpus end there. Those whose
anchor is too common for one shard, such as a footer, are cut into single windows, each dealt out by its own hash. Each shard builds a suffix array over the stretches in two stages: only suffixes smaller than their
successors are sorted directly, all others follow by scanning the buckets in order. Neighbours with a common
prefix of 100 bytes are equal windows, of which the earliest stays.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm import blocks as B
from loadcast.llm.repeated_passages import _answered
from loadcast.llm.words import BYTE_VALUES, BYTES, U64, WORDS_AGAIN, mix, text_slices

ANCHOR = 32
# Sorting and marking need some dozens of bytes of memory for each byte of text, so tasks get less of it at a time.
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 2 << 20
STEP_BYTES = 1 << 18
PART_BYTES = 1 << 18


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


class Stretches:
    """A block's text as stretches of window starts that share an anchor.

    ``at`` and ``count``: first start and number of starts of each stretch; ``key``: hash of its anchor.
    """

    def __init__(self, texts: pa.Array, window: int):
        parts, self.data, self.offsets, at = [], [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)], 0
        for _, _, data, offsets in text_slices(texts):
            for step in range(0, len(data) - window + 1, STEP_BYTES):
                piece = data[step : step + STEP_BYTES + window - 1]
                hashes = BYTES.windows(BYTE_VALUES[piece], ANCHOR)
                low = U64((1 << 21) - 1)  # positions in the piece fit in 21 bits; ties go to the first
                least = sliding_minimum((hashes & ~low) | np.arange(len(hashes), dtype=U64), window - ANCHOR + 1) & low
                starts = np.arange(len(least)) + step
                row = np.searchsorted(offsets, starts, "right") - 1
                whole = starts + window <= offsets[row + 1]
                new = whole.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                count = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
                # An anchor is a least hash, so the hash is hashed again to fall on all shards alike.
                parts.append((starts[first] + at, count, mix(hashes[least[first].astype(np.int64)])))
            self.data.append(data)
            self.offsets.append(offsets[1:] + at)
            at += len(data)
        self.window = window
        self.data, self.offsets = np.concatenate(self.data), np.concatenate(self.offsets)
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64))
        self.at, self.count, self.key = (np.concatenate(x) for x in zip(empty, *parts, strict=True))

    def select(self, flags: np.ndarray) -> None:
        self.at, self.count, self.key = self.at[flags], self.count[flags], self.key[flags]

    def cut(self, flags: np.ndarray) -> None:
        """Make each window of the flagged stretches a stretch of its own, with the hash of its bytes as the key."""
        parts = np.where(flags, self.count, 1)
        inside = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        self.at, self.key = np.repeat(self.at, parts) + inside, np.repeat(self.key, parts)
        self.count = np.repeat(np.where(flags, 1, self.count), parts)
        single = np.flatnonzero(np.repeat(flags, parts))
        for step in range(0, len(self.data), STEP_BYTES):
            some = single[(self.at[single] >= step) & (self.at[single] < step + STEP_BYTES)]
            if len(some):
                hashes = BYTES.windows(BYTE_VALUES[self.data[step : step + STEP_BYTES + self.window - 1]], self.window)
                self.key[some] = hashes[self.at[some] - step]

    def distinct(self, doc_ids) -> tuple[np.ndarray, ...]:
        """The first occurrence in the block of each distinct stretch, sorted by key.

        Returns all stretches' order, their group in it, whether each is such a first occurrence, the
        groups' heads, and document and start of every stretch.
        """
        ends = self.at + self.count + self.window - 1
        same = np.zeros((2, len(self.at)), U64)
        for step in range(0, len(self.data), STEP_BYTES):  # in pieces, since hashing needs 8 bytes for each byte
            inside = np.flatnonzero((self.at >= step) & (self.at < step + STEP_BYTES))
            if len(inside):
                values = BYTE_VALUES[self.data[step : int(ends[inside].max())]]
                for i, rolling in enumerate((BYTES, WORDS_AGAIN)):
                    same[i, inside] = rolling.spans(values, self.at[inside] - step, ends[inside] - step)
        row = np.searchsorted(self.offsets, self.at, "right") - 1
        ids = doc_ids.combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        doc, start = ids[row], self.at - self.offsets[row]
        order = np.lexsort((start, doc, same[1], same[0], self.key))
        new = np.ones(len(order), bool)
        new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (self.key, *same)], axis=0)
        heads, group = order[np.flatnonzero(new)], np.cumsum(new) - 1
        first = (doc[order] == doc[heads][group]) & (start[order] == start[heads][group]) if len(order) else new
        return order, group, first, heads, doc, start


def _gather(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, one after the other."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(at - before, sizes) + np.arange(int(sizes.sum()))]


def suffix_order(text: np.ndarray, ends: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the joined ``text`` in order of their first ``depth`` bytes, in two stages.

    ``ends``: where each part ends; a suffix ends with its part. ``wanted``: which suffixes matter; the result
    may hold a few more, from which the wanted ones were induced.
    """
    n = len(text)
    last = np.zeros(n, bool)
    last[ends - 1] = True
    # A suffix is small (type B) if less than its successor: the next different byte is greater.
    rise = np.zeros(n, np.int8)
    rise[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    rise[last] = -1
    change = np.where(rise != 0, np.arange(n), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    small = rise[change] > 0
    # Inducing a large suffix needs its successors up to the next small one.
    stop = np.where(small | last, np.arange(n), n)
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    edges = np.zeros(n + 1, np.int64)
    places = np.flatnonzero(wanted)
    np.add.at(edges, places, 1)
    np.add.at(edges, stop[places] + 1, -1)
    needed = np.cumsum(edges[:-1]) > 0
    # First stage: sort the small suffixes by their bytes.
    direct = np.flatnonzero(needed & small)
    padded = np.append(text, np.zeros(depth, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    beyond = ends[np.searchsorted(ends, direct, "right")] - direct  # bytes that the part still has
    short = np.flatnonzero(beyond < depth)
    keys[short] *= np.arange(depth) < beyond[short, None]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]
    # Second stage: go through the buckets by first byte; each suffix placed induces the one before it.
    bounds = np.searchsorted(text[direct], np.arange(257))
    large = needed & ~small
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    for c in np.unique(text[large & last]):
        pending[c].append(np.flatnonzero(large & last & (text == c)))

    def before(placed: np.ndarray) -> np.ndarray:
        previous = placed[placed > 0] - 1
        return previous[large[previous] & ~last[previous]]

    out = []
    for c in range(256):
        bucket = list(pending[c])
        run = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(run):  # runs of one byte: cx before ccx before cccx, as x is less than c
            run = before(run)
            run = run[text[run] == c]
            bucket.append(run)
        bucket.append(direct[bounds[c] : bounds[c + 1]])
        placed = np.concatenate(bucket)
        if not len(placed):
            continue
        out.append(placed)
        induced = before(placed)
        induced = induced[text[induced] > c]
        by_byte = induced[np.argsort(text[induced], kind="stable")]
        for part in np.split(by_byte, np.flatnonzero(np.diff(text[by_byte])) + 1):
            if len(part):
                pending[text[part[0]]].append(part)
        pending[c] = []
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix, up to ``depth``, of each suffix and the one before it; 0 for the first."""
    views = np.lib.stride_tricks.sliding_window_view(text, depth)
    out = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 50_000):
        end = min(len(order), at + 50_000)
        differs = views[order[at:end]] != views[order[at - 1 : end - 1]]
        out[at:end] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return out


class SuffixDedup:
    def __init__(self, window: int, total_bytes: int):
        self.window = window
        shard_bytes = B.grown(SHARD_BYTES, total_bytes)
        self.block_bytes = B.grown(BLOCK_BYTES, total_bytes)
        self.shards = 1 + total_bytes // shard_bytes
        self.most = shard_bytes // (2 * window - ANCHOR)  # stretches of one anchor that fill a shard
        self.bits = min(63, max(24, int(total_bytes // 16).bit_length() + 12))

    def _keys(self, found: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.unique(found.key >> U64(64 - self.bits), return_inverse=True, return_counts=True)

    def ask_anchors(self, rows: pa.Table, answers: dict[int, bytes], kept: bytes) -> tuple[dict[int, bytes], bytes]:
        keys, _, counts = self._keys(Stretches(rows["text"].combine_chunks(), self.window))
        bounds = B.split_keys(keys, self.bits, self.shards)
        parts = [(s, slice(a, b)) for s, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
        return {s: B.key_message(keys[p], np.minimum(counts[p], 65_535).astype(np.uint16)) for s, p in parts}, b""

    def answer_anchors(self, _: int, messages: list[bytes]) -> list[bytes]:
        """For each block's anchors: whether each has several stretches anywhere, then whether it has too many."""
        read = [B.read_key_message(m) for m in messages]
        _, which = np.unique(np.concatenate([keys for keys, _ in read]), return_inverse=True)
        count = np.bincount(which, np.concatenate([n for _, n in read]))[which]
        parts = np.split(count, np.cumsum([len(keys) for keys, _ in read])[:-1])
        return [B.bit_list(np.concatenate([n > 1, n > self.most])) for n in parts]

    def _repeated(self, found: Stretches, flags: np.ndarray) -> Stretches:
        """The stretches that ``flags`` has as repeated in its first row, cut where it has them as too common."""
        found.select(flags[0])
        found.cut(flags[1][flags[0]])
        return found

    def ask_stretches(self, rows: pa.Table, answers: dict[int, bytes], kept: bytes) -> tuple[dict[int, bytes], bytes]:
        found = Stretches(rows["text"].combine_chunks(), self.window)
        keys, which, _ = self._keys(found)
        sizes = np.diff(B.split_keys(keys, self.bits, self.shards))
        known = [B.read_bits(answers[s], 2 * n).reshape(2, n) for s, n in enumerate(sizes) if n]
        flags = np.concatenate([np.zeros((2, 0), bool), *known], axis=1)[:, which]
        self._repeated(found, flags)
        _, _, _, heads, doc, start = found.distinct(rows["doc_id"])
        bounds = B.split_keys(found.key[heads], 64, self.shards)
        messages = {}
        for s, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                mine = heads[a:b]
                text = _gather(found.data, found.at[mine], found.count[mine] + self.window - 1)
                columns = [B.planes(x) for x in (found.count[mine], doc[mine], start[mine], found.key[mine].view(np.int64))]
                messages[s] = pickle.dumps((*columns, zstandard.ZstdCompressor(level=3).compress(text.tobytes())))
        return messages, B.bit_list(flags)

    def answer_first(self, _: int, messages: list[bytes]) -> list[bytes]:
        """For each start in the blocks' stretches: whether its window occurs nowhere earlier."""
        read = [pickle.loads(m) for m in messages]
        count, doc, start, key = (np.concatenate([B.from_planes(r[i], np.int64) for r in read]) for i in range(4))
        text = np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompress(r[4]) for r in read), np.uint8)
        sizes = count + self.window - 1
        begins, before = np.cumsum(sizes) - sizes, np.cumsum(count) - count
        first = np.zeros(int(count.sum()), bool)
        # Equal windows have equal anchors, so the anchors can be taken some at a time.
        order = np.argsort(key, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = np.diff(key[order]) != 0
        ahead = np.cumsum(sizes[order]) - sizes[order]
        part = ahead[np.flatnonzero(new)][np.cumsum(new) - 1] // PART_BYTES
        for some in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            n = count[some]
            places = np.repeat(before[some] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            first[places] = self._first_starts(_gather(text, begins[some], sizes[some]), n, doc[some], start[some])
        lengths = [int(B.from_planes(r[0], np.int64).sum()) for r in read]
        return [B.bit_list(x) for x in np.split(first, np.cumsum(lengths)[:-1])]

    def _first_starts(self, text: np.ndarray, count: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        """For each start in the joined stretches: whether its window has no earlier occurrence among them."""
        sizes = count + self.window - 1
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(len(text)) - np.repeat(begins, sizes)
        wanted = inside < np.repeat(count, sizes)
        order = suffix_order(text, np.cumsum(sizes), wanted, self.window)
        order = order[wanted[order]]
        group = np.cumsum(common_prefixes(text, order, self.window) < self.window)
        part = np.searchsorted(begins, order, "right") - 1
        where_doc, where_start = doc[part], start[part] + inside[order]
        by = np.lexsort((where_start, where_doc, group))
        new = np.ones(len(by), bool)
        new[1:] = np.diff(group[by]) > 0
        head = by[np.flatnonzero(new)][np.cumsum(new) - 1]
        first = np.zeros(len(text), bool)
        first[order[by]] = (where_doc[by] == where_doc[head]) & (where_start[by] == where_start[head])
        return first[wanted]

    def finish(self, rows: pa.Table, answers: dict[int, bytes], kept: bytes) -> pa.Table:
        found = Stretches(rows["text"].combine_chunks(), self.window)
        found = self._repeated(found, B.read_bits(kept, 2 * len(found.key)).reshape(2, -1))
        order, group, leads, heads, _, _ = found.distinct(rows["doc_id"])
        count = found.count[heads]
        bounds = np.append(0, np.cumsum(count))[B.split_keys(found.key[heads], 64, self.shards)]
        first = _answered(answers, bounds)
        before = np.cumsum(count) - count
        # every start of every stretch, with the answer for the same start of its distinct stretch
        sizes = found.count[order]
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stays = first[np.repeat(before[group], sizes) + inside] & np.repeat(leads, sizes)
        later = (np.repeat(found.at[order], sizes) + inside)[~stays]
        edges = np.zeros(len(found.data) + 1, np.int32)
        edges[: len(found.data)] = np.bincount(later, minlength=len(found.data))[: len(found.data)]
        edges[self.window :] -= edges[: len(edges) - self.window].copy()
        removed = np.cumsum(edges[:-1]) > 0 if len(later) else np.zeros(len(found.data), bool)
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        ids = found.offsets[:-1][np.diff(found.offsets) > 0]
        begins[ids] = removed[ids]
        per_text = [np.diff(np.append(0, np.cumsum(x))[found.offsets]) for x in (removed, begins)]
        n_bytes = np.diff(found.offsets)
        offsets = np.append(0, np.cumsum(n_bytes - per_text[0])).astype(np.int32)
        left = pa.Array.from_buffers(
            pa.binary(), len(n_bytes), [None, pa.py_buffer(offsets), pa.py_buffer(found.data[~removed])]
        )
        made = {"n_bytes": n_bytes, "n_removed": per_text[0], "n_spans": per_text[1]}
        out = rows.drop_columns(["text"])
        for name, values in made.items():
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out.append_column("kept", left)


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """``docs`` without ``text``, with the remaining bytes as ``kept``, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte of a UTF-8 text goes if it lies in ``window`` bytes of its document that also start earlier: in a
    document with a smaller ``doc_id`` (a whole number; null counts as greatest), or before in the same one.
    All windows are judged on the input. Rows with the same id count as one document, so equal rows both
    stay. Null texts are empty. ``kept`` is binary, as a cut may go through a character. Existing columns with the
    new names are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    job = SuffixDedup(window, B.text_bytes(docs))
    blocks = B.make_blocks(docs, job.block_bytes)
    answers = B.ask_shards(blocks, None, job.ask_anchors, job.answer_anchors)
    answers = B.ask_shards(blocks, answers, job.ask_stretches, job.answer_first)
    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    kept = [f for f in docs.schema if f.name != "text"]
    return B.finish_blocks(blocks, answers, job.finish, T.StructType([*kept, *counts, T.StructField("kept", T.BinaryType())]))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every row of ``documents``, and a digest of what remains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
