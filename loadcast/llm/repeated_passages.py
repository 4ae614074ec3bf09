"""Remove passages of words that occur earlier in the corpus, wherever they stand.

Level-wise doubling finds them: windows of five words that occur once are dropped at once; only where
two neighbouring windows both repeat is the window of twice the length a candidate, and so on up to the
length wanted. Most text never gets beyond the first level.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm import blocks as B
from loadcast.llm.words import NOT_SPACE, U64, WORDS, WORDS_AGAIN, find_words, text_slices, whole_windows

SHARD_BYTES = 16 << 20


class BlockWords:
    """The words of a block's texts and which windows of them are still candidates."""

    def __init__(self, texts: pa.Array):
        at, parts, self.data, self.offsets = 0, [], [], [np.zeros(1, np.int64)]
        words = 0
        for _, _, data, offsets in text_slices(texts):
            starts, ends, hashes, first = find_words(data, offsets, NOT_SPACE)
            parts.append((starts + at, ends + at, hashes, first[1:] + words))
            self.data.append(data)
            self.offsets.append(offsets[1:] + at)
            at, words = at + len(data), words + len(starts)
        self.data, self.offsets = np.concatenate([np.zeros(0, np.uint8), *self.data]), np.concatenate(self.offsets)
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, np.int64))
        self.starts, self.ends, self.hashes, first = (np.concatenate(x) for x in zip(empty, *parts, strict=True))
        self.first = np.append(0, first)

    def candidates(self, size: int, repeated: np.ndarray | None) -> np.ndarray:
        """Where a window of ``size`` may repeat; ``repeated``: where windows of half the size do."""
        whole = whole_windows(self.first, len(self.hashes), size)
        if repeated is not None:
            half = size // 2
            whole[: len(whole) - half] &= repeated[: len(whole) - half] & repeated[half:]
        return np.flatnonzero(whole)

    def keys(self, at: np.ndarray, size: int, again: bool = False) -> np.ndarray:
        return (WORDS_AGAIN if again else WORDS).windows(self.hashes, size)[at]


def _answer_repeated(_: int, messages: list[bytes]) -> list[bytes]:
    """For each block's keys: whether a key repeats anywhere."""
    read = [B.read_key_message(m) for m in messages]
    _, which = np.unique(np.concatenate([keys for keys, _ in read]), return_inverse=True)
    count = np.bincount(which, np.concatenate([many for _, many in read]).astype(np.int64) + 1)
    ends = np.cumsum([len(keys) for keys, _ in read])[:-1]
    return [B.bit_list(x) for x in np.split(count[which] > 1, ends)]


def _answer_first(_: int, messages: list[bytes]) -> list[bytes]:
    """For each block's keys: whether no other block has an earlier occurrence."""
    read = [B.read_key_message(m) for m in messages]
    keys, check, doc, start = (np.concatenate(x) for x in zip(*read, strict=True))
    order = np.lexsort((start, doc, check, keys))
    keys, check, doc, start = keys[order], check[order], doc[order], start[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (check[1:] != check[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    first = np.empty(len(keys), bool)
    first[order] = (doc == doc[head]) & (start == start[head])
    return [B.bit_list(x) for x in np.split(first, np.cumsum([len(r[0]) for r in read])[:-1])]


def _answered(answers: dict[int, bytes], bounds: np.ndarray) -> np.ndarray:
    """The shards' bits in the order of the keys that were asked about."""
    sizes = np.diff(bounds)
    return np.concatenate([np.zeros(0, bool), *[B.read_bits(answers[s], n) for s, n in enumerate(sizes) if n]])


class PassageFinder:
    """The rounds of one job: which windows of each block occur earlier elsewhere."""

    def __init__(self, window: int, total_bytes: int):
        self.sizes = [window]
        while self.sizes[0] % 2 == 0 and self.sizes[0] > 5:
            self.sizes.insert(0, self.sizes[0] // 2)
        self.shards = 1 + total_bytes // SHARD_BYTES
        # Enough bits that one candidate in some thousand is a chance hit; the last level uses 96.
        self.bits = min(63, max(24, int(total_bytes // 4).bit_length() + 12))

    def ask(self, level: int):
        """Messages of a round; a block keeps one bit per word and level so far."""

        def question(rows: pa.Table, answers: dict[int, bytes], kept: bytes) -> tuple[dict[int, bytes], bytes]:
            words = BlockWords(rows["text"].combine_chunks())
            repeated = self.repeated(words, level - 1, answers, kept) if level else None
            keep = pickle.dumps(B.bit_list(repeated)) if level else b""
            size = self.sizes[level]
            at = words.candidates(size, repeated)
            if level < len(self.sizes) - 1:
                keys, counts = np.unique(words.keys(at, size) >> U64(64 - self.bits), return_counts=True)
                bounds = B.split_keys(keys, self.bits, self.shards)
                columns = [keys, counts > 1]
            else:
                columns = self.last_columns(words, at, rows["doc_id"])[0]
                bounds = B.split_keys(columns[0], 64, self.shards)
            parts = [(s, slice(a, b)) for s, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
            return {s: B.key_message(*[c[part] for c in columns]) for s, part in parts}, keep

        return question

    def repeated(self, words: BlockWords, level: int, answers: dict[int, bytes], kept: bytes) -> np.ndarray:
        """Where windows of a middle level repeat, by the answers to its round."""
        before = B.read_bits(pickle.loads(kept), len(words.hashes)) if level else None
        at = words.candidates(self.sizes[level], before)
        keys, which = np.unique(words.keys(at, self.sizes[level]) >> U64(64 - self.bits), return_inverse=True)
        flags = np.zeros(len(words.hashes), bool)
        flags[at] = _answered(answers, B.split_keys(keys, self.bits, self.shards))[which]
        return flags

    def last_columns(self, words: BlockWords, at: np.ndarray, doc_ids) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Distinct windows with the document and start of their first occurrence in the block, sorted.

        Also the windows' positions in that order, and which of them are such first occurrences.
        """
        size = self.sizes[-1]
        keys = words.keys(at, size)
        check = words.keys(at, size, again=True).astype(np.uint32)
        row = np.searchsorted(words.first, at, "right") - 1
        ids = doc_ids.combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        doc, start = ids[row], (at - words.first[row]).astype(np.int64)
        order = np.lexsort((start, doc, check, keys))
        keys, check, doc, start = keys[order], check[order], doc[order], start[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (check[1:] != check[:-1])
        head = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        first = (doc == doc[head][group]) & (start == start[head][group]) if len(keys) else new
        return [keys[head], check[head], doc[head], start[head]], at[order], np.where(first, group, -1 - group)

    def removed(self, words: BlockWords, doc_ids, answers: dict[int, bytes], kept: bytes) -> np.ndarray:
        """True for each word inside a window that also occurs earlier."""
        size = self.sizes[-1]
        before = B.read_bits(pickle.loads(kept), len(words.hashes)) if len(self.sizes) > 1 else None
        columns, at, group = self.last_columns(words, words.candidates(size, before), doc_ids)
        leads = _answered(answers, B.split_keys(columns[0], 64, self.shards))
        later = at[~((group >= 0) & leads[np.where(group >= 0, group, -1 - group)])]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, later, 1)
        np.add.at(edges, later + size, -1)
        return np.cumsum(edges)[:-1] > 0


def kept_text(words: BlockWords, removed: np.ndarray) -> pa.Array:
    """Each text's remaining words with one space between them."""
    starts, ends = words.starts[~removed], words.ends[~removed]
    row = np.searchsorted(words.first, np.flatnonzero(~removed), "right") - 1
    followed = np.zeros(len(starts), bool)  # by another word of the same text, so by a separator too
    followed[:-1] = row[1:] == row[:-1]
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[ends[followed]] = 0x20
    keep[ends[followed]] = True
    sizes = np.add.reduceat(np.append(keep, False), words.offsets[:-1], dtype=np.int64) if len(words.offsets) > 1 else np.zeros(0)
    sizes[np.diff(words.offsets) == 0] = 0
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[keep]))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with the words that remain as ``text``, and with ``n_words`` and ``n_removed``.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
    return. A word goes if it lies in ``window`` consecutive words of its document that also start earlier:
    in a document with a smaller ``doc_id`` (a whole number; null counts as greatest), or before in the same
    one. All windows are judged on the input. Rows with the same id count as one document, so equal rows both
    stay. Null texts have no words and become empty. Existing columns with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    finder = PassageFinder(window, B.text_bytes(docs))
    blocks, answers = B.make_blocks(docs), None
    for level in range(len(finder.sizes)):
        last = level == len(finder.sizes) - 1
        answers = B.ask_shards(blocks, answers, finder.ask(level), _answer_first if last else _answer_repeated)

    def finish(rows: pa.Table, got: dict[int, bytes], kept: bytes) -> pa.Table:
        words = BlockWords(rows["text"].combine_chunks())
        removed = finder.removed(words, rows["doc_id"], got, kept)
        count = np.append(0, np.cumsum(removed))[words.first]
        rows = rows.set_column(rows.schema.get_field_index("text"), "text", kept_text(words, removed))
        return rows.append_column("n_words", pa.array(np.diff(words.first))).append_column("n_removed", pa.array(np.diff(count)))

    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return B.finish_blocks(blocks, answers, finish, schema)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every row of ``documents``, and a digest of what remains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
