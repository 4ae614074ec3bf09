"""Rearrange documents so that a language model learns to fill in a missing middle, and undo it exactly.

A text is cut at two token boundaries, drawn from a hash of its id, into prefix, middle and suffix. Sentinels
are inserted into the text's own buffer, and whole segments change places there by rotations, each of which is
three reversals. No second copy of the text is made, and the same rotations the other way round restore it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.words import NOT_SPACE, map_text, text_slices

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
REVERSED_AT_ONCE = 1 << 16


def reverse(buffer: bytearray, start: int, end: int) -> None:
    """Reverse a stretch of the buffer in place, some kilobytes at a time."""
    while end - start > 1:
        n = min((end - start) // 2, REVERSED_AT_ONCE)
        head = buffer[start : start + n]
        buffer[start : start + n] = buffer[end - n : end][::-1]
        buffer[end - n : end] = head[::-1]
        start, end = start + n, end - n


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks before and after ``cut`` in place."""
    reverse(buffer, start, cut)
    reverse(buffer, cut, end)
    reverse(buffer, start, end)


def rearrange(buffer: bytearray, cuts: tuple[int, int], form: str) -> None:
    """Mark the segments of a text and bring them into the order of ``form``, ``psm`` or ``spm``."""
    for at, sentinel in ((cuts[1], SUFFIX), (cuts[0], MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle = cuts[0] + len(PREFIX)
    suffix = cuts[1] + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))


def restore(buffer: bytearray, form: str) -> None:
    """Undo ``rearrange``."""
    if form == "psm":
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: all but the continuation bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word ends; words never reach from one text into the next."""
    inside = NOT_SPACE[data]
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:]
    last[offsets[(offsets > 0)] - 1] = True
    return np.flatnonzero(inside & last) + 1


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` with ``fim_text``, ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars``.

    A token is a word with the white space before it; white space at the end is one more. Of all documents,
    ``percent`` in a hundred are rearranged, and of these ``suffix_first_percent`` put the suffix first
    (``spm``), the rest the prefix (``psm``). What happens to a document depends on ``seed`` and its
    ``doc_id`` alone. Null texts count as empty. Empty texts and those that contain a sentinel stay as they
    are (``plain``, with null lengths). Rows that share an id are cut at the same share of their tokens'
    hashes; a null id is one more id. Existing columns with the new names are replaced.
    """

    def run(texts: pa.Array, ids: pa.Array) -> list:
        made, forms, counts, prefixes, middles = [], [], [], [], []
        for first, end, data, offsets in text_slices(texts):
            ends = _word_ends(data, offsets)
            begun = np.searchsorted(ends, offsets, "right")
            for doc, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
                mine = ends[begun[doc] : begun[doc + 1]]
                tokens = len(mine) + int(b > a and not NOT_SPACE[data[b - 1]])
                buffer = bytearray(data[a:b])
                name = ids[first + doc].as_py()
                digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
                one, two, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
                form, cuts = "plain", None
                if buffer and chance % 100 < percent and not any(s in buffer for s in SENTINELS):
                    form = "spm" if order % 100 < suffix_first_percent else "psm"
                    units = sorted((one % (tokens + 1), two % (tokens + 1)))
                    cuts = tuple(0 if k == 0 else int((mine[k - 1] if k <= len(mine) else b) - a) for k in units)
                    rearrange(buffer, cuts, form)
                made.append(bytes(buffer))
                forms.append(form)
                counts.append(tokens)
                prefixes.append(_characters(data[a : a + cuts[0]]) if cuts else None)
                middles.append(_characters(data[a + cuts[0] : a + cuts[1]]) if cuts else None)
        return [
            pa.array(made, pa.binary()).cast(pa.string()),
            pa.array(forms, pa.string()),
            *[pa.array(x, pa.int64()) for x in (counts, prefixes, middles)],
        ]

    added = "fim_text string, form string, n_tokens bigint, prefix_chars bigint, middle_chars bigint"
    return map_text(docs, run, added, also=("doc_id",))


def restore_text(rearranged: DataFrame) -> DataFrame:
    """Rows of ``fill_in_middle`` with the original text, rebuilt from ``fim_text`` and ``form`` alone, in ``text``."""

    def run(texts: pa.Array, forms: pa.Array) -> list:
        made = []
        for text, form in zip(texts, forms, strict=True):
            buffer = bytearray(text.as_buffer() or b"")
            if form.as_py() != "plain":
                restore(buffer, form.as_py())
            made.append(bytes(buffer))
        return [pa.array(made, pa.binary()).cast(pa.string())]

    return map_text(rearranged, run, "text string", column="fim_text", also=("form",))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every row of ``documents`` after rearranging and after restoring it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs).withColumn("output_sha256", F.sha2(F.col("fim_text").cast("binary"), 256)).drop("text")
    return restore_text(made).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )
