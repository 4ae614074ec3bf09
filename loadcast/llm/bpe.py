"""Byte-pair encoding and decoding of whole documents, with long texts encoded in parallel.

Ids are those of the given tokenizer file. A long text is cut where the tokenizer always splits, before
a space that follows something else. A stretch without such a place (thousands of letters or symbols on
end) is halved until the parts are short; the parts are encoded apart and joined again pairwise, up
the tree: the tokens around each join are decoded and encoded anew in a growing window, until the window
begins and ends with the very tokens that both sides have there.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.words import list_array, map_text

# The split of the byte-level tokenizer: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"\S(?=\s)")
LONG_TEXT = 50_000
LONG_RUN = 2_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> tiktoken.Encoding:
    """An encoder from the text of a tokenizer.json file with a byte-level BPE model."""
    spec = json.loads(definition)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TreeEncoder:
    """Encodes texts of any length; the time grows in proportion to the length."""

    def __init__(self, encoding: tiktoken.Encoding, long_run: int = LONG_RUN):
        self.encoding, self.long_run = encoding, long_run
        specials = "|".join(re.escape(s) for s in sorted(encoding.special_tokens_set))
        self.special = re.compile(f"({specials})") if specials else None
        # a run of letters, digits, symbols or white space too long to merge at once
        n = long_run
        self.run = re.compile(rf" ?(?:[^\W\d_]{{{n},}}|\d{{{n},}}|(?:[^\w\s]|_){{{n},}})|\s{{{n},}}")

    def encode(self, text: str) -> np.ndarray:
        if len(text) < self.long_run or not self.run.search(text):
            return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        parts = [np.zeros(0, np.uint32)]
        for piece in self.special.split(text) if self.special else [text]:
            if piece in self.encoding.special_tokens_set:
                parts.append(np.array([self.encoding.encode_single_token(piece)], np.uint32))
            elif piece:
                parts += [self._tree(word) for word in self._split(piece)]
        return np.concatenate(parts)

    def _split(self, text: str) -> list[str]:
        """The tokenizer's own split, with the pieces between long ones left together."""
        import regex

        out, held = [], []
        for m in regex.finditer(SPLIT, text):
            if len(m[0]) < self.long_run:
                held.append(m[0])
            else:
                out += ["".join(held), m[0]] if held else [m[0]]
                held = []
        return out + ["".join(held)] * bool(held)

    def _plain(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def _tree(self, text: str) -> np.ndarray:
        # Pieces put together again are ordinary text; only a single unsplit run is longer than this.
        if len(text) < self.long_run or self.run.fullmatch(text) is None and SAFE_CUT.search(text):
            return self._plain(text)
        middle = len(text) // 2
        return self.join(self._tree(text[:middle]), self._tree(text[middle:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two neighbouring parts of one unsplit run.

        BPE leaves a sequence of tokens unchanged exactly if it leaves every two neighbours unchanged. So
        once the re-encoded window starts with the left side's tokens and ends with the right side's, the
        whole is what encoding the joined text at once would give.
        """
        reach = 4
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self.encoding.decode_bytes([*left[a:].tolist(), *right[:b].tolist()])
            try:
                middle = self._plain(window.decode())
            except UnicodeDecodeError:  # the window starts or ends inside a character
                middle = None
            if middle is not None:
                starts = a == 0 or len(middle) > 1 and (middle[:2] == left[a : a + 2]).all()
                ends = b == len(right) or len(middle) > 1 and (middle[-2:] == right[b - 2 : b]).all()
                if starts and ends:
                    return np.concatenate([left[:a], middle, right[b:]])
            reach *= 2


def safe_pieces(text: str, size: int) -> list[str]:
    """``text`` cut into pieces of about ``size``, only where tokens never cross."""
    pieces, at = [], 0
    while len(text) - at > size:
        cut = SAFE_CUT.search(text, at + size)
        if not cut:
            break
        pieces.append(text[at : cut.end()])
        at = cut.end()
    return [*pieces, text[at:]]


def encode_texts(docs: DataFrame, tokenizer: str, long_text: int = LONG_TEXT) -> DataFrame:
    """``docs`` without ``text``, with the list ``ids``.

    ``tokenizer`` is the text of a tokenizer.json file. Special tokens written out in a text get their own
    ids; none are added. Null and empty texts have no ids. Texts above ``long_text`` characters are encoded
    in pieces on several executors. An existing column ``ids`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> list:
        encoder = TreeEncoder(load_tokenizer(held.value))
        ids = [encoder.encode(t) if t else np.zeros(0, np.uint32) for t in texts.to_pylist()]
        return [list_array(pa.array(np.concatenate(ids).astype(np.int32)), np.array([len(x) for x in ids]))]

    def cut(texts: pa.Array) -> list:
        return [pa.array([safe_pieces(t, long_text) for t in texts.to_pylist()], pa.list_(pa.string()))]

    columns = [c for c in docs.columns if c not in ("text", "ids")]
    short = map_text(docs.where(F.length(F.coalesce("text", F.lit(""))) <= long_text), encode, "ids array<int>").drop("text")
    # The key only holds the pieces of one row together while they are apart.
    rows = docs.where(F.length("text") > long_text).select(
        F.monotonically_increasing_id().alias("_key"), F.struct(F.lit(0).alias("_"), *columns).alias("_row"), "text"
    )
    pieces = (
        map_text(rows, cut, "pieces array<string>")
        .select("_key", "_row", F.posexplode("pieces").alias("_part", "text"))
        .withColumn("_row", F.when(F.col("_part") == 0, F.col("_row")))
        .repartition("_key", "_part")
    )
    joined = (
        map_text(pieces, encode, "ids array<int>")
        .groupBy("_key")
        .agg(
            F.first("_row", ignorenulls=True).alias("_row"),
            F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_part", "ids"))), lambda p: p["ids"])).alias("ids"),
        )
    )
    return short.select(*columns, "ids").unionByName(joined.select(*[F.col("_row")[c].alias(c) for c in columns], "ids"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``ids``; special tokens are written out, no ids give an empty text."""
    held = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [f for f in encoded.schema if f.name != "text"]

    def run(batches):
        decode = load_tokenizer(held.value).decode_bytes
        for batch in batches:
            lists = batch.column("ids")
            for at in range(0, len(lists), 500):
                part = batch.slice(at, 500)
                texts = [decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in part.column("ids")]
                decoded = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "text"])

    schema = T.StructType([*kept, T.StructField("text", T.StringType())])
    return encoded.select(*[f.name for f in kept]).mapInArrow(run, schema)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the tokens of every row of ``documents``, and a digest of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = read_tokenizer()
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
