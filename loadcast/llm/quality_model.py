"""Document quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes, five at a time, so any language and any kind
of junk can be scored. Its counts live in shards. Blocks of documents ask the shards for the n-grams they hold,
join the probabilities to their texts and get a perplexity per document. A document is rejected if it is less
predictable than nearly all trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm import blocks as B
from loadcast.llm.words import STEP_BYTES, U64, mix, text_slices
from loadcast.session import checkpoint_root

ORDER = 5
SHARD_BYTES = 64 << 20
HELD_GRAMS = 2_000_000


def gram_codes(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``order`` bytes within one text as a number, and the text it is in."""
    n = len(data) - order + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    code = np.zeros(n, U64)
    for k in range(order):
        code = (code << U64(8)) | data[k : k + n]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.arange(n) + order <= offsets[1:][row]
    return code[whole], row[whole]


def _steps(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) of pieces of about a megabyte; long texts come in several."""
    for first, _, data, offsets in text_slices(texts, STEP_BYTES):
        for at in range(0, max(len(data) - ORDER + 1, 1), STEP_BYTES):
            piece = data[at : at + STEP_BYTES + ORDER - 1]
            yield first, piece, np.clip(offsets - at, 0, len(piece))


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` over the column ``text``; each task adds up its own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, U64), np.zeros(0, np.int64)
        for batch in batches:
            for _, data, offsets in _steps(batch.column(0)):
                new, n = np.unique(gram_codes(data, offsets)[0], return_counts=True)
                grams, which = np.unique(np.concatenate([grams, new]), return_inverse=True)
                counts = np.bincount(which, np.concatenate([counts, n]), minlength=len(grams)).astype(np.int64)
                if len(grams) > HELD_GRAMS:
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])
                    grams, counts = grams[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The model: ``size``, ``gram``, ``log_p`` and, for n-grams that others continue, ``log_backoff``.

    ``counts`` has the n-grams of the highest order. Lower orders count in how many different contexts an n-gram
    continues a longer one. Each order has three discounts, estimated from how many n-grams occur once to four times.
    """
    levels = {order: counts.checkpoint()}
    for size in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * size)) - 1))
        levels[size] = levels[size + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")).checkpoint()
    model, lower = None, None
    for size in range(1, order + 1):
        level = levels[size]
        seen = {r.n: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (max(seen.get(k, 0), 1) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        cuts = [min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        context = F.shiftright("gram", 8)
        # Whole numbers first: sums of fractions would depend on the order of the rows.
        sums = [F.count_if(k).alias(f"seen{i}") for i, k in enumerate((F.col("n") == 1, F.col("n") == 2, F.col("n") > 2))]
        freed = sum(F.col(f"seen{i}") * c for i, c in enumerate(cuts))
        totals = level.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), *sums)
        totals = totals.select("context", "total", freed.alias("freed"))
        rows = level.select("gram", context.alias("context"), (F.col("n") - cut).alias("left")).join(totals, "context")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * (size - 1))) - 1))
            rows = rows.withColumn("shorter", shorter).join(lower.select(F.col("gram").alias("shorter"), "p"), "shorter")
            below = F.col("p")
        lower = rows.select("gram", ((F.col("left") + F.col("freed") * below) / F.col("total")).alias("p")).checkpoint()
        probabilities = lower.select(F.lit(size).alias("size"), "gram", F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_backoff"))
        backoffs = totals.select(
            F.lit(size - 1).alias("size"), F.col("context").alias("gram"),
            F.lit(None).cast("double").alias("log_p"), F.log(F.col("freed") / F.col("total")).alias("log_backoff"),
        )
        part = probabilities.unionByName(backoffs)
        model = part if model is None else model.unionByName(part)
    return model.groupBy("size", "gram").agg(F.max("log_p").alias("log_p"), F.max("log_backoff").alias("log_backoff"))


class Scorer:
    """Joins the model's probabilities to blocks of documents."""

    def __init__(self, total_bytes: int):
        self.shards = 1 + total_bytes // SHARD_BYTES

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) % U64(self.shards)).astype(np.int64)

    def keys(self, texts: pa.Array) -> np.ndarray:
        """All n-grams of a block that scoring looks up, with their sizes above their bytes, sorted."""
        top = np.zeros(0, U64)
        for _, data, offsets in _steps(texts):
            top = np.union1d(top, np.unique(gram_codes(data, offsets)[0]))
        out = []
        for size in range(ORDER, 0, -1):
            out.append(top | U64(size << 56))
            top = np.union1d(top & U64((1 << (8 * (size - 1))) - 1), top >> U64(8))
        return np.concatenate([np.zeros(1, U64), *out[::-1]])  # the first is the empty context

    def ask(self, rows: pa.Table, answers: dict[int, bytes], kept: bytes) -> tuple[dict[int, bytes], bytes]:
        keys = self.keys(rows["text"].combine_chunks())
        shard = self.shard_of(keys)
        order = np.argsort(shard, kind="stable")
        parts = np.split(keys[order], np.flatnonzero(np.diff(shard[order])) + 1)
        return {int(self.shard_of(p[:1])[0]): B.key_message(p) for p in parts if len(p)}, b""

    def answer(self, _: int, messages: list[bytes]) -> list[bytes]:
        """Log-probability and backoff of each key; the first message is the shard's part of the model."""
        if B.is_given(messages[0]):
            keys, log_p, log_backoff = B.read_key_message(B.given_content(messages[0]))
        else:
            keys, log_p, log_backoff = np.zeros(1, U64), np.full(1, np.nan, np.float16), np.zeros(1, np.float16)
        out = []
        for message in messages:
            if B.is_given(message):
                out.append(b"")
                continue
            (asked,) = B.read_key_message(message)
            at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            known = keys[at] == asked
            values = np.stack([np.where(known, log_p[at], np.float16(np.nan)), np.where(known, log_backoff[at], np.float16(0))])
            out.append(B.planes(values.astype(np.float16).ravel()))
        return out

    def model_messages(self, model: DataFrame) -> DataFrame:
        """The model's rows, packed by shard."""

        def key(table: pa.Table) -> np.ndarray:
            return table["gram"].to_numpy().view(U64) | (table["size"].to_numpy().astype(U64) << U64(56))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard = self.shard_of(key(pa.Table.from_batches([batch])))
                yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns], ["shard", *batch.schema.names])

        def pack(table: pa.Table) -> pa.Table:
            keys = key(table)
            order = np.argsort(keys)
            log_p = table["log_p"].to_numpy()[order]
            backoff = np.nan_to_num(table["log_backoff"].to_numpy()[order], nan=0.0)
            message = B.key_message(keys[order], log_p.astype(np.float16), backoff.astype(np.float16))
            return pa.table({"shard": table["shard"][:1], "block": pa.array([-1], pa.int64()), "message": pa.array([B.give(message)], pa.binary())})

        rows = model.select("size", "gram", "log_p", "log_backoff")
        return rows.mapInArrow(deal, "shard bigint, size int, gram bigint, log_p double, log_backoff double").groupBy("shard").applyInArrow(pack, B.MESSAGES)

    def perplexity(self, texts: pa.Array, answers: dict[int, bytes]) -> np.ndarray:
        """Perplexity per byte of each text; NaN if it is shorter than an n-gram."""
        keys = self.keys(texts)
        shard = self.shard_of(keys)
        log_p, backoff = np.full(len(keys), np.nan, np.float32), np.zeros(len(keys), np.float32)
        for s in np.unique(shard):
            mine = np.flatnonzero(shard == s)
            values = B.from_planes(answers[int(s)], np.float16).reshape(2, -1)
            log_p[mine], backoff[mine] = values
        sizes = np.searchsorted(keys, np.array([k << 56 for k in range(1, ORDER + 2)], U64))
        score = np.full(1, np.log(1 / 256), np.float32)
        codes = np.zeros(1, U64)
        weight = backoff[:1]
        for size in range(1, ORDER + 1):
            part = slice(sizes[size - 1], sizes[size])
            grams = keys[part] & U64((1 << 56) - 1)
            shorter = score[np.searchsorted(codes, grams & U64((1 << (8 * (size - 1))) - 1))]
            backed = weight[np.searchsorted(codes, grams >> U64(8))] + shorter
            score = np.where(np.isnan(log_p[part]), backed, log_p[part])
            codes, weight = grams, backoff[part]
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for first, data, offsets in _steps(texts):
            code, row = gram_codes(data, offsets)
            n = len(offsets) - 1
            total[first : first + n] += np.bincount(row, score[np.searchsorted(codes, code)], minlength=n)
            count[first : first + n] += np.bincount(row, minlength=n)
        return np.where(count > 0, np.exp(-total / np.maximum(count, 1)), np.nan)


def score_blocks(blocks: DataFrame, schema: T.StructType, text_bytes: int, counts: DataFrame) -> DataFrame:
    """The rows packed in ``blocks``, which have ``schema``, with ``perplexity`` in place of ``text``.

    ``counts`` has the n-grams of the trusted text, ``text_bytes`` is the size of the texts to score.
    """
    scorer = Scorer(text_bytes)
    answers = B.ask_shards(blocks, None, scorer.ask, scorer.answer, given=scorer.model_messages(kneser_ney(counts)))

    def finish(rows: pa.Table, got: dict[int, bytes], kept: bytes) -> pa.Table:
        values = scorer.perplexity(rows["text"].combine_chunks(), got)
        return rows.drop_columns(["text"]).append_column("perplexity", pa.array(values, pa.float64(), from_pandas=True))

    kept = [f for f in schema if f.name != "text"]
    return B.finish_blocks(blocks, answers, finish, T.StructType([*kept, T.StructField("perplexity", T.DoubleType())]))


def score_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity`` under a model of the texts of ``trusted``.

    Null, empty and very short texts (under five bytes) have none (null). An existing column with the name is replaced.
    """
    checkpoint_root(docs.sparkSession)  # makes sure that a checkpoint folder is set
    docs = docs.drop("perplexity")
    return score_blocks(B.make_blocks(docs), docs.schema, B.text_bytes(docs), count_grams(trusted))


def classify_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, slack: float = 1.2) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``accepted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; all documents of quality 1 are the trusted text. The threshold of a
    language is ``slack`` times the ``quantile`` of its trusted documents' perplexities, or of all trusted documents
    where it has none. Null is a language of its own. Documents without a perplexity are accepted; so is
    everything if no document is trusted.
    """
    good = labels.where("quality = 1").select("doc_id")
    docs = docs.select("doc_id", "lang", "text")
    with B.stored_blocks(docs) as blocks:
        counts = count_grams(B.pick_texts(blocks, good))
        scored = score_blocks(blocks, docs.schema, B.text_bytes(docs), counts).checkpoint()
    sample = scored.join(good, "doc_id", "left_semi").where("perplexity IS NOT NULL")
    # Exact quantiles of rounded logarithms: few distinct values, and the same result in whatever order rows come.
    steps = sample.groupBy("lang", F.round(F.log("perplexity"), 3).alias("log_p")).agg(F.count("*").alias("n")).checkpoint()
    level = F.exp(F.percentile("log_p", quantile, F.col("n")))
    overall = steps.agg(level.alias("p")).first()["p"]
    by_lang = steps.groupBy(F.col("lang").alias("of_lang")).agg(level.alias("p"))
    limit = F.coalesce("p", F.lit(overall).cast("double")) * slack
    return (
        scored.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .select("doc_id", "lang", "perplexity", limit.alias("threshold"))
        .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return classify_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
