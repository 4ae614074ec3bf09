"""Toxicity of documents and their sentences, learned from labels of whole documents.

Multiple-instance learning: each sentence has a probability of being toxic, and a document is toxic if
any of its sentences is (noisy-or: one minus the product of the sentences' complements). Fitting that to
document labels teaches the model which sentences offend, though none is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.words import LETTER_OR_DIGIT, LOWER, U64, find_words, list_array, map_text, mix, text_slices

STEMS = (4, 5, 6)  # bytes at the start of a word that count as features beside the word, for its inflected forms
SENTENCE_ENDS = np.array([0x21, 0x2E, 0x3F, 0x0A], np.uint8)  # ! . ? and line feed


def sentence_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and stems, the sentence of each, and each sentence's text, start and end byte.

    Only sentences with a word count.
    """
    starts, ends, hashes, first = find_words(data, offsets, LETTER_OR_DIGIT, LOWER)
    stops = np.flatnonzero(np.isin(data, SENTENCE_ENDS))
    new = np.ones(len(starts), bool)
    new[1:] = np.diff(np.searchsorted(stops, starts)) > 0
    new[first[first < len(starts)]] = True
    begins = np.flatnonzero(new)
    sentence = np.cumsum(new) - 1
    last = np.append(begins[1:], len(starts))[: len(begins)] - 1
    features, where = [hashes], [sentence]
    for size in STEMS:
        long = np.flatnonzero(ends - starts > size)
        code = np.full(len(long), size, U64)
        for k in range(size):
            code = (code << U64(8)) | LOWER[data[starts[long] + k]].astype(U64)
        features.append(mix(code))
        where.append(sentence[long])
    doc = np.searchsorted(first, begins, "right") - 1
    return np.concatenate(features), np.concatenate(where), doc, starts[begins], ends[last]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct known words and stems, found by hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, hashes: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        word, where = known_words(self.words, hashes, sentence)
        return self.bias + np.bincount(where, self.weights[word], minlength=n)


def known_words(vocabulary: np.ndarray, hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number in the vocabulary, sentence) of the known words, once per sentence."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == hashes)
    pairs = np.unique(sentence[hit] * len(vocabulary) + at[hit])
    return pairs % len(vocabulary), pairs // len(vocabulary)


def fit_noisy_or(
    labels: np.ndarray, doc: np.ndarray, word: np.ndarray, sentence: np.ndarray, n_words: int, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps on the documents' log-likelihood.

    ``doc``: the document of each sentence; ``word`` and ``sentence``: which words each sentence holds.
    """
    weights, bias = np.zeros(n_words), -5.0
    moments = [np.zeros(n_words + 1), np.zeros(n_words + 1)]
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, weights[word], minlength=len(doc))
        clean = np.bincount(doc, np.logaddexp(0, z), minlength=len(labels))  # minus log of "no sentence is toxic"
        toxic = -np.expm1(-clean)
        by_doc = np.where(labels == 1, (1 - toxic) / np.maximum(toxic, 1e-9), -1.0)
        by_sentence = by_doc[doc] / (1 + np.exp(-z))
        slope = np.append(np.bincount(word, by_sentence[sentence], minlength=n_words), by_sentence.sum()) / len(labels)
        slope[:-1] -= 1e-4 * weights
        for i, (keep, g) in enumerate(((0.9, slope), (0.999, slope * slope))):
            moments[i] = keep * moments[i] + (1 - keep) * g
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return weights, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_words: int = 2_000) -> SentenceModel:
    """A model from at most ``max_documents`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with a null are ignored). Words and stems count if their
    share of toxic documents differs from that of the others beyond chance, the ``max_words`` clearest
    at most. Without labels of both kinds, the model calls nothing toxic.
    """
    picked = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # bounded by max_documents

    def distinct_words(texts: pa.Array) -> list:
        lists = []
        for _, _, data, offsets in text_slices(texts):
            hashes, sentence, doc, _, _ = sentence_features(data, offsets)
            row = doc[sentence]
            order = np.argsort(row, kind="stable")
            parts = np.split(hashes[order], np.searchsorted(row[order], np.arange(1, len(offsets) - 1)))
            lists += [np.unique(x).view(np.int64) for x in parts]
        return [list_array(pa.array(np.concatenate(lists)), np.array([len(x) for x in lists]))]

    totals = sample.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r.toxic == k) for k in (1, 0))
    if not toxic or not clean:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -20.0)
    share, other = F.col("bad") / toxic, (F.col("n") - F.col("bad")) / clean
    pooled = F.col("n") / (toxic + clean)
    surprise = F.abs(share - other) / F.sqrt(pooled * (1.0001 - pooled) * (1 / toxic + 1 / clean))
    chosen = (
        map_text(sample.select("toxic", "text"), distinct_words, "words array<bigint>")
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
        .where((F.col("n") >= 5) & (surprise >= 4))
        .orderBy(surprise.desc(), "word")
        .limit(max_words)
        .collect()
    )
    vocabulary = np.sort(np.array([r.word for r in chosen], np.int64).view(np.uint64))

    def word_pairs(texts: pa.Array) -> list:
        counts, pairs = [], []
        for _, _, data, offsets in text_slices(texts):
            hashes, sentence, doc, _, _ = sentence_features(data, offsets)
            word, where = known_words(vocabulary, hashes, sentence)
            before = np.searchsorted(doc, np.arange(len(offsets)))
            counts.append(np.diff(before))
            code = (where - before[doc[where]]) * max(len(vocabulary), 1) + word
            pairs += np.split(code, np.searchsorted(doc[where], np.arange(1, len(offsets) - 1)))
        return [
            pa.array(np.concatenate(counts), pa.int64()),
            list_array(pa.array(np.concatenate(pairs), pa.int64()), np.array([len(p) for p in pairs])),
        ]

    rows = map_text(sample.select("toxic", "text"), word_pairs, "n_sentences bigint, pairs array<bigint>").drop("text").collect()
    sizes = np.array([r.n_sentences for r in rows])
    before = np.cumsum(sizes) - sizes
    code = [np.array(r.pairs, np.int64) for r in rows]
    word = np.concatenate(code) % max(len(vocabulary), 1)
    sentence = np.concatenate([c // max(len(vocabulary), 1) + b for c, b in zip(code, before, strict=True)])
    weights, bias = fit_noisy_or(
        np.array([r.toxic for r in rows]), np.repeat(np.arange(len(rows)), sizes), word, sentence, len(vocabulary)
    )
    return SentenceModel(vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_sentences``, those more likely toxic than not.

    A text without words, null or empty, scores 0. Existing columns with these names are replaced.
    """

    def run(texts: pa.Array) -> list:
        scores, offending = [], []
        for _, _, data, offsets in text_slices(texts):
            hashes, sentence, doc, starts, ends = sentence_features(data, offsets)
            z = model.log_odds(hashes, sentence, len(doc))
            scores.append(-np.expm1(-np.bincount(doc, np.logaddexp(0, z), minlength=len(offsets) - 1)))
            lists = [[] for _ in range(len(offsets) - 1)]
            for s in np.flatnonzero(z > 0):
                lists[doc[s]].append(data[starts[s] : ends[s]].tobytes().decode("utf-8", "replace"))
            offending += lists
        return [pa.array(np.concatenate(scores)), pa.array(offending, pa.list_(pa.string()))]

    return map_text(docs, run, "score double, toxic_sentences array<string>")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that never trains a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every row of ``documents``; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )
