"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join: in each run, every set follows a path of tokens sampled by a shared hash, so that similar sets
tend to take the same path. Sets that end in a small bucket are compared with each other; larger buckets
split again on the next sampled token. Runs repeat until a similar pair is missed with less than the
probability wanted. Candidates are then compared exactly, on their whole shingle sets.

Documents with equal sets are one text throughout; copies are never compared or expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.blocks import from_planes, planes
from loadcast.llm.words import LETTER_OR_DIGIT, LOWER, U64, WORDS, find_words, map_text, mix, text_slices, whole_windows
from loadcast.session import checkpoint_root

TOKENS = 128  # sampled tokens of a set: its least shingles under as many hash functions
BUCKET = 2_000  # sets that one task compares with each other
MAX_DEPTH = 6


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles; a shorter text is one shingle, one without words has none."""
    whole = whole_windows(first, len(hashes), size)[: max(len(hashes) - size + 1, 0)]
    windows = WORDS.windows(hashes, size)
    out = []
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= size:
            out.append(np.unique(windows[a : b - size + 1][whole[a : b - size + 1]]))
        else:
            out.append(WORDS.windows(hashes[a:b], int(b - a)) if b > a else np.zeros(0, U64))
    return out


def path_runs(similarity: float, recall: float) -> int:
    """Runs after which a similar pair has shared the first two tokens of a path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**2))


def sampled_tokens(sets: list[np.ndarray], runs: int) -> tuple[np.ndarray, np.ndarray]:
    """The beginning of each set's path in each run, and 16 bits of its least shingle under each hash function.

    A path begins with the hash of two whole tokens. Empty sets get zeros.
    """
    filled = np.array([len(s) > 0 for s in sets])
    out = np.zeros((len(sets), TOKENS), np.uint16)
    paths = np.zeros((len(sets), runs), U64)
    if filled.any():
        sizes = np.array([len(s) for s in sets])[filled]
        values, begins = np.concatenate(sets), np.cumsum(sizes) - sizes
        for k in range(TOKENS):
            least = np.minimum.reduceat(values * U64(2 * k + 1) ^ mix(np.array([k + 1], U64)), begins)
            out[filled, k] = (mix(least) >> U64(48)).astype(np.uint16)
            if k < 2 * runs:
                paths[filled, k // 2] = mix(paths[filled, k // 2] + least + U64(k))
    return paths, out


def set_id(shingles: np.ndarray) -> int:
    """A number for the whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=U64) + U64(len(shingles))], U64)).view(np.int64)[0])


def _sets_of(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(texts, 1 << 20):
        _, _, hashes, first = find_words(data, offsets, LETTER_OR_DIGIT, LOWER)
        yield shingle_sets(hashes, first, size)


def sketch(docs: DataFrame, size: int, runs: int) -> DataFrame:
    """``doc_id``, ``text_id`` (equal for equal shingle sets, null without words), ``paths`` and ``tokens``."""

    def run(texts: pa.Array) -> list:
        ids, paths, tokens = [], [], []
        for sets in _sets_of(texts, size):
            ids += [set_id(s) if len(s) else None for s in sets]
            begun, sampled = sampled_tokens(sets, runs)
            paths += list(begun.view(np.int64))
            tokens += [row.tobytes() for row in sampled]
        return [pa.array(ids, pa.int64()), pa.array(paths, pa.list_(pa.int64())), pa.array(tokens, pa.binary())]

    return map_text(docs.select("doc_id", "text"), run, "text_id bigint, paths array<bigint>, tokens binary").drop("text")


def _components(near: np.ndarray) -> np.ndarray:
    """The least member that each member is linked to, directly or through others."""
    label = np.arange(len(near))
    while True:
        least = np.where(near, label[None, :], len(near)).min(axis=1)
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _runs_of(column: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(column)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(column)], strict=True)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole buckets from batches sorted by ``bucket``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["bucket"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1]["bucket"][0].as_py() != keys[0] or last:
            done = [*held, batch.slice(0, last)] if last else held
            yield pa.Table.from_batches(done).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def compare_buckets(rows: DataFrame, least_share: float) -> DataFrame:
    """``a`` and ``b``: links that connect the texts of each bucket which share enough sampled tokens.

    ``rows``: ``bucket``, ``text_id``, ``tokens``. A text is linked to one other of its connected texts, so there are
    fewer links than texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_bucket(batches):
            ids = table["text_id"].to_numpy()
            tokens = np.frombuffer(b"".join(x.as_py() for x in table["tokens"]), np.uint16).reshape(-1, TOKENS)
            a, b = [], []
            for begin, end in _runs_of(table["bucket"].to_numpy()):
                part, members = tokens[begin:end], ids[begin:end]
                if end - begin == 2:
                    if (part[0] == part[1]).mean() >= least_share:
                        a.append(members[:1])
                        b.append(members[1:])
                    continue
                near = np.stack([(part == row).mean(axis=1) >= least_share for row in part])
                label = _components(near)
                linked = label != np.arange(len(label))
                a.append(members[label[linked]])
                b.append(members[linked])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return rows.select("bucket", "text_id", "tokens").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint")


def tiled(rows: DataFrame, key: str, bucket: int) -> DataFrame:
    """Rows in buckets of bounded size in which every two rows with the same ``key`` meet.

    Keys with more than ``bucket`` rows are cut in parts, and each two parts make a bucket. Adds ``bucket``
    and ``part`` (0 or 1: which of the two parts; 2 if both are the same).
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / bucket).alias("parts")).where(F.col("parts") >= 1)
    mine = F.pmod(F.xxhash64("text_id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    return (
        rows.join(sizes, key)
        .withColumn("mine", mine)
        .select("*", other)
        .withColumn("bucket", F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other")))
        .withColumn("part", F.when(F.col("mine") == F.col("other"), 2).otherwise((F.col("mine") > F.col("other")).cast("int")))
        .drop("parts", "mine", "other")
    )


def chosen_path_links(texts: DataFrame, similarity: float, runs: int) -> DataFrame:
    """Links ``a``, ``b`` that connect texts whose sampled tokens suggest at least the similarity."""
    least_share = similarity - 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)

    def token(run, depth: int):
        at = F.pmod(2 * runs + run * MAX_DEPTH + depth, F.lit(TOKENS)) * 2 + 1
        return F.substring("tokens", at, F.lit(2))

    paths = texts.select("text_id", F.posexplode("paths").alias("run", "bucket"))
    texts = texts.select("text_id", "tokens")
    found = None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        shared = paths.join(sizes, "bucket").join(texts, "text_id").checkpoint()
        links = compare_buckets(shared.where(F.col("n") <= BUCKET), least_share)
        found = links if found is None else found.unionByName(links)
        large = shared.where(F.col("n") > BUCKET)
        if large.isEmpty():
            return found.distinct()
        paths = large.select("text_id", "run", F.xxhash64("bucket", token(F.col("run"), depth)).alias("bucket"))
    # What still shares a long path is mostly alike. It is compared in full too, in parts.
    rest = paths.withColumnRenamed("bucket", "path").join(texts, "text_id")
    return found.unionByName(compare_buckets(tiled(rest, "path", BUCKET // 2), least_share)).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``text_id`` and ``group_id``, the least text that it is connected to, for all texts in ``links``.

    Every round joins each text to the least neighbour of its group and then to that one's group, so distances
    halve; rounds end when nothing changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    groups = both.groupBy(F.col("a").alias("text_id")).agg(F.least("a", F.min("b")).alias("group_id")).checkpoint()
    while True:
        near = both.join(groups.select(F.col("text_id").alias("b"), "group_id"), "b").groupBy(F.col("a").alias("text_id")).agg(F.min("group_id").alias("near"))
        better = groups.join(near, "text_id").select("text_id", F.least("group_id", "near").alias("next"), "group_id")
        heads = groups.select(F.col("text_id").alias("next"), F.col("group_id").alias("head"))
        new = better.join(heads, "next", "left").select(
            "text_id", F.least("next", F.coalesce("head", "next")).alias("group_id"), F.col("group_id").alias("before")
        ).checkpoint()
        groups = new.select("text_id", "group_id")
        if new.where("group_id <> before").isEmpty():
            return groups


def id_filter(groups: DataFrame, bits: int = 24) -> np.ndarray:
    """A bit for each hash that an id in ``groups`` has, 2^bits in all, whatever the number of ids."""
    place = F.pmod(F.col("text_id"), F.lit(1 << bits))
    words = groups.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(pmod(text_id, {1 << bits}) % 64 AS INT))").alias("bit"))
    out = np.zeros(1 << (bits - 6), np.int64)
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2^(bits - 6) rows
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def exact_links(docs: DataFrame, groups: DataFrame, copies: DataFrame, size: int, similarity: float) -> DataFrame:
    """``a``, ``b`` and ``n``: each text's links within its group, on whole shingle sets.

    Rows with ``n`` count the documents similar to ``a``; ``b`` is a text that connects ``a`` with the least one.
    """

    # Most texts have no candidate. A filter of fixed size keeps nearly all of those from the shuffle; the
    # join drops the rest.
    held = docs.sparkSession.sparkContext.broadcast(id_filter(groups))

    def run(texts: pa.Array) -> list:
        ids, packed = [], []
        for sets in _sets_of(texts, size):
            for s in sets:
                number = set_id(s) if len(s) else None
                place = (number or 0) % (64 * len(held.value))
                if number is not None and int(held.value[place >> 6]) >> (place & 63) & 1:
                    ids.append(number)
                    packed.append(planes(np.diff(s >> U64(24), prepend=U64(0))))  # 40 bits tell a group's shingles apart
                else:
                    ids.append(None)
                    packed.append(None)
        return [pa.array(ids, pa.int64()), pa.array(packed, pa.binary())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_bucket(batches):
            for begin, end in _runs_of(table["bucket"].to_numpy()):
                yield _compare(table.slice(begin, end - begin), similarity)

    sets = map_text(docs.select("text"), run, "text_id bigint, shingles binary").drop("text").where("text_id IS NOT NULL")
    wanted = sets.join(groups, "text_id").groupBy("text_id", "group_id").agg(F.first("shingles").alias("shingles"))
    rows = tiled(wanted.join(copies.select("text_id", "copies"), "text_id"), "group_id", BUCKET // 2)
    rows = rows.select("bucket", "text_id", "part", "copies", "shingles").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(compare, "a bigint, b bigint, n bigint")


def _compare(table: pa.Table, similarity: float) -> pa.RecordBatch:
    ids, part, copies = (table[c].to_numpy() for c in ("text_id", "part", "copies"))
    sets = [np.cumsum(from_planes(x.as_py(), U64), dtype=U64) for x in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two texts or more count for intersections; they are taken some thousand at a time.
    number = np.cumsum(counts > 1) - 1
    row, column = np.repeat(np.arange(len(sets)), sizes), np.where(counts > 1, number, -1)[which]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += has @ has.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(near, False)
    # Two parts of a large group: pairs within one part are counted where it meets itself.
    counted = near if part[0] == 2 else near & (part[:, None] != part[None, :])
    least = ids[_components(near)]
    n = counted @ copies
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least), pa.array(n.astype(np.int64))], ["a", "b", "n"])


def join_similar(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``class_id``, ``text_id`` and ``n_links`` for every row of ``docs``.

    ``class_id`` is the least ``doc_id`` that a document is linked to, directly or through others; ``n_links``
    counts all other rows whose set of ``size``-word shingles has at least the similarity, copies included.
    Words are digits, lower-cased letters and characters beyond ASCII; a text of fewer than ``size`` words is one
    shingle. Texts without words, null or empty, are linked to nothing and are their own class. A similar pair is
    overlooked with a probability of at most one minus ``recall``.
    """
    checkpoint_root(docs.sparkSession)  # makes sure that a checkpoint folder is set
    runs = path_runs(similarity, recall)
    rows = sketch(docs, size, runs).checkpoint()
    texts = (
        rows.where("text_id IS NOT NULL")
        .groupBy("text_id")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first(F.struct("paths", "tokens")).alias("sample"))
    ).checkpoint()
    groups = connected(chosen_path_links(texts.select("text_id", "sample.*"), similarity, runs))
    exact = exact_links(docs, groups, texts, size, similarity).checkpoint()
    classes = connected(exact.where("a <> b"))
    links = exact.groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("others"))
    known = (
        texts.select("text_id", "copies", "first_id")
        .join(classes, "text_id", "left")
        .join(links, "text_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "text_id"))
    )
    least = known.groupBy("group_id").agg(F.min("first_id").alias("class_id"))
    known = known.join(least, "group_id").select(
        "text_id", "class_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    return rows.select("doc_id", "text_id").join(known, "text_id", "left").select(
        "doc_id",
        F.when(F.col("text_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        "text_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of similar documents for every row of ``documents``."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
