"""Questions about all documents, asked by blocks of documents and answered by shards of a key space.

Jobs that compare every stretch of text with every other can't ship one row per stretch. Here documents
travel once, in compressed blocks of a few megabytes. In each round a block sends every shard one compact
message about the keys it has there (hashes, counts); a shard compares what all blocks sent and answers
each of them; then the blocks go on with the answers. Spark reuses the one exchange of the blocks in all
rounds of a job, and both blocks and shards are small enough for a task, however large the table is.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.words import U64
from loadcast.session import checkpoint_root, remove_folder, tune_for_long_rows

BLOCK_BYTES = 8 << 20
MESSAGES = "shard bigint, block bigint, message binary"

# A block's question: its rows and earlier answers -> (messages by shard, something to keep for later rounds).
Ask = Callable[[pa.Table, dict[int, bytes], bytes], tuple[dict[int, bytes], bytes]]
# A shard's answers to the messages of several blocks, in their order.
Answer = Callable[[int, list[bytes]], list[bytes]]


# Tables with more text than this get larger blocks and shards.
EVEN_BYTES = 512 << 20


def grown(size: int, total_bytes: int) -> int:
    """The size of a block or shard for a table with ``total_bytes`` of text.

    Every block writes to almost every shard. With both growing as the square root of the table, the number of messages
    grows in proportion to the table instead of its square.
    """
    return int(size * max(1.0, total_bytes / EVEN_BYTES) ** 0.5)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(blob: bytes) -> pa.Table:
    return pa.ipc.open_stream(blob).read_all().combine_chunks()


def _pack_rows(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` as rows of ``block`` and ``rows``; a block has at most ``size`` bytes, or a single row."""

    def packed(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        (rows,) = pa.Table.from_batches(held).combine_chunks().to_batches()
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([_packed(rows)], pa.binary())], ["block", "rows"])

    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = 0
        while at < len(batch):
            n = len(batch) - at
            while n > 1 and (bytes_now := batch.slice(at, n).nbytes) > size:
                n = max(1, min(n - 1, n * size // bytes_now))
            yield batch.slice(at, n)
            at += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for piece in pieces(batch):
                if held and sum(x.nbytes for x in held) + piece.nbytes > size:
                    yield packed(number, held)
                    number, held = number + 1, []
                held.append(piece)
        if held:
            yield packed(number, held)

    tune_for_long_rows(docs.sparkSession)
    return docs.mapInArrow(run, "block bigint, rows binary")


def _partitions(spark: SparkSession) -> int:
    """As many as Spark deals the answers to, so that the blocks stay where they are in later rounds."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_blocks(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` in blocks, for rounds that are parts of one job."""
    return _pack_rows(docs, size).repartition(_partitions(docs.sparkSession), "block")


@contextmanager
def stored_blocks(docs: DataFrame, size: int = BLOCK_BYTES) -> Iterator[DataFrame]:
    """``docs`` in blocks, for several jobs: a bucketed table below the checkpoint folder.

    Its buckets meet the answers without a shuffle of the texts. The table exists only within the ``with``
    statement, so results must be written or checkpointed in there.
    """
    spark = docs.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    folder = f"{checkpoint_root(spark)}/{name}"
    writer = _pack_rows(docs, size).write.option("path", folder)
    writer.bucketBy(_partitions(spark), "block").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        remove_folder(spark, folder)  # dropping a table with a path of its own leaves its files


def pick_texts(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """The column ``text`` of the rows of ``blocks`` whose id is in the only column of ``ids``.

    Only ids and row numbers are shuffled for it; the texts stay in their blocks.
    """
    name = ids.columns[0]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"], batch["rows"], strict=True):
                found = _unpacked(data.as_py())[name].combine_chunks()
                at = np.arange(len(found))
                columns = [pa.array(np.full(len(found), block.as_py())), pa.array(at), found]
                yield pa.RecordBatch.from_arrays(columns, ["block", "at", name])

    def pick(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"text": pa.array([], pa.string())})
        return _unpacked(left["rows"][0].as_py()).select(["text"]).take(right["at"])

    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("at", T.LongType()), ids.schema[0]])
    wanted = blocks.mapInArrow(places, schema).join(ids, name, "left_semi").select("block", "at")
    return blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(pick, "text string")


def ask_shards(
    blocks: DataFrame, answers: DataFrame | None, ask: Ask, answer: Answer, given: DataFrame | None = None
) -> DataFrame:
    """One round: what the shards answer each block, with what the blocks keep for themselves (shard -1).

    ``given`` may hold one more message for each shard, made with ``give``, which comes before the others.
    """

    def rows(block: int, data: bytes, got: dict[int, bytes]) -> pa.Table:
        kept = got.pop(-1, b"")
        messages, keep = ask(_unpacked(data), got, kept)
        # what a block keeps travels under a negative shard number of its own
        sent = {**messages, -1 - block: keep}
        return pa.table(
            {
                "shard": pa.array(list(sent), pa.int64()),
                "block": pa.array([block] * len(sent), pa.int64()),
                "message": pa.array(list(sent.values()), pa.binary()),
            }
        )

    if answers is None:

        def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from rows(batch["block"][i].as_py(), batch["rows"][i].as_py(), {}).to_batches()

        asked = blocks.mapInArrow(first, MESSAGES)
    else:
        asked = _with_answers(blocks, answers, lambda block, data, got: rows(block, data, got), MESSAGES)

    if given is not None:
        asked = asked.unionByName(given)

    def shard(table: pa.Table) -> pa.Table:
        number = table["shard"][0].as_py()
        table = table.sort_by("block")
        if number >= 0:
            made = answer(number, [m.as_py() for m in table["message"]])
            made = pa.table({"shard": table["shard"], "block": table["block"], "message": pa.array(made, pa.binary())})
            return made.filter(pc.greater_equal(made["block"], 0))  # what was given needs no answer
        return pa.table({"shard": pa.array([-1], pa.int64()), "block": table["block"], "message": table["message"]})

    return asked.groupBy("shard").applyInArrow(shard, MESSAGES)


def _with_answers(blocks: DataFrame, answers: DataFrame, use: Callable, schema) -> DataFrame:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        got = {s.as_py(): m.as_py() for s, m in zip(right["shard"], right["message"], strict=True)}
        return use(left["block"][0].as_py(), left["rows"][0].as_py(), got)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def finish_blocks(blocks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, dict[int, bytes], bytes], pa.Table], schema) -> DataFrame:
    """The rows that ``use`` makes of each block's rows, the last answers and what the block kept."""
    return _with_answers(blocks, answers, lambda _, data, got: use(_unpacked(data), got, got.pop(-1, b"")), schema)


def give(content: bytes) -> bytes:
    return b"given:" + content


def is_given(message: bytes) -> bool:
    return message.startswith(b"given:")


def given_content(message: bytes) -> bytes:
    return message[len(b"given:") :]


def planes(values: np.ndarray) -> bytes:
    """Numbers of one size as compressed bytes, all first bytes first: high bytes are mostly alike."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(raw)


def from_planes(blob: bytes, kind) -> np.ndarray:
    kind = np.dtype(kind)
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(raw.reshape(kind.itemsize, -1).T).view(kind).ravel()


def split_keys(keys: np.ndarray, bits: int, shards: int) -> np.ndarray:
    """Where each shard's keys begin in sorted ``keys`` below 2^bits, one more at the end."""
    bounds = np.array([(k << bits) // shards for k in range(shards)], U64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def key_message(keys: np.ndarray, *more: np.ndarray) -> bytes:
    """Sorted keys as differences, and further columns beside them."""
    return pickle.dumps((planes(np.diff(keys, prepend=U64(0))), *[(m.dtype.str, planes(m)) for m in more]))


def read_key_message(message: bytes) -> list[np.ndarray]:
    steps, *more = pickle.loads(message)
    return [np.cumsum(from_planes(steps, U64), dtype=U64), *[from_planes(blob, kind) for kind, blob in more]]


def bit_list(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def read_bits(blob: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(blob, np.uint8), count=n).astype(bool)
