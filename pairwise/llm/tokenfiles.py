"""Token id files: whole texts as ids, entropy coded in blocks that decode in parallel.

A folder of token files holds two Parquet tables:

* ``frequencies``: the id frequencies that all blocks share;
* ``blocks``: one row per block of whole documents, in ascending document id
  order by ``(part, block)``, with the coded ids (see :mod:`.rans`).

Texts are tokenized once; the ids are kept in the shared folder while their
frequencies are counted over all documents. The shared table has one entry per
id of the vocabulary, so its size does not depend on the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairwise.llm.rans import SCALE, FrequencyTable, decode_block, encode_block
from pairwise.llm.stored import stored
from pairwise.llm.textbatch import slices
from pairwise.llm.wordids import shared_encoder

#: A block is closed by the document that brings it to so many ids.
BLOCK_IDS = 1 << 20

BLOCK_SCHEMA = (
    "part int, block int, ids_before bigint, n_ids bigint,"
    " doc_ids array<bigint>, doc_lengths array<bigint>, payload binary"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_type(tokenizer: str) -> str:
    """The smallest little-endian integer type that holds every id of a tokenizer."""
    return "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array into binary values of ``lengths`` elements each."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * data.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def token_ids(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids as values of :func:`id_type`.

    ``tokenizer`` is the path of a word-splitting ``tokenizers`` file, read
    here and sent to the tasks. A null or empty text has no ids.
    """
    kind = id_type(tokenizer)
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for rows, texts in slices(batch, "text", 16 << 20):
                ids, lengths = encoder.encode(texts)
                yield pa.record_batch([rows.column("doc_id"), _binary(ids.astype(kind), lengths)], ["doc_id", "ids"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary"
    )


def _id_counts(tokens: DataFrame, kind: str) -> dict[int, int]:
    """How often each id occurs; at most one entry per id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, ids in slices(batch, "ids", 16 << 20):
                counts = np.bincount(ids.data.view(kind), minlength=len(total))
                counts[: len(total)] += total
                total = counts
        seen = np.flatnonzero(total)
        yield pa.record_batch([seen, total[seen]], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in counts.collect()}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new folder.

    Documents are ordered by id; rows with equal ids follow one another, rows
    with a null id come first. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    kind = id_type(tokenizer)
    tokens = stored(token_ids(docs, tokenizer, id_column, text_column), "token-ids")
    counts = _id_counts(tokens, kind)
    counts[end_id] = counts.get(end_id, 0) + max(1, tokens.count())
    dense = np.zeros(max(counts) + 1, np.int64)
    dense[list(counts)] = list(counts.values())
    table = FrequencyTable.from_counts(dense)
    shared = spark.sparkContext.broadcast(table.frequencies.astype(np.uint32))
    rows = [(int(i), int(table.frequencies[i])) for i in np.flatnonzero(table.frequencies)]
    spark.createDataFrame(rows, "id int, frequency int").coalesce(1).write.parquet(os.path.join(path, "frequencies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(shared.value)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        docs_held, lengths_held, ids_held, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            payload = encode_block(np.concatenate(ids_held), table)
            values = [[part], [block], [before], [held], [docs_held], [lengths_held], [payload]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "block", "ids_before", "n_ids", "doc_ids", "doc_lengths", "payload"]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names)

        end = np.array([end_id], np.uint32)
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(ids.as_buffer(), kind)
                docs_held.append(doc)
                lengths_held.append(len(ids) + 1)
                ids_held += [ids, end]
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield close()
                    block, before = block + 1, before + held
                    docs_held, lengths_held, ids_held, held = [], [], [], 0
        if docs_held:
            yield close()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(os.path.join(path, "blocks"))


def _decoded(spark: SparkSession, path: str, describe, schema: str) -> DataFrame:
    """Decode every block and hand ``describe`` its ids, lengths, document ids and start."""
    table = spark.read.parquet(os.path.join(path, "frequencies")).collect()
    frequencies = np.zeros(max(r["id"] for r in table) + 1, np.uint32)
    frequencies[[r["id"] for r in table]] = [r["frequency"] for r in table]
    assert int(frequencies.sum()) == 1 << SCALE
    shared = spark.sparkContext.broadcast(frequencies)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(path, "blocks"))
    # One total per written file gives each file's first position.
    starts, at = {}, 0
    for r in sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()):
        starts[r["part"]], at = at, at + r["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k] for n in batch.schema.names}
                ids = decode_block(row["payload"].as_buffer(), table)
                start = starts[row["part"].as_py()] + row["ids_before"].as_py()
                yield describe(ids, row["doc_lengths"].values.to_numpy(), row["doc_ids"].values, start)

    return blocks.mapInArrow(run, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (uint32 values) per document."""

    def describe(ids, lengths, docs, start):
        return pa.record_batch(
            [docs, start + np.cumsum(lengths) - lengths, _binary(ids, lengths)], ["doc_id", "start", "ids"]
        )

    return _decoded(spark, path, describe, "doc_id bigint, start bigint, ids binary")


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and CRC-32 of each document's ids, read from token files."""

    def describe(ids, lengths, docs, start):
        ends = np.cumsum(lengths)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        return pa.record_batch(
            [docs, start + ends - lengths, lengths, np.array(sums, np.int64)],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )

    return _decoded(spark, path, describe, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
