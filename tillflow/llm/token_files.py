"""Files of token ids in Simple-8b words, in order of document id."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import simple8b
from tillflow.llm.chunks import ChunkEncoder

#: A block, one row of a file, is closed after this many ids; a document is never cut.
BLOCK_IDS = 1 << 18


@lru_cache(2)
def _encoder(path: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    def encode(chunks: list[str]) -> list[bytes]:
        found = library.encode_batch_fast(chunks, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    return ChunkEncoder(encode)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each text, append ``end_id`` and write all ids under ``path``.

    Parts hold ascending ranges of ids. A row is a block: ``part, start`` (ids of the
    part before the block), ``n_ids, doc_ids, lengths`` (ids of each document),
    ``words`` (Simple-8b, little endian) and ``offsets`` (first word of each frame).
    A null text has the end id alone. A null id comes first; rows that repeat an id
    follow each other. ``vocabulary`` is a ``tokenizers`` file on every machine.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    schema = (f"part int, start long, n_ids long, doc_ids array<{kind}>, lengths array<long>, "
              "words binary, offsets array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        names, held, count, id_type = [], [], 0, pa.int64()

        def block() -> pa.RecordBatch:
            words, offsets = simple8b.pack(np.concatenate(held).astype(np.uint64))
            rows = [[part], [start], [count], [names], [[len(x) + 1 for x in held[::2]]],
                    [words.astype("<u8").tobytes()], [offsets.tolist()]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()),
                     pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)],
                                              ["part", "start", "n_ids", "doc_ids", "lengths", "words", "offsets"])

        for batch in batches:
            id_type = batch.column(0).type
            doc_ids = iter(batch.column(0).to_pylist())
            for ids, sizes in encoder.packed(batch.column(1)):
                ends = np.cumsum(sizes)
                for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
                    names.append(next(doc_ids))
                    held += [ids[a:b], end]
                    count += b - a + 1
                    if count >= BLOCK_IDS:
                        yield block()
                        names, held, start, count = [], [], start + count, 0
        if held:
            yield block()

    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` has the end id.
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part_start, start, n, doc_ids, lengths, words, offsets = (c[row] for c in batch.columns)
                ids = simple8b.unpack(np.frombuffer(words.as_py(), "<u8"), offsets.values.to_numpy(),
                                      n.as_py()).astype("<u4")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(ends - sizes + start.as_py() + part_start.as_py()),
                     pa.array(sizes), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(F.broadcast(parts), "part")  # a row for each task that wrote
            .select("part_start", "start", "n_ids", "doc_ids", "lengths", "words", "offsets")
            .mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))
