"""Write token ids to compressed files in document order, and read documents back from them.

The files are a Parquet table with one row per chunk: the ids and lengths of its
documents, and its token ids as independently coded, checksummed blocks.  Spark
commits the files, so a lost executor leaves no partial ones.  Chunks hold whole
documents of one range of ids, so any document can be read by decoding one chunk.

Defined cases: a null text is empty and has only the end id; rows without an id
come first; rows that repeat an id are documents each; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivalry.llm.common import read_table
from rivalry.llm.range_coder import decode, encode
from rivalry.llm.tokens import default_tokenizer, tokenizer_at
from rivalry.session import work_dir

CHUNK_IDS = 6_000_000
CHUNK = "part int, chunk int, doc_ids array<long>, lengths array<long>, n_ids long, blocks array<binary>"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2,
                      chunk_ids: int = CHUNK_IDS) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of doc_id."""
    tokenizer_path, end = tokenizer_path or default_tokenizer(), end_id.to_bytes(4, "little")

    def row(chunk: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        values = [TaskContext.get().partitionId(), chunk, doc_ids, [len(p) // 4 for p in parts], len(ids), encode(ids)]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          names=["part", "chunk", "doc_ids", "lengths", "n_ids", "blocks"])

    def code(batches):
        chunk, doc_ids, parts, size = 0, [], [], 0
        for batch in batches:
            texts = tokenizer_at(tokenizer_path).encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= chunk_ids:
                    yield row(chunk, doc_ids, parts)
                    chunk, doc_ids, parts, size = chunk + 1, [], [], 0
        if parts:
            yield row(chunk, doc_ids, parts)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(code, CHUNK).write.parquet(path))


def read_token_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start (ids before it in all files), n_tokens, ids_crc32 and, if wanted, its ids."""
    files = spark.read.schema(CHUNK).parquet(path)
    before = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)  # a row per some million ids
    starts = files.select("part", "chunk", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def read(batches):
        for batch in batches:
            for chunk in batch.to_pylist():
                ids = decode(chunk["blocks"], chunk["n_ids"]).astype("<u4")
                ends = np.cumsum(chunk["lengths"])
                starts = ends - chunk["lengths"]
                parts = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts + chunk["first"], pa.int64()),
                           pa.array(chunk["lengths"], pa.int64()), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(parts, pa.binary())] if with_ids else []),
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return files.join(F.broadcast(starts), ["part", "chunk"]).mapInArrow(read, schema)


def token_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole documents table as token files and read every document back."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_documents(spark, path)
