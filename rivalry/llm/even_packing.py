"""Pack documents into token sequences that need no padding, by balanced windows.

Every document is its token ids and an end id.  Documents are dealt to buckets of
some thousand by row number, so copies don't meet in one bucket.  In a bucket,
full sequences are cut from long documents; their ends and the short documents are
divided over windows of nearly equal totals (``balanced_windows``), whose small gaps
are filled with cut pieces.  What is left of a bucket becomes sequences of a power
of two, a length that needs no padding either.

Defined cases: a null text counts as empty and is one piece that holds the end id;
repeated rows are packed once each; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.balanced_windows import pack
from rivalry.llm.byte_tokens import default_tokenizer, tokenizer_at
from rivalry.llm.common import buckets_for, read_table, tidy

DOCUMENTS_PER_BUCKET = 4_000
SEQUENCE = ("sequence_id long, ids binary, "
            "pieces array<struct<offset: long, length: long, doc_id: long, start: long, doc_tokens: long>>")


def evenly_packed(docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per sequence: sequence_id, ids and pieces.

    ``ids`` are little-endian unsigned 32-bit integers.  ``pieces`` lists, in their order in
    the sequence, offset, length, doc_id, start (the piece's place in its document) and
    doc_tokens (all ids of the document, the end id included).
    """
    path, end = tokenizer_path or default_tokenizer(), end_id.to_bytes(2, "little")

    def tokenize(batches):
        for batch in batches:
            ids = pa.array([i + end for i in tokenizer_at(path).encode(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), batch.column("doc_id"), ids], ["bucket", "doc_id", "ids"])

    def fill(bucket: pa.Table) -> pa.Table:
        documents = [np.frombuffer(ids, "<u2") for ids in bucket.column("ids").to_pylist()]
        doc_ids = bucket.column("doc_id").to_pylist()
        first = bucket.column("bucket")[0].as_py() << 32
        rows = []
        for number, window in enumerate(pack(list(map(len, documents)), max_tokens)):
            pieces, offset = [], 0
            for doc, start, length in window:
                pieces.append({"offset": offset, "length": length, "doc_id": doc_ids[doc], "start": start, "doc_tokens": len(documents[doc])})
                offset += length
            ids = np.concatenate([documents[doc][start:start + length] for doc, start, length in window])
            rows.append({"sequence_id": first + number, "ids": ids.astype("<u4").tobytes(), "pieces": pieces})
        return pa.Table.from_pylist(rows, schema)

    piece = pa.struct([(name, pa.int64()) for name in ("offset", "length", "doc_id", "start", "doc_tokens")])
    schema = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(piece))])
    buckets = buckets_for(docs.count(), DOCUMENTS_PER_BUCKET)
    return (docs.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(tidy(tokenize), "bucket long, doc_id long, ids binary")
            .groupBy("bucket").applyInArrow(fill, SEQUENCE))


def window_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with a checksum of its ids: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    ids = F.substring("ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return (sequences.select("sequence_id", "ids", F.inline("pieces"))
            .select("doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def evenly_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole documents table into sequences of at most 1,024 tokens, and list their pieces."""
    return window_pieces(evenly_packed(read_table(spark, root, "documents")))
