"""Pack documents into token sequences of a fixed length, as few as possible.

Every document is its token ids and an end id.  Only a document longer than a
sequence is cut, into full pieces and a rest.  Pieces are dealt to buckets of
some ten thousand by a hash; each bucket is packed by best fit decreasing, which
wastes at most about one sequence per bucket.  Then the ids of the pieces are
joined to whole sequences, each with a list of the pieces in it.

Defined cases: a null text counts as empty and is one piece that holds the end
id; repeated rows are packed once each; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.bins import best_fit_decreasing
from rivalry.llm.common import buckets_for, lookup_side, read_table, saved, tidy
from rivalry.llm.tokens import default_tokenizer, tokenizer_at

PIECES_PER_BUCKET = 20_000
PIECE = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's ids into pieces: doc_id, piece, start, length and the ids as little-endian unsigned 32-bit integers."""
    end, width = end_id.to_bytes(4, "little"), 4 * max_tokens

    def cut(batches):
        for batch in batches:
            columns = {name: [] for name in ("doc_id", "piece", "start", "length", "ids")}
            texts = tokenizer_at(tokenizer_path).encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                data = ids + end
                for piece, at in enumerate(range(0, len(data), width)):
                    part = data[at:at + width]
                    for name, value in zip(columns, (doc_id, piece, at // 4, len(part) // 4, part)):
                        columns[name].append(value)
            kinds = {"piece": pa.int32(), "ids": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items()],
                                             names=list(columns))

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(tidy(cut), PIECE))


def pack(pieces: DataFrame, max_tokens: int = 2048, pieces_per_bucket: int = PIECES_PER_BUCKET) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``max_tokens``.

    ``pieces`` must be a saved table, since it is read twice, and should be narrow: each
    bucket is packed in memory.
    """
    buckets = buckets_for(pieces.count(), pieces_per_bucket)

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        chosen, offsets, _ = best_fit_decreasing(part["length"].tolist(), max_tokens)
        first = int(part["bucket"].iloc[0]) << 32
        part = part.drop(columns="bucket")
        part["sequence_id"] = [first + c for c in chosen]
        part["offset"] = offsets
        return part.astype({"sequence_id": "int64", "offset": "int64"})

    spread = F.pmod(F.xxhash64(*pieces.columns), F.lit(buckets))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("bucket", spread).groupBy("bucket")
            .applyInPandas(fill, f"{fields}, sequence_id long, offset long"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """One row per sequence: sequence_id, length, ids and pieces.

    ``ids`` are little-endian unsigned 32-bit integers.  ``pieces`` lists, in their order
    in the sequence, offset, length, doc_id, piece and start (the piece's place in its document).
    """
    # ids and pieces of repeated rows are alike, so each piece gets a number of its own
    pieces = saved(token_pieces(docs, tokenizer_path or default_tokenizer(), max_tokens)
                   .withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    places = saved(pack(pieces.select("number", "length"), max_tokens).drop("length"), "piece-places")
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (pieces.join(lookup_side(places), "number").groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", joined.alias("ids"), F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))
            .select("sequence_id", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids", "pieces"))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of whole sequences, with a checksum of its ids: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    ids = F.substring("ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return (sequences.select("sequence_id", "ids", F.inline("pieces"))
            .select("doc_id", "piece", "start", "length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "offset"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole documents table into sequences of 2,048 tokens, and list their pieces."""
    return sequence_pieces(packed_documents(read_table(spark, root, "documents")))
