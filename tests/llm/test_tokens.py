"""Token ids, packing, the range coder and token files, by exact round trips."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from conftest_llm import prose
from rivalry.llm import packing, token_files
from rivalry.llm.bins import best_fit_decreasing
from rivalry.llm.range_coder import decode, encode
from rivalry.llm.tokens import WordTokenizer, default_tokenizer


def plain_ids(text, end):
    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]
    return np.array(ids, "<u4")


def test_ids_equal_those_of_whole_texts():
    texts = ["", None, "It's a  test, isn't it?\tYes!\r\n...", "ÀÉ İstanbul ΑΣ ς 数据 é a b", "x<|endoftext|>y <|end", "''s 's!' don't&&& $$$ a1b2 _x_ ½", prose(1, 400), " \n", "Ends.", "\nBegins (here): \x00 Ǆ ŉ ß ſ", "w" * 70_000]
    got = WordTokenizer(default_tokenizer()).encode(pa.array(texts))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain_ids(t, 0).tolist()[:-1] for t in texts]


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([6, 5, 3, 4, 2], 10) == ([0, 1, 1, 0, 1], [0, 0, 5, 6, 8], 2)
    sizes = np.random.default_rng(1).integers(1, 101, 3000).tolist()
    chosen, starts, bins = best_fit_decreasing(sizes, 100)
    taken = defaultdict(list)
    for size, b, start in zip(sizes, chosen, starts):
        taken[b].append((start, size))
    for pieces in taken.values():
        pieces.sort()
        assert [s for s, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 100
    assert bins == len(taken) <= -(-sum(sizes) // 100) * 1.02


def test_packed_pieces_restore_the_documents(odd_docs):
    got = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.sequence_pieces(packing.packed_documents(odd_docs)).collect():
        got[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in odd_docs.select("doc_id", "text").distinct().collect():
        ids = plain_ids(row.text, 0)
        pieces = {(r.piece, r.start, r.length, r.ids_crc32) for r in got[row.doc_id]}
        assert pieces == {(k, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))}
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert sum(n for _, n in places) <= 2048
    assert packing.packed_documents(odd_docs.limit(0)).count() == 0


def test_sequences_hold_the_ids_of_every_row(make_docs):
    """Rows that share an id, or have none, keep their own ids."""
    rows = [(1, prose(1, 3000), "s"), (1, prose(2, 2500), "s"), (None, prose(3, 40), "s"), (None, prose(4, 50), "s"), (5, None, "s"), (5, None, "s")]
    parts = []
    for r in packing.packed_documents(make_docs(rows)).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length == sum(p.length for p in r.pieces) <= 2048
        parts += [(p.doc_id or 0, p.start, ids[p.offset:p.offset + p.length]) for p in r.pieces]
    expected = [(i or 0, s, ids[s:s + 2048]) for i, t, _ in rows for ids in [plain_ids(t, 0).tolist()] for s in range(0, len(ids), 2048)]
    assert sorted(parts) == sorted(expected)


@pytest.mark.parametrize("ids", [[], [0], [65535] * 5000, list(range(5000)), [1, 2, 3] * 3000])
def test_coder_restores_ids(ids):
    ids = np.array(ids, np.uint32)
    assert decode(encode(ids), len(ids)).tolist() == ids.tolist()


def test_coder_compresses_and_notices_damage():
    ids = np.random.default_rng(2).zipf(1.5, 30_000) % 40_000
    blocks = encode(ids)
    assert (decode(blocks, len(ids)) == ids).all() and sum(map(len, blocks)) < 1.5 * len(ids)
    damaged = bytearray(blocks[3])  # a byte changed on purpose
    damaged[40] ^= 1
    with pytest.raises(ValueError):
        decode([*blocks[:3], bytes(damaged), *blocks[4:]], len(ids))


def test_token_files_restore_every_document(spark, odd_docs, scratch):
    token_files.write_token_files(odd_docs, f"{scratch}/files", chunk_ids=1000)
    got = token_files.read_token_documents(spark, f"{scratch}/files", with_ids=True).orderBy("start").collect()
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_docs.collect()), key=lambda x: x[:2])
    assert [r.doc_id or 0 for r in got] == [i for _, i, _ in texts]
    start = 0
    for r, (_, _, text) in zip(got, texts):
        ids = plain_ids(text, 2)
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        start += len(ids)
    token_files.write_token_files(odd_docs.limit(0), f"{scratch}/none")
    assert token_files.read_token_documents(spark, f"{scratch}/none").count() == 0
