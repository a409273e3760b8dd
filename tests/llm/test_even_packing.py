"""Balanced windows and the sequences made of them, by exact round trips."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from conftest_llm import prose
from rivalry.llm import balanced_windows as bw
from rivalry.llm.byte_tokens import ByteTokenizer, default_tokenizer
from rivalry.llm.even_packing import evenly_packed, window_pieces


def plain_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts():
    texts = ["", None, " ", "  ", "a  b   c ", "a\n \nb \n c", "It's  don't 's", "x<|endoftext|> y", "数据 é ß a　b 👍🏽",
             "\x1c a \x1c b", "½ ² 12a", " É é", "\t\t  x\r\n", prose(1, 9000), "w" * 70_000, prose(1, 50).upper()]
    got = ByteTokenizer(default_tokenizer()).encode(pa.array(texts))
    assert [np.frombuffer(g, "<u2").tolist() for g in got] == [plain_ids(t) for t in texts]


def test_differencing_balances_known_sizes():
    # the worked example of the method: 8, 7, 6, 5 and 4 differ by 2 in two windows
    assert sorted(total for total, _ in bw.differencing([8, 7, 6, 5, 4], 2)) == [14, 16]
    sizes = np.random.default_rng(3).integers(1, 200, 400).tolist()
    windows = bw.differencing(sizes, 20)
    assert sorted(i for _, members in windows for i in members) == list(range(400))
    assert all(total == sum(sizes[i] for i in members) for total, members in windows)
    totals = [total for total, _ in windows]
    assert max(totals) - min(totals) <= 2


def test_window_count_rises_until_all_fit():
    assert [total for total, _ in bw.balanced([6, 6, 6], 10)] == [6, 6, 6]
    sizes = np.random.default_rng(4).integers(1, 1024, 300).tolist()
    assert max(total for total, _ in bw.balanced(sizes, 1024)) <= 1024


def test_windows_hold_every_part_once_and_are_full():
    lengths = [*np.random.default_rng(5).integers(1, 5000, 700).tolist(), 1, 1, 1024, 2048, 100_000]
    covered, totals = defaultdict(list), []
    for window in bw.pack(lengths, 1024):
        totals.append(sum(length for _, _, length in window))
        for doc, start, length in window:
            covered[doc].append((start, length))
    for doc, length in enumerate(lengths):
        parts = sorted(covered[doc])
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) == length
    short = [t for t in totals if t < 1024]
    assert len(short) == len(set(short)) and all(t & (t - 1) == 0 for t in short)


def test_sequences_restore_the_documents(make_docs, odd_docs):
    sequences = evenly_packed(odd_docs)
    ids_of = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences.collect()}
    documents, places = defaultdict(set), defaultdict(list)
    for r in window_pieces(sequences).collect():
        ids = ids_of[r.sequence_id][r.offset:r.offset + r.length]
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        documents[r.doc_id].add((r.start, tuple(ids), r.doc_tokens))
        places[r.sequence_id].append((r.offset, r.length))
    for row in odd_docs.select("doc_id", "text").distinct().filter("doc_id != 7 or doc_id is null").collect():
        parts = sorted(documents[row.doc_id])
        assert [i for _, ids, _ in parts for i in ids] == [*plain_ids(row.text), 0]
        assert {n for _, _, n in parts} == {len(plain_ids(row.text)) + 1}
    assert sum(r.length for r in window_pieces(sequences).filter("doc_id = 7").collect()) == 2 * (len(plain_ids(prose(2, 80))) + 1)
    for found in places.values():
        found.sort()
        assert found[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(found, found[1:]))
    assert all(len(ids) <= 1024 and (len(ids) & (len(ids) - 1)) == 0 for ids in ids_of.values())
    assert evenly_packed(odd_docs.limit(0)).count() == 0
