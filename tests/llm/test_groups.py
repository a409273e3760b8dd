"""Exact and near duplicates, and components, against brute force."""

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest

from conftest_llm import prose
from rivalry.llm import exact_dedup, graph, near_dedup
from rivalry.llm.words import shingles, word_hashes


def test_exact_groups_match_their_definition(make_docs):
    rows = [(1, "a b", "s"), (2, "ab", "s"), (3, "a\tb\r\n", "s"), (4, "a  b ", "s"), (5, "", "s"), (6, None, "s"), (7, "a b", "s"), (8, "x", "s")]
    got = {r.doc_id: r for r in exact_dedup.exact_groups(make_docs(rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (3, 4, False), 2: (3, 4, False), 3: (3, 4, True), 4: (3, 4, False),  # 3 and 4 are longest, 3 is smaller
        5: (5, 2, True), 6: (5, 2, False), 7: (7, 1, True), 8: (8, 1, True)}
    for i, text, _ in rows:
        assert got[i].text_sha256 == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def test_exact_groups_of_odd_rows(odd_docs):
    got = exact_dedup.exact_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert exact_dedup.exact_groups(odd_docs.limit(0)).count() == 0


def test_exact_groups_match_sql(spark, data_root):
    path = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    assert sorted(map(tuple, exact_dedup.exact_duplicates(spark, path).collect())) == sorted(con.execute(exact_dedup.EXACT_GROUPS_SQL).fetchall())


def edited(text: str, share: float, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    return " ".join(prose(rng.randrange(10**9), 1) if rng.random() < share else w for w in words)


def groups_by_brute_force(rows: list[tuple]) -> dict[int, int]:
    """The smallest id of each document's group, from all pairs."""
    sets = {i: set(shingles(word_hashes(t)).tolist()) for i, t, _ in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in sets}


def test_near_groups_match_brute_force(make_docs):
    rows = []
    for family in range(12):
        base = prose(100 + family, 60 + 40 * family)
        rows += [(20 * family + k, edited(base, 0.004 * k, 1000 * family + k), "s") for k in range(20)]
    rows += [(1000 + i, prose(5000 + i, 30), "s") for i in range(40)]
    got = {r.doc_id: r.group_id for r in near_dedup.near_groups(make_docs(rows)).collect()}
    assert got == groups_by_brute_force(rows)


def test_passages_repeated_on_one_side_do_not_hide_near_copies(make_docs):
    rows = []
    for family in range(8):
        base = prose(300 + family, 400)
        passage = " ".join(base.split()[:60])
        rows += [(2 * family, base, "s"), (2 * family + 1, edited(base, 0.01, family) + f" {passage}" * 500, "s")]
    expected = groups_by_brute_force(rows)
    assert len(set(expected.values())) == 8
    assert {r.doc_id: r.group_id for r in near_dedup.near_groups(make_docs(rows)).collect()} == expected


def test_near_groups_do_not_depend_on_block_size(make_docs, monkeypatch):
    """Buckets cut into many small blocks and pairs around the limit still give whole groups."""
    rows = []
    for family in range(4):
        base = prose(700 + family, 150)
        rows += [(100 * family + k, edited(base, 0.005 * (k % 8), 5000 * family + k), "s") for k in range(60)]
    expected = groups_by_brute_force(rows)
    assert len(set(expected.values())) > 4
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4_000)
    assert {r.doc_id: r.group_id for r in near_dedup.near_groups(make_docs(rows)).collect()} == expected


def test_close_copies_are_dealt_evenly_to_blocks(make_docs, monkeypatch):
    base = prose(800, 1500)
    docs = make_docs([(i, f"{base} {prose(6000 + i, 1)}", "s") for i in range(300)])
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 30)
    members, rows = near_dedup._bucket_members(near_dedup._sketches(docs, 5))
    sizes = [r["count"] for r in members.groupBy("key", "block").count().collect()]
    assert sum(sizes) == rows > 32 * 250
    assert max(sizes) < 3 * 30


def test_near_groups_of_odd_rows(odd_docs, make_docs):
    got = {r.doc_id: r.group_id for r in near_dedup.near_groups(odd_docs).collect()}
    assert got == {None: None, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    kept = near_dedup.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 8, 9]
    assert near_dedup.near_groups(odd_docs.limit(0)).count() == 0


def test_texts_under_one_id_and_unspaced_copies(make_docs):
    """Rows that share only their id all stay; Chinese copies that differ in a character are one group (made-up texts)."""
    rng = random.Random(5)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300))
    docs = make_docs([(1, prose(1, 50), "s"), (1, prose(2, 50), "s"), (1, prose(2, 50), "s"), (2, prose(2, 50) + " end", "s"), (1, None, "s"),
                      (3, chinese, "s"), (4, chinese[:100] + "一" + chinese[101:], "s")])
    kept = near_dedup.keep_one_of_each_group(docs).collect()
    assert len(kept) == 4
    assert {r.text and r.text.split(" end")[0] for r in kept} == {prose(1, 50), prose(2, 50), None, chinese}


def test_prob_min_hash_estimates_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    left, right = rng.exponential(1, 300), rng.exponential(1, 300)
    left[:60] = right[60:120] = 0
    p, q = left / left.sum(), right / right.sum()
    both = [i for i in range(300) if p[i] and q[i]]
    expected = sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in both)
    a, b = (near_dedup.prob_min_hash(elements[w > 0], w[w > 0], 8192) for w in (left, right))
    assert np.mean(a == b) == pytest.approx(expected, abs=0.02)
    assert (near_dedup.prob_min_hash(elements, left + 1) == near_dedup.prob_min_hash(elements, 7 * (left + 1))).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(300, 299), (5, 5)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}, 300: 299}
