"""Quality scores, boilerplate lines, benchmark overlaps, licence notices, the web archive and shards."""

import gzip
import hashlib
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np

from conftest_llm import prose
from rivalry.llm import decontamination, licence_scan, line_dedup, quality, sharding, warc
from rivalry.llm.licence_texts import LICENCE_NOTICES
from rivalry.llm.words import word_hashes
from rivalry.session import work_dir


def test_machine_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.FEATURES), rng.normal(0, 0.3, (quality.FEATURES, quality.RANK)))
    numbers, values = quality.features("Some Words and more words, 12 of them!")
    raw = model.bias + model.linear[numbers] @ values + sum(
        model.factors[numbers[i]] @ model.factors[numbers[j]] * values[i] * values[j] for i in range(len(numbers)) for j in range(i))
    assert abs(model.score(numbers, values) - 1 / (1 + np.exp(-raw))) < 1e-9


def test_held_out_documents_are_told_apart(spark, make_docs):
    # invented good prose and invented shouting
    rows = [(i, prose(i, 60) if i % 3 else (prose(i, 5) + "!! ").upper() * 12, "s") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)] + [(5, None, 0), (9999, 1, 0)], "doc_id long, quality int, toxic int")
    docs = make_docs(rows)
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(i in kept) == (i % 3 > 0) for i in held]) > 0.97


def test_scores_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()  # nothing learned: all score 0.5
    assert quality.keep_good(odd_docs.limit(0), labels).count() == 0


def test_boilerplate_goes_and_copies_stay(make_docs):
    common, copy = "Accept all our cookies before reading on", "\n".join(prose(k, 12) for k in range(5))
    rows = [(i, f"{prose(100 + i, 30)}\n {common} \n{prose(200 + i, 30)}", f"site{i % 7}") for i in range(30)]
    rows += [(50 + i, copy, f"site{i}") for i in range(6)] + [(70, None, None), (71, "", "site1"), (72, common, "site1")]
    docs = make_docs(rows)
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    # the first document that has the line keeps it
    assert got == {i: t and "\n".join(x for x in t.split("\n") if i == 0 or common not in x) for i, t, _ in rows}
    assert line_dedup.remove_boilerplate(docs).columns == docs.columns
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def test_short_pages_lose_long_boilerplate(make_docs):
    """Pages that are mostly boilerplate are cleaned too, and copies on many sites do not raise a line's spread."""
    common, copied = prose(1, 40), prose(2, 40)
    rows = [(i, f"page {i}\n{common}", f"site{i}") for i in range(6)]
    rows += [(10 + i, f"first\n{copied}", f"site{i}") for i in range(9)] + [(20 + i, f"page {i}\n{copied}", f"site{i}") for i in range(1, 4)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(make_docs(rows)).collect()}
    assert got == {i: f"page {i}" if 0 < i < 6 else t for i, t, _ in rows}


def test_every_line_of_edited_versions_stays_somewhere(make_docs):
    """An article in six edited versions on six sites: each line goes from all versions but the first that has it."""
    article = [prose(i, 12) for i in range(30)]
    rows = [(i, "\n".join(article[:i * 4] + [f"{prose(100 + i, 12)} (edited)"] + article[i * 4 + 1:]), f"site{i}") for i in range(6)]
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_boilerplate(make_docs(rows)).collect()}
    assert {line for text in got.values() for line in text} >= set(article)
    assert got[0] == rows[0][1].split("\n") and all(len(got[i]) <= 2 for i in range(1, 6))


def test_cleaned_documents_match_sql(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    assert sorted(map(tuple, line_dedup.cleaned_documents(spark, path).collect())) == sorted(con.execute(line_dedup.CLEANED_SQL).fetchall())


def test_benchmark_items_are_found_with_replaced_words(spark, make_docs):
    items = [(i, prose(900 + i, 20 + 3 * i)) for i in range(12)] + [(50, "too short"), (51, None), (52, ""), (3, prose(903, 29))]
    rng, rows = random.Random(4), []
    for i, text in items[:12]:
        words = text.split()
        for at in range(7, len(words), 9):  # every ninth word replaced
            words[at] = "changed"
        rows.append((i, f"{prose(i, rng.randint(0, 300))}. {' '.join(words).upper()}, {prose(50 + i, 40)}", "s"))
    rows += [(100 + i, prose(2000 + i, 200), "s") for i in range(30)] + [(200, None, None), (201, "", "s"), (202, "too short", "s"), rows[0]]
    docs, benchmark = make_docs(rows), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(12)]
    for r in found:
        before = dict((i, t) for i, t, _ in rows)[r.doc_id].split(".")[0]
        assert abs(r.start_word - len(before.split())) <= 1 and r.matched_words <= r.n_words
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(100, 130), 200, 201, 202}
    assert decontamination.benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_every_licence_notice_is_found_where_it_stands(make_docs):
    notices = [(name, text) for name, texts in LICENCE_NOTICES.items() for text in texts]
    rows = [(i, f"{prose(i, 40 + i)}\n{text.upper()}\n{prose(90 + i, 30)}", "s") for i, (_, text) in enumerate(notices)]
    rows += [(1000, None, None), (1001, "", "s"), (1002, "the licence of this text is unclear to me", "s"), (1003, prose(5, 3000), "s")]
    got = defaultdict(list)
    for r in licence_scan.licence_notices(make_docs(rows)).collect():
        got[r.doc_id].append((r.licence, r.start_word, r.contained))
    assert set(got) == set(range(len(notices)))
    for i, (name, _) in enumerate(notices):
        assert (name, 40 + i, 1.0) in got[i]


def test_changed_and_named_notices_are_found():
    index = licence_scan.NoticeIndex(LICENCE_NOTICES)
    for name, text in [(name, text) for name, texts in LICENCE_NOTICES.items() for text in texts if len(text.split()) > 31]:
        words = text.split()
        words[len(words) // 2] = "changed"
        assert [found[0] for found in index.scan(f"{prose(1, 50)} {' '.join(words)} {prose(2, 50)}")] == [name]
    # made-up authors
    for name, text in [
            ("CC0-1.0", "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to Some Book."),
            ("CC-BY-SA-4.0", "This article is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
            ("CC-BY-NC-4.0", "Our photos are licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
            ("Unlicense", LICENCE_NOTICES["Unlicense"][0]), ("Zlib", LICENCE_NOTICES["Zlib"][0]), ("BSL-1.0", LICENCE_NOTICES["BSL-1.0"][0])]:
        assert [found[0] for found in index.scan(f"{prose(3, 50)} {text} {prose(4, 50)}")] == [name]


def test_archive_restores_records_and_refers_to_one_response(spark):
    body = "<p>" + "ä" * 600
    rows = [(1, "http://a/1", body), (2, "http://a/2", body), (3, None, body), (4, "http://a/4\r\nX: y", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", "x" * 1000), (8, "u", "x" * 1000)]
    path = work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = warc.read_records(spark, path).collect()
    for r in got:
        data = (dict((i, h) for i, _, h in rows)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got if r.page_id < 8) == [
        (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), *((i, "response", None) for i in (4, 5, 6, 7))]
    assert Counter(r.record_type for r in got if r.page_id == 8) == {"response": 1, "revisit": 1}
    records = [bytes(r.record) for r in warc.whole_records(spark, path).collect()]
    blocks = Counter(record.split(b"\r\n\r\n", 1)[1][:-4] for record in records if b"WARC-Type: response" in record)
    assert blocks == {body.encode(): 1, b"x" * 1000: 1, b"short": 2, b"": 2}
    full = next(r for r in records if b"page:3>\r\nWARC-Date" in r)
    assert full.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and full.endswith(b"\r\n\r\n" + body.encode() + b"\r\n\r\n")
    assert all(b"\r\nX: y" not in r for r in records)


def test_archive_is_standard_files_whose_lengths_frame_the_records(spark):
    # made-up pages that hold record ends and record beginnings
    bodies = {1: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 2: "\r\n" * 700, 3: "\r\n" * 700, 4: "", 5: "WARC/1.1\r\n\ufeffä"}
    path = work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([(i, "u", b) for i, b in bodies.items()], "page_id long, url string, html string"), path)
    found = {}
    for file in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).collect():
        data = gzip.decompress(bytes(file.content))
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            length = int(fields[b"Content-Length"])
            assert header.startswith(b"WARC/1.1\r\n") and data[length:length + 4] == b"\r\n\r\n"
            found[fields[b"WARC-Record-ID"]], data = (fields[b"WARC-Type"], data[:length].decode()), data[length + 4:]
    assert {k: v for k, v in found.items() if b"page" in k} == {
        b"<urn:page:%d>" % i: (b"revisit", "") if i == 2 else (b"response", b) for i, b in bodies.items()}
    assert {r.page_id: r.payload_bytes for r in warc.read_records(spark, path).collect()} == {i: len(b.encode()) for i, b in bodies.items()}


def test_archived_pages_match_sql(spark, data_root):
    path = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{path}/pages.parquet')")
    assert sorted(map(repr, map(tuple, warc.archived_pages(spark, path).collect()))) == sorted(map(repr, con.execute(warc.RECORDS_SQL).fetchall()))


def test_shards_are_even_whole_and_numbered(make_docs):
    rows = [(i, prose(i, 5 + i % 90), "s") for i in range(900)] + [(2000 + i, "the same text " * 40, "s") for i in range(300)]
    got = sharding.shard_documents(make_docs(rows), 24).collect()
    assert len(got) == len(rows)
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.doc_id >= 2000}) == 1
    others = sorted(size.values())[:-1]
    assert others[-1] < 1.02 * others[0]


def test_shards_of_odd_rows(odd_docs):
    got = sharding.shard_documents(odd_docs, 3).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in odd_docs.collect())
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in got)
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0


def test_words_of_scripts_without_spaces():
    """Each character of such scripts is a word; punctuation of any script separates words."""
    assert [len(word_hashes(t)) for t in ("数据科学abc，再见", "don’t «naïve» x", "ไทย", "한국어 문장", "𠀀𠀁")] == [7, 4, 3, 2, 2]
    assert (word_hashes("数据，再见") == word_hashes("数 据 再 见")).all()


def test_short_and_unspaced_benchmark_items_are_found(spark, make_docs):
    """Made-up questions: one of 8 words, one in Chinese, and two under one id."""
    short, chinese, first, second = "which river flows through the invented city of", "请问这座虚构城市的主要河流叫什么名字", prose(71, 20), prose(72, 20)
    items = spark.createDataFrame([(1, short), (2, chinese), (3, first), (3, second), (4, "too short")], "item_id long, text string")
    docs = make_docs([(1, f"{prose(1, 40)} {short} {prose(2, 40)}", "s"), (2, f"前言{chinese}？后记", "s"), (3, first, "s"), (4, second, "s"),
                      (5, short.replace("river", "road"), "s"), (6, "this is too short", "s"), (7, f"{prose(3, 70_000)} {short}", "s")])
    found = decontamination.benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 3), (7, 1)]
