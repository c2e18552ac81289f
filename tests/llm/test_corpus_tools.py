"""Source comparison, archives and resampling against plain versions, on small rows made up for the tests."""

import gzip
import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tidemark.llm import divergence
from tidemark.llm.divergence import audit_sources
from tidemark.llm.queries import archived_pages, benchmark_like, source_differences
from tidemark.llm.resampling import resample
from tidemark.llm.warc import WarcSource, archive_pages, read_archives
from tidemark.session import fresh_dir


def saved(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("sun", "Été", "road", "x1") for b in "abcdefghij"]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 3:], k=rng.choice([3, 40, 90]))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "b", "ç", None])) for i in range(240)]
    rows += [(300, None, "en", "a"), (301, "", "xx", "empty"), (302, "one two", "xx", "b"), (303, "sun " * 60_000, "en", "b"),
             (None, "tree " * 30, "de", "a"), (None, "tree " * 30, "de", "a"), rows[5], rows[5]]
    return spark.createDataFrame([(*row, "t", 1) for row in rows], "doc_id long, text string, lang string, source string, term string, n int")


@pytest.mark.parametrize("cells", [divergence.BLOCK_CELLS, 40])
def test_source_differences_match_a_plain_version(spark, documents, monkeypatch, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    counts, holding = {}, {}
    for row in documents.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row["text"] or "").encode().lower().decode())
        counts.setdefault((row["lang"] or "", row["source"] or ""), Counter()).update(terms)
        holding.setdefault(row["lang"] or "", Counter()).update(set(terms))
    want = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in holding[lang].items() if n >= 30]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p, q = shares(own), shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        pairs = [(-sum(abs(p[t] - x) for t, x in shares(c).items()), s.encode())
                 for (other, s), c in counts.items() if other == lang and s != source]
        terms = [(q[t] - p[t], t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:5])):
            want += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    got = audit_sources(documents, top_terms=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 50


def test_resampling_matches_a_plain_version(spark, documents):
    target = spark.createDataFrame([("sunA suna, roadb",), (None,), ("x1c x1d",)], "text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 50 for n in (1, 2) for i in range(len(words) - n + 1)]

    rows = [(row["doc_id"], *features(row["text"])) for row in documents.collect()]
    given = Counter(bucket for *_, found in rows for bucket in found)
    wanted = Counter(bucket for row in target.collect() for bucket in features(row["text"])[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (given.total() + 50) / ((given[b] + 1) * (wanted.total() + 50))))
            for b in range(50)]
    scored = []
    for doc_id, n_words, found in rows:
        noise = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((n_words >= 20, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), doc_id, len(found), weight))
    scored.sort(key=lambda r: (not r[0], -r[1], r[2] is None, r[2] or 0))
    drawn = 30 * sum(r[0] for r in scored) // 100
    want = [(doc_id, n, weight, score, k if k <= drawn else None) for k, (_, score, doc_id, n, weight) in enumerate(scored, 1)]
    got = resample(documents, target, percent=30, longest=2, buckets=50, seed=7)
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_archives_give_every_page_back(spark):
    same, tricky = "<p>the same page</p>" * 9, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    rows = [(5, "https://a.example/x", same), (2, "https://a.example/y\r\nX: 1", same), (9, None, same), (1, "u", "short"), (3, "u", "short"),
            (4, "u", None), (6, "u", ""), (7, "ü", tricky), (None, "u", same), (8, "u", "é" * 300_000), (9, None, same)]
    pages = spark.createDataFrame([(*row, "d") for row in rows], "page_id long, url string, html string, digest string")
    folder = fresh_dir(spark, "archives")
    archive_pages(pages, folder)
    found = read_archives(spark, folder)
    want = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == same and page_id not in (2, None)
        want[(None if page_id is None else f"urn:page:{page_id}", "revisit" if revisit else "response", "urn:page:2" if revisit else None,
              f"sha256:{hashlib.sha256(payload).hexdigest()}", len(payload), None if revisit else payload)] += 1
    assert Counter((r["record_id"] if r["record_id"].startswith("urn:page:") else None, r["record_type"], r["refers_to"], r["payload_digest"],
                    r["payload_bytes"], None if r["payload"] is None else bytes(r["payload"])) for r in found.collect()) == want
    assert {r["target_uri"] for r in found.collect()} == {"https://a.example/x", "https://a.example/y%0D%0AX: 1", "u", "ü", None}
    # Conditions and columns: both uses of one folder keep their own.
    revisits, others = (read_archives(spark, folder, "record_id string", record_type=t) for t in ("revisit", "response"))
    assert revisits.union(others).count() == len(rows) and revisits.count() == 3
    assert read_archives(spark, folder, "payload_bytes long", target_uri="https://a.example/*").count() == 2
    archive_pages(pages.limit(0), folder)
    assert read_archives(spark, folder, "record_id string").count() == len(rows)


def test_archives_of_other_crawlers(spark, tmp_path):
    # Made up for the test: a description of the crawl, a folded header line, and records compressed one by one.
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n",
               b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://b.example/\r\n long\r\nContent-Type: application/http\r\n"
               b"Content-Length: 27\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nhi\r\n\r\n"]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    spark.dataSource.register(WarcSource)
    got = spark.read.format("warc").load(str(tmp_path)).select("record_type", "target_uri", "payload_bytes", "payload").collect()
    assert [(a, b, n, bytes(p)) for a, b, n, p in got] == [("warcinfo", None, 5, b"a: b\n"), ("response", "http://b.example/ long", 2, b"hi")]


def test_queries_and_empty_tables(spark, documents):
    full, empty = fresh_dir(spark, "tables"), fresh_dir(spark, "tables")
    pages = spark.createDataFrame([(1, "u", "x" * 100), (2, "u", "x" * 100)], "page_id long, url string, html string")
    items = spark.createDataFrame([(1, "suna sunb")], "item_id long, text string")
    for name, frame in (("documents", documents), ("pages", pages), ("benchmark", items)):
        saved(frame, full, name)
        saved(frame.limit(0), empty, name)
    digest = hashlib.sha256(b"x" * 100).hexdigest()
    assert sorted(map(tuple, archived_pages(spark, full).collect())) == [(1, 100, digest, "response", None), (2, 100, digest, "revisit", 1)]
    assert benchmark_like(spark, full).where("rank is not null").count() == benchmark_like(spark, full).where("n_features >= 20").count() // 10
    assert source_differences(spark, full).where("part = 'pair'").count() > 0
    assert [query(spark, empty).count() for query in (source_differences, archived_pages, benchmark_like)] == [0, 0, 0]
