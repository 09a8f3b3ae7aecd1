"""Benchmark passages against a brute-force search of every window."""

import random
import re
import time

import pytest

from strandworks.llm import contamination as c
from strandworks.llm.words import BLOCK, Words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute(text, items, window=13):
    doc, hit, found, longest = words_of(text), set(), set(), 0
    for item, other in items:
        item_words = words_of(other)
        width = min(window, len(item_words))
        for i in range(len(item_words) - width + 1 if width else 0):
            for p in range(len(doc) - width + 1):
                if doc[p:p + width] == item_words[i:i + width]:
                    hit |= set(range(p, p + width))
                    found.add(item)
                    n = width
                    while p + n < len(doc) and i + n < len(item_words) and doc[p + n] == item_words[i + n]:
                        n += 1
                    longest = max(longest, n)
    return len(doc), len(hit), sorted(str(i) for i in found), longest


def sample_texts():
    """Invented texts: passages of the items inside random words, runs of one word, odd rows."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "Élan", "x1", "run", "a", "zeta"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, text(40)), (2, text(13)), (3, "short Item here"), (4, None), (5, "..."), (6, "go " * 20), (7, text(60)), (1, text(20))]
    docs = [text(rng.choice([5, 50, 200])) for _ in range(20)]
    for _, passage in items:
        parts = (passage or "").split()
        for _ in range(3):
            a = rng.randrange(len(parts) + 1)
            docs.append(text(9) + ", other " + "-".join(parts[a:a + rng.choice([12, 13, 30])]).upper() + " other " + text(12))
    return docs + [None, "", "!?", "go " * 50, "SHORT item  here", "short item", items[0][1], items[0][1]], items


@pytest.mark.parametrize("block_bytes", [c.BLOCK_BYTES, 200])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(c, "BLOCK_BYTES", block_bytes)
    docs, items = sample_texts()
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("items", c.F.lit(1))
    got = c.contamination(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    for r in got:
        n, hit, found, longest = brute(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"], r.longest.n_words if r.longest else 0) == (n, hit, found, longest), docs[r.doc_id]
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
        assert sum(s.n_words for s in r.spans) == hit


@pytest.mark.parametrize("block_bytes", [c.BLOCK_BYTES, 200])
def test_rows_with_null_or_repeated_ids_stay_apart(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(c, "BLOCK_BYTES", block_bytes)
    docs, items = sample_texts()
    rows = [(None if i % 3 == 0 else i % 3, text) for i, text in enumerate(docs)]
    found = c.contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == sorted((str(i), *brute(text, items)[:3]) for i, text in rows)


def test_long_passages_take_linear_time():
    """A made-up item of 100,000 words inside a document, one of another kind that repeats a few words."""
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(30_000)}" for _ in range(100_000))
    runs = "go on and " * 30_000
    start = time.process_time()
    counts, spans, items, longest = c.find_passages(["before " + long + " after", "so " + runs, "clean text"], c.BenchmarkIndex([(1, long), (2, runs)], 13))
    assert time.process_time() - start < 60
    assert spans == [[(1, 100_000)], [(1, 90_000)], []] and items == [{0}, {1}, set()]
    assert longest == [(100_000, 0, 1), (90_000, 1, 1), None]


def test_dropping_judges_every_row_by_its_text(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(1, passage), (1, "clean text"), (None, passage), (None, "clean too"), (2, None)]
    kept = c.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, "clean text"), (None, "clean too"), (2, None)]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in c.contamination(docs, none).collect()] == [(2, 0, False)]
    assert c.contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_word_hashes_do_not_depend_on_the_place():
    long = "w" * (3 * BLOCK + 5)
    a, b = Words(["one two", long, "x"]), Words([None, "y " * (BLOCK // 2 - 1) + "ONE", long + " two", "."])
    assert a.hash[0] == b.hash[BLOCK // 2 - 1] and a.hash[1] == b.hash[-1] and a.hash[2] == b.hash[-2]
    assert a.counts.tolist() == [2, 1, 1] and b.counts.tolist() == [0, BLOCK // 2, 2, 0]
