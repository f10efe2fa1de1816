import hashlib
import os
import re

import pytest

from fieldpulse.llm import contamination as c

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    """By trying every window at every place."""
    out = {}
    windows = {(i, tuple(w[k:k + 10])) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 9))}
    by_text = {}
    for i, w in windows:
        by_text.setdefault(w, set()).add(str(i))
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in by_text}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in by_text:
                    hit |= set(range(k, k + size))
                    found |= by_text[tuple(w[k:k + size])]
        out[key] = (len(w), len(hit), sorted(found))
    return out


def rows(df):
    return {r.doc_id: (r.n_words, r.n_hit, sorted({m.item_id for m in r.matches})) for r in df.collect()}


TEXT = "a b c d e f g h i j k l m n"
DOCS = [(1, f"x {TEXT.upper()} y"), (2, "b c d e f g h i j"), (3, None), (4, ""), (5, "été ok"), (6, "la " * 40),
        (7, f"{TEXT}. {TEXT}! b c d e f g h i j k"), (8, "a b c d"), (9, "e f g h i j k l m n"), (10, "!?"), (None, TEXT), (12, "ok " * 300_000)]
ITEMS = [(7, TEXT), (70, "d e f g h i j k l m n o"), (8, "Été  OK"), (9, "la " * 12), (None, "q"), (11, None), (12, "")]


@pytest.mark.parametrize("block", [c.BLOCK_CHARS, 20])
def test_matches_equal_trying_every_window(spark, block, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_CHARS", block)
    monkeypatch.setattr(c, "SHARD_BYTES", 64)
    docs = spark.createDataFrame(DOCS, "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert rows(c.benchmark_matches(docs, items)) == plain(DOCS, ITEMS)


def test_longest_match(spark):
    docs = spark.createDataFrame(DOCS[:1] + DOCS[6:7], "doc_id int, text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id int, text string")
    got = {r.doc_id: [tuple(m) for m in r.matches] for r in c.benchmark_matches(docs, items).collect()}
    assert got == {1: [("7", 1, 14)], 7: [("7", 0, 14)]}


def test_clean_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(*d, 5, "own") for d in DOCS], "doc_id int, text string, n_hit int, matches string")
    items = spark.createDataFrame(ITEMS[:2], "item_id int, text string")
    kept = c.clean_documents(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 8, 10, 12]
    assert kept.where("n_hit = 5 and matches = 'own'").count() == 8


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id int, text string"), spark.createDataFrame(ITEMS, "item_id int, text string")
    assert c.benchmark_matches(docs, items.limit(0)).where("n_hit > 0").isEmpty()
    assert c.benchmark_matches(docs.limit(0), items).isEmpty()


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    want = {k: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for k, (n, h, i) in plain(
        [(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()]).items()}
    assert {r[0]: tuple(r[1:]) for r in c.document_contamination(spark, folder).collect()} == want
    assert any(w[4] for w in want.values()) and not all(w[4] for w in want.values())
