import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fieldpulse.llm.spotsigs import (ANCHORS, compare_with_successors, document_fingerprints, fingerprint_classes,
                                     likeness, near_copies, signatures)


def chains(text):
    words = re.findall(r"[^\W_]+", text.lower())
    out = set()
    for i, w in enumerate(words):
        content = [x for x in words[i + 1:] if x not in ANCHORS][:2]
        if w in ANCHORS and len(content) == 2:
            out.add(" ".join(content))
    return out


def test_signatures_are_content_chains_after_common_words(spark):
    texts = ["At a rally to kick off a weeklong campaign, the President is to speak of THE economy",
             "the the Haus und der Garten sind groß", "no-anchors here?", "the end", "", None, "the a b " * 5000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [set(r[0]) for r in df.select(signatures(F.col("t"))).collect()]
    for text, found in zip(texts, got):
        want = chains(text or "") or {text or ""}
        hashed = spark.createDataFrame([(x,) for x in want], "x string").select(F.hash("x")).collect()
        assert found == {r[0] for r in hashed}


def test_likeness_is_jaccard_whatever_the_lengths(spark):
    rows = [([1, 2, 3], [2, 3, 4]), ([1], [1]), ([1], list(range(5000))), ([1, 2], [3, 4])]
    df = spark.createDataFrame(rows, "a array<int>, b array<int>")
    assert [r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect()] == pytest.approx([0.5, 1, 1 / 5000, 0])


def every_pair(sets, threshold):
    return {frozenset((a, b)) for a, b in combinations(sets, 2)
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold}


def test_near_copies_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    originals = [rng.sample(range(3000), n) for n in (1, 2, 4, 5, 10, 10, 25, 60, 200)]
    sets = {}
    for original in originals:  # a common part in many, and copies with some signatures changed, added or left out
        for _ in range(25):
            kept = [s for s in original if rng.random() > 0.08] or original
            sets.setdefault(frozenset(kept + rng.sample(range(40), rng.randrange(1 + len(kept) // 8))), len(sets))
    sets = {i: s for s, i in sets.items()}
    rows = [(i, str(i), sorted(s)) for i, s in sets.items()] + [(1000 + i, str(i), sorted(sets[i])) for i in range(9)]
    classes = spark.createDataFrame(rows, "doc_id long, class_id string, signatures array<int>")
    for threshold in (0.8, 0.5):
        got = near_copies(classes, threshold).collect()
        want = every_pair(sets, threshold)
        assert {frozenset((r.doc_a, r.doc_b)) for r in got} == want and len(got) == len(want) > 100


def test_near_copies_of_odd_documents(spark):
    text = " ".join(f"the harvest{i} of field{i}" for i in range(30))
    rows = [(4, text), (2, text), (None, text), (7, text + " in late autumn rain"), (8, ""), (9, None), (3, "no anchors")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("signatures", F.lit("clash"))
    classes = fingerprint_classes(docs)
    assert classes.count() == len(rows) and classes.select("class_id").distinct().count() == 4
    assert [(r.doc_a, r.doc_b) for r in near_copies(classes).collect()] == [(2, 7)]
    assert near_copies(fingerprint_classes(docs.limit(0))).count() == 0


def test_edited_text_takes_the_start_of_the_next_document(spark):
    rows = [(5, "abcdefgh"), (1, "ÄÖÜßäöüé"), (9, None), (3, "x"), (9, None), (None, "no id here")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    got = {r.doc_id: r.edited for r in compare_with_successors(df).collect()}
    assert got == {None: "no id heÄÖ", 1: "ÄÖÜßäöx", 3: "x", 5: "abcdef", 9: ""}
    assert compare_with_successors(df).count() == len(rows)
    assert compare_with_successors(df.limit(0)).count() == 0


def test_document_fingerprints(spark, sf_small):
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect())
    got = {r.doc_id: r for r in document_fingerprints(spark, sf_small).collect()}
    assert len(got) == len(docs)
    prints = {}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        k = len(text) // 4
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - k] + after[:k]).encode()).hexdigest()
        assert prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint
    rows = list(got.values())
    assert sum(r.near_edited for r in rows) / len(rows) > 0.5 > 0.1 > sum(r.near_next for r in rows) / len(rows)
