import re

import pytest
from pyspark.sql import functions as F

from fieldpulse.llm.mixing import count_words, document_mix, first_words, mix_sources, mixed_documents, source_targets


def shared(sizes, weights=(5.0, 2.0, 1.0), epochs=3):
    """Share the total by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(epochs * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        out = {s: epochs * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if s not in full and out[s] > epochs * sizes[s]}
        if not over:
            return out
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 50, None: 7, "é": 300, "Z": 0}, {"a": 5}, {"a": 0, "b": 0}, {"x": 1, "y": 10**6, "z": 2}])
def test_targets_match_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(shared(sizes) if sum(sizes.values()) else {s: 0.0 for s in sizes})


def test_taken_words_equal_targets_and_reruns_agree(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", (i * 37) % 91) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int").withColumn("target", F.lit("clash"))
    args = (F.col("words"), F.col("source"), [F.col("doc_id")])
    got = mix_sources(df, *args).collect()
    assert len(got) == len(rows)
    for source in ("big", "small", None):
        mine = [r for r in got if r.source == source]
        assert sum(r.taken for r in mine) == round(mine[0].target)
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
        assert mine[0].source_size == sum(r.size for r in mine)
    again = mix_sources(df.repartition(7), *args).collect()
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in again}
    assert mix_sources(df.limit(0), *args).count() == 0


def test_mixed_documents_repeat_and_cut_texts(spark):
    rows = [(1, " one  two\tthree ", "a", 15), (2, None, "a", 0), (3, "", "b", 0), (4, "w " * 200, "b", 400),
            (4, "w " * 200, "b", 400), (5, "x y z", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    got = out.collect()
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in got)
    plan = mix_sources(docs, count_words(F.col("text")), F.col("source"), [F.col("doc_id"), F.col("text")])
    assert sum(len(r.text.split()) for r in got) == plan.agg(F.sum("taken")).first()[0]


def test_first_words_keeps_spaces(spark):
    df = spark.createDataFrame([(" a  b c\n", n) for n in (1, 2, 3)], "t string, n int")
    assert [r[0] for r in df.select(first_words(F.col("t"), F.col("n"))).collect()] == [" a  ", " a  b ", " a  b c\n"]


def test_document_mix_counts_whole_texts(spark, sf_small):
    got = {r.doc_id: r.size for r in document_mix(spark, sf_small).collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    assert got == {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
