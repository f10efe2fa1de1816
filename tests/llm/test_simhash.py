import random
import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldpulse.llm import simhash as module
from fieldpulse.llm.graph import components
from fieldpulse.llm.simhash import block_masks, crowd_links, deduplicated_documents, document_groups, near_duplicates, simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable over links, by comparing all pairs."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("text", ["", None, " \t", "One", "a b c", "A É b c D e f", "x " * 5000, "a\x85b \x1c c d e f"])
def test_fingerprint(text):
    assert simhash(text) % 2 ** 64 == plain_simhash(text)


def test_groups_of_documents_match_all_pairs(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    want = groups({i: plain_simhash(t) for i, t in docs.items()})
    got = {r.doc_id: r for r in document_groups(spark, sf_small).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.fingerprint == f"{plain_simhash(docs[i]):016x}" for i, r in got.items())


@pytest.mark.parametrize("crowd", [2000, 5])
def test_links_among_fingerprints_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    rnd = random.Random(7)
    prints = {}
    for start in range(0, 400, 40):  # chains and stars of close fingerprints
        prints[start] = rnd.getrandbits(64)
        for i in range(start + 1, start + 40):
            prints[i] = prints[rnd.randrange(max(start, i - 5), i)] ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 3, 5, 6])))
    masks = block_masks(10)
    rows = sorted(((n, p & m), p) for p in set(prints.values()) for n, m in enumerate(masks))
    keys = {k: n for n, k in enumerate(sorted({k for k, _ in rows}))}
    batches = [pa.RecordBatch.from_arrays(
        [pa.array([keys[k] for k, _ in rows[i:i + 97]], pa.int64()),
         pa.array([module.signed(p) for _, p in rows[i:i + 97]], pa.int64())], ["key", "fingerprint"])
        for i in range(0, len(rows), 97)]
    links = [(r["a"], r["b"]) for b in module.links_of_runs(iter(batches)) for r in b.to_pylist()]
    pairs = spark.createDataFrame([x for x in links if x[1] is not None], "a long, b long")
    members = {a for a, b in links if b is None}
    if members:
        pairs = pairs.union(crowd_links(spark.createDataFrame([(m,) for m in members], "a long")))
    assert bool(members) == (crowd == 5)
    found = {r.node: r.component for r in components(pairs).collect()}
    want = groups(prints)
    label = {i: found.get(module.signed(p), module.signed(p)) for i, p in prints.items()}
    assert {frozenset(i for i in want if want[i] == w) for w in want.values()} == \
        {frozenset(i for i in label if label[i] == w) for w in label.values()}


def test_odd_rows(spark):
    rows = [(3, None), (2, ""), (2, ""), (None, "a b c d e"), (None, "f g h i j"), (9, "A b c d e"), (8, "k l m n o")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = [(r.doc_id, r.component_id) for r in near_duplicates(df, F.col("text"), "doc_id").collect()]
    assert sorted(got, key=str) == sorted([(3, 2), (2, 2), (2, 2), (None, 9), (None, None), (9, 9), (8, 8)], key=str)
    kept = deduplicated_documents(df)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [
        (2, ""), (8, "k l m n o"), (9, "A b c d e"), (None, "f g h i j")]
    assert kept.columns == df.columns and deduplicated_documents(df.limit(0)).count() == 0
    clashing = df.withColumns({name: F.lit(name) for name in ("_id", "_text", "_hash", "kept", "docs", "component")})
    assert deduplicated_documents(clashing).count() == 4


def test_groups_that_share_ids_or_have_none(spark):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    near = next(t for i in range(400) if 0 < (simhash(t := " ".join([*words[:i], "other", *words[i + 1:]])) ^ simhash(text)).bit_count() <= 4)
    rows = [(1, "a b c d e"), (1, "k l m n o"), (2, "k l m n o"), (None, text), (None, near)]
    kept = [tuple(r) for r in deduplicated_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {r for r in kept if r[0]} == {(1, "a b c d e"), (1, "k l m n o")}
    assert len(kept) == 3


def test_long_chain_is_one_component(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 1000: 1000, 1001: 1000}
