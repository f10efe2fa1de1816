import hashlib

import pytest

from fieldpulse.llm import conversation_trie as ct

FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain(rows, others=()):
    """By listing every sequence of first turns."""
    talks = {c: [] for c in others}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    nodes = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(tuple(talk[:d]), []).append(c)
    children = {}
    for n in nodes:
        if n:
            children.setdefault(n[:-1], []).append(n)
    leaves, saved = {}, {}
    for n in sorted(nodes, key=len, reverse=True):
        below = children.get(n, [])
        leaves[n] = sum(leaves[k] for k in below) or 1
        saved[n] = sum(saved[k] for k in below) + (len(nodes[n]) - 1) * (len(n[-1][1].encode()) if n else 0)
    ends = {n: ",".join(map(str, sorted(c for c in m if len(talks[c]) == len(n)))) for n, m in nodes.items()}
    return sorted((min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n],
                   saved[n], hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items())


def result(df):
    return sorted(tuple(r[f] for f in FIELDS) for r in df.collect())


# Conversations made up for the test: shared starts, a long chain with side branches, ties, nulls and repeats.
ROWS = [(c, t, "user" if t % 2 else "bot", f"é{t}" if t < c * 7 else f"{c} {t}") for c in range(1, 6) for t in range(36)] + [
    (9, 1, None, None), (9, None, "user", "first"), (10, 1, "", ""), (10, None, "user", "first"), (11, 2, "b", "x"),
    (11, 2, "a", "y"), (11, 2, "a", "y"), (None, 1, "user", "lost"), (12, 0, "bot", "é0")]
SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("bucket", [ct.BUCKET_ROWS, 7])
def test_nodes_equal_listing_all_beginnings(spark, bucket, monkeypatch):
    monkeypatch.setattr(ct, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(ct, "CHUNK_IDS", 2)
    turns = spark.createDataFrame([(*r, 1) for r in ROWS], SCHEMA + ", depth int")
    others = spark.createDataFrame([(12,), (20,), (21,), (100,), (3,), (None,)], "conv_id long")
    assert result(ct.conversation_trie(turns, others)) == plain(ROWS, [20, 21, 100])


def test_no_conversations(spark):
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    only = spark.createDataFrame([(4,)], "conv_id long")
    assert result(ct.conversation_trie(spark.createDataFrame([], SCHEMA), only)) == plain([], [4])


def test_stored_conversations(spark, sf_small):
    turns = spark.read.parquet(f"{sf_small}/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert result(ct.conversation_trie(turns)) == plain(rows)
