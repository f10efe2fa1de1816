import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fieldpulse.llm import alignment as al


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, al.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, al.PIECES))


def plain(rows, tokenizers):
    """By walking over both token lists byte by byte."""
    first, second = tokenizers
    byte = {c: b for b, c in enumerate(al.byte_alphabet())}
    out, linked = {}, Counter()
    for key, text in rows:
        groups, links = [], []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            bytes_a = [bytes(map(byte.get, first.id_to_token(i))) for i in a]
            bytes_b = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in zip(b, map(second.id_to_piece, b))]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                owner_a = [i for i, t in enumerate(bytes_a) for _ in t]
                owner_b = [i for i, t in enumerate(bytes_b) for _ in t]
                links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
                ends = set(np.cumsum([len(t) for t in bytes_a])) & set(np.cumsum([len(t) for t in bytes_b]))
                start = 0
                for end in sorted(ends):
                    groups.append((sorted(set(owner_a[start:end])), sorted(set(owner_b[start:end]))))
                    start = end
                groups = [([a[i] for i in x], [b[j] for j in y]) for x, y in groups]
        linked.update(links)
        out[key] = groups, links
    most = Counter()
    for (_, j), n in linked.items():
        most[j] = max(most[j], n)
    result = {}
    for key, (groups, links) in out.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        result[key] = (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                       sum(linked[x] == most[x[1]] for x in links), sum(linked[x] for x in links),
                       hashlib.sha256(text.encode()).hexdigest() if text else "", text)
    return result


FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")
ROWS = [(1, "Hello world, hello tokens!"), (2, None), (3, ""), (4, "naïve café 北京大学 🙂🙂"), (5, "  two  spaces\n\n\ttab "),
        (6, "a ▁ mark that pieces use"), (7, "<s> <|endoftext|> </s>"), (8, "12345 67.89"), (9, "Hello world, hello tokens!"),
        (None, "no id"), (11, "a"), (12, " " * 300_000)]


@pytest.mark.parametrize("block", [al.BLOCK_BYTES, 30])
def test_groups_and_links_equal_a_walk_over_bytes(spark, tokenizers, block, monkeypatch):
    monkeypatch.setattr(al, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id int, text string, n_a int").repartition(3)
    got = {r.doc_id: tuple(r[f] for f in FIELDS) for r in al.aligned_documents(docs).collect()}
    assert got == plain(ROWS, tokenizers)
    assert got[6][0] == 0 and got[7][0] > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert al.aligned_documents(docs).isEmpty()


def test_stored_documents(spark, tokenizers):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r[1:]) for r in al.document_alignment(spark, folder).collect()}
    assert got == {k: v[:-1] for k, v in plain(rows, tokenizers).items()}


def test_long_stretches_without_a_shared_end():
    # Ends made up for the test: A and B share only the last one of each document.
    a = np.array([2, 4, 6, 8, 10, 13, 15, 20])
    b = np.array([1, 3, 5, 7, 10, 11, 12, 14, 20])
    assert al.shared_cuts(a, b, np.array([0, 5]), np.array([4, 7])).tolist() == [False] * 4 + [True] + [False] * 2 + [True]
