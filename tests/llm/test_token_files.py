import numpy as np
import pytest

from fieldpulse.llm.token_files import count_document_tokens


def plain_counts(tokens, separator):
    out, start = [], 0
    for i, t in enumerate([*tokens, None]):
        if t == separator or t is None and i > start:
            out.append((len(out), start, i - start))
            start = i + 1
    return out


@pytest.mark.parametrize("width", [2, 4])
def test_documents_across_blocks(spark, tmp_path, width):
    # Token ids made up for the test; 256 and 1 hold the separator's bytes at odd places.
    rng = np.random.default_rng(5)
    files = {"a": rng.choice([0, 1, 256, 257, 7], 5000), "b": np.full(100, 9), "c": np.zeros(64), "d": np.array([0, 5]), "e": []}
    for name, tokens in files.items():
        np.array(tokens, f"<u{width}").tofile(tmp_path / name)
    got = {}
    for r in count_document_tokens(spark, str(tmp_path), 0, width, block_tokens=16).collect():
        got.setdefault(r.file[-1], []).append((r.doc_index, r.first_token, r.n_tokens))
    assert {k: sorted(v) for k, v in got.items()} == {k: plain_counts(v, 0) for k, v in files.items() if len(v)}


@pytest.mark.parametrize("width, separator", [(2, 0), (4, 0), (4, 50256), (2, 257), (8, 1)])
def test_files_larger_than_a_task_reads(spark, tmp_path, width, separator):
    # Token ids made up for the test; many hold bytes of the separator.
    rng = np.random.default_rng(6)
    files = {n: rng.choice([0, 1, 256, 257, 50256, 7], 3000 + n) for n in range(2)}
    for n, tokens in files.items():
        tokens.astype(f"<u{width}").tofile(tmp_path / str(n))
    settings = {"spark.sql.sources.binaryFile.maxLength": "1000", "spark.sql.files.maxPartitionBytes": "501",
                "spark.sql.files.openCostInBytes": "1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = {n: [] for n in files}
        for r in count_document_tokens(spark, str(tmp_path), separator, width, block_tokens=50).collect():
            got[int(r.file[-1])].append((r.doc_index, r.first_token, r.n_tokens))
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert {n: sorted(v) for n, v in got.items()} == {n: plain_counts(v, separator) for n, v in files.items()}


def test_broken_file(spark, tmp_path):
    (tmp_path / "x").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number of tokens"):
        count_document_tokens(spark, str(tmp_path), 0).collect()
