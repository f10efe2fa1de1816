"""Byte-pair encoding and decoding with forced boundaries.

Byte pairs that occur inside no token of the vocabulary can't be merged over,
so a word can be cut between them and each fragment encoded by itself.
Fragments repeat far more often than words, and their codes are remembered.
Reads vocabularies whose words are lower case and end in a suffix, in the JSON
format of the ``tokenizers`` library, and gives the same ids as that library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from ..sources.tables import load

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 60_000       # words and fragments whose codes a task keeps, at most

# Unicode white space, which separates words and is dropped.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


@cache
def word_pattern(limit: int) -> re.Pattern:
    """Words of texts whose characters lie below ``limit``: runs of letters,
    single digits, English endings after an apostrophe, and runs of the rest."""
    letters, numbers = [], []
    for kind, run in groupby(range(limit), lambda c: unicodedata.category(chr(c))[0]):
        if kind in "LN":
            first, *rest = run
            (letters if kind == "L" else numbers).append(f"\\U{first:08x}-\\U{(rest or [first])[-1]:08x}")
    letters, numbers = "".join(letters), "".join(numbers)
    return re.compile(rf"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{numbers}]|[^{_SPACE}{letters}{numbers}]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


class WordCodes(dict):
    """Codes of words as bytes of 32-bit ids, worked out when first asked for."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        merges = [tuple(m) for m in model["merges"]]
        self.final = BPE(self.vocab, merges, end_of_word_suffix=self.suffix)
        self.inner = BPE(self.vocab, merges)
        self.alphabet = byte_alphabet()
        bare = [t.removesuffix(self.suffix) for t in self.vocab]
        self.inside = {t[i:i + 2] for t in bare for i in range(len(t) - 1)}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.fragments: dict[tuple[str, bool], bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        chars = "".join(map(self.alphabet.__getitem__, word.encode()))
        cuts = [0, *(i for i in range(1, len(chars)) if chars[i - 1:i + 1] not in self.inside), len(chars)]
        code = b"".join(self.fragment(chars[a:b], b == len(chars)) for a, b in zip(cuts, cuts[1:]))
        if len(word) <= 64:
            self[word] = code
        return code

    def fragment(self, chars: str, last: bool) -> bytes:
        code = self.fragments.get((chars, last))
        if code is None:
            model = self.final if last else self.inner
            code = array("i", [t.id for t in model.tokenize(chars)]).tobytes()
            if len(self.fragments) >= REMEMBERED // 4:
                self.fragments.clear()
            if len(chars) <= 16:
                self.fragments[chars, last] = code
        return code

    def encode(self, text: str) -> bytes:
        """Codes of a whole text; special tokens written out in it count as such."""
        if any(s in text for s in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            return b"".join(self.special.get(p) or self.encode(p) for p in parts if p)
        # Lower case letter by letter: a final capital sigma has no form of its own here.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        try:
            plain.encode("latin-1")
            words = word_pattern(0x100)
        except UnicodeEncodeError:
            words = word_pattern(0x110000)
        return b"".join(map(self.__getitem__, words.findall(plain)))


@lru_cache(maxsize=1)
def word_codes(vocabulary: str) -> WordCodes:
    """Kept for the tasks that follow in the same process."""
    return WordCodes(json.loads(vocabulary))


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The JSON text of a vocabulary file, from a local path or any storage that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode(text: Column, spark: SparkSession, vocabulary: str) -> Column:
    """Token ids (array of int) of a text column; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = word_codes(shared.value)
        for batch in batches:
            data, ends = bytearray(), [0]
            for text in batch:
                data += codes.encode(text.as_py() or "")
                ends.append(len(data) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(
                pa.int32(), ends[-1], [None, pa.py_buffer(data)]))
            del data
            pa.default_memory_pool().release_unused()  # the process may serve other tasks next

    return ids(text)


def decode(ids: Column, spark: SparkSession, vocabulary: str) -> Column:
    """The text of token ids: tokens joined by spaces, word ends and special tokens included."""
    spec = json.loads(vocabulary)
    tokens = {i: t for t, i in spec["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"] for t in spec["added_tokens"]}
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.__getitem__
        for batch in batches:
            flat, ends = batch.values.to_numpy(), batch.offsets.to_numpy().tolist()
            yield pa.array([" ".join(map(token, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.string())
            pa.default_memory_pool().release_unused()

    return text(ids)


def encoded_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text and their number.

    ``vocabulary_path`` defaults to VOCABULARY in the folder that the
    environment variable TOKENIZER_DIR names.  Columns ``token_ids`` and
    ``n_tokens`` are replaced if they exist.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(spark, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.withColumn("token_ids", encode(F.col("text"), spark, vocabulary)).withColumn(
        "n_tokens", F.size("token_ids").cast("long"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encoded_documents(load(spark, data_dir, "documents", "doc_id", "text"), path)
    decoded = decode(F.col("token_ids"), spark, read_vocabulary(spark, path))
    return encoded.select("doc_id", "n_tokens",
                          F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256"))
