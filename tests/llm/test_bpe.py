import hashlib
import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldpulse.llm.bpe import VOCABULARY, WordCodes, document_tokens, encoded_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    CODES = WordCodes(json.load(file))


def ids(text):
    return np.frombuffer(CODES.encode(text), np.int32).tolist()


# Texts made up for the test, among them white space and letters that libraries treat differently.
@pytest.mark.parametrize("text", [
    "", "Hello, World's  ÉCOLE 123 <|endoftext|> x<|startoftext|>", "áb 日本 😀!!", "ΟΔΟΣ İstanbul ǅ", "a\x1cb\x85c d​e",
    "don't we'LL 'sx 'D", "a" * 3000, "!?" * 2000 + "<|endoftext", "é ẞ ½ ² Ⅷ ٣", "\x00\x01 ﻿"])
def test_ids_equal_the_library(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeinrstTHEé'ßüñ .,!-\n019&") | st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_text_equals_the_library(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents_equal_the_library(spark, sf_small):
    got = {r.doc_id: r for r in document_tokens(spark, sf_small).collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        want = LIBRARY.encode(d.text or "", add_special_tokens=False).ids
        text = LIBRARY.decode(want, skip_special_tokens=False)
        assert got[d.doc_id][1:] == (len(want), hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest(),
                                     hashlib.sha256(text.encode()).hexdigest())


def test_null_and_empty_texts_have_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a b")], "doc_id long, text string")
    got = encoded_documents(df.withColumn("n_tokens", F.lit("clash"))).collect()
    assert sorted(r.n_tokens for r in got) == [0, 0, 0, 2]
    assert encoded_documents(df.limit(0)).count() == 0
