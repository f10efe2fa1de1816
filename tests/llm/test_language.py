from pyspark.sql import functions as F

from fieldpulse.llm.language import (SAMPLE_CHARS, SAMPLE_TEXTS, document_languages, fit_dictionaries, identified_documents,
                                     identify)
from fieldpulse.llm.samples import passage


def test_held_out_accuracy(spark, sf_check):
    got = document_languages(spark, sf_check)
    docs = spark.read.parquet(f"{sf_check}/documents.parquet").select("doc_id", "lang")
    rows = got.join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert sum(r.rejected for r in rows) / len(rows) < 0.02
    assert got.count() == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, sf_check):
    learned = fit_dictionaries(spark.read.parquet(f"{sf_check}/documents.parquet"))
    texts = [None, "", "123 !?", "²", "der die und " * 100000, "x", "Ж"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("lang", F.lit("clash"))
    got = [r[0] for r in df.select(identify(F.col("t"), spark, learned)).collect()]
    assert [r.lang for r in got[:5]] == ["und"] * 4 + ["de"]
    assert all(r.rejected for r in got[:4]) and not got[4].rejected
    assert all(r.lang in learned for r in got[5:])


def test_samples_reach_every_part_of_a_text_and_stay_bounded(spark):
    # Each text ends in words of its own, far behind its start.
    rows = [(None, "start " * 3000 + f"ending{i} " * 300, "en") for i in range(500)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = fit_dictionaries(df)["en"].decode()
    assert "start" in learned and "ending" in learned
    assert len(learned) <= SAMPLE_TEXTS * (SAMPLE_CHARS + 1)
    short = df.select(passage(F.lit("short"), 10, F.lit(-7)), passage(F.lit(""), 10, F.lit(3))).first()
    assert tuple(short) == ("short", "")


def test_documents_without_any_label_stay(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert identified_documents(df).count() == 2
    assert identified_documents(df.limit(0)).columns == df.columns
