"""Document fingerprints from chains of content words after common words.

A signature is the chain of two content words that follow a common word
(further common words between them are skipped).  Natural prose is full of
such places, while menus and boilerplate have few.  A fingerprint is the set
of a text's signatures, each as a 32-bit hash.  Near copies across a corpus
are pairs of fingerprints of similar length that share rare signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import checkpoint_root
from ..sources.tables import load

# Common words of English, German, French and Spanish prose.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine in ist mit nicht sich und von zu "
    "de des du elle en est et il la le les par pour que qui un une "
    "como con de del el en es la las los no para por que se un una y"
).split()
#: Likeness from which two documents count as near copies.
NEAR_COPY = 0.8


def signatures(text: Column) -> Column:
    """The set of signature hashes of a text, sorted.

    A text without any signature (null, empty, or without common words) has
    one: the hash of the whole text, so that only equal texts are alike.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    anchors = "|".join(sorted(set(ANCHORS)))
    marked = F.regexp_replace(words, f" (?:{anchors})(?= )", "|")
    # At each mark the next two content words; what lies between marks gives " ".
    chains = F.regexp_replace(marked, r"\|(?=[| ]*+([^| ]++)[| ]++([^| ]++))|[^|]++|\|", "$1 $2\n")
    found = F.array_except(F.array_distinct(F.split(chains, "\n")), F.array(F.lit(" "), F.lit("")))
    # Inside a lambda the chains are worked out once, however often they are named.
    whole = F.array(F.coalesce(text, F.lit("")))
    found = F.get(F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, f).otherwise(whole)), 0)
    return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.hash(s))))


def fingerprint_text(signature_set: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, space-joined."""
    return F.array_join(F.transform(signature_set, lambda h: F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def length_class(signature_set: Column, threshold: float) -> Column:
    """Sets that are alike by ``threshold`` or more lie in the same or the next class."""
    # The small addend keeps sizes that are just a factor apart from landing two classes apart.
    return F.floor(F.log(F.size(signature_set).cast("double")) / -math.log(threshold - 1e-9)).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two fingerprints, 0 to 1."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, signatures) of each row; rows with equal fingerprints have one ``class_id``."""
    known = docs.select("doc_id", signatures(F.col("text")).alias("signatures"))
    return known.select("doc_id", F.md5(fingerprint_text(F.col("signatures")).cast("binary")).alias("class_id"), "signatures")


def near_copies(classes: DataFrame, threshold: float = NEAR_COPY) -> DataFrame:
    """Pairs (class_a, class_b, doc_a, doc_b, likeness) of fingerprints alike by ``threshold`` or more.

    ``classes`` comes from ``fingerprint_classes``, which also tells the
    documents of a class; copies aren't expanded into pairs.  ``doc_a`` and
    ``doc_b`` are the smallest ids of their classes, null if no row has one.
    Each pair comes once, the shorter fingerprint first.  An empty table has none.

    Sets this much alike share a signature among the rarest few of each, so
    they meet there, by length class, and only if what follows in both can
    still reach the threshold.  Those that meet are compared exactly.
    """
    checkpoint_root(classes.sparkSession)
    sets = (classes.groupBy("class_id").agg(F.min("doc_id").alias("doc"), F.first("signatures").alias("signatures"))
            .withColumn("n", F.size("signatures")).checkpoint())
    single = sets.select("class_id", "n", length_class(F.col("signatures"), threshold).alias("length"),
                         F.explode("signatures").alias("signature"))
    frequency = single.groupBy("signature").agg(F.count("*").alias("sets"))
    # A signature of one set alone links nothing, but keeps its place among the rarest.
    ranked = (single.join(frequency, "signature").groupBy("class_id", "n", "length")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("ranked")))
    few = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9).cast("int") + 1
    keys = (ranked.select("class_id", "n", "length", F.posexplode(F.slice("ranked", F.lit(1), few)).alias("at", "key"))
            .where("key.sets > 1").select("class_id", "n", "length", "at", F.col("key.signature").alias("signature")))
    keys = keys.checkpoint()

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("signature", "length", *[F.col(c).alias(f"{c}_{name}") for c in ("class_id", "n", "at")])

    longer = keys.withColumn("length", F.explode(F.array("length", F.col("length") - 1)))
    left = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    met = (side(keys, "a").join(side(longer, "b"), ["signature", "length"])
           .where(F.struct("n_a", "class_id_a") < F.struct("n_b", "class_id_b"))
           .where(left >= (F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - 1e-9)
           .select(F.col("class_id_a").alias("class_a"), F.col("class_id_b").alias("class_b")).distinct())
    for name in ("a", "b"):
        met = met.join(sets.select(F.col("class_id").alias(f"class_{name}"), F.col("doc").alias(f"doc_{name}"),
                                   F.col("signatures").alias(f"set_{name}")), f"class_{name}")
    alike = met.withColumn("likeness", likeness(F.col("set_a"), F.col("set_b"))).where(F.col("likeness") >= threshold)
    return alike.select("class_a", "class_b", "doc_a", "doc_b", "likeness")


def compare_with_successors(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) against its successor and an edited self.

    The successor is the document with the next larger id, after the last the
    first.  The edited text has its last quarter of code points replaced by
    the first as many of the successor (all, if it is shorter).  Null texts
    count as empty.  A null id sorts first; of rows that share an id, each is
    compared, and the one with the smallest text hash serves as successor.
    Texts are shuffled once, by id; only text heads and fingerprints move again.
    """
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids, total = with_positions(base.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n")),
                                ["doc_id"], "pos", return_total=True)
    after = ids.select(F.col("doc_id").alias("next_id"), ((F.col("pos") + total - 1) % max(total, 1)).alias("pos"))
    links = ids.join(after, "pos").select(F.col("doc_id").alias("for_id"), "next_id", F.floor(F.col("n") / 4).alias("k"))

    known = base.withColumn("signatures", signatures(F.col("text")))
    heads = (known.join(links, F.col("doc_id").eqNullSafe(F.col("next_id")))
             .groupBy("for_id").agg(F.min(F.struct(
                 F.xxhash64("text").alias("h"), F.substring("text", F.lit(1), F.col("k").cast("int")).alias("head"),
                 F.col("signatures").alias("signatures"))).alias("next")))
    n = F.char_length("text")
    k = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - k), F.substring(F.col("next.head"), F.lit(1), k))
    return (known.join(heads, F.col("doc_id").eqNullSafe(F.col("for_id")))
            .select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "signatures",
                    F.col("next.signatures").alias("next_signatures"))
            .withColumn("edited_signatures", signatures(F.col("edited"))))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it changes when a quarter of the text does."""
    compared = compare_with_successors(load(spark, data_dir, "documents", "doc_id", "text"))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("signatures")).alias("fingerprint"),
        fingerprint_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
