"""Preference pairs as training examples.

The chosen and the rejected conversation of a pair begin alike.  The longest
run of equal turns is rendered once, as the prompt; what follows on each side
is its completion, with the stretches to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_preferences(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Examples (pair_id, part, prompt, chosen, rejected, chosen_mask, rejected_mask).

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn (a number),
    role and text.  A turn reads ``<|im_start|>role``, a line break, the text,
    ``<|im_end|>`` and a line break.  Masks list the stretches (start, end) of
    a completion, in code points, that the model should learn: text and end
    mark of the assistant's turns.  The prompt holds the turns before the first
    that differs or that one side lacks.

    A pair comes in one row, part 0.  With ``part_turns`` its turns are gathered
    that many turn numbers at a time, for conversations too long for a row: their
    strings go on from part to part, and masks count from the start of their part.  Rows that repeat count once;
    several texts for one turn follow each other by role and text.  Null roles
    and texts render as empty, rows without a turn come first, and a pair whose
    sides are equal or that has only one side keeps an empty completion.
    """
    one = turns.select("pair_id", "side", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                       F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    one = one.where(F.col("side").isin("chosen", "rejected")).distinct()
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    # Equal turns cancel out: sums of hashes combine before the shuffle.
    first = (one.groupBy("pair_id", "turn").agg(F.sum(F.xxhash64("role", "text").cast("decimal(20,0)") * sign).alias("d"),
                                                F.sum(sign).alias("n"))
             .where("d <> 0 or n <> 0").groupBy("pair_id").agg(F.min("turn").alias("differs"))
             .withColumnRenamed("pair_id", "_pair"))
    parted = one.join(first, F.col("pair_id").eqNullSafe(F.col("_pair")), "left")
    common = F.col("differs").isNull() | (F.col("turn") < F.col("differs"))
    parted = parted.withColumn("place", F.when(common, "prompt").otherwise(F.col("side"))).where(
        "place <> 'prompt' or side = 'chosen'")

    head = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"))
    body = F.concat("text", F.lit("<|im_end|>"))
    turn = F.struct("turn", "role", "text", F.concat(head, body, F.lit("\n")).alias("shown"),
                    F.char_length(head).alias("head"), F.char_length(body).alias("body"))

    def gathered(place: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("place") == place, turn))).alias(place)

    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0).cast("bigint")
    rows = parted.groupBy("pair_id", part.alias("part")).agg(
        *map(gathered, ("prompt", "chosen", "rejected")))

    def shown(place: str) -> Column:
        return F.array_join(F.transform(place, lambda t: t["shown"]), "")

    def mask(place: str) -> Column:
        span = "struct<start: int, end: int>"
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

        def step(done: Column, t: Column) -> Column:
            start = done["at"] + t["head"]
            own = F.array(F.struct(start.alias("start"), (start + t["body"]).alias("end")).cast(span))
            return F.struct((start + t["body"] + 1).alias("at"), F.when(
                t["role"] == "assistant", F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))
        return F.aggregate(place, begin, step, lambda done: done["spans"])

    return rows.select("pair_id", "part", *[shown(p).alias(p) for p in ("prompt", "chosen", "rejected")],
                       *[mask(p).alias(f"{p}_mask") for p in ("chosen", "rejected")])
