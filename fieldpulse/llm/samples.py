"""Passages that models learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def passage(text: Column, length: int, draw: Column) -> Column:
    """One of the consecutive passages of ``length`` characters of a text, drawn by a hash.

    Each part of a text is as likely to be drawn; a text that isn't longer comes whole.
    """
    count = F.greatest(F.ceil(F.char_length(text) / length), F.lit(1))
    return F.substring(text, (F.pmod(draw, count) * length + 1).cast("int"), F.lit(length))
