"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_text(text: str) -> Column:
    """The text column as it is, with null read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Texts of single-byte characters take the faster ``lower``."""
    single_byte = F.octet_length(text) == F.length(text)
    return F.when(single_byte, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
