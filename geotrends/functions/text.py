"""Tokenising and joining of hashtag and message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column) -> Column:
    """Split on single spaces only, the way the JVM's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones are dropped; the empty
    string gives one empty token and an all-space string gives none. Tabs, newlines,
    no-break spaces, case and Unicode stay inside tokens. ``rtrim`` removes only the
    ASCII space, which is what makes the trailing tokens disappear.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def join_tags(tags: Column) -> Column:
    """Hashtag texts joined by one space in list order; a null or empty list gives ''.

    Case, repeats and empty strings are kept as they are.
    """
    return F.coalesce(F.array_join(tags, " "), F.lit(""))


def field_or_default(fields: Column, key: str, default: str | None = "") -> Column:
    """The value under ``key`` in a field map, or ``default`` when absent or null."""
    value = F.try_element_at(fields, F.lit(key))
    return value if default is None else F.coalesce(value, F.lit(default))
