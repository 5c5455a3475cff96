"""Token streams: hashtags of a document and words of all its fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions import join_tags, split_tokens
from geotrends.schemas import DOC_FIELDS

# Hadoop's text form of a null value; the word path drops this token.
NULL_TOKEN = "(null)"


def tags_of(hashtags: Column) -> Column:
    """Tag tokens of a stored hashTags string; a null string counts as ''."""
    return split_tokens(F.coalesce(hashtags, F.lit("")))


def tag_tokens(df: DataFrame, column: str = "hashTags", out: str = "tag",
               keep: Sequence[str] = (), drop_empty: bool = False) -> DataFrame:
    """One row per hashtag occurrence; '' and '(null)' tokens are kept and counted.

    A document without hashtags stores '' and so yields one empty tag, which often
    ranks first; ``drop_empty`` leaves empty tags out.
    """
    tags = df.select(*keep, F.explode(tags_of(F.col(column))).alias(out))
    return tags.where(F.col(out) != F.lit("")) if drop_empty else tags


def word_tokens(df: DataFrame, fields: Sequence[str] = DOC_FIELDS, out: str = "word",
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence over every non-null value of ``fields``.

    Each value is split like a hashtag string and the token '(null)' is dropped.
    ``write_id`` and derived columns are never tokenised. Two plain generators (no
    lambda functions) keep the pipeline in generated code.
    """
    values = df.select(*keep, F.explode(F.array(*[F.col(f) for f in fields])).alias("_value"))
    words = values.where(F.col("_value").isNotNull()).select(
        *keep, F.explode(split_tokens(F.col("_value"))).alias(out))
    return words.where(F.col(out) != F.lit(NULL_TOKEN))


def status_tag_tokens(statuses: DataFrame, out: str = "tag", keep: Sequence[str] = ()) -> DataFrame:
    """Tag tokens of statuses: the tag list joined by spaces, then split like stored tags."""
    return statuses.select(*keep, F.explode(split_tokens(join_tags(F.col("hashtags")))).alias(out))
