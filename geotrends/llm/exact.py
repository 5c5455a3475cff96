"""Exact duplicates through recipes of content-defined chunks.

Every text is cut where its own content says so, so equal passages give equal chunks. A
chunk's identifier is a 64-bit hash, verified against all other chunk texts: the distinct
chunks move once, and an identifier that stands for two different chunks is found there.
Documents are then compared by their recipes, the ordered lists of chunk identifiers, which
are about a hundredth of the text. Documents whose recipe holds an unverified identifier are
compared by their text as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.llm.columns import free_name, lower_ascii, whole_text
from geotrends.session import shared_dir

# A cut follows the end of a sentence or line whose next word starts with one of four letters
# (about every 500 bytes of prose). Text without such a place is cut every 8,192 characters.
CHUNK = r"(?s).{1,8192}?[.!?\n](?=\s?[dmsv])|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text back."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def unverified_ids(texts: DataFrame, text: str) -> DataFrame:
    """Identifiers (``chunk_id``) that stand for more than one chunk text; normally none."""
    pieces = texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
    distinct = pieces.groupBy(chunk_id(F.col("chunk")).alias("chunk_id"), "chunk").agg(F.lit(1))
    return distinct.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the one with the
    largest id stays (``keep_id``). ``text_sha256`` is the digest of the lower-cased text.

    Null texts count as empty, and empty texts equal each other. A null id is smaller than
    any other; in a group without any id, all rows stay. Rows that repeat both id and text
    are one document: they are all returned, counted in ``group_size``, and stay or go
    together. An empty table gives an empty result. Other columns are not read.
    """
    norm = docs.select(F.col(id_col), lower_ascii(whole_text(text_col)).alias("norm_text"))
    shared_dir(docs.sparkSession)
    keyed = norm.select(
        F.col(id_col), F.sha2("norm_text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("norm_text")), chunk_id).alias("recipe"), F.lit("").alias("whole")).checkpoint()

    unverified = unverified_ids(norm, "norm_text").checkpoint()
    if not unverified.isEmpty():
        doubtful = (keyed.select("recipe", F.explode("recipe").alias("chunk_id"))
                    .join(unverified, "chunk_id", "left_semi")
                    .select("recipe").distinct().withColumn("doubtful", F.lit(True)))
        keyed = (keyed.join(doubtful, "recipe", "left")
                 .withColumn("whole", F.when(F.col("doubtful"), F.col("text_sha256")).otherwise("")))
    # Groups are counted in part before they move, and the join below may split a large one.
    groups = keyed.groupBy("recipe", "whole").agg(
        F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups, ["recipe", "whole"]).select(
        F.col(id_col), "keep_id", "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose text another one with a larger id has.

    Rows, columns and odd cases are as in :func:`duplicate_groups`; rows with a null id go
    only if a copy with an id stays.
    """
    gone = free_name(docs, "gone_id")
    digest = free_name(docs, "digest")
    dropped = (duplicate_groups(docs, id_col, text_col).where("not kept")
               .select(F.col(id_col).alias(gone), F.col("text_sha256").alias(digest)).distinct())
    same = F.col(id_col).eqNullSafe(F.col(gone)) & (
        F.sha2(lower_ascii(whole_text(text_col)), 256) == F.col(digest))
    return docs.join(dropped, same, "left_anti")
