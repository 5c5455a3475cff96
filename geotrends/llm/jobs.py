"""One callable per corpus operator, each taking ``(spark, root)``.

``root`` is a folder with the tables as ``<name>.parquet``. The results name documents by
``doc_id`` and describe texts by digests, so they stay small beside the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import (
    bpe,
    exact,
    language,
    licences,
    packing,
    page_text,
    quality,
    repeats,
    sharding,
    simhash,
    token_totals,
)
from geotrends.llm.columns import whole_text
from geotrends.llm.tokenizer import load_tokenizer
from geotrends.session import run_dir, shared_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Clean prose scores above -0.1, text full of symbols or tables below -1.
LEAST_LOG_RATIO = -0.15


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies of another, and which one of each group stays."""
    return exact.duplicate_groups(_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash over 3-word shingles differs in 3 bits at most."""
    return simhash.near_duplicates(_documents(spark, root), shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    left = repeats.remove_repeats(_documents(spark, root))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                       "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind the verdict."""
    judged = quality.with_verdict(_documents(spark, root), quality.spotless(), LEAST_LOG_RATIO, lang_col="lang")
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "llr")


def token_totals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept up to date by deltas.

    Documents enter the totals when they land, with a token count estimated from their
    length; encoding revises the counts. Documents labelled toxic are taken out for a review
    and put back after it, so the totals cover the whole table.
    """
    docs = _documents(spark, root)
    shared_dir(spark)
    exact_counts = token_totals.token_counts(docs, load_tokenizer(), "byte_bpe_50k").checkpoint()
    landed = docs.select("doc_id", "source", "lang", F.lit("byte_bpe_50k").alias("tokenizer"),
                         F.coalesce(F.floor(F.col("n_chars") / 4), F.lit(0)).alias("tokens"))
    toxic = spark.read.parquet(f"{root}/labels.parquet").where("toxic = 1").select("doc_id")
    reviewed = exact_counts.join(toxic, "doc_id", "left_semi")

    totals = token_totals.TokenTotals(spark, run_dir(spark, "token_totals"))
    totals.commit("landed", token_totals.changes(landed.limit(0), landed))
    totals.commit("encoded", token_totals.changes(landed, exact_counts))
    totals.commit("withdrawn", token_totals.changes(reviewed, landed.limit(0)))
    totals.commit("restored", token_totals.changes(landed.limit(0), reviewed))
    return totals.read()


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with the licence and how well they match."""
    return licences.scan_licences(_documents(spark, root), threshold=0.8)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens; one row per piece of a document."""
    pieces = packing.token_pieces(_documents(spark, root), load_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    shared_dir(spark)
    small = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return packing.pack(small, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encodes all documents and decodes them again."""
    encoded = bpe.encode_documents(_documents(spark, root), load_tokenizer())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts every document's language; a third of the documents is held out from learning."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents into 40 shards of near-equal bytes."""
    dealt = sharding.shard_by_bytes(_documents(spark, root), shards=40)
    return dealt.select(
        "doc_id", "size", F.crc32(whole_text("text")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without what surrounds the article."""
    return page_text.main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
