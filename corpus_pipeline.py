"""The corpus pipeline: documents pass through filtering and de-duplication into packed sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with their
columns; the last one returns packed sequences. :func:`run` stores every stage's result as a
table in the shared folder and reads it back, so a stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.exact import drop_exact_duplicates
from geotrends.llm.jobs import END_OF_DOCUMENT, LEAST_LOG_RATIO, SEQUENCE_TOKENS
from geotrends.llm.packing import pack, token_pieces
from geotrends.llm.quality import spotless, with_verdict
from geotrends.llm.repeats import drop_repeats
from geotrends.llm.simhash import drop_near_duplicates
from geotrends.llm.tokenizer import load_tokenizer
from geotrends.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or read unlike clean text."""
    return with_verdict(docs, spotless(), LEAST_LOG_RATIO, lang_col="lang").where("kept").select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops all but one of the documents with equal text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops all but one of each group of near-duplicates (3-word shingles, 3 bits)."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def passage_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes passages of 100 bytes or more that an earlier document holds out of the texts."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens; one row per piece, with its ids."""
    path = f"{run_dir(spark, 'packing')}/pieces"
    token_pieces(docs, load_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT).write.parquet(path)
    return pack(spark.read.parquet(path), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table in ``root``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
