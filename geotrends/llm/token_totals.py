"""Token totals by source, language and tokenizer version, maintained by deltas.

Documents are never counted again to update the totals. A batch of changes (documents added,
removed or counted anew) becomes a few signed sums, committed under the batch's id; the
totals are the sum over all committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm.columns import whole_text
from geotrends.llm.tokenizer import encode

GROUP = ["source", "lang", "tokenizer"]
STORED = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"


def token_counts(docs: DataFrame, tokenizer: tiktoken.Encoding, version: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, source, lang, ``tokenizer`` (the version's name), ``tokens``.

    Null texts count as empty and have no tokens.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([len(encode(tokenizer, t.as_py())) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], names=["id", "source", "lang", "tokens"])

    rows = docs.select(F.col(id_col).alias("id"), "source", "lang", whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, source string, lang string, tokens long").select(
        F.col("id").alias(id_col), "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows that turn the counts ``before`` into ``after``.

    Both have the columns of :func:`token_counts`. A document only in ``after`` is an insert,
    one only in ``before`` a delete; one in both is a revision, and takes its old count out
    before its new one goes in, also when its source or language has changed.
    """
    signed = [counts.select(*GROUP, F.lit(sign).cast("long").alias("docs"), (sign * F.col("tokens")).alias("tokens"))
              for sign, counts in ((-1, before), (1, after))]
    return signed[0].union(signed[1])


class TokenTotals:
    """Totals kept as the committed deltas of batches in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commit(self, batch: str, signed: DataFrame) -> None:
        """Adds a batch of :func:`changes`. A batch id counts once: committing it again changes nothing.

        The batch's delta is one small file, so it is there as a whole or not at all. An
        attempt that was cut short, or a second one at the same time, leaves at most another
        copy of the delta, of which :meth:`read` takes one.
        """
        if self._deltas().where(F.col("batch") == batch).isEmpty():
            delta = signed.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            # A row that adds nothing, so that a batch without changes is committed too.
            nothing = self.spark.createDataFrame([(None, None, None, 0, 0)], STORED.split(", batch")[0])
            (delta.unionByName(nothing).repartition(1).withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(uuid.uuid4().hex))
             .write.mode("append").partitionBy("batch", "attempt").parquet(self.path))

    def read(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens``: the totals after all committed batches.

        Groups without documents or tokens left are not listed. Null sources and languages
        are groups of their own.
        """
        deltas = self._deltas()
        counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (deltas.join(counted, ["batch", "attempt"]).groupBy(*GROUP)
                .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
                .where("docs <> 0 OR tokens <> 0"))

    def _deltas(self) -> DataFrame:
        try:
            return self.spark.read.schema(STORED).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], STORED)
