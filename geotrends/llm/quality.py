"""Quality rules: counts over each text and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed word n-grams are counted from the whole corpus: one over all
documents, one over the trusted ones. A document's score is the mean log-likelihood ratio of
its n-grams between the two, so long and short documents compare. Each language can have its
own pair, so that one with few trusted documents is not marked down for its words. Every document is kept or
rejected by a fixed threshold on that mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.llm.columns import free_name, whole_text
from geotrends.session import shared_dir

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\s\p{L}\p{M}\p{N}_]+"
BUCKETS = 1 << 16
# Words in a window that counts as repeated; with_counts() doubles runs of words up to it.
WINDOW = 8

# Counts that with_counts() adds.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with :data:`COUNTS`, taken over the whole text; words are split at ASCII white space.

    ``word_chars``: characters in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words
    inside 8-word windows found twice or more in the text. Null texts have none of these.
    Columns of these names are replaced.
    """
    names = [free_name(docs, n) for n in ("text_words", "word_lines", "window_hashes", "sorted_windows", "repeats")]
    words, lines, windows, ordered, repeats = names
    text = whole_text(text_col)
    word_hash = free_name(docs, "word_hashes")

    def twice_as_long(hashes: str, length: int) -> Column:
        """Hashes of runs of 2 * ``length`` words from those of ``length`` words, one for each start."""
        following = F.slice(hashes, length + 1, F.size(hashes))
        return F.slice(F.zip_with(hashes, following, lambda a, b: F.xxhash64(a, b)), 1, F.size(following))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def covered(at: Column, i: Column) -> Column:
        """Words that the repeated window adds before the next one starts."""
        following = F.get(F.col(repeats), i + 1)
        return F.least(F.lit(WINDOW), F.coalesce(following - at, F.lit(WINDOW)))

    return (
        docs.withColumn(words, F.array_remove(F.split(text, SPACE), ""))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
        .withColumn(word_hash, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", F.length(F.array_join(words, "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn(windows, twice_as_long(word_hash, 1))
        .withColumn(windows, twice_as_long(windows, 2))
        # Without a repeated run of four words there is none of eight; most texts end here.
        .withColumn(windows, F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.col(windows)))
        .withColumn(windows, twice_as_long(windows, 4))
        .withColumn(ordered, F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn(repeats, F.array_sort(F.transform(F.filter(
            F.col(ordered), lambda x, i: same(x, F.get(F.col(ordered), i - 1)) | same(x, F.get(F.col(ordered), i + 1))),
            lambda x: x["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform(repeats, covered), F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
        .drop(words, lines, word_hash, windows, ordered, repeats))


def base_failed() -> Column:
    """Too short, or more than 30% of the words repeated (see :func:`with_counts`)."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def token_hashes(text: Column) -> Column:
    """Hashes of the tokens: runs of letters and digits, or of other characters but white space."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def bucket(*hashes: Column) -> Column:
    """Bucket of a word, or of a word and the next one (null after the last)."""
    return F.pmod(hashes[0] if len(hashes) == 1 else F.xxhash64(*hashes), F.lit(BUCKETS)).cast("int")


def ngram_buckets(hashes: str) -> Column:
    """Buckets of all words and word pairs of a text whose token hashes are in column ``hashes``."""
    return F.concat(F.transform(hashes, lambda h: bucket(h)),
                    F.transform(hashes, lambda h, i: bucket(h, F.get(F.col(hashes), i + 1))))


def sum_of_ratios(hashes: str, ratios: Column) -> Column:
    """Sum of the ``ratios`` of the buckets that :func:`ngram_buckets` gives, without listing them."""
    def add(done: Column, h: Column) -> Column:
        pair = F.when(done["last"].isNull(), 0.0).otherwise(F.get(ratios, bucket(done["last"], h)))
        return F.struct(h.alias("last"), (done["total"] + F.get(ratios, bucket(h)) + pair).alias("total"))

    start = F.struct(F.lit(None).cast("long").alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(hashes, start, add, lambda done: done["total"] + F.get(
        ratios, bucket(done["last"], F.lit(None).cast("long"))))


def language_key(lang_col: str | None) -> Column:
    """The language whose ratios a document uses; those without one share the empty string."""
    return F.lit("") if lang_col is None else F.coalesce(F.col(lang_col), F.lit(""))


def log_ratios(docs: DataFrame, trusted: Column, text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """One row with ``tables``: a map from every ``lang`` to its ratios; without ``lang_col``, from "" only.

    Ratios are, per bucket, the log of its share among trusted documents to that among all.
    Counts cover every document; each task sends at most one row per language and bucket.
    Shares are smoothed by one. A table takes a quarter of a megabyte.
    """
    lang = language_key(lang_col).alias("lang")
    grams = (docs.select(lang, F.coalesce(trusted, F.lit(False)).cast("long").alias("trusted"), token_hashes(whole_text(text_col)).alias("hashes"))
             .select("lang", "trusted", F.explode(ngram_buckets("hashes")).alias("bucket")))
    counts = grams.groupBy("lang", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("trusted").alias("n_trusted"))
    every = docs.select(lang).distinct().crossJoin(
        docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")))
    filled = every.join(counts, ["lang", "bucket"], "left").na.fill(0, ["n", "n_trusted"])
    tables = filled.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n", "n_trusted"))).alias("counts"),
        (F.sum("n") + BUCKETS).alias("total"), (F.sum("n_trusted") + BUCKETS).alias("total_trusted"))
    ratios = F.transform("counts", lambda c: F.log(
        (c["n_trusted"] + 1) / F.col("total_trusted") / ((c["n"] + 1) / F.col("total"))))
    return tables.select("lang", ratios.cast("array<float>").alias("ratios")).agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "ratios"))).alias("tables"))


def with_verdict(docs: DataFrame, trusted: Column, threshold: float, text_col: str = "text",
                 lang_col: str | None = None) -> DataFrame:
    """``docs`` with :data:`COUNTS`, ``base_failed``, ``llr`` and ``kept``.

    ``trusted`` is a condition on ``docs`` and its counts that picks the documents to learn
    the target from. ``llr`` is the mean log-likelihood ratio of the document's n-grams,
    among the documents of its language if ``lang_col`` is given;
    ``kept`` tells whether it reaches ``threshold`` and the base rules pass. Texts without
    tokens have an ``llr`` of 0. Null texts count as empty and are rejected as too short. Repeated
    rows get the same verdict. Columns of the added names are replaced.
    """
    shared_dir(docs.sparkSession)
    counted = with_counts(docs, text_col)
    ratios = log_ratios(counted, trusted, text_col, lang_col).checkpoint()
    hashes, table = free_name(docs, "token_hashes"), free_name(docs, "own_ratios")
    total = sum_of_ratios(hashes, F.col(table))
    return (counted.withColumn(hashes, token_hashes(whole_text(text_col)))
            # Only the table of the row's own language, as Spark copies it into the row.
            .withColumn(table, F.try_element_at(ratios.scalar(), language_key(lang_col)))
            .withColumn("base_failed", base_failed())
            .withColumn("llr", F.coalesce(F.try_divide(total, 2 * F.size(hashes)), F.lit(0.0)))
            # The always true condition on the partition keeps filters on the verdict above this
            # point; moved further down, they would repeat the nested array expressions many times.
            .withColumn("kept", F.when(F.spark_partition_id() >= 0, ~F.col("base_failed") & (F.col("llr") >= threshold)))
            .drop(hashes, table))


def spotless() -> Column:
    """Documents to trust where no labels are at hand: long enough, with few symbols and repeated lines.

    One of either in ten words is allowed, as footers and menus of clean pages have some.
    """
    return (F.col("n_words") >= 20) & (10 * F.greatest("n_symbols", "n_dup_lines") <= F.col("n_words"))
