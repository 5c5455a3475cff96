"""Rankings and histograms of hashtags and words near a point or per report centre.

Tags are the space-separated tokens of a document's hashTags string (null counts as
''); words are the tokens of every non-null field (docid, message, hashTags,
location) without the token '(null)'. Counts are occurrences: repeated documents count
again and the empty token counts. Rankings order by count descending, then token.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.functions import split_tokens
from geotrends.operators.nearby import (
    docs_near_places,
    near_docs,
    near_statuses,
    statuses_near_places,
    valid_places,
)
from geotrends.operators.ranking import count_by, top_k, top_k_per_group
from geotrends.operators.tokens import NULL_TOKEN, status_tag_tokens, tag_tokens, tags_of, word_tokens
from geotrends.schemas import DOC_FIELDS

log = logging.getLogger(__name__)

# The report centre and sizes the location reports use unless told otherwise.
DEFAULT_CENTRE = (37.7749, -122.4194)
DEFAULT_KM = 50.0
DEFAULT_K = 40

TAGS_SECTION = "top tags"
WORDS_SECTION = "top words"
BARE_WORDS_SECTION = "top NC"


def tag_counts(docs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Full hashtag histogram: (tag, cnt); ``drop_empty`` leaves out the empty tag."""
    return count_by(tag_tokens(docs, drop_empty=drop_empty), ["tag"])


def word_counts(docs: DataFrame, fields=DOC_FIELDS) -> DataFrame:
    """Full word histogram over ``fields``: (word, cnt)."""
    return count_by(word_tokens(docs, fields), ["word"])


def tag_string_counts(docs: DataFrame) -> DataFrame:
    """Histogram of the unsplit hashTags strings (null as ''): (hashTags, cnt)."""
    return count_by(docs.select(F.coalesce(F.col("hashTags"), F.lit("")).alias("hashTags")), ["hashTags"])


def top_tags(docs: DataFrame, k: int = DEFAULT_K, drop_empty: bool = False) -> DataFrame:
    """The k most frequent hashtags: (tag, cnt)."""
    return top_k(tag_counts(docs, drop_empty), "tag", k)


def top_words(docs: DataFrame, k: int = DEFAULT_K, fields=DOC_FIELDS) -> DataFrame:
    """The k most frequent words over ``fields``: (word, cnt)."""
    return top_k(word_counts(docs, fields), "word", k)


def top_tags_nearby(docs: DataFrame, lat: float = DEFAULT_CENTRE[0], lon: float = DEFAULT_CENTRE[1],
                    km: float = DEFAULT_KM, k: int = DEFAULT_K, report_schema: bool = True) -> DataFrame:
    """The k most frequent hashtags of documents within ``km`` of (lat, lon).

    Reports the schema discovered on the scanned table, as the typed job does.
    """
    if report_schema:
        log.info("scanned table schema: %s", docs.schema.simpleString())
    return top_tags(near_docs(docs, lat, lon, km), k)


def top_tags_nearby_statuses(statuses: DataFrame, lat: float = DEFAULT_CENTRE[0],
                             lon: float = DEFAULT_CENTRE[1], km: float = DEFAULT_KM,
                             k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent hashtags of landed statuses with a usable point near (lat, lon).

    Read straight from the status table; the box reaches the scan as pushed filters.
    """
    near = near_statuses(statuses.select("hashtags", "geo"), lat, lon, km)
    return top_k(count_by(status_tag_tokens(near), ["tag"]), "tag", k)


def preview_lines(docs: DataFrame, n: int = 5) -> list[str]:
    """``field:value`` lines for any ``n`` documents (a bounded, partial scan)."""
    rows = docs.select(*DOC_FIELDS).limit(n).collect()
    return [f"{field}:{row[field]}" for row in rows for field in DOC_FIELDS if row[field] is not None]


def report_tokens(docs: DataFrame) -> DataFrame:
    """(section, token) rows of the tag and word sections from one pass over ``docs``."""
    tags = F.struct(F.lit(TAGS_SECTION).alias("section"), F.coalesce(F.col("hashTags"), F.lit("")).alias("value"))
    words = [F.struct(F.lit(WORDS_SECTION).alias("section"), F.col(f).alias("value")) for f in DOC_FIELDS]
    values = docs.select(F.inline(F.array(tags, *words))).where(F.col("value").isNotNull())
    tokens = values.select("section", F.explode(split_tokens(F.col("value"))).alias("token"))
    return tokens.where((F.col("section") != F.lit(WORDS_SECTION)) | (F.col("token") != F.lit(NULL_TOKEN)))


def location_report(docs: DataFrame, lat: float = DEFAULT_CENTRE[0], lon: float = DEFAULT_CENTRE[1],
                    km: float = DEFAULT_KM, k: int = DEFAULT_K) -> DataFrame:
    """Report lines (section, pos, line) for the top tags and words near (lat, lon).

    Sections: 'top tags' and 'top words' with ``token,count`` lines, then 'top NC' with
    the bare words in top-words order. One scan, one aggregation over (section, token)
    and one ranking window feed every section.
    """
    near = near_docs(docs, lat, lon, km)
    ranked = top_k_per_group(count_by(report_tokens(near), ["section", "token"]),
                             ["section"], "token", k, rank="pos")
    counted = F.concat(F.col("token"), F.lit(","), F.col("cnt").cast("string"))
    def line(section, text):
        return F.struct(F.lit(section).alias("section"), F.col("pos"), text.alias("line"))

    rows = F.when(F.col("section") == F.lit(WORDS_SECTION),
                  F.array(line(WORDS_SECTION, counted), line(BARE_WORDS_SECTION, F.col("token")))
                  ).otherwise(F.array(line(TAGS_SECTION, counted)))
    return ranked.select(F.inline(rows)).select("section", F.col("pos").cast("int").alias("pos"), "line")


def write_report_text(report: DataFrame, path: str) -> None:
    """Write the report as one text file of ``section<TAB>pos<TAB>line`` lines, in order.

    ``path`` must not exist yet: an existing folder is never replaced.
    """
    order = F.when(F.col("section") == TAGS_SECTION, 0).when(F.col("section") == WORDS_SECTION, 1).otherwise(2)
    (report.orderBy(order, "pos")
     .select(F.concat_ws("\t", "section", F.col("pos").cast("string"), "line").alias("value"))
     .coalesce(1).write.mode("errorifexists").text(path))


def tags_near_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(place_id, tag) for every tag occurrence of every document within a centre's radius."""
    near = docs_near_places(docs.select("hashTags", "location"), places)
    return near.select("place_id", F.explode(tags_of(F.col("hashTags"))).alias("tag"))


def top_tags_per_place(docs: DataFrame, places: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per valid centre, ranks 1..k of its hashtags: (place_id, rank, tag, cnt)."""
    counts = count_by(tags_near_places(docs, places), ["place_id", "tag"])
    ranked = top_k_per_group(counts, ["place_id"], "tag", k)
    return ranked.select("place_id", F.col("rank").cast("int"), "tag", "cnt")


def local_tags_per_place(docs: DataFrame, places: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per valid centre, the k hashtags whose share there most exceeds their share in the store.

    Shares count all tag occurrences, in the store also those of documents without a point.
    Output: (place_id, rank, tag, cnt, share, store_share); tags that are not above their
    share in the store are left out.
    """
    store = count_by(tag_tokens(docs.select("hashTags")), ["tag"], "store_cnt")
    store_total = store.agg(F.sum("store_cnt").alias("n")).scalar()
    near = count_by(tags_near_places(docs, places), ["place_id", "tag"])
    totals = near.groupBy("place_id").agg(F.sum("cnt").alias("total"))
    counts = near.join(totals, "place_id").join(store, "tag").withColumn("store_total", store_total)
    # Within a centre the shares differ as these whole numbers do, which decimals hold exactly.
    excess = (F.col("cnt").cast("decimal(19,0)") * F.col("store_total").cast("decimal(18,0)")
              - F.col("store_cnt").cast("decimal(19,0)") * F.col("total").cast("decimal(18,0)"))
    above = counts.withColumn("excess", excess).where("excess > 0")
    return top_k_per_group(above, ["place_id"], "tag", k, cnt="excess").select(
        "place_id", F.col("rank").cast("int"), "tag", "cnt", (F.col("cnt") / F.col("total")).alias("share"),
        (F.col("store_cnt") / F.col("store_total")).alias("store_share"))


def top_words_per_place(docs: DataFrame, places: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per valid centre, ranks 1..k of its words: (place_id, rank, word, cnt)."""
    near = docs_near_places(docs.select(*DOC_FIELDS), places)
    counts = count_by(word_tokens(near, keep=["place_id"]), ["place_id", "word"])
    ranked = top_k_per_group(counts, ["place_id"], "word", k)
    return ranked.select("place_id", F.col("rank").cast("int"), "word", "cnt")


def nearby_counts_per_place(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Per valid centre (also those with no near rows): n_rows and distinct n_docids."""
    near = docs_near_places(docs.select("docid", "location"), places)
    counts = near.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("docid").alias("n_docids"))
    return (
        valid_places(places).select("place_id")
        .join(counts, "place_id", "left")
        .select("place_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                F.coalesce("n_docids", F.lit(0)).alias("n_docids"))
    )


def place_docs(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Every (place_id, docid, distance_km) with the document inside the centre's radius."""
    return docs_near_places(docs.select("docid", "location"), places).select(
        "place_id", "docid", "distance_km")


def approx_top_k(tokens: DataFrame, key: str, k: int, tracked: int) -> DataFrame:
    """About the k most frequent tokens: (``key``, cnt), from sketches of ``tracked`` tokens.

    Counts are exact up to three quarters of ``tracked`` distinct tokens; beyond that they
    are off by at most about 3.5 / ``tracked`` of all tokens.
    """
    top = tokens.agg(F.expr(f"approx_top_k({key}, {int(k)}, {int(tracked)})").alias("top"))
    return top_k(top.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias("cnt")), key, k)


def approx_top_tags_nearby(docs: DataFrame, lat: float = DEFAULT_CENTRE[0], lon: float = DEFAULT_CENTRE[1],
                           km: float = DEFAULT_KM, k: int = DEFAULT_K, tracked: int = 8192) -> DataFrame:
    """About the k most frequent hashtags near (lat, lon), without a full histogram."""
    tokens = tag_tokens(near_docs(docs.select("hashTags", "location"), lat, lon, km))
    return approx_top_k(tokens, "tag", k, tracked)


def approx_top_words_nearby(docs: DataFrame, lat: float = DEFAULT_CENTRE[0], lon: float = DEFAULT_CENTRE[1],
                            km: float = DEFAULT_KM, k: int = DEFAULT_K, tracked: int = 8192) -> DataFrame:
    """About the k most frequent words near (lat, lon), without a full histogram."""
    tokens = word_tokens(near_docs(docs.select(*DOC_FIELDS), lat, lon, km))
    return approx_top_k(tokens, "word", k, tracked)


def top_tags_per_user_nearby(statuses: DataFrame, lat: float = DEFAULT_CENTRE[0], lon: float = DEFAULT_CENTRE[1],
                             km: float = DEFAULT_KM, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent hashtags of each author near (lat, lon): (user_id, rank, tag, cnt)."""
    near = near_statuses(statuses.select("user_id", "hashtags", "geo"), lat, lon, km)
    counts = count_by(status_tag_tokens(near, keep=["user_id"]), ["user_id", "tag"])
    return top_k_per_group(counts, ["user_id"], "tag", k).select("user_id", F.col("rank").cast("int"), "tag", "cnt")


def approx_distinct_tags_per_place(docs: DataFrame, places: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per valid centre, a HyperLogLog++ estimate of its distinct hashtags (0 when none)."""
    estimates = tags_near_places(docs, places).groupBy("place_id").agg(
        F.approx_count_distinct("tag", rsd).alias("n_tags"))
    return (
        valid_places(places).select("place_id")
        .join(estimates, "place_id", "left")
        .select("place_id", F.coalesce("n_tags", F.lit(0)).cast("long").alias("n_tags"))
    )


def tag_trends_per_place(statuses: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """Rising hashtags: per valid centre and UTC posting day, the k tags whose count grew most.

    Counts are tag occurrences of the statuses posted that day within the centre's
    radius (redeliveries count again); ``prev_cnt`` is the count on the calendar day
    before (0 when the tag was not used), ``change`` the difference. Ranked by change
    descending, then tag. Output: (place_id, day, rank, tag, cnt, prev_cnt, change).
    """
    near = statuses_near_places(statuses.select("created_at", "hashtags", "geo"), places)
    tags = status_tag_tokens(near.withColumn("day", F.to_date("created_at")), keep=["place_id", "day"])
    daily = count_by(tags, ["place_id", "day", "tag"])
    # Each count serves its own day and, as the count before, the next one.
    days = F.array(F.struct("day", "cnt", F.lit(0).cast("long").alias("prev_cnt")),
                   F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("cnt"), F.col("cnt").alias("prev_cnt")))
    joined = (daily.select("place_id", "tag", F.inline(days))
              .groupBy("place_id", "day", "tag").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
              .withColumn("change", F.col("cnt") - F.col("prev_cnt")).where("change > 0"))
    window = Window.partitionBy("place_id", "day").orderBy(F.col("change").desc(), F.col("tag").asc())
    ranked = joined.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("place_id", "day", F.col("rank").cast("int"), "tag", "cnt", "prev_cnt", "change")
