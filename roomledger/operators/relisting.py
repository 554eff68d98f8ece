"""Homes that left the feed and came back under a new listing id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.geo import EARTH_RADIUS_KM, cube, great_circle_km, on_sphere, with_cubes_around
from roomledger.sources.intermediate import materialize

# Two descriptions are alike if they share at least 6 in 10 of their words; kept whole, as 0.6 has no exact double.
ALIKE = 6
NEAR_KM = 0.3
# How common words are is counted by a hash of this size, so the counts always fit in every task.
WORD_BUCKETS = 1 << 16


def description_words(text: Column) -> Column:
    """The distinct words of a text in lower case; words are runs of letters and digits."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def with_rare_words(rows: DataFrame, key: str) -> DataFrame:
    """One row per row of ``rows`` and rare word (column ``word``) of its array ``words``. ``key`` is unique.

    If two rows are alike, at least one of these words is in both rows' lists: those hold, in one order for all, the
    rarest words of a row, all but six in ten and one more.
    """
    each = rows.select(key, F.explode("words").alias("word"), F.size("words").alias("size"))
    each = each.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)))
    common = each.groupBy("bucket").agg(F.count("*").alias("n"))
    ranked = each.join(F.broadcast(common), "bucket").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ranked"), F.first("size").alias("size"))
    rare = F.slice("ranked", 1, F.expr(f"cast(size - ceil({ALIKE} * size / 10D) + 1 as int)"))
    return rows.join(ranked.select(key, F.explode(rare).alias("found")).select(key, "found.word"), key)


def relisted_listings(per_scrape: DataFrame) -> DataFrame:
    """One row per listing that resembles one last seen before its own first scrape, at most 300 metres away.

    Of several such listings the most similar counts, then the one seen last, then the lowest id. Pairs come from a join
    on map cube and rare word, so listings of one building meet only if their descriptions share one.
    """
    seen = F.struct("scrape_id", F.col("latitude_formatted").alias("lat"), F.col("longitude_formatted").alias("lon"), "description")
    ends = per_scrape.groupBy("id_formatted").agg(F.min_by(seen, "scrape_id").alias("first"), F.max_by(seen, "scrape_id").alias("last"))
    ends = materialize(ends, "first-and-last-rows")

    def side(which: str) -> DataFrame:
        rows = ends.select("id_formatted", f"{which}.*").where("lat is not null and lon is not null")
        rows = rows.withColumn("words", description_words(F.col("description"))).drop("description").where("size(words) > 0")
        return with_rare_words(rows, "id_formatted").withColumns(on_sphere(F.col("lat"), F.col("lon")))

    edge = F.lit(NEAR_KM / EARTH_RADIUS_KM)
    came = with_cubes_around(side("first"), edge, edge).select("id_formatted", "scrape_id", "lat", "lon", "words", F.col("around").alias("cube"), "word")
    left = side("last").select(
        F.col("id_formatted").alias("previous_id"), F.col("scrape_id").alias("last_seen"), F.col("lat").alias("old_lat"), F.col("lon").alias("old_lon"),
        F.col("words").alias("old_words"), cube(edge).alias("cube"), "word",
    )
    shared = F.size(F.array_intersect("words", "old_words"))
    pairs = (
        came.join(left, ["cube", "word"])
        .where((F.col("last_seen") < F.col("scrape_id")) & (great_circle_km(F.col("lat"), F.col("lon"), F.col("old_lat"), F.col("old_lon")) <= NEAR_KM))
        .withColumns({"shared": shared, "all": F.size("words") + F.size("old_words") - shared})
        .where(F.col("shared") * 10 >= F.col("all") * ALIKE)
    )
    best = F.max(F.struct((F.col("shared") / F.col("all")).alias("similarity"), "last_seen", (-F.col("previous_id")).alias("negative"), F.col("scrape_id").alias("back_since")))
    return pairs.groupBy("id_formatted").agg(best.alias("best")).select(
        "id_formatted", (-F.col("best.negative")).alias("previous_id"), "best.similarity", "best.last_seen", "best.back_since"
    )
