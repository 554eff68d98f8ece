"""Each listing's nearest comparable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.geo import AXES, cube, great_circle_km, on_sphere, with_cubes_around
from roomledger.sources.intermediate import materialize

# Cubes of level k have an edge of 4 ** (1 - k) earth radii: level 0 holds the globe, the last one about a metre and a half.
LEVELS = 13


def price_comparables(current: DataFrame, count: int = 5) -> DataFrame:
    """One row per listing and rank: the ``count`` nearest other listings of the same room type and capacity that have a price.

    Listings need valid coordinates; equal distances are ordered by id. Each listing first looks into its own cube, at the
    finest level at which that holds more than ``count`` comparables. None of the nearest can lie farther than the ones
    found there, so only cubes within that reach are searched next. So crowded cities and lone houses alike meet a few
    dozen others, and no market is compared with itself. Of listings at one exact place only the first ids can be among the nearest.
    """
    lat, lon = F.col("latitude_formatted"), F.col("longitude_formatted")
    kind = F.concat(F.coalesce(F.concat(F.lit("+"), "room_type"), F.lit("")), F.lit("|"), "accommodates_formatted")
    located = current.where((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).select(
        "id_formatted", kind.alias("kind"), lat.alias("lat"), lon.alias("lon"), F.col("price_formatted").alias("price")
    )
    located = materialize(located.withColumns(on_sphere(F.col("lat"), F.col("lon"))), "located-listings")
    edge = F.pow(F.lit(4.0), 1 - F.col("level"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")

    same_place = F.row_number().over(Window.partitionBy("kind", "lat", "lon").orderBy("id_formatted"))
    priced = located.where("price > 0").withColumn("place", same_place).where(F.col("place") <= count + 1).drop("place")
    offered = priced.select("*", levels).withColumn("cube", cube(edge))
    crowded = offered.groupBy("kind", "level", "cube").agg(F.count("*").alias("n")).where(F.col("n") > count).drop("n")
    finest = (
        located.select("id_formatted", "kind", *AXES, levels)
        .select("id_formatted", "kind", "level", cube(edge).alias("cube"))
        .join(crowded, ["kind", "level", "cube"])
        .groupBy("id_formatted")
        .agg(F.max("level").alias("level"))
    )
    seekers = located.drop("price").join(finest, "id_formatted", "left").fillna(0, ["level"]).withColumn("cube", cube(edge))
    apart = F.sqrt(sum(F.pow(F.col(f"seeker.{a}") - F.col(f"other.{a}"), 2) for a in AXES))
    own = seekers.alias("seeker").join(offered.alias("other"), ["kind", "level", "cube"]).where("seeker.id_formatted <> other.id_formatted")
    reach = own.groupBy("seeker.id_formatted").agg(F.element_at(F.slice(F.sort_array(F.collect_list(apart)), 1, count), -1).alias("reach"))
    seekers = with_cubes_around(materialize(seekers.drop("cube").join(reach, "id_formatted"), "seekers"), edge, F.col("reach")).select(
        F.col("id_formatted").alias("seeker"), "kind", "level", F.col("around").alias("cube"), F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon")
    )
    pairs = seekers.join(offered, ["kind", "level", "cube"]).where("seeker <> id_formatted")
    pairs = pairs.withColumn("distance_km", great_circle_km(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon")))
    rank = F.row_number().over(Window.partitionBy("seeker").orderBy("distance_km", "id_formatted"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select(
        F.col("seeker").alias("id_formatted"), "rank", F.col("id_formatted").alias("comparable_id"), "distance_km", F.col("price").alias("comparable_price")
    )
