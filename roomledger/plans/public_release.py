"""Current listings for open use, without anything that tells who their hosts are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.sources.intermediate import materialize
from roomledger.sources.tables import publish_table

# Squares of a thousandth of a degree first, then ten times coarser each time.
FACTORS = (1000, 100, 10, 1)
FEWEST_HOSTS = 5
HOST = "host_id_formatted"


def placed_listings(current: DataFrame) -> DataFrame:
    """Listings with the finest square that at least five hosts share; those that no square hides are withheld.

    Listings placed in a fine square do not help to fill coarser ones, so the released rows of every
    square belong to at least five hosts. Hosts are counted once each, before a square's rows come together.
    """
    lat, lon = F.col("latitude_formatted"), F.col("longitude_formatted")
    left = current.where((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).select(
        HOST, lat.alias("lat"), lon.alias("lon"), "room_type", F.col("accommodates_formatted").alias("accommodates"), F.col("price_formatted").alias("price")
    )
    left, placed = materialize(left, "located-listings"), []
    for factor in FACTORS:
        cells = {"lat_cell": F.floor(F.col("lat") * factor).cast("int"), "lon_cell": F.floor(F.col("lon") * factor).cast("int")}
        squares = left.withColumns(cells)
        shared = squares.select("lat_cell", "lon_cell", HOST).distinct().groupBy("lat_cell", "lon_cell").agg((F.count("*") >= FEWEST_HOSTS).alias("shared"))
        tried = materialize(squares.join(shared, ["lat_cell", "lon_cell"]), "tried-squares")
        placed.append(tried.where("shared").select(F.lit(factor).alias("factor"), "lat_cell", "lon_cell", "room_type", "accommodates", "price"))
        left = tried.where("not shared").select(*left.columns)
    released = placed[0]
    for rows in placed[1:]:
        released = released.union(rows)
    return released


def release_listings(current: DataFrame, database: str, table: str = "public_listings") -> DataFrame:
    """Publish the placed listings, replacing the previous release; returns the table."""
    return publish_table(placed_listings(current), database, table)
