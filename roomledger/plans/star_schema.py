"""The listings as linked tables for reporting: facts, hosts and places.

Places have surrogate keys. A load gives keys only to places that the places table does not hold yet,
and keeps all others, so reports that stored a key stay right.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.joins import join_null_safe
from roomledger.sources.intermediate import materialize
from roomledger.sources.tables import publish_table, qualified
from roomledger.workspace import ensure_database

PLACE = ["market", "neighbourhood_cleansed", "zipcode"]
FACTS = ["id_formatted", "scrape_id", "host_id_formatted", "place_key", "price_formatted", "availability_30_formatted"]


class StarSchema(NamedTuple):
    facts: DataFrame
    hosts: DataFrame
    places: DataFrame


def keyed_places(places: DataFrame, known: DataFrame | None) -> DataFrame:
    """Distinct ``places`` and all ``known`` ones with their ``place_key``; known keys stay, new ones are above them."""
    next_key = 0
    if known is not None:
        next_key = (known.agg(F.max("place_key")).first()[0] or 0) + 1
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in PLACE]
        places = places.alias("new").join(known.alias("old"), same, "left_anti")
    # Written before anyone reads the keys, as numbering again could give others.
    new = materialize(places.distinct().withColumn("place_key", F.monotonically_increasing_id() + next_key).select("place_key", *PLACE), "new-places")
    return new if known is None else known.unionByName(new)


def check_links(facts: DataFrame, hosts: DataFrame, places: DataFrame) -> None:
    """Fail if a fact has no host or no place."""
    lost = {
        "host": facts.join(hosts, "host_id_formatted", "left_anti").count(),
        "place": facts.join(places, "place_key", "left_anti").count(),
    }
    if any(lost.values()):
        raise ValueError(f"facts without a {' or '.join(name for name, n in lost.items() if n)}: {lost}")


def load_star_schema(per_scrape: DataFrame, database: str, prefix: str = "listing") -> StarSchema:
    """Publish ``<prefix>_facts``, ``_hosts`` and ``_places`` from one row per listing and scrape.

    Hosts carry the name of their latest scrape, by the lowest listing id. A new places table is published
    before the facts that use its keys, and facts are published only if all their links hold.
    """
    spark = per_scrape.sparkSession
    ensure_database(spark, database)
    rows = materialize(per_scrape.select("id_formatted", "scrape_id", "host_id_formatted", "host_name", *PLACE, "price_formatted", "availability_30_formatted"), "star-rows")
    known = spark.table(qualified(database, f"{prefix}_places")) if spark.catalog.tableExists(f"{database}.{prefix}_places") else None
    places = publish_table(keyed_places(rows.select(*PLACE), known), database, f"{prefix}_places")
    latest = F.max_by("host_name", F.struct("scrape_id", -F.col("id_formatted")))
    hosts = publish_table(rows.groupBy("host_id_formatted").agg(latest.alias("host_name")), database, f"{prefix}_hosts")
    facts = materialize(join_null_safe(rows, places, PLACE, how="left").select(*FACTS), "facts")
    check_links(facts, hosts, places)
    return StarSchema(publish_table(facts, database, f"{prefix}_facts"), hosts, places)


def read_star_schema(spark: SparkSession, database: str, prefix: str = "listing") -> DataFrame:
    """The facts with their hosts and places."""
    facts, hosts, places = (spark.table(qualified(database, f"{prefix}_{name}")) for name in StarSchema._fields)
    joined = facts.join(hosts, "host_id_formatted").join(places, "place_key")
    return joined.select("id_formatted", "scrape_id", "host_id_formatted", "host_name", "place_key", *PLACE, "price_formatted", "availability_30_formatted")
