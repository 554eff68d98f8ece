"""Operators behind several host accounts, found through the licence numbers that the accounts share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.convert import strip_control
from roomledger.operators.components import connected_components

HOST = "host_id_formatted"


def operator_groups(typed: DataFrame) -> DataFrame:
    """One row per host that shares a licence number with another, directly or through others.

    A licence text counts as a number if it holds a digit; case and outer blanks do not matter.
    ``operator_id`` is the lowest host id of the group, ``hosts`` its number of hosts, and ``listings``
    the distinct listings of all its hosts, licensed or not.

    The hosts of a number are linked to the lowest of them, so a number used by
    very many hosts gives one link for each instead of all pairs.
    """
    number = F.upper(strip_control(F.col("license")))
    used = typed.select(number.alias("number"), HOST).where(F.col("number").rlike("[0-9]")).distinct()
    lowest = used.groupBy("number").agg(F.min(HOST).alias("lowest"))
    groups = connected_components(used.join(lowest, "number"), HOST, "lowest").toDF(HOST, "operator_id")
    sizes = groups.groupBy("operator_id").agg(F.count("*").alias("hosts"))
    listings = (
        typed.select(HOST, "id_formatted")
        .distinct()
        .join(groups, HOST)
        .groupBy("operator_id")
        .agg(F.countDistinct("id_formatted").alias("listings"))
    )
    return groups.join(sizes, "operator_id").join(listings, "operator_id").select(HOST, "operator_id", "hosts", "listings")
