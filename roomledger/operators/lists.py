"""Comma-joined list columns turned into mapping tables.

Exploding is a narrow ``Generate``: each input row yields its own tokens in the
same task, so a mapping table is written without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.convert import list_tokens
from roomledger.operators.typed import MAPPING_RENAMES, project_renamed


def explode_list(df: DataFrame, list_col: str, keys: list[str], token_name: str = "token") -> DataFrame:
    """One row per input row and token of ``list_col`` split at every comma.

    A NULL list gives no rows, an empty list one empty token; tokens are not
    trimmed, filtered or deduplicated, and repeated input rows repeat their tokens.
    """
    return df.select(*[F.col(k) for k in keys], F.explode(F.split(F.col(list_col), ",")).alias(token_name))


def amenity_mapping(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The amenity mapping table: listing id (as ``host_id``), title (as ``host_name``), one token per row.

    ``keep`` names further columns to carry in front.
    """
    renamed = project_renamed(typed, (*((k, k) for k in keep), *MAPPING_RENAMES))
    return explode_list(renamed, "amenities", [*keep, "host_id", "host_name"], "individual_amenities")


def host_verification_mapping(current: DataFrame) -> DataFrame:
    """One row per listing and distinct verification method (tokens trimmed, empties dropped).

    ``current`` has one row per listing, so de-duplicating tokens inside the row
    is enough; no shuffle is needed.
    """
    tokens = F.array_distinct(list_tokens(F.col("host_verifications_formatted")))
    return current.select("id_formatted", F.explode(tokens).alias("verification"))


def distinct_tokens(c) -> F.Column:
    """Distinct trimmed non-empty tokens of a comma-joined list (NULL list -> NULL)."""
    return F.array_distinct(list_tokens(c))
