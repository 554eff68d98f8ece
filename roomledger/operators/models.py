"""Models over the current listings: location clusters and a nightly price model.

Both use Spark ML estimators, which train with distributed passes over the
partitioned rows (k-means iterations, gradient-boosted tree histograms); no
listing data is gathered on the driver beyond the fitted model itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.convert import list_tokens, trimmed_market
from roomledger.sources.intermediate import materialize

EARTH_RADIUS_KM = 6371.0
# Edge of a grid cell in degrees, about 500 metres north to south.
CELL_DEGREES = 0.005
# Listings move towards denser cells at most 2 ** CLIMB_ROUNDS cells far.
CLIMB_ROUNDS = 6


def _unit_vector(lat, lon):
    """Point on the unit sphere, so that Euclidean k-means respects the globe's geometry."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def listing_location_clusters(current: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Group current listings with valid coordinates into areas around local peaks of density.

    Listings are counted per small grid cell. Each cell follows its densest neighbour
    until no neighbour is denser, so every peak gathers the cells on its slopes. An
    area is thus much finer than a city, and separate settlements are never joined.
    Returns the listing, its area (named by the market and peak cell), the area's centre
    and the great-circle distance to it in kilometres. Only the table of cells is joined
    with itself; its size is bounded by the surface that a market covers.
    """
    lat, lon = F.col("latitude_formatted"), F.col("longitude_formatted")
    located = current.where(
        lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    ).select(
        "id_formatted",
        F.coalesce(trimmed_market(F.col("market")), F.lit("")).alias("_area_market"),
        trimmed_market(F.col("market")).alias("market"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.struct(F.floor(lat / cell_degrees).alias("y"), F.floor(lon / cell_degrees).alias("x")).alias("cell"),
    )
    cells = located.groupBy("_area_market", "cell").agg(F.count("*").alias("n"))
    around = F.expr("explode(flatten(transform(sequence(-1, 1), a -> transform(sequence(-1, 1), b -> struct(cell.y + a as y, cell.x + b as x)))))")
    # Each cell offers itself to its neighbours; each takes the densest offer.
    offers = cells.select("_area_market", around.alias("near"), F.struct("n", "cell").alias("offer"))
    best = offers.groupBy("_area_market", "near").agg(F.max("offer").alias("best"))
    climb = cells.join(best.withColumnRenamed("near", "cell"), ["_area_market", "cell"]).select("_area_market", "cell", F.col("best.cell").alias("peak"))
    for _ in range(CLIMB_ROUNDS):
        step = climb.select("_area_market", F.col("cell").alias("peak"), F.col("peak").alias("further"))
        climb = climb.join(step, ["_area_market", "peak"]).select("_area_market", "cell", F.col("further").alias("peak"))
    assigned = located.join(climb, ["_area_market", "cell"])
    centres = assigned.groupBy("_area_market", "peak").agg(F.avg("latitude").alias("center_latitude"), F.avg("longitude").alias("center_longitude"))
    d_lat = F.radians(F.col("center_latitude") - F.col("latitude"))
    d_lon = F.radians(F.col("center_longitude") - F.col("longitude"))
    a = F.pow(F.sin(d_lat / 2), 2) + F.cos(F.radians("latitude")) * F.cos(F.radians("center_latitude")) * F.pow(
        F.sin(d_lon / 2), 2
    )
    distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    return assigned.join(centres, ["_area_market", "peak"]).select(
        "id_formatted", "market", "latitude", "longitude", F.concat_ws(":", "_area_market", "peak.y", "peak.x").alias("cluster"),
        "center_latitude", "center_longitude", distance.alias("distance_km"),
    )


# Numeric features of the price model (typed listing columns).
PRICE_NUMERIC_FEATURES = [
    "accommodates_formatted", "bedrooms_formatted", "beds_formatted", "bathrooms_formatted",
    "guests_included_formatted", "minimum_nights_formatted", "number_of_reviews_formatted",
    "review_scores_rating_formatted", "availability_365_formatted",
]
PRICE_CATEGORICAL_FEATURES = ["room_type", "market", "property_type"]
HOLDOUT_BUCKETS = 5


def holdout_flag(seed: int = 11):
    """About one listing in five, chosen by a hash of its id, is held out of training."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id_formatted")), F.lit(HOLDOUT_BUCKETS)) == 0


def price_features(current: DataFrame) -> DataFrame:
    """Features of the price model beside the texts as written. Listings without a price are held out too."""
    lat, lon = F.col("latitude_formatted"), F.col("longitude_formatted")
    located = lat.isNotNull() & lon.isNotNull()
    xyz = _unit_vector(lat, lon)
    return current.select(
        "id_formatted",
        trimmed_market(F.col("market")).alias("market"),
        F.coalesce(F.nullif(F.col("room_type"), F.lit("")), F.lit("(none)")).alias("room_type"),
        F.coalesce(F.nullif(F.col("property_type"), F.lit("")), F.lit("(none)")).alias("property_type"),
        *[F.col(c).cast("double").alias(c) for c in PRICE_NUMERIC_FEATURES],
        F.coalesce(F.array_size(list_tokens(F.col("amenities_formatted"))), F.lit(0)).cast("double").alias("amenity_count"),
        *[F.when(located, c).otherwise(F.lit(0.0)).alias(f"geo{i}") for i, c in enumerate(xyz)],
        F.when(located, F.lit(1.0)).otherwise(F.lit(0.0)).alias("located"),
        F.col("market").alias("written_market"),
        F.col("room_type").alias("written_room_type"),
        F.col("price_formatted").alias("price"),
        (holdout_flag() | (F.col("price_formatted") <= 0)).alias("holdout"),
    ).withColumn("market", F.coalesce(F.nullif(F.col("market"), F.lit("")), F.lit("(none)")))


def price_model(
    current: DataFrame, max_iter: int = 30, max_depth: int = 3, step_size: float = 0.05
) -> DataFrame:
    """Fit log nightly price on listing features and predict it for every current listing.

    Listings with a price outside the hold-out fifth train the model;
    every listing gets a prediction, and ``holdout`` marks the rows not seen in
    training, on which accuracy is judged. Without any training rows the prediction is 0.
    """
    rows = materialize(price_features(current), "price-features")  # read by each indexer, the trees and the scoring
    shown = ["id_formatted", F.col("written_market").alias("market"), F.col("written_room_type").alias("room_type"), "price"]
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep") for c in PRICE_CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in PRICE_CATEGORICAL_FEATURES],
        outputCols=[f"_{c}_vec" for c in PRICE_CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*PRICE_NUMERIC_FEATURES, "amenity_count", "geo0", "geo1", "geo2", "located",
                   *[f"_{c}_vec" for c in PRICE_CATEGORICAL_FEATURES]],
        outputCol="_features",
    )
    gbt = GBTRegressor(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction",
        maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, subsamplingRate=0.8, seed=3,
    )
    # The trees draw rows by their place, which must not depend on what the held-out rows hold.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    training = rows.where(~F.col("holdout")).repartition(parts, "id_formatted").sortWithinPartitions("id_formatted").withColumn("_label", F.log1p("price"))
    if training.isEmpty():
        return rows.select(*shown, F.lit(0.0).alias("predicted_price"), "holdout")
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(training)
    scored = model.transform(rows)
    return scored.select(
        *shown,
        F.expm1(F.col("_prediction")).alias("predicted_price"), "holdout",
    )

