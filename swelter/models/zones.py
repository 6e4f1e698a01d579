"""Cluster stations by climate so that similar stations can share alert thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.plans.history.station_days import load_station_days
from swelter.workspace import checkpoint

CLIMATE_FEATURES = ("mean_temp", "mean_humidity")
# Features that vary less than this are constant up to rounding error and are excluded.
MIN_STDDEV = 1e-9
MAX_STARTS = 10
MAX_ITERATIONS = 100
# In standard deviations. Smaller centroid movements rarely change any station's zone.
CONVERGENCE_TOLERANCE = 0.005


def climate_zones(
    spark: SparkSession, data_dir: str, *, zones: int = 5, min_days: int = 90
) -> DataFrame:
    """Cluster the stations by mean temperature and humidity. Zone 1 is the coolest."""
    return assign_zones(
        aggregate_station_climates(load_station_days(spark, data_dir), min_days), zones
    )


def aggregate_station_climates(station_days: DataFrame, min_days: int) -> DataFrame:
    return (
        station_days.where(F.col("heat_index").isNotNull())
        .groupBy("station_code")
        .agg(
            F.avg("temp_mean").alias("mean_temp"),
            F.avg("humidity").alias("mean_humidity"),
            F.count("*").alias("days"),
        )
        .where(F.col("days") >= min_days)
        .drop("days")
    )


def assign_zones(climates: DataFrame, zones: int) -> DataFrame:
    """Run k-means on the standardized features, retrying with a new seed if a cluster is empty."""
    climates = checkpoint(climates)
    feature_stats = climates.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, feature_stats)
        if (stddev or 0) > MIN_STDDEV
    ]
    if not scaled_features:
        return climates.withColumn("zone_no", F.lit(1))

    points = climates.withColumn("features", array_to_vector(F.array(*scaled_features)))
    k_means = KMeans(
        k=zones, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE, initSteps=zones
    )
    for seed in range(MAX_STARTS):
        model = k_means.setSeed(seed).fit(points)
        clustered = model.transform(points)
        centroids = clustered.groupBy("prediction").agg(
            F.struct(*map(F.avg, CLIMATE_FEATURES)).alias("centre")
        )
        clusters_by_temp = [
            row["prediction"] for row in centroids.orderBy("centre").take(zones)
        ]
        if len(clusters_by_temp) == len(model.clusterCenters()):
            break
    zone_no = F.array_position(F.lit(clusters_by_temp), F.col("prediction")).cast("int")
    return clustered.select(*climates.columns, zone_no.alias("zone_no"))
