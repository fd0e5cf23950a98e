"""Approximate aggregation jobs based on mergeable sketches, whose size is independent of the number of stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.journeys import JOURNEY_KEY, ROUTE_COLUMN, pack_journeys
from railcast.plans.inputs import read_journey_stops
from railcast.sources.tables import read_table, write_table
from railcast.sources.workspace import job_folder

# Sketch sizes: ranks within about 0.4%, distinct counts within about 1%, route counts within 0.2% of all journeys.
KLL_SIZE = 800
HLL_BITS = 13
MAX_TRACKED_ROUTES = 1000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_SHARE = 0.0075
_ROUTE_SHARDS = 16


def approx_station_delay_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each station's median and tail arrival delays, per month and over all months.

    One KLL sketch is saved per station and month. The 'all' period merges these without rescanning the stops.
    """
    sketches = (
        read_table(spark, data_dir, "stop_events")
        .where("ptcar_no IS NOT NULL AND delay_arr IS NOT NULL")
        .groupBy(F.col("ptcar_no").alias("ptcar_id"), "source_id")
        .agg(
            F.count("*").alias("delays"),
            F.kll_sketch_agg_bigint("delay_arr", KLL_SIZE).alias("sketch"),
        )
    )
    saved_sketches = write_table(
        sketches,
        f"{job_folder(spark, 'approx_station_delay_quantiles', output_dir)}/sketches",
    )
    merged_sketches = saved_sketches.groupBy("ptcar_id").agg(
        F.lit("all").alias("period"),
        F.sum("delays").alias("delays"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
    )
    quantile_exprs = (
        f"double(kll_sketch_get_quantile_bigint(sketch, {q}D)) AS {name}"
        for name, q in QUANTILES.items()
    )
    period_sketches = saved_sketches.withColumnRenamed(
        "source_id", "period"
    ).unionByName(merged_sketches)
    return period_sketches.selectExpr("ptcar_id", "period", "delays", *quantile_exprs)


def approx_station_journey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct journey, train and route counts per station with HyperLogLog."""
    key_exprs = {
        "journeys": f"xxhash64({', '.join(JOURNEY_KEY)})",
        "trains": "train_no",
        "routes": f"xxhash64({ROUTE_COLUMN})",
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(name, HLL_BITS)).alias(name)
        for name in key_exprs
    )
    return (
        pack_journeys(read_journey_stops(spark, data_dir))
        .selectExpr(
            "ptcar_id", *(f"{sql} AS {name}" for name, sql in key_exprs.items())
        )
        .selectExpr(*key_exprs, "explode(ptcar_id) AS ptcar_id")
        .where("ptcar_id IS NOT NULL")
        .groupBy("ptcar_id")
        .agg(F.count("*").alias("stops"), *estimates)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes without shuffling every rare variant.

    Every route with over 1% of all journeys is reported, and none with under 0.5%. Routes are sharded across several
    sketches so that no single task merges every partial sketch; only each shard's top-k entries are combined.
    """
    shards = (
        pack_journeys(read_journey_stops(spark, data_dir))
        .groupBy(F.pmod(F.hash(ROUTE_COLUMN), _ROUTE_SHARDS))
        .agg(
            F.expr(
                f"approx_top_k({ROUTE_COLUMN}, {int(2 / FREQUENT_SHARE)}, {MAX_TRACKED_ROUTES}) AS top"
            ),
            F.expr("count(*) AS journeys"),
        )
    )
    top_routes = shards.selectExpr(
        "flatten(collect_list(top)) AS top", "sum(journeys) AS total_journeys"
    )
    frequent_routes = top_routes.selectExpr("inline(top)", "total_journeys").where(
        f"count > {FREQUENT_SHARE} * total_journeys"
    )
    return frequent_routes.selectExpr(
        f"item AS {ROUTE_COLUMN}", "count AS journeys", "total_journeys"
    )
