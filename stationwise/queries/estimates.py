"""Queries for approximate aggregation, model fitting and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.operators import daily_profiles, sketches
from stationwise.plans.scratch import create_scratch_folder
from stationwise.queries.season import read_audited_observations
from stationwise.sources.outputs import save, save_all


def approx_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each audited series."""
    return sketches.estimate_series_quartiles(
        read_audited_observations(spark, data_dir)
    )


def approx_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all sampling intervals in the audit period."""
    return sketches.estimate_interval_quartiles(
        read_audited_observations(spark, data_dir)
    )


def approx_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station-hours per basin and month from saved daily sketches."""
    daily_sketches_df = sketches.build_daily_zone_sketches(Model.read(spark, data_dir))
    return sketches.estimate_monthly_zone_volume(
        save(daily_sketches_df, create_scratch_folder(spark, "zone_sketches"))
    )


def daily_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the daily temperature cycle of each audited series."""
    cycles_df = daily_profiles.fit_daily_cycles(
        read_audited_observations(spark, data_dir)
    )
    return save(cycles_df, create_scratch_folder(spark, "daily_cycles"))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to four clusters by daily profile and save the cluster means."""
    profiles_df = daily_profiles.station_profiles(
        read_audited_observations(spark, data_dir)
    )
    clustered_df = daily_profiles.cluster_profiles(profiles_df)
    outputs = save_all(
        create_scratch_folder(spark, "clusters"),
        stations=clustered_df.drop("profile"),
        cluster_means=daily_profiles.cluster_means(clustered_df),
    )
    return outputs["stations"]
