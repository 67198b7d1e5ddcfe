"""Decoded profile files: observations joined to their profiles, stations and attributes.

A decoded profile file holds observations, profiles and stations as separate tables
linked by indexes that are only unique within one file, so every join key includes the
file name. File attributes (name-value pairs) are attached as one map per file, leaving
out the bibliographic ``references`` attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCLUDED_ATTRIBUTES = ("references",)


def file_attributes(attrs: DataFrame, excluded: Sequence[str] = EXCLUDED_ATTRIBUTES) -> DataFrame:
    """One row per file with its attributes as ``map<string,string>``."""
    kept = attrs.where(~F.col("name").isin(*excluded))
    return kept.groupBy("filename").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "value")))).alias("attributes")
    )


def flatten_profiles(obs: DataFrame, profiles: DataFrame, stations: DataFrame, attrs: DataFrame) -> DataFrame:
    """Observations with their profile, station and file attributes; unmatched stay with nulls.

    ``obs`` carries ``filename`` and ``obs_index`` (its profile), ``profiles`` carries
    ``filename``, ``profile_index`` and ``station_index``, ``stations`` carries
    ``filename`` and ``station_number``.
    """
    prof = profiles.withColumnRenamed("filename", "_pf")
    stat = stations.withColumnRenamed("filename", "_sf")
    out = obs.join(
        prof, (obs["filename"] == prof["_pf"]) & (obs["obs_index"] == prof["profile_index"]), "left"
    ).drop("_pf")
    out = out.join(
        stat, (out["filename"] == stat["_sf"]) & (out["station_index"] == stat["station_number"]), "left"
    ).drop("_sf")
    return out.join(file_attributes(attrs), "filename", "left")


def orphan_observations(obs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Observations whose profile index has no profile in the same file."""
    keys = profiles.select(F.col("filename"), F.col("profile_index").alias("obs_index")).distinct()
    return obs.join(keys, ["filename", "obs_index"], "left_anti")
