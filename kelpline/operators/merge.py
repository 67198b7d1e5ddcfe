"""Upsert of sensor readings on their natural key.

Staged rows win over stored ones. For each staged key only the rows with the key's
latest ``rev_time`` are kept. The latest time per key is found with a grouped aggregate
(combined map-side, so a hot key is no problem) and applied with a semi join; there is no
window over a key, so no key is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_KEY = ("study_id", "sample_id", "samp_measurement", "field_meas_method", "replicate")


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else (cond & c)
    return cond


def latest_per_key(staged: DataFrame, keys: Sequence[str] = READING_KEY, time_col: str = "rev_time") -> DataFrame:
    """Distinct staged rows carrying their key's latest time (ties all kept)."""
    keys = list(keys)
    latest = staged.groupBy(*keys).agg(F.max(time_col).alias("_latest"))
    latest = latest.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_latest")
    cond = _null_safe(staged, latest, keys, "_k_") & (staged[time_col] == latest["_latest"])
    return staged.join(latest, on=cond, how="left_semi").distinct()


def upsert(target: DataFrame, staged: DataFrame, keys: Sequence[str] = READING_KEY, time_col: str = "rev_time") -> DataFrame:
    """Stored rows whose key is not staged, plus the latest staged rows of each staged key.

    Keys compare null-safely; exact repeated rows appear once. Applying the same staged
    rows again gives the same table.
    """
    keys = list(keys)
    staged_keys = staged.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    kept = target.join(staged_keys, on=_null_safe(target, staged_keys, keys, "_k_"), how="left_anti").distinct()
    return kept.unionByName(latest_per_key(staged, keys, time_col))


def split_at(readings: DataFrame, cutoff: str, time_col: str = "rev_time") -> tuple[DataFrame, DataFrame]:
    """Stored rows (loaded before ``cutoff``) and newly staged rows (from ``cutoff`` on)."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return readings.where(F.col(time_col) < ts), readings.where(F.col(time_col) >= ts)
