"""Exact and approximate quantiles per group that stay distributed on skewed groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory.
That is fine for ordinary groups but fails when one group (a high-frequency mooring, say)
holds a large share of all rows. ``exact_quantiles`` therefore:

1. counts rows per (group, value), which combines map-side, and sizes each group;
2. for groups of at most ``small_group`` rows, takes running counts over the group's
   distinct values in one window partition (bounded by the group size);
3. for larger groups, cuts the group's distinct values into about ``bins`` bins with a
   mergeable sketch (``percentile_approx``) as edges, totals each bin into running
   offsets, and takes running counts inside each (group, bin) only, so a window partition
   holds a ``1 / bins`` share of one group's distinct values, never a whole group; the
   order statistics around each target rank are then picked with a partial aggregate.

Bin edges only decide where the work is split; ranks are exact whatever the edges are.
Quantile q of m sorted values is the linear interpolation at 1-based position 1 + q (m - 1).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelpline.functions.text import join_sorted
from kelpline.session import set_aside

ROWS_PER_PARTITION = 200_000  # rows that one task groups in memory


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; the key columns appear once."""
    if not keys:
        raise ValueError("keys must not be empty")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else (cond & c)
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, **sets: F.Column
) -> DataFrame:
    """One pass over ``df``: rows per (group, value), plus sets of other columns.

    Returns ``keys``, ``_v`` (the value, null kept as its own row), ``_c`` (rows) and one
    array column per entry of ``sets`` (distinct non-null values of that expression).
    The result is stored in the session's shared folder, so the plans derived from
    it stay small and the rows behind it are computed once.
    """
    out = df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), *[F.collect_set(c).alias(name) for name, c in sets.items()]
    )
    return set_aside(out, "value-counts")


def group_summary(
    per_value: DataFrame, keys: Sequence[str], sets: Mapping[str, str] | None = None
) -> DataFrame:
    """Per group, from ``value_counts`` output, in one aggregate:

    ``_n`` rows (null values included), ``_m`` rows with a value, ``_min`` and ``_max`` of
    the values, and for each set column in ``sets`` (name to separator) the union of its
    items as sorted text (null if empty). Set items are exploded next to one carrier row per
    value, so repeats are removed map-side and no group is gathered whole.
    """
    sets = dict(sets or {})
    names = list(sets)
    carrier = F.array(F.struct(F.lit(-1).alias("k"), F.lit(None).cast("string").alias("item")))

    def tag(i: int):
        return lambda v: F.struct(F.lit(i).alias("k"), v.cast("string").alias("item"))

    tagged = F.concat(carrier, *[F.transform(name, tag(i)) for i, name in enumerate(names)])
    items = per_value.select(*keys, "_v", "_c", F.explode(tagged).alias("_t"))
    is_value = F.col("_t.k") == -1
    return items.groupBy(*keys).agg(
        F.sum(F.when(is_value, F.col("_c"))).alias("_n"),
        F.coalesce(F.sum(F.when(is_value & F.col("_v").isNotNull(), F.col("_c"))), F.lit(0)).alias("_m"),
        F.min(F.when(is_value, F.col("_v"))).alias("_min"),
        F.max(F.when(is_value, F.col("_v"))).alias("_max"),
        *[
            join_sorted(F.collect_set(F.when(F.col("_t.k") == i, F.col("_t.item"))), sets[name]).alias(name)
            for i, name in enumerate(names)
        ],
    )


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    sets: Mapping[str, str],
    small_group: int = 100_000,
) -> DataFrame:
    """Per group of ``keys``: ``_n`` rows, ``_min`` and ``_max`` of ``value``, exact quantiles and sets.

    ``probs`` is as for ``exact_quantiles``; ``sets`` maps text columns to the separator that joins
    their distinct values (null if there are none). Meant for many small groups: the rows of groups
    with at most ``small_group`` of them move once. Larger groups go by way of ``value_counts``.
    """
    keys, names = list(keys), list(sets)
    # Adding zero makes a negative zero a plain one, as grouping by value does.
    rows = set_aside(df.select(*keys, (F.col(value).cast("double") + F.lit(0.0)).alias("_v"), *names), "group-rows")
    # Groups of equal hash are sized together, which at most sends a small one the longer way.
    rows = rows.withColumn("_g", F.xxhash64(*keys))
    large = set_aside(rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > small_group).select("_g"), "large-groups")
    has_large = not large.isEmpty()
    ordinary = rows.join(large, "_g", "left_anti") if has_large else rows

    def at(rank: F.Column) -> F.Column:
        return F.get("_values", (rank - 1).cast("int"))

    def quantile(q: float) -> F.Column:
        pos = F.lit(1.0) + F.lit(float(q)) * (F.size("_values") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        return at(lo) + (pos - lo) * (at(hi) - at(lo))

    def items(name: str) -> F.Column:
        return F.array_distinct(F.array_compact(F.transform("_rows", lambda r: r[name])))

    # Partitioned first, so that rows are exchanged rather than lists of one or two. Partitions are set by
    # rows, as repeated text is far larger in memory than in an exchange, and sort by a number first.
    parts = max(2, math.ceil(rows.count() / ROWS_PER_PARTITION))
    small = ordinary.repartition(parts, "_g").groupBy("_g", *keys).agg(
        F.collect_list(F.struct("_v", *names)).alias("_rows")
    ).select(
        *keys, F.size("_rows").cast("bigint").alias("_n"),
        F.sort_array(F.array_compact(F.transform("_rows", lambda r: r["_v"]))).alias("_values"),
        *[join_sorted(items(n), sep).alias(n) for n, sep in sets.items()],
    ).select(
        *keys, "_n", F.get("_values", F.lit(0)).alias("_min"), at(F.size("_values")).alias("_max"), *names,
        *[quantile(q).alias(name) for name, q in probs.items()],
    )
    if not has_large:
        return small
    per_value = value_counts(rows.join(large, "_g", "left_semi"), keys, "_v", **{n: F.col(n) for n in names})
    stats = group_summary(per_value, keys, sets)
    quantiles = quantiles_from_counts(per_value, keys, probs, small_group=small_group, sizes=stats)
    return small.unionByName(join_null_safe(stats.drop("_m"), quantiles, keys))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    bins: int = 128,
    accuracy: int = 10_000,
    small_group: int = 100_000,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-null value: ``keys`` plus one double
    column per entry of ``probs`` (output name to probability). Null keys form groups.
    """
    counts = value_counts(df, keys, value)
    return quantiles_from_counts(counts, keys, probs, bins, accuracy, small_group)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probs: Mapping[str, float],
    bins: int = 128,
    accuracy: int = 10_000,
    small_group: int = 100_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Exact quantiles from (keys, _v, _c) value counts, as ``exact_quantiles``.

    ``sizes`` may give (keys, _m) non-null row counts per group (``group_summary``).
    """
    keys = list(keys)
    counts = counts.where(F.col("_v").isNotNull()).select(*keys, "_v", "_c")
    if sizes is None:
        sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_m"))
    large_keys = sizes.where(F.col("_m") > small_group).select(*keys)
    # Large groups are rare; the split plan is only added when the (small) size table has one.
    has_large = large_keys.limit(1).count() > 0
    ordinary = join_null_safe(counts, large_keys, keys, how="left_anti") if has_large else counts

    # Ordinary groups: group size and running counts over the group's distinct values (at
    # most ``small_group`` of them) from one window partition per group.
    group = Window.partitionBy(*keys)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    small = _pick(
        ordinary.withColumn("_m", F.sum("_c").over(group)).withColumn("_cum", F.sum("_c").over(running)),
        keys,
        probs,
    )
    if not has_large:
        return small
    large_sizes = sizes.where(F.col("_m") > small_group).select(*keys, "_m")
    sized = join_null_safe(counts, large_sizes, keys, how="inner")
    large = _binned_quantiles(sized, keys, probs, bins, accuracy)
    return small.unionByName(large)


def _binned_quantiles(
    sized: DataFrame, keys: list[str], probs: Mapping[str, float], bins: int, accuracy: int
) -> DataFrame:
    """Exact quantiles of large groups from (keys, _v, _c, _m) rows, split into value bins."""
    splits = [i / bins for i in range(1, bins)]
    edges = sized.groupBy(*keys).agg(F.percentile_approx("_v", splits, accuracy).alias("_edges"))
    binned = join_null_safe(sized, edges, keys, how="inner").select(
        *keys, "_v", "_c", "_m", F.size(F.filter("_edges", lambda e: e < F.col("_v"))).alias("_b")
    )
    totals = binned.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    offsets = totals.select(
        *keys,
        "_b",
        (F.sum("_bc").over(Window.partitionBy(*keys).orderBy("_b")) - F.col("_bc")).alias("_off"),
    )
    running = binned.withColumn(
        "_cum_in",
        F.sum("_c").over(
            Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    ranked = join_null_safe(running, offsets, [*keys, "_b"], how="inner")
    return _pick(ranked.withColumn("_cum", F.col("_cum_in") + F.col("_off")), keys, probs)


def _pick(ranked: DataFrame, keys: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Interpolated quantiles from rows (keys, _v, _c, _m, _cum) of running value counts.

    The value at 1-based rank k is the one whose running count first reaches k.
    """
    aggs = []
    for name, q in probs.items():
        pos = F.lit(1.0) + F.lit(float(q)) * (F.col("_m") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        first = F.col("_cum") - F.col("_c")
        at_lo = F.max(F.when((first < lo) & (lo <= F.col("_cum")), F.col("_v"))).alias(f"_{name}_lo")
        at_hi = F.max(F.when((first < hi) & (hi <= F.col("_cum")), F.col("_v"))).alias(f"_{name}_hi")
        frac = F.max(pos - lo).alias(f"_{name}_f")
        aggs += [at_lo, at_hi, frac]
    picked = ranked.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in probs
        ],
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles from mergeable sketches; rank error about 1 / ``accuracy``.

    Each task keeps a bounded sketch per group, so a hot group costs no more memory than a
    small one. Returns ``keys``, ``n`` (non-null values) and one column per probability.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    out = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return out.select(
        *keys,
        "n",
        *[F.when(F.col("n") > 0, F.col("_q")[i]).alias(n) for i, n in enumerate(names)],
    )
