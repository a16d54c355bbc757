"""Distribution tables: the numbers behind box plots, histograms, densities
and correlation heat maps, computed in Spark rather than on collected rows.

Yard values take few distinct values (whole yards within a physical range),
so the heavier operators first reduce the rows to value counts with a
map-side-combined aggregate and then work on that small table; its size is
bounded by the value range, not by the number of games.  Only one-row
statistics are broadcast explicitly; the grids of 100 or 200 points and the
bin lists are generated from those rows with ``sequence``, and other joins
are left to Spark, which broadcasts a side once it has measured it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def value_counts(df: DataFrame, value: str, groups: list[str] = ()) -> DataFrame:
    """``(groups..., v, c)``: how many rows hold each non-NULL value."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def _quartile_aggs() -> list[Column]:
    """n, min, max and the exact quartiles (linear interpolation) from value counts."""
    return [
        F.sum("c").alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile(F.col("v"), QUARTILES, F.col("c")).alias("qs"),
    ]


def _fences(vc: DataFrame) -> DataFrame:
    """One row from value counts: ``n``, the quartiles, and fences 1.5 IQR beyond the outer ones."""
    stats = vc.agg(*_quartile_aggs()).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
    return stats.select(
        "*",
        (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("lo_fence"),
        (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("hi_fence"),
    )


def outliers(df: DataFrame, value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies outside the box plot's fences, with ``side`` (``low`` or ``high``)."""
    fences = _fences(value_counts(df, value)).select("lo_fence", "hi_fence")
    side = F.when(F.col(value) < F.col("lo_fence"), "low").when(F.col(value) > F.col("hi_fence"), "high")
    return df.crossJoin(F.broadcast(fences)).withColumn("side", side).where("side IS NOT NULL").select(*df.columns, "side")


def box_summary(df: DataFrame, value: str) -> DataFrame:
    """One row: ``n, q1, median, q3, whisker_low, whisker_high, n_outliers``.

    Quartiles interpolate linearly at ``p*(n-1)``; fences lie 1.5 IQR beyond
    the quartiles; each whisker is the furthest value inside its fence.
    """
    vc = value_counts(df, value)
    fences = _fences(vc)
    inside_lo = F.col("v") >= F.col("lo_fence")
    inside_hi = F.col("v") <= F.col("hi_fence")
    tails = vc.crossJoin(F.broadcast(fences.select("lo_fence", "hi_fence"))).agg(
        F.min(F.when(inside_lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside_hi, F.col("v"))).alias("whisker_high"),
        F.sum(F.when(~(inside_lo & inside_hi), F.col("c")).otherwise(0)).alias("outliers"),
    )
    return fences.crossJoin(tails).select(
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.when(F.col("n") > 0, F.coalesce(F.col("outliers"), F.lit(0))).cast("bigint").alias("n_outliers"),
    )


def correlation_pairs(
    df: DataFrame, columns: list[str], groups: list[str] = (), count_alias: str | None = None
) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, per group.

    ``corr = covar_pop / (stddev_pop * stddev_pop)`` with ``try_divide``:
    NULL when a column is constant or fewer than two rows remain (the
    built-in ``corr`` raises on a constant column under ANSI mode).  The
    diagonal is exactly 1 for a non-constant column.  All pairs come from one
    aggregation pass; rows are then unpivoted with ``inline``.
    """
    aggs = [F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(columns)]
    aggs += [
        F.covar_pop(a, b).alias(f"cv_{i}_{j}")
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i < j
    ]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    wide = df.groupBy(*groups).agg(*aggs)

    def corr(i: int, j: int) -> Column:
        sd_i, sd_j = F.col(f"sd_{i}"), F.col(f"sd_{j}")
        if i == j:
            return F.when(sd_i > 0, F.lit(1.0))
        cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
        return F.when((sd_i > 0) & (sd_j > 0), F.try_divide(cv, sd_i * sd_j))

    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), corr(i, j).alias("corr"))
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        ]
    )
    keep = list(groups) + ([count_alias] if count_alias else [])
    return wide.select(*keep, F.inline(pairs))


def group_stats(vc: DataFrame, groups: list[str]) -> DataFrame:
    """Per group from value counts: n, min, max, sample deviation, quartiles.

    The deviation uses the two-pass formula on the (small) value-count table:
    the mean first, then the sum of squared deviations.
    """
    first = vc.groupBy(*groups).agg(
        *_quartile_aggs(), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean")
    )
    means = first.select(*groups, "mean")
    centred = vc.join(means, list(groups), "inner") if groups else vc.crossJoin(means)
    sq = centred.groupBy(*groups).agg(F.sum(F.col("c") * (F.col("v") - F.col("mean")) ** 2).alias("ss"))
    out = first.join(sq, list(groups), "inner") if groups else first.crossJoin(sq)
    return out.select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        "min",
        "max",
        F.when(F.col("n") > 1, F.sqrt(F.col("ss") / (F.col("n") - 1))).alias("sd"),
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )


def kernel_density(
    vc: DataFrame, stats: DataFrame, groups: list[str], points: int, widen: float
) -> DataFrame:
    """Gaussian kernel density on an even grid, per group.

    ``stats`` holds per group ``n, min, max, sd``.  Bandwidth is Scott's rule,
    ``h = sd * n^(-1/5)``; the grid has ``points`` points from
    ``min - widen*h`` to ``max + widen*h``.  Groups with ``n < 2`` or zero
    deviation have no curve.  The grid is built from the per-group row with
    ``sequence``, joined to the value counts of that group, and the kernel is
    summed with the counts as weights, so the work is distinct values times
    grid points, independent of the row count.
    """
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    lo = F.col("min") - F.lit(widen) * F.col("h")
    hi = F.col("max") + F.lit(widen) * F.col("h")
    grid = (
        stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", h)
        .select(
            *groups, "n", "h", "min", "max",
            F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"),
            lo.alias("_lo"),
            hi.alias("_hi"),
        )
        .withColumn("x", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(points - 1))
        .drop("_i", "_lo", "_hi")
    )
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-(z * z) / 2)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    joined = grid.join(vc, list(groups), "inner") if groups else grid.crossJoin(vc)
    return joined.groupBy(*groups, "point", "x", "n", "h", "min", "max").agg(
        (F.sum(kern) / F.first(norm)).alias("density")
    )


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """``(bin, low, high, n)``: equal-width bins from min to max, last bin closed.

    A constant column is widened by 0.5 each way.  Empty bins are kept; there
    are no rows when there are no values.  A value's bin is checked against
    the exact edges, so floating-point rounding cannot shift it.
    """
    counts_by_value = value_counts(df, value)
    bounds = counts_by_value.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.sum("c").alias("cnt"))
    bounds = bounds.where(F.col("cnt") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def edge(i: Column) -> Column:
        return F.col("lo") + F.col("w") * i

    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    vc = counts_by_value.crossJoin(F.broadcast(bounds))
    vc = vc.withColumn("b", guess)
    vc = vc.withColumn(
        "b",
        F.when(F.col("v") < edge(F.col("b") - 1), F.col("b") - 1)
        .when(F.col("v") >= edge(F.col("b")), F.col("b") + 1)
        .otherwise(F.col("b")),
    ).withColumn("b", F.least(F.greatest(F.col("b"), F.lit(1)), F.lit(bins)))
    counts = vc.groupBy("b").agg(F.sum("c").alias("n"))
    all_bins = bounds.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        all_bins.join(counts, all_bins["bin"] == counts["b"], "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("w") * (F.col("bin") - 1)).alias("low"),
            (F.col("lo") + F.col("w") * F.col("bin")).alias("high"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def shares_of_total(df: DataFrame, value: str, alias: str = "share_pct") -> DataFrame:
    """Each row's share, in percent, of the column total over a small frame.

    Meant for already-limited frames such as a top-10 board: the window has
    no partition key, so the frame must be bounded.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(alias, F.try_divide(F.col(value).cast("double"), total.cast("double")) * 100.0)
