"""Statistics as Spark jobs: exact quantiles, box plots, summaries, tests and densities.

Nothing here gathers a group's values in one place. Quantiles are read off
the cumulative counts of distinct values (see ``ranking.ordered_prefix``),
so a group's memory need is independent of its size, and every other
statistic is a single aggregation pass with partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.scalar import exact_mean
from churnscope.operators.common import bounded_broadcast, join_null_safe
from churnscope.operators.ranking import ordered_prefix


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, per group.

    For each group of ``by`` with ``n`` non-NULL values and each ``p`` in
    ``probs``, the value at position ``p * (n - 1)`` of the sorted values
    (0-based), interpolating between neighbours. Returns ``by``, ``prob``
    (double), ``n`` and ``value``; ``value`` keeps a decimal input exact.
    """
    spark = df.sparkSession
    vals = df.select(*by, value).filter(F.col(value).isNotNull())
    counts = vals.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    cum = ordered_prefix(counts, by, [F.col(value).asc()], sums=["__c"], partitions=partitions)
    cum = cum.select(*by, value, (F.col("_cum___c") - F.col("__c")).alias("__first"),
                     (F.col("_cum___c") - 1).alias("__last"))

    # Group sizes come from the checkpointed cumulative counts, not from a new pass over the input.
    sizes = cum.groupBy(*by).agg((F.max("__last") + 1).alias("n"))
    prob_rows = [(float(p), Decimal(str(p))) for p in probs]
    prob_df = spark.createDataFrame(prob_rows, "prob double, __p decimal(20,10)")
    pos = F.col("__p") * (F.col("n") - 1).cast(T.DecimalType(20, 0))
    targets = (sizes.crossJoin(F.broadcast(prob_df))
               .withColumn("__lo", F.floor(pos).cast("long"))
               .withColumn("__hi", F.ceil(pos).cast("long"))
               .withColumn("__frac", pos - F.floor(pos)))
    # Checked broadcast: the targets come from checkpointed counts, so the check reads no input.
    targets = bounded_broadcast(targets)

    hit_lo = (F.col("__lo") >= F.col("__first")) & (F.col("__lo") <= F.col("__last"))
    hit_hi = (F.col("__hi") >= F.col("__first")) & (F.col("__hi") <= F.col("__last"))
    matched = join_null_safe(cum, targets, list(by)).filter(hit_lo | hit_hi)
    picked = matched.groupBy(*by, "prob", "n", "__frac").agg(
        F.max(F.when(hit_lo, F.col(value))).alias("__vlo"),
        F.max(F.when(hit_hi, F.col(value))).alias("__vhi"))
    interp = F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))
    return picked.select(*by, "prob", "n", interp.alias("value"))


def box_stats(df: DataFrame, by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: n, mean, quartiles, whiskers and outlier count.

    Quartiles interpolate linearly; the fences are ``q1 - k*iqr`` and
    ``q3 + k*iqr``; whiskers are the most extreme values inside the fences,
    ends included; outliers lie strictly outside. Groups without a non-NULL
    value have no row. All statistics are doubles.
    """
    q = exact_quantiles(df, by, value, [0.25, 0.5, 0.75])
    wide = q.groupBy(*by).agg(*(F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name)
                                for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))))
    # Decimals stay decimal until the end, so a value on a fence is inside.
    reach = F.lit(Decimal(str(k))) * (F.col("q3") - F.col("q1"))
    # One row per group, derived from checkpointed counts: checked and broadcast, so the rows of a
    # group never meet their fences in a join partitioned by a handful of group keys.
    fences = bounded_broadcast(wide.withColumn("__lo", F.col("q1") - reach).withColumn("__hi", F.col("q3") + reach))
    v = F.col(value)
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    agg = (join_null_safe(df.select(*by, value).filter(F.col(value).isNotNull()), fences, list(by))
           .groupBy(*by, "q1", "median", "q3")
           .agg(F.count(F.lit(1)).alias("n"),
                _mean_of(value, df).alias("mean"),
                F.min(F.when(inside, v)).alias("whisker_low"),
                F.max(F.when(inside, v)).alias("whisker_high"),
                F.count(F.when(~inside, F.lit(1))).alias("n_outliers")))
    doubles = [F.col(c).cast("double").alias(c) for c in ("mean", "q1", "median", "q3", "whisker_low", "whisker_high")]
    return agg.select(*by, "n", *doubles, "n_outliers")


def _mean_of(value: str, df: DataFrame) -> Column:
    dtype = df.schema[value].dataType
    if isinstance(dtype, T.DecimalType):
        return exact_mean(F.sum(value), F.count(value)).cast("double")
    return F.avg(F.col(value).cast("double"))


def describe_by(df: DataFrame, by: Sequence[str], value: str, digits: int | None = 2) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per group.

    Every statistic but the count is rounded half to even at ``digits`` on the
    exact value (no rounding when ``digits`` is None). Groups whose values are
    all NULL report count 0 and NULL statistics.
    """
    dtype = df.schema[value].dataType
    is_dec = isinstance(dtype, T.DecimalType)
    base = df.groupBy(*by).agg(
        F.count(value).alias("count"),
        (exact_mean(F.sum(value), F.count(value)) if is_dec else F.avg(value)).alias("__mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("__std"),
        F.min(value).alias("__min"), F.max(value).alias("__max"))
    q = exact_quantiles(df, by, value, [0.25, 0.5, 0.75])
    qw = q.groupBy(*by).agg(*[
        F.max(F.when(F.col("prob") == p, F.col("value"))).alias(f"__p{int(p * 100)}")
        for p in (0.25, 0.5, 0.75)])
    joined = join_null_safe(base, qw, list(by), "left")

    def fin(c: str) -> Column:
        x = F.col(c)
        return (F.bround(x, digits) if digits is not None else x).cast("double")

    return joined.select(*by, "count", fin("__mean").alias("mean"), fin("__std").alias("std"),
                         fin("__min").alias("min"), fin("__p25").alias("p25"), fin("__p50").alias("p50"),
                         fin("__p75").alias("p75"), fin("__max").alias("max"))


def welch_ttest(df: DataFrame, value: str, flag: Column, alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch t-test of ``value`` where ``flag`` is true against where it is false.

    One pass computes counts, means and sample variances of both groups; the
    p-value is the regularized incomplete beta ``I(dof / (dof + t^2); dof/2, 1/2)``
    evaluated by the JVM's bundled Commons Math. t, dof, p and the decision
    are NULL when a group has fewer than two values or both variances are 0.
    """
    v = F.col(value).cast("double")
    stats = df.agg(
        F.count(F.when(flag, v)).alias("n_churned"),
        F.count(F.when(~flag, v)).alias("n_retained"),
        F.avg(F.when(flag, v)).alias("mean_churned"),
        F.avg(F.when(~flag, v)).alias("mean_retained"),
        F.var_samp(F.when(flag, v)).alias("__v1"),
        F.var_samp(F.when(~flag, v)).alias("__v2"))
    a = F.col("__v1") / F.col("n_churned")
    b = F.col("__v2") / F.col("n_retained")
    ok = (F.col("n_churned") >= 2) & (F.col("n_retained") >= 2) & ((F.col("__v1") > 0) | (F.col("__v2") > 0))
    t = F.when(ok, (F.col("mean_churned") - F.col("mean_retained")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n_churned") - 1) + b * b / (F.col("n_retained") - 1)))
    with_t = stats.withColumn("t_stat", t).withColumn("dof", dof)
    x = F.col("dof") / (F.col("dof") + F.col("t_stat") * F.col("t_stat"))
    beta = F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x, F.col("dof") / 2, F.lit(0.5))
    p = F.when(F.col("t_stat").isNotNull(), beta.cast("double"))
    return with_t.withColumn("p_value", p).select(
        "n_churned", "n_retained", "mean_churned", "mean_retained", "t_stat", "dof", "p_value",
        (F.col("p_value") < alpha).alias("reject_h0"))


def kernel_density(df: DataFrame, by: Sequence[str], value: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid, per group.

    Bandwidth ``h = 1.06 * sd * n^(-1/5)`` (Silverman's rule) with the sample
    deviation; the grid runs from ``min - 2h`` to ``max + 2h``. A group with
    deviation 0 or NULL has no rows. Values are first reduced to their
    counts, so the work grows with distinct values, not rows.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    params = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__x").alias("__sd"),
        F.min("__x").alias("__min"), F.max("__x").alias("__max"))
    params = (params.filter(F.col("__sd").isNotNull() & (F.col("__sd") > 0))
              .withColumn("__h", 1.06 * F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2)))
    grid = (params.withColumn("point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", F.col("__min") - 2 * F.col("__h") + F.col("point_index")
                        * (F.col("__max") - F.col("__min") + 4 * F.col("__h")) / (points - 1)))
    grid = bounded_broadcast(grid.checkpoint(eager=True))
    counts = vals.groupBy(*by, "__x").agg(F.count(F.lit(1)).alias("__c"))
    z = (F.col("x") - F.col("__x")) / F.col("__h")
    dens = (join_null_safe(counts, grid, list(by))
            .groupBy(*by, "point_index", "x", "__n", "__h")
            .agg(F.sum(F.col("__c") * F.exp(-z * z / 2)).alias("__k")))
    density = F.col("__k") / (F.col("__n") * F.col("__h") * math.sqrt(2 * math.pi))
    return dens.select(*by, F.col("point_index").cast("int").alias("point_index"), "x",
                       density.alias("density"))


def value_frequencies(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Rows per value and group, with the value's share of its group."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("customers")).checkpoint(eager=True)
    totals = bounded_broadcast(counts.groupBy(*by).agg(F.sum("customers").alias("__t")))
    return (join_null_safe(counts, totals, list(by))
            .withColumn("share", F.col("customers") / F.col("__t")).drop("__t"))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], also: Sequence[Column] = ()) -> DataFrame:
    """Per key, the last non-NULL value of each column under ``order``, column by column.

    ``max_by`` ignores rows whose ordering value is NULL, so a NULL measure
    hands the choice to the latest row where that measure is present.
    Aggregates in ``also`` are taken in the same pass.
    """
    o = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(*also, *[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in cols])


def pivot_table(df: DataFrame, index: Sequence[str], column: str, values: Sequence[object],
                value: str, agg: str = "avg", names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one row per ``index``, one column per listed ``values`` of ``column``.

    Listing the values avoids a pass to discover them; a cell with no rows is
    NULL. ``names`` renames the new columns, in the order of ``values``.
    """
    wide = df.groupBy(*index).pivot(column, list(values)).agg(getattr(F, agg)(value))
    if names:
        wide = wide.select(*index, *[F.col(f"`{v}`").alias(n) for v, n in zip(
            [str(v).lower() if isinstance(v, bool) else str(v) for v in values], names)])
    return wide
