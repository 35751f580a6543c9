"""Distribution analysis of a numeric column: CCDFs, kernel density and fits.

The input is usually airport popularity (one row per airport) but every
operator accepts any numeric column of any size.  The rows are first reduced
to distinct values with their multiplicity, and global quantities (count,
minimum, maximum, fitted parameters) enter the per-row expressions as scalar
subqueries.  Only the search for a location brings single numbers to the driver.

Ordered positions ("how many rows come before this value") are computed from
range buckets: approximate quantiles of the distinct values cut them into
buckets, each bucket's total is a tiny table, and a window inside each bucket
adds the rest.  No step puts all rows into one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import normal_survival
from tarmac.session import cut_lineage

POSITION_BUCKETS = 64
POSITION_CHUNK = 1 << 20
# A cut-off is judged by this many tail values before by all.
TAIL_MARKS = 64
# Points of each step of the search for a location, and the number of steps.
LOCATION_POINTS, LOCATION_STEPS = 25, 6
# The search covers distances below the least value from e^-16 to e^8 times the range of values.
LOCATION_REACH = (-16.0, 8.0)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` as ``v`` (double) with multiplicity ``c``."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("double").alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))


def cumulative_before(vc: DataFrame, descending: bool, sums: dict[str, Column] | None = None,
                      buckets: int = POSITION_BUCKETS) -> DataFrame:
    """Add ``before`` (rows strictly ahead of ``v`` in the order) and, for each
    entry of ``sums``, the sum of that measure over those rows (``<name>_before``)."""
    sums = dict(sums or {})
    sums["before"] = F.col("c")
    key = -F.col("v") if descending else F.col("v")
    keyed = vc.withColumn("_k", key)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = keyed.select(F.percentile_approx("_k", fractions, 10000)).scalar()
    # Bucket = number of bounds strictly below the key: the first position of
    # the key once it is placed among the sorted bounds, minus one.
    placed = F.sort_array(F.concat(bounds, F.array(F.col("_k"))))
    keyed = keyed.withColumn("_b", F.array_position(placed, F.col("_k")) - 1)
    measures = {name: expr for name, expr in sums.items()}
    totals = keyed.groupBy("_b").agg(*[F.sum(e).alias(n) for n, e in measures.items()])
    ahead = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(n).over(ahead), F.lit(0)).alias("_o_" + n)
                                    for n in measures])
    inside = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.select(*vc.columns, "_b",
                          *[F.coalesce(F.sum(e).over(inside), F.lit(0)).alias("_w_" + n)
                            for n, e in measures.items()])
    joined = within.join(F.broadcast(offsets), "_b")
    out = joined.select(*vc.columns, *[(F.col("_o_" + n) + F.col("_w_" + n)).alias(
        n if n == "before" else n + "_before") for n in measures])
    return out


def _total(vc: DataFrame) -> Column:
    return vc.select(F.coalesce(F.sum("c"), F.lit(0))).scalar()


def _expand_positions(pos: DataFrame, chunk: int = POSITION_CHUNK) -> DataFrame:
    """One row per original value: 1-based ``position`` from ``before`` and ``c``.

    A value repeated many times is first cut into runs of at most ``chunk``
    positions, and the runs are spread over tasks before they are expanded,
    so no single task emits the positions of a very frequent value alone.
    """
    runs = pos.select("v", "before", "c",
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("c") - 1,
                                           F.lit(chunk).cast("bigint"))).alias("start"))
    runs = runs.repartition("v", "start")
    last = F.least(F.col("start") + chunk, F.col("c"))
    steps = runs.select("v", "before",
                        F.explode(F.sequence(F.col("start") + 1, last)).alias("i"))
    return steps.select("v", (F.col("before") + F.col("i")).alias("position"))


def empirical_ccdf(df: DataFrame, col: str) -> DataFrame:
    """Values largest first; position i gets ccdf (i - 1) / n.  Equal values
    take consecutive positions."""
    return empirical_ccdf_of_counts(value_counts(df, col), col)


def empirical_ccdf_of_counts(vc: DataFrame, col: str) -> DataFrame:
    n = _total(vc)
    pos = _expand_positions(cumulative_before(vc, descending=True))
    return pos.select(F.col("position").cast("int").alias("position"),
                      F.col("v").cast("bigint").alias(col),
                      ((F.col("position") - 1) / n).alias("ccdf"))


def loglog_ccdf(df: DataFrame, col: str) -> DataFrame:
    """Values ascending with p = 1 - (i - 1)/(n - 1), and their base-10 logs;
    ``log_p`` is null where p is 0 or n is 1."""
    return loglog_ccdf_of_counts(value_counts(df, col), col)


def loglog_ccdf_of_counts(vc: DataFrame, col: str) -> DataFrame:
    n = _total(vc)
    pos = _expand_positions(cumulative_before(vc, descending=False))
    p = F.lit(1.0) - (F.col("position") - 1) / F.when(n > 1, n - 1)
    return pos.select(F.col("position").cast("int").alias("position"),
                      F.col("v").cast("bigint").alias(col),
                      F.log10("v").alias("log_x"),
                      F.when((n > 1) & (p > 0), F.log10(p)).alias("log_p"))


def value_ccdf(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct value: its count and the share of rows strictly above it."""
    return value_ccdf_of_counts(value_counts(df, col), col)


def value_ccdf_of_counts(vc: DataFrame, col: str) -> DataFrame:
    n = _total(vc)
    pos = cumulative_before(vc, descending=True)
    return pos.select(F.col("v").alias(col), F.col("c").alias("flights"),
                      (F.col("before") / n).alias("ccdf"))


def kernel_density(df: DataFrame, col: str, points: int = 300) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points from min to max.

    Bandwidth is Scott's rule, h = sample sd * n^(-1/5).  Every distinct value
    contributes to every grid point, weighted by its multiplicity; the grid is
    generated per value, so the work is (distinct values x points) and the
    final aggregation has ``points`` groups.
    """
    return kernel_density_of_counts(value_counts(df, col), points)


def _moments(vc: DataFrame) -> dict[str, Column]:
    """n, min, max and sample sd of the values behind (v, c) pairs, as scalars.
    The variance is a second pass around the mean, which keeps it accurate."""
    stats = vc.agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                   (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean"))
    n, lo, hi, mean = (stats.select(c).scalar() for c in ("n", "lo", "hi", "mean"))
    ss = vc.select(F.sum(F.col("c") * F.pow(F.col("v") - mean, 2))).scalar()
    return {"n": n, "lo": lo, "hi": hi, "sd": F.when(n > 1, F.sqrt(ss / (n - 1)))}


def kernel_density_of_counts(vc: DataFrame, points: int = 300) -> DataFrame:
    m = _moments(vc)
    n, lo, hi = m["n"], m["lo"], m["hi"]
    h = m["sd"] * F.pow(n.cast("double"), -0.2)
    step = (hi - lo) / max(points - 1, 1)
    grid = vc.where((n >= 2) & (h > 0)).select(
        "v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    z = (lo + F.col("point") * step - F.col("v")) / h
    contrib = grid.select("point", (F.col("c") * F.exp(-0.5 * z * z)).alias("w"))
    norm = n * h * math.sqrt(2 * math.pi)
    return (contrib.groupBy("point").agg(F.sum("w").alias("w"))
            .select(F.col("point").cast("int").alias("point"),
                    (lo + F.col("point") * step).alias("x"),
                    (F.col("w") / norm).alias("density")))


def fit_lognormal(df: DataFrame, col: str) -> DataFrame:
    """Maximum-likelihood log-normal with location 0: shape = population sd of
    ln x, scale = exp(mean ln x)."""
    return fit_lognormal_of_counts(value_counts(df, col))


def fit_lognormal_of_counts(vc: DataFrame) -> DataFrame:
    y = F.ln("v")
    mu = vc.select(F.sum(F.col("c") * y) / F.sum("c")).scalar()
    spread = F.sum(F.col("c") * F.pow(y - mu, 2)) / F.sum("c")
    agg = vc.agg(F.sum("c").alias("n"),
                 F.when(F.min("v") < F.max("v"), spread).otherwise(0.0).alias("var"))
    return agg.where(F.col("n") > 0).select(
        F.sqrt("var").alias("shape"), F.lit(0.0).alias("loc"), F.exp(mu).alias("scale"))


def fit_power_function(df: DataFrame, col: str) -> DataFrame:
    """Maximum-likelihood power-function law, CDF (x/scale)^a on (0, scale]:
    scale = max x, a = 1 / (ln scale - mean ln x); null when all values are equal."""
    return fit_power_function_of_counts(value_counts(df, col))


def fit_power_function_of_counts(vc: DataFrame) -> DataFrame:
    agg = vc.agg(F.sum("c").alias("n"), F.min("v").alias("least"), F.max("v").alias("scale"),
                 (F.sum(F.col("c") * F.ln("v")) / F.sum("c")).alias("ml"))
    gap = F.ln("scale") - F.col("ml")
    return agg.where(F.col("n") > 0).select(
        F.when(F.col("least") < F.col("scale"), 1.0 / gap).alias("a"), F.lit(0.0).alias("loc"), "scale")


def lognormal_survival(x: Column, shape: Column, scale: Column) -> Column:
    """1 - CDF of a log-normal with location 0; null when the shape is 0."""
    return F.when(shape > 0, normal_survival(F.ln(x / scale) / shape))


def fitted_ccdf(df: DataFrame, col: str) -> DataFrame:
    """Empirical CCDF (largest first) beside the survival values of the fitted
    log-normal and power-function laws."""
    return fitted_ccdf_of_counts(value_counts(df, col), col)


def fitted_ccdf_of_counts(vc: DataFrame, col: str) -> DataFrame:
    logn = fit_lognormal_of_counts(vc)
    power = fit_power_function_of_counts(vc)
    shape, l_scale = logn.select("shape").scalar(), logn.select("scale").scalar()
    a, p_scale = power.select("a").scalar(), power.select("scale").scalar()
    emp = empirical_ccdf_of_counts(vc, col)
    x = F.col(col).cast("double")
    return emp.select("position", col, F.col("ccdf").alias("empirical"),
                      lognormal_survival(x, shape, l_scale).alias("lognormal"),
                      (F.lit(1.0) - F.pow(x / p_scale, a)).alias("power"))


def lognormal_ccdf(df: DataFrame, col: str, key: str, shape: float = 0.954) -> DataFrame:
    """Survival of a fixed log-normal (location 0, scale 1) at each row's value."""
    return df.select(key, col, lognormal_survival(F.col(col).cast("double"), F.lit(shape),
                                                  F.lit(1.0)).alias("ccdf"))


def _tail_sums(vc: DataFrame) -> DataFrame:
    """Distinct values with n_ge (rows >= v) and lnsum_ge (sum of ln x over them)."""
    pos = cumulative_before(vc, descending=True, sums={"ln": F.col("c") * F.ln("v")})
    return pos.select("v", "c", (F.col("before") + F.col("c")).alias("n_ge"),
                      (F.col("ln_before") + F.col("c") * F.ln("v")).alias("lnsum_ge"))


def _tail_distances(cuts: DataFrame, values: DataFrame) -> DataFrame:
    """The largest distance between the fitted and the actual tail of each cut-off at ``values``."""
    pairs = cuts.select("xmin", "m", "alpha").join(values.select("v", "n_ge"), F.col("v") >= F.col("xmin"))
    s = (F.col("m") - F.col("n_ge")) / F.col("m")
    f = 1 - F.pow(F.col("v") / F.col("xmin"), 1 - F.col("alpha"))
    return pairs.groupBy("xmin", "m", "alpha").agg(F.max(F.abs(s - f)).alias("ks_distance"))


def pareto_candidates(vc: DataFrame, marks: int = TAIL_MARKS) -> DataFrame:
    """The cut-offs (distinct values below the maximum) that may be the best, each with its
    tail size, exponent and Kolmogorov-Smirnov distance, from (v, c) pairs.

    The distance at a few marks is a lower bound of the whole one.  Cut-offs whose
    bound is above the whole distance of the most promising one are ruled out, and
    only the others are compared with every value of their tail.
    """
    sums = cut_lineage(_tail_sums(vc))
    top = sums.select(F.max("v")).scalar()
    cuts = sums.where(F.col("v") < top).select(
        F.col("v").alias("xmin"), F.col("n_ge").alias("m"),
        (1 + F.col("n_ge") / (F.col("lnsum_ge") - F.col("n_ge") * F.ln("v"))).alias("alpha"))
    marked = sums.select(F.percentile_approx("v", [i / marks for i in range(1, marks + 1)], 10000)).scalar()
    bounds = cut_lineage(_tail_distances(cuts, sums.where(F.array_contains(marked, F.col("v")) | (F.col("v") == top))))
    likely = _tail_distances(bounds.orderBy("ks_distance", "xmin").limit(1), sums)
    return _tail_distances(bounds.where(F.col("ks_distance") <= likely.select("ks_distance").scalar()), sums)


def fit_pareto_tail(df: DataFrame, col: str) -> DataFrame:
    """Power-law tail whose cut-off minimises the KS distance (ties: smaller cut-off)."""
    return fit_pareto_tail_of_counts(value_counts(df, col))


def fit_pareto_tail_of_counts(vc: DataFrame) -> DataFrame:
    best = (pareto_candidates(vc)
            .orderBy(F.col("ks_distance").asc(), F.col("xmin").asc()).limit(1))
    return best.select(F.col("xmin").cast("bigint").alias("xmin"), "alpha", "ks_distance",
                       F.col("m").cast("bigint").alias("n_tail"))


def pareto_tail_ccdf(df: DataFrame, col: str) -> DataFrame:
    """Empirical and fitted CCDF of the chosen tail, one row per distinct tail value."""
    return pareto_tail_ccdf_of_counts(value_counts(df, col), col)


def pareto_tail_ccdf_of_counts(vc: DataFrame, col: str) -> DataFrame:
    fit = fit_pareto_tail_of_counts(vc)
    xmin, alpha, m = (fit.select("xmin").scalar(), fit.select("alpha").scalar(),
                      fit.select("n_tail").scalar())
    sums = _tail_sums(vc)
    return sums.where(F.col("v") >= xmin).select(
        F.col("v").cast("bigint").alias(col),
        (F.col("n_ge") / m).alias("empirical"),
        F.pow(F.col("v") / xmin, 1 - alpha).alias("fitted"))


def _spacing_fit(vc: DataFrame, params: dict[str, Column], cdf: Callable[[Column], Column], density: Column, open_end: bool,
                 reach: tuple[float, float]) -> DataFrame:
    """The fit whose location has the largest product of spacings.

    ``params`` are the law's parameters as aggregates over (v, c, loc), and ``cdf`` and
    ``density`` are stated by them.  The likelihood cannot choose a location, as it may
    grow without bound towards the least value.  The chance that the law gives to each
    gap between neighbouring values cannot: the first gap closes there.  Copies of a
    value have no gap and count by the density.  ``open_end`` adds the gap behind the
    last value for laws that go on there.

    Each step looks at some distances below the least value, and the next at those
    around the best.  Only the ends of the range and the best fit reach the driver.
    """
    spark = vc.sparkSession
    lo, hi, n = vc.agg(F.min("v"), F.max("v"), F.sum("c")).first()
    fields = [*params, "loc", "ks_distance"]
    if n is None or lo == hi:
        return spark.createDataFrame([], ", ".join(f"{c} double" for c in fields))
    places = cumulative_before(vc, descending=False, sums={"k": F.lit(1)})
    earlier = places.select((F.col("k_before") + 1).alias("k_before"), F.col("v").alias("below"))
    values = cut_lineage(places.join(earlier, "k_before", "left").select("v", "c", "before", "below"))

    def gap(chance: Column) -> Column:
        return F.ln(F.greatest(chance, F.lit(1e-9)))

    x = F.col("v") - F.col("loc")
    here, below = cdf(x), F.when(F.col("below").isNull(), 0.0).otherwise(cdf(F.col("below") - F.col("loc")))
    spacing = gap(here - below) + (F.col("c") - 1) * F.ln(density)
    if open_end:
        spacing = spacing + F.when(F.col("v") == hi, gap(1 - here)).otherwise(0.0)
    apart = F.greatest(F.abs(here - F.col("before") / n), F.abs(here - (F.col("before") + F.col("c")) / n))

    first, last = (math.log(hi - lo) + r for r in reach)
    for _ in range(LOCATION_STEPS):
        width = (last - first) / (LOCATION_POINTS - 1)
        tried = F.array(*(F.struct(F.lit(first + i * width).alias("far"), F.lit(lo - math.exp(first + i * width)).alias("loc")) for i in range(LOCATION_POINTS)))
        cells = values.select("*", F.inline(tried)).where("loc < v")
        fits = cells.groupBy("far").agg(*(value.alias(name) for name, value in params.items()))
        best = (cells.join(F.broadcast(fits), "far").groupBy("far", "loc", *params).agg(F.sum(spacing).alias("spacing"), F.max(apart).alias("ks_distance"))
                .where("spacing IS NOT NULL AND NOT isnan(spacing)").orderBy(F.desc("spacing"), "far").first())
        first, last = best.far - width, best.far + width
    return spark.createDataFrame([tuple(float(best[c]) for c in fields)], ", ".join(f"{c} double" for c in fields))


def fit_lognormal_free_loc(df: DataFrame, col: str, reach: tuple[float, float] = LOCATION_REACH) -> DataFrame:
    """Log-normal fit with a location below the minimum.

    A location gets its maximum-likelihood shape and scale; the one with the largest
    product of spacings wins.  No row if all values are equal.
    """
    return fit_lognormal_free_loc_of_counts(value_counts(df, col), reach)


def fit_lognormal_free_loc_of_counts(vc: DataFrame, reach: tuple[float, float] = LOCATION_REACH) -> DataFrame:
    c, y = F.col("c"), F.ln(F.col("v") - F.col("loc"))
    mean = F.sum(c * y) / F.sum("c")
    params = {"shape": F.sqrt(F.greatest(F.sum(c * y * y) / F.sum("c") - mean * mean, F.lit(0.0))), "scale": F.exp(mean)}
    shape, scale = F.col("shape"), F.col("scale")
    x = F.col("v") - F.col("loc")
    density = F.exp(-0.5 * F.pow(F.ln(x / scale) / shape, F.lit(2.0))) / (x * shape * math.sqrt(2 * math.pi))
    return _spacing_fit(vc, params, lambda at: 1 - lognormal_survival(at, shape, scale), density, True, reach).select("shape", "loc", "scale", "ks_distance")


def fit_power_function_free_loc(df: DataFrame, col: str, reach: tuple[float, float] = LOCATION_REACH) -> DataFrame:
    """Power-function fit with a location below the minimum, chosen like that of
    :func:`fit_lognormal_free_loc`: scale = max - loc and
    a = 1 / (ln scale - mean ln(x - loc)).  No row if all values are equal."""
    return fit_power_function_free_loc_of_counts(value_counts(df, col), reach)


def fit_power_function_free_loc_of_counts(vc: DataFrame, reach: tuple[float, float] = LOCATION_REACH) -> DataFrame:
    x = F.col("v") - F.col("loc")
    params = {"a": 1 / (F.ln(F.max(x)) - F.sum(F.col("c") * F.ln(x)) / F.sum("c")), "scale": F.max(x)}
    a, scale = F.col("a"), F.col("scale")
    return _spacing_fit(vc, params, lambda at: F.pow(at / scale, a), a / scale * F.pow(x / scale, a - 1), False, reach).select("a", "loc", "scale", "ks_distance")
