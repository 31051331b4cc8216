"""Models over the joined zone-day table: a demand regression and bootstrap intervals.

Both run as distributed aggregations.  The regression uses Spark ML's
normal-equation solver, which sums the small feature cross-product matrix in
one pass over the rows.  The bootstrap is a Poisson bootstrap: every row
gets an independent Poisson(1) weight per replicate, drawn from a hash of
the row key, replicate and seed, so each replicate's weighted sums are one
grouped aggregate, recomputation after a lost executor draws the same
weights, and no group is ever collected into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASONS = ["winter", "spring", "summer", "autumn"]
WEEKDAY_NAMES = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]
MODEL_SCHEMA = "kind string, term string, estimate double, std_error double, t_value double, p_value double"


def season(day) -> F.Column:
    """Meteorological season of a date: winter is December to February."""
    m = F.month(day)
    return (
        F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer").otherwise("autumn")
    )


def last_year_start(first_rain: DataFrame):
    """The first day of the last year in the data; None without rows."""
    last = first_rain.agg(F.max("day")).first()[0]
    return None if last is None else last.replace(month=1, day=1)


def model_features(first_rain: DataFrame, metric: str = "rides_norm", holdout_from=None) -> tuple[DataFrame, list[str]]:
    """Rows with a ``features`` vector and ``label``; returns them and the feature names.

    Features: weekday indicators (Sunday is the baseline), season indicators
    (winter is the baseline), reported rain in inches, a wet-day flag and the
    zone's usual level.  The level is the zone's mean before ``holdout_from``,
    so held-out days don't shape it; zones without earlier days get the mean of
    all.  Features that never vary, such as absent seasons, are left out.
    """
    from pyspark.ml.feature import VectorAssembler

    wd = F.dayofweek("day") - 1
    cols = {}
    for i, name in enumerate(WEEKDAY_NAMES[1:], start=1):
        cols[f"weekday_{name}"] = (wd == i).cast("double")
    for s in SEASONS[1:]:
        cols[f"season_{s}"] = (season(F.col("day")) == s).cast("double")
    cols["rain_inches"] = F.col("rain").cast("double")
    cols["wet_day"] = (F.col("rain") > 0).cast("double")
    rows = first_rain.filter(F.col(metric).isNotNull() & F.col("rain").isNotNull()).select(
        "day", "zone", F.col(metric).cast("double").alias("label"), *[c.alias(n) for n, c in cols.items()]
    )
    holdout_from = holdout_from or last_year_start(rows)
    earlier = rows.filter(F.col("day") < F.lit(holdout_from).cast("date"))
    usual = earlier.agg(F.avg("label")).first()[0] or 0.0
    levels = earlier.groupBy("zone").agg(F.avg("label").alias("zone_level"))
    rows = rows.join(levels, "zone", "left").fillna(usual, ["zone_level"])
    spans = rows.agg(*[(F.max(n) > F.min(n)).alias(n) for n in [*cols, "zone_level"]]).first()
    names = [n for n in [*cols, "zone_level"] if spans[n]]
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows), names


def _fit(rows: DataFrame):
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0).fit(rows)


def rain_demand_model(first_rain: DataFrame, metric: str = "rides_norm", holdout_from=None) -> DataFrame:
    """Fit scaled demand on weekday, season, zone and rain; report coefficients and held-out accuracy.

    Coefficients (``kind = 'coefficient'``) come from a fit on every row.
    Accuracy (``kind = 'metric'``) comes from a second fit on days before
    ``holdout_from`` (default: the first day of the last year in the data),
    scored on the later days it never saw.
    """
    spark = first_rain.sparkSession
    holdout_from = holdout_from or last_year_start(first_rain)
    rows, names = model_features(first_rain, metric, holdout_from)
    rows = rows.select("day", "label", "features").persist()
    try:
        full = _fit(rows)
        s = full.summary
        terms = ["intercept"] + names
        est = [float(full.intercept)] + [float(v) for v in full.coefficients]
        # The summary lists the intercept's statistics last.
        se = list(s.coefficientStandardErrors)
        tv = list(s.tValues)
        pv = list(s.pValues)
        se, tv, pv = [se[-1]] + se[:-1], [tv[-1]] + tv[:-1], [pv[-1]] + pv[:-1]
        out = [("coefficient", t, e, a, b, c) for t, e, a, b, c in zip(terms, est, se, tv, pv)]
        out += [("metric", "r2_all", float(s.r2), None, None, None), ("metric", "rows_all", float(s.numInstances), None, None, None)]

        if holdout_from is not None:
            train = rows.filter(F.col("day") < F.lit(holdout_from))
            test = rows.filter(F.col("day") >= F.lit(holdout_from))
            if not train.isEmpty() and not test.isEmpty():
                scored = _fit(train).evaluate(test)
                out += [
                    ("metric", "rmse_held_out", float(scored.rootMeanSquaredError), None, None, None),
                    ("metric", "r2_held_out", float(scored.r2), None, None, None),
                    ("metric", "rows_held_out", float(scored.numInstances), None, None, None),
                ]
        clean = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in out]
        return spark.createDataFrame(clean, MODEL_SCHEMA)
    finally:
        rows.unpersist()


def poisson_one_weight(u) -> F.Column:
    """A Poisson(1) draw from a uniform value in [0, 1), by inverting the distribution function."""
    cdf, k, term = [], 0, math.exp(-1.0)
    acc = 0.0
    while acc < 1 - 1e-12 and k < 20:
        acc += term
        cdf.append(acc)
        k += 1
        term /= k
    expr = F.lit(len(cdf))
    for k in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def _uniform(*cols) -> F.Column:
    """A uniform value in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def bootstrap_correlation(
    pairs: DataFrame, key: str, x: str, y: str, replicates: int = 200, level: float = 0.95, seed: int = 17,
    row_id: str = "day",
) -> DataFrame:
    """Per group: n, r, and a percentile interval of r over Poisson bootstrap replicates.

    ``row_id`` with ``key`` identifies a row; the weights depend only on it,
    the replicate number and ``seed``.  A replicate whose correlation is
    undefined (constant resample) is left out of the percentiles.
    """
    from raincab.functions.numbers import pearson

    valid = pairs.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(key).alias("key"), F.col(row_id).alias("row_id"),
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
    )
    point = valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y"), F.count(F.lit(1))).alias("r"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
    )
    # Centring each group first keeps the one-pass moments free of cancellation,
    # so a constant resample gives a variance of (almost exactly) zero.
    centred = valid.join(point.select("key", "mx", "my"), "key").select(
        "key", "row_id", (F.col("x") - F.col("mx")).alias("x"), (F.col("y") - F.col("my")).alias("y")
    )
    reps = centred.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b"))
    w = poisson_one_weight(_uniform(F.col("key"), F.col("row_id"), F.col("b"), F.lit(seed))).cast("double")
    weighted = reps.select("key", "b", "x", "y", w.alias("w")).filter(F.col("w") > 0)
    sums = weighted.groupBy("key", "b").agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("x")).alias("sx"), F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("w") * F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"),
    )
    cov = F.col("sxy") / F.col("sw") - (F.col("sx") / F.col("sw")) * (F.col("sy") / F.col("sw"))
    vx = F.col("sxx") / F.col("sw") - F.pow(F.col("sx") / F.col("sw"), 2)
    vy = F.col("syy") / F.col("sw") - F.pow(F.col("sy") / F.col("sw"), 2)
    # Variances at rounding level mean a constant resample: r is undefined.
    rb = F.when((vx > 1e-15) & (vy > 1e-15), cov / F.sqrt(vx * vy))
    per_rep = sums.select("key", rb.alias("rb")).filter(F.col("rb").isNotNull()).select(
        "key", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("rb"))).alias("rb")
    )
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    ci = per_rep.groupBy("key").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.percentile(F.col("rb"), F.lit(lo_q)).alias("r_lo"),
        F.percentile(F.col("rb"), F.lit(hi_q)).alias("r_hi"),
    )
    out = point.drop("mx", "my").join(ci, "key", "left")
    return out.select(
        F.col("key").alias(key), "n", "r", "r_lo", "r_hi",
        F.coalesce(F.col("replicates"), F.lit(0)).cast("bigint").alias("replicates"),
        ((F.col("r_lo") > 0) | (F.col("r_hi") < 0)).alias("excludes_zero"),
    )
