"""Many-series forecasting with prediction intervals, as Spark aggregates.

Every series gets a least-squares linear trend in time (the day number). The fit
needs only per-series sufficient statistics, which Spark's ``regr_*`` aggregates
compute in one hash aggregation with map-side partial aggregation; no series is
ever collected into one task or passed to Python. Forecasting explodes the
horizon over the (small) model table and evaluates the line.

For a series with n points, slope b = Sxy / Sxx and residual variance
s^2 = (Syy - b * Sxy) / (n - 2). A forecast at day x has standard error
se = s * sqrt(1 + 1/n + (x - mean_x)^2 / Sxx), and the interval is
forecast +/- q * se with q the Student-t quantile for n - 2 degrees of freedom
(Cornish-Fisher expansion around the normal quantile). Series with fewer than
three points repeat their last value with NULL bounds. Points exactly on a line
(residual below 1e-10 of the total variation) give zero-width bounds.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = ["n_obs", "first_date", "last_date", "last_value", "last_x",
                 "mean_x", "mean_y", "sxx", "sxy", "syy"]
EXACT_FIT_TOLERANCE = 1e-10


def day_number(col: Column) -> Column:
    return F.unix_date(col).cast("double")


def fit(points: DataFrame, series: str, time: str, target: str) -> DataFrame:
    """One model row per series from its (time, target) points; NULL targets are ignored.

    Only series, time and target are read, so other columns can never change a model.
    """
    pts = points.select(series, time, target).where(F.col(target).isNotNull() & F.col(time).isNotNull())
    x = day_number(F.col(time))
    y = F.col(target)
    return pts.groupBy(series).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
        F.max_by(y, F.col(time)).alias("last_value"),
        F.max(x).alias("last_x"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    )


def t_quantile(p: float, dof: Column) -> Column:
    """Student-t quantile for probability ``p`` (Cornish-Fisher expansion in 1/dof)."""
    z = NormalDist().inv_cdf(p)
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    v = dof.cast("double")
    return F.lit(z) + F.lit(g1) / v + F.lit(g2) / (v * v) + F.lit(g3) / (v * v * v) + F.lit(g4) / (v * v * v * v)


def _slope() -> Column:
    return F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))


def _residual_sd() -> Column:
    sse = F.col("syy") - _slope() * F.col("sxy")
    sse = F.when(sse <= F.lit(EXACT_FIT_TOLERANCE) * F.col("syy"), F.lit(0.0)).otherwise(sse)
    return F.sqrt(sse / (F.col("n_obs") - 2))


def evaluate(model_rows: DataFrame, x: Column, level: float = 0.95) -> DataFrame:
    """Add forecast, lower_bound and upper_bound at day number ``x`` to model rows."""
    short = F.col("n_obs") < 3
    line = F.col("mean_y") + _slope() * (x - F.col("mean_x"))
    forecast = F.when(short, F.col("last_value")).otherwise(line)
    lever = F.when(F.col("sxx") > 0, F.pow(x - F.col("mean_x"), 2) / F.col("sxx")).otherwise(F.lit(0.0))
    se = _residual_sd() * F.sqrt(1 + 1 / F.col("n_obs") + lever)
    q = t_quantile(1 - (1 - level) / 2, F.col("n_obs") - 2)
    half = F.when(short, F.lit(None).cast("double")).otherwise(q * se)
    return model_rows.withColumn("forecast", forecast) \
        .withColumn("lower_bound", F.col("forecast") - half) \
        .withColumn("upper_bound", F.col("forecast") + half)


def predict(model: DataFrame, series: str, horizon: int = 7, level: float = 0.95) -> DataFrame:
    """``horizon`` rows per series, dated after its last point: series, date, forecast, bounds."""
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    out = evaluate(steps, F.col("last_x") + F.col("_h"), level)
    return out.select(series, F.date_add("last_date", F.col("_h")).alias("date"),
                      "forecast", "lower_bound", "upper_bound")


def backtest(points: DataFrame, series: str, time: str, target: str, holdout: int = 7,
             level: float = 0.95) -> DataFrame:
    """Score the model on each series' last ``holdout`` points against a last-value baseline.

    Series need more than ``holdout`` points. The window that splits training
    from holdout partitions by series over its trailing points only.
    """
    from pyspark.sql import Window

    pts = points.select(series, time, target).where(F.col(target).isNotNull() & F.col(time).isNotNull())
    w = Window.partitionBy(series).orderBy(F.col(time).desc())
    ranked = pts.withColumn("_back", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy(series)))
    eligible = ranked.where(F.col("_n") > holdout)
    train = eligible.where(F.col("_back") > holdout)
    test = eligible.where(F.col("_back") <= holdout)
    model = fit(train, series, time, target)
    scored = evaluate(test.join(model, series), day_number(F.col(time)), level)
    err_last = F.abs(F.col(target) - F.col("last_value"))
    err_model = F.abs(F.col(target) - F.col("forecast"))
    inside = F.when(F.col("lower_bound").isNull(), F.lit(None).cast("double")).otherwise(
        F.when((F.col(target) >= F.col("lower_bound")) & (F.col(target) <= F.col("upper_bound")), 1.0)
        .otherwise(0.0))
    return scored.groupBy(series).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(err_last).alias("mae_last_value"),
        F.avg(err_model).alias("mae_model"),
        F.avg(inside).alias("coverage"),
    )
