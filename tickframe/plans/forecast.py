"""Predicting a ticker's next log return from its volume features.

Features, per ticker in date order over the long price history (all
countries), are the volume features of the volume notebook taken in log
space, so that a ticker's size and the rare 1000-fold volume jump do not
dominate the fit:

* log_volume = ln(1 + volume);
* log_volume_change = ln(volume / preceding volume), and its preceding value.

The lagged volume is left out as a predictor: in log space it is almost
exactly log_volume - log_volume_change, so the fit would not be unique.

The target is the next row's log close-to-close return. Rows are split by
time: the earliest `train_share` of dates (an approximate percentile) train
the model, the later rows are held out. The model is one least-squares fit
for all tickers, solved from covariances that Spark aggregates in a single
pass with a map-side partial step, so no ticker or date is gathered anywhere;
only the 3 x 3 solve runs on the Spark driver. Predictions are a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import log_ratio, safe_log
from tickframe.operators.volume import add_volume_features, history_series
from tickframe.plans.history_jobs import _history
from tickframe.session import shared_dir

PREDICTORS = ["log_volume", "log_volume_change", "lagged_log_volume_change"]
TARGET = "next_log_return"
OUTPUT = ["ticker", "date", "split", *PREDICTORS, TARGET, "predicted"]


def forecast_features(history: DataFrame) -> DataFrame:
    """(ticker, date, predictors..., next_log_return) for every series row of the history."""
    series = add_volume_features(history_series(history), ["log_returns", "lagged_volume"])
    w = Window.partitionBy("ticker").orderBy("date")
    change = log_ratio(F.col("volume"), F.col("lagged_volume"))
    df = series.withColumns(
        {
            "log_volume": safe_log(F.col("volume") + 1),
            "log_volume_change": change,
            TARGET: F.lead("log_returns").over(w),
        }
    )
    df = df.withColumn("lagged_log_volume_change", F.lag("log_volume_change").over(w))
    return df.select("ticker", "date", *PREDICTORS, TARGET)


def split_by_time(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Adds split = 'train' for dates before the train_share percentile of dates, else 'test'."""
    cut = features.select(F.percentile_approx(F.unix_micros("date"), train_share).alias("cut")).first()["cut"]
    if cut is None:
        return features.withColumn("split", F.lit("train"))
    return features.withColumn(
        "split", F.when(F.unix_micros("date") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    )


def fit_least_squares(train: DataFrame, predictors=PREDICTORS, target: str = TARGET) -> dict[str, float] | None:
    """Intercept and slopes of the least-squares fit of target on predictors; None when not unique.

    Uses population covariances: slopes = cov(X)^-1 cov(X, y),
    intercept = mean(y) - slopes . mean(X). Rows with any NULL are left out.
    """
    import numpy as np

    cols = [*predictors, target]
    used = train.select(*cols).dropna()
    k = len(predictors)
    aggs = [F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]]
    for i in range(k):
        for j in range(i, k + 1):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = used.agg(*aggs).first()
    if row["n"] is None or row["n"] <= k + 1:
        return None
    cov = np.array([[row[f"c{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)], dtype=float)
    cxy = np.array([row[f"c{i}_{k}"] for i in range(k)], dtype=float)
    scale = np.sqrt(np.diag(cov))
    if not np.all(scale > 0) or np.linalg.matrix_rank(cov / np.outer(scale, scale), tol=1e-10) < k:
        return None
    slopes = np.linalg.solve(cov, cxy)
    means = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    fit = {"intercept": float(row[f"m{k}"] - slopes @ means)}
    fit.update({p: float(b) for p, b in zip(predictors, slopes)})
    return fit


def predict(features: DataFrame, fit: dict[str, float] | None, predictors=PREDICTORS) -> DataFrame:
    """Adds `predicted`: the fitted linear combination, NULL without a fit or with a NULL predictor."""
    if fit is None:
        return features.withColumn("predicted", F.lit(None).cast("double"))
    expr = F.lit(fit["intercept"])
    for p in predictors:
        expr = expr + F.lit(fit[p]) * F.col(p)
    return features.withColumn("predicted", expr)


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """Per split: rows scored, mean squared error, R^2 and the share of correctly signed predictions."""
    scored = predictions.where(F.col(TARGET).isNotNull() & F.col("predicted").isNotNull())
    err = F.col(TARGET) - F.col("predicted")
    return scored.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.avg(err * err).alias("mse"),
        (1 - F.sum(err * err) / (F.count("*") * F.var_pop(TARGET))).alias("r2"),
        F.avg((F.signum(TARGET) == F.signum("predicted")).cast("double")).alias("sign_hit_rate"),
    )


def next_return_from_volume(spark: SparkSession, base: str, train_share: float = 0.8) -> DataFrame:
    """Every history row with its volume predictors, next log return, time split and predicted next return."""
    shared_dir(spark)
    # Three passes read the features (split point, fit, output); a checkpoint computes the windows once.
    features = split_by_time(forecast_features(_history(spark, base)).checkpoint(), train_share)
    fit = fit_least_squares(features.where(F.col("split") == "train"))
    return predict(features, fit).select(*OUTPUT)


def next_return_scores(spark: SparkSession, base: str, train_share: float = 0.8) -> DataFrame:
    """How well the next-return model does on its training rows and on the held-out later rows."""
    return held_out_scores(next_return_from_volume(spark, base, train_share))
