"""Regression model of next January's share price from the feature table.

Inputs are the 18 feature columns other than the label, ``date`` (as its year)
and ``ticker`` (hashed into a fixed number of columns) included. Amounts span many
orders of magnitude, so every numeric input enters as sign(x) * ln(1 + |x|);
NULL inputs become 0 with a missing-value flag, so any row can be scored.

The regressor learns the one-year return r = label / price - 1. Each row is weighted
by price^2, which makes the weighted squared error of r equal the squared error of
the price, so the fit minimises price RMSE. The forecast is price x (1 + share x r):
the share, from 0 (no change) to 1, says how far the regression is trusted. Rows
without a positive current price have no return; the mean label of such rows is
their forecast.

Ridge strength and share are chosen by walk-forward validation: for each of the last
few training dates, fit on the earlier dates and score that date. The choice follows
the one-standard-error rule: the most cautious candidate whose mean fold error is
within one standard error of the best one wins. An error estimated from so few folds is
itself uncertain, so it is widened as Student's t distribution asks. Share prices are
noisy, so the winner often is a forecast close to no change.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.operators.screens import numbered
from valuecraft.sources.store import cut_lineage

LABEL = "stockprice_future_1yr"
PREDICTION = "predicted_stockprice_future_1yr"
NUMERIC_INPUTS = [
    "revenue", "fcf", "assets", "cagr_yrs", "revenue_cagr", "fcf_cagr", "assets_cagr",
    "intrinsic_val", "mrkt_cap", "mrkt_intrinsic_ratio", "stockprice_last_yr",
    "stockprice_current", "stock_cagr", "high_last_yr", "low_last_yr", "volume_last_yr",
]
TICKER_COLUMNS = 256
RIDGE_STRENGTHS = (1000.0, 100.0, 10.0)
SHARES = (0.0, 0.1, 0.25, 0.5, 1.0)
VALIDATION_DATES = 4
#: How many estimated standard errors cover what one true one does, by number of folds:
#: the 84.1% points of Student's t distribution.
STANDARD_ERRORS = {2: 1.84, 3: 1.32, 4: 1.20}


def _inputs() -> list:
    """The stages that turn feature rows into a vector; none of them is fitted."""
    cols = []
    for c in NUMERIC_INPUTS:
        x = f"cast({c} AS DOUBLE)"
        cols.append(f"coalesce(signum({x}) * ln(1D + abs({x})), 0D) AS f_{c}")
        cols.append(f"CAST({c} IS NULL AS DOUBLE) AS m_{c}")
    numbers = SQLTransformer(statement=(
        f"SELECT *, {', '.join(cols)}, CAST(year(date) AS DOUBLE) AS f_year, "
        "coalesce(ticker, '') AS f_ticker FROM __THIS__"))
    ticker = FeatureHasher(inputCols=["f_ticker"], outputCol="ticker_vec", numFeatures=TICKER_COLUMNS)
    names = [f"{kind}_{c}" for kind in "fm" for c in NUMERIC_INPUTS] + ["f_year", "ticker_vec"]
    return [numbers, ticker, VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")]


def prepare(rows: DataFrame) -> DataFrame:
    """Labelled rows with their input vector, return and weight, stored for repeated fits."""
    price = F.col("stockprice_current")
    ready = PipelineModel(_inputs()).transform(rows.filter(F.col(LABEL).isNotNull()))
    return cut_lineage(ready.select(
        "date", "features", LABEL, price.alias("price"),
        F.when(price > 0, F.col(LABEL) / price - 1).alias("target_return"), (price * price).alias("row_weight")))


class _Fit:
    """A regression on prepared rows, with the forecast for rows without a price."""

    def __init__(self, rows: DataFrame, strength: float):
        priced = rows.filter("price > 0")
        means = rows.agg(F.avg(F.when(F.coalesce(F.col("price") > 0, F.lit(False)), None).otherwise(F.col(LABEL))),
                         F.avg(LABEL)).first()
        self.unpriced = next((float(m) for m in means if m is not None), 0.0)
        self.regressor = None if priced.isEmpty() else LinearRegression(
            labelCol="target_return", weightCol="row_weight", regParam=strength).fit(priced)

    def model(self, share: float) -> PipelineModel:
        """The whole forecast as one pipeline that saves, loads and scores as a unit."""
        back = (f"CASE WHEN stockprice_current > 0 THEN stockprice_current * (1 + {share!r}D * prediction) "
                f"ELSE {self.unpriced!r}D END")
        none = SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
        return PipelineModel([*_inputs(), self.regressor or none,
                              SQLTransformer(statement=f"SELECT *, {back} AS {PREDICTION} FROM __THIS__")])

    def errors(self, rows: DataFrame) -> list[float]:
        """The mean squared error over priced rows for each of ``SHARES``."""
        if self.regressor is None:
            return []
        change = F.col("price") * F.col("prediction")
        squares = [F.avg((F.col("price") + share * change - F.col(LABEL))**2) for share in SHARES]
        found = self.regressor.transform(rows.filter("price > 0")).agg(*squares).first()
        return [e for e in found if e is not None]


def price_rmse(scored: DataFrame, prediction: str = PREDICTION) -> DataFrame:
    rows = scored.filter(F.col(LABEL).isNotNull())
    err = F.col(prediction) - F.col(LABEL)
    naive = F.coalesce(F.col("stockprice_current"), F.lit(0.0)) - F.col(LABEL)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )


class WalkForward:
    """Fits on the rows before a date, each made once and shared by all later choices."""

    def __init__(self, labelled: DataFrame):
        self.rows = prepare(labelled)
        self.dates = sorted(r[0] for r in self.rows.select("date").distinct().collect())  # one a year
        self.fits: dict = {}
        self.folds: dict = {}

    def fit(self, before, strength: float) -> _Fit:
        if (before, strength) not in self.fits:
            past = self.rows if before is None else self.rows.filter(F.col("date") < F.lit(before))
            self.fits[before, strength] = _Fit(past, strength)
        return self.fits[before, strength]

    def _fold(self, day) -> list[float]:
        """Errors on ``day`` of every candidate, the most cautious first."""
        if day not in self.folds:
            target = self.rows.filter(F.col("date") == F.lit(day))
            by_strength = [self.fit(day, strength).errors(target) for strength in RIDGE_STRENGTHS]
            self.folds[day] = [e for errors in zip(*by_strength) for e in errors]
        return self.folds[day]

    def model(self, before=None) -> PipelineModel:
        """The model for ``before``, chosen and trained on earlier rows only; on all without it."""
        known = [d for d in self.dates if before is None or d < before]
        folds = [f for f in map(self._fold, known[1:][-VALIDATION_DATES:]) if f]
        choice = _one_se_choice([_mean_and_se(list(errors)) for errors in zip(*folds)]) if len(folds) > 1 else 0
        share, strength = divmod(choice, len(RIDGE_STRENGTHS))
        return self.fit(before, RIDGE_STRENGTHS[strength]).model(SHARES[share])


def train_price_model(train: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> PipelineModel:
    """The price model of all labelled rows in ``train``."""
    return WalkForward(train).model()


def _mean_and_se(values: list[float]) -> tuple[float, float]:
    """The mean and its standard error, widened for the number of values."""
    mean = sum(values) / len(values)
    var = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
    return mean, STANDARD_ERRORS[len(values)] * math.sqrt(var / len(values))


def _one_se_choice(scores: list[tuple[float, float]]) -> int:
    """Index of the first (most cautious) candidate within one standard error of the best."""
    best = min(range(len(scores)), key=lambda i: scores[i][0])
    limit = scores[best][0] + scores[best][1]
    return next(i for i, (mean, _) in enumerate(scores) if mean <= limit)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Input columns passed through, plus the predicted price."""
    return model.transform(rows).select(*rows.columns, PREDICTION)


def input_shifts(model: PipelineModel, rows: DataFrame, inputs: list[str]) -> DataFrame:
    """Per ``date`` and input column, how far the forecasts move without it: ``mean_shift``.

    Every row takes the column's value from another row of its date, chosen at random, and
    is scored again; the mean is over the absolute differences. To exchange the values, the
    rows of a date are numbered in two random orders and joined by number. The orders come
    from hashes of the ticker, so the same rows always give the same result.
    """
    def shuffled(seed: int) -> DataFrame:
        return numbered(rows.select(*inputs), F.xxhash64(F.lit(seed), "ticker"), F.col("ticker"))
    taken = shuffled(1).select(F.col("date").alias("day"), F.col("position").alias("place"),
                               F.struct(*inputs).alias("other"))
    before = predict(model, shuffled(0)).withColumnRenamed(PREDICTION, "original")
    pairs = before.join(taken, (F.col("date") == F.col("day")) & (F.col("position") == F.col("place")))
    changed = [F.struct(F.lit(name).alias("feature"), *[
        (F.col("other")[c] if c == name else F.col(c)).alias(c) for c in inputs]) for name in inputs]
    variants = pairs.select("day", "original", F.inline(F.array(*changed)))
    shift = F.abs(F.col(PREDICTION) - F.col("original"))
    return predict(model, variants).groupBy(F.col("day").alias("date"), "feature").agg(F.avg(shift).alias("mean_shift"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
