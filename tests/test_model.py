"""The price model: trained only on rows up to the training cut-off, beats the
bound against a no-change forecast on the hold-out year, and scores every row
with a finite, repeatable prediction."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from valuecraft.config import DEFAULT_SETTINGS as S
from valuecraft.operators import features as feat
from valuecraft.plans import batch


def test_training_rows_stop_at_cutoff(spark, small):
    train = batch.train_split(spark, small)
    assert train.agg(F.max("date")).first()[0] <= S.train_through


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_errors_within_bound_of_no_change_every_year(spark, name):
    root = os.path.join(DATA_DIR, name)
    hold = batch.model_holdout_evaluation(spark, root).first()
    assert hold["rows"] > 0
    assert hold["rmse"] <= 1.5 * hold["naive_rmse"], hold
    current = batch.feature_table(spark, root).select("ticker", "date", "stockprice_current")
    forecasts = batch.walk_forward_backtest(spark, root).join(current, ["ticker", "date"])
    label = F.col("stockprice_future_1yr")
    years = forecasts.filter(label.isNotNull()).groupBy("date").agg(
        F.sqrt(F.avg((F.col("predicted") - label)**2)).alias("rmse"),
        F.sqrt(F.avg((F.coalesce("stockprice_current", F.lit(0.0)) - label)**2)).alias("no_change")).collect()
    assert years
    assert not [y for y in years if y["rmse"] > 1.5 * y["no_change"]]


def test_predictions_finite_and_repeatable(spark, small):
    hold = batch.train_price_model(spark, small).collect()
    assert hold and all(r["predicted"] is not None and math.isfinite(r["predicted"]) for r in hold)
    first = {r["ticker"]: r["predicted_stockprice_future_1yr"] for r in batch.predict_price(spark, small).collect()}
    second = {r["ticker"]: r["predicted_stockprice_future_1yr"] for r in batch.predict_price(spark, small).collect()}
    assert first and first == second
    assert all(v is not None and math.isfinite(v) for v in first.values())
    snap = feat.snapshot(batch.feature_table(spark, small)).count()
    assert len(first) == snap


def test_unseen_ticker_and_nulls_score(spark, small):
    from valuecraft.operators import model as mdl

    batch.train_price_model(spark, small)
    rows = batch.predict_price(spark, small).limit(1)
    odd = rows.withColumn("ticker", F.lit("NEVER-SEEN")).withColumn("revenue", F.lit(None).cast("long")) \
        .withColumn("stockprice_current", F.lit(None).cast("double"))
    from valuecraft.plans.context import Landing

    model = mdl.load_model(Landing(spark, small).stored_at("model"))
    got = mdl.predict(model, odd.drop(mdl.PREDICTION)).first()[mdl.PREDICTION]
    assert got is not None and math.isfinite(got)


def test_walk_forward_scores_each_year_from_the_past(spark, tiny):
    feats = batch.feature_table(spark, tiny).collect()
    got = batch.walk_forward_backtest(spark, tiny).collect()
    dates = sorted({r["date"] for r in feats})
    want = set()
    for year in S.backtest_years:
        day = next((d for d in dates if d.year == year and d.month == 1 and d.day == 1), None)
        has_past = any(r["date"] < d_ and r["stockprice_future_1yr"] is not None
                       for r in feats for d_ in [day] if day is not None)
        if day is not None and has_past:
            want |= {(r["ticker"], r["date"]) for r in feats if r["date"] == day}
    assert {(r["ticker"], r["date"]) for r in got} == want
    assert all(r["predicted"] is not None and math.isfinite(r["predicted"]) for r in got)
