"""How far forecasts move when one input is exchanged among the companies of a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from valuecraft.operators import model as mdl

INPUTS = ["ticker", "date", "assets", "revenue"]


class Planted:
    """A made-up model: the forecast is three times the assets, or 7 without any."""

    def transform(self, rows):
        return rows.withColumn(mdl.PREDICTION, F.coalesce(F.col("assets") * 3, F.lit(7.0)))


def test_only_the_input_in_use_moves_forecasts(spark):
    days = [dt.date(2020, 1, 1), dt.date(2021, 1, 1)]
    rows = [(f"T{i}", days[0], float(i * i) if i % 5 else None, float(i)) for i in range(60)]
    rows += [(f"T{i}", days[1], 4.0, float(i)) for i in range(9)]
    table = spark.createDataFrame(rows, "ticker string, date date, assets double, revenue double")
    found = {(r["date"], r["feature"]): r["mean_shift"] for r in mdl.input_shifts(Planted(), table, INPUTS).collect()}
    assert set(found) == {(d, c) for d in days for c in INPUTS}
    assert found.pop((days[0], "assets")) > 100
    assert set(found.values()) == {0.0}
    again = mdl.input_shifts(Planted(), table.repartition(5), INPUTS).filter("mean_shift > 0").collect()
    assert len(again) == 1
