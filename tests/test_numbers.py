"""Number-to-text rules of the exports and the report, on small rows built here
(odd values included: negative zero, NULL, tiny and huge magnitudes)."""

from __future__ import annotations

from pyspark.sql import functions as F

from valuecraft.functions.numeric import price_text, round_half_away, shorten_amount, with_plain_number_text


def test_plain_number_text_round_trips(spark):
    values = [1500000000.0, 12.5, -0.25, 0.0, -0.0, None, 0.1 + 0.2, 1e-7, 123456789012345.0, 1e21, -3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    out = {r["i"]: r["x"] for r in with_plain_number_text(df, ["x"]).collect()}
    assert out[0] == "1500000000"
    assert out[1] == "12.5"
    assert out[2] == "-0.25"
    assert out[3] == "0" and out[4] == "0"
    assert out[5] is None
    for i, v in enumerate(values):
        if v is None:
            continue
        text = out[i]
        assert "e" not in text.lower(), text
        assert not text.endswith("."), text
        if "." in text:
            assert not text.endswith("0"), text
        assert float(text) == v


def test_shorten_amount_examples(spark):
    rows = [(1.5e12, "1.50T"), (1e9, "1.00B"), (999_999_999.0, "1000.00M"), (0.0, "0.00M"),
            (2_345_000_000_000.0, "2.35T"), (5_000.0, "0.01M")]
    df = spark.createDataFrame(rows, "x double, want string")
    got = df.select(shorten_amount("x").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_price_text_precision_by_symbol(spark):
    rows = [("AAA", "1.5", "1.50"), ("beth", "1.5", "1.50000000"), ("XBTCX", "-2.125", "-2.12500000"),
            ("ZZ", "2.005", "2.01"), ("ZZ", "-2.005", "-2.01"), ("usdt", "0.123456789", "0.12345679")]
    df = spark.createDataFrame(rows, "ticker string, x string, want string")
    got = df.select(price_text("x", "ticker").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.5,), (-0.5,), (1.4,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    assert got == [3.0, -3.0, 1.0, -1.0, 1.0]
