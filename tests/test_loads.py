"""Exported CSV files load back into the tables they came from."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import compare_rows, spark_rows
from valuecraft.plans import batch, loads
from valuecraft.sources.csv_tables import parts, read_csv_table
from valuecraft.sources.store import workspace


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_exports_read_back_equal(spark, request, folder):
    root = request.getfixturevalue(folder)
    got, want = loads.load_csv_table(spark, root), batch.annual_financials(spark, root)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    tables = loads.PublishedTables(spark, workspace(spark, root, "loaded"))
    lines = batch.prices_csv_export(spark, root)
    for interval in ("1mo", "1d"):
        prices = lines.filter(lines.interval == interval).selectExpr(
            "ticker", "cast(datetime AS timestamp_ntz) AS datetime", *[f"cast({c} AS double) AS {c}" for c in
                                                                       ("open", "high", "low", "close", "volume")])
        assert not compare_rows(spark_rows(tables.table(f"prices_{interval}")), spark_rows(prices))
    assert set(tables.current()["tables"]) == {"financials", "prices_1mo", "prices_1d"}


def test_odd_text_and_short_lines(spark, tmp_path):
    """A made-up file with every kind of field."""
    (tmp_path / "k=a").mkdir()
    (tmp_path / "k=b").mkdir()
    (tmp_path / "k=a" / "part-0.csv").write_bytes(
        'id,name,day,value,note\n1," a, ""b"" \\ c\r\nd ",2020-02-29,0.1,NULL\n2,,,,\n3,TRUE\n4,"x,y"\n'
        '5,"",2020-02-30,1e400x,Ünï  \n6\n'.encode())
    schema = "id bigint, name string, day date, value double, note string"
    assert list(parts(spark, str(tmp_path), "k")) == ["a"]
    got = [tuple(r) for r in read_csv_table(spark, str(tmp_path / "k=a"), schema).orderBy("id").collect()]
    assert got == [(1, ' a, "b" \\ c\r\nd ', dt.date(2020, 2, 29), 0.1, "NULL"), (2, "", None, None, ""),
                   (3, "TRUE", None, None, None), (4, "x,y", None, None, None), (5, "", None, None, "Ünï  "),
                   (6, None, None, None, None)]
