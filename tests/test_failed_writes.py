"""A write that fails leaves a table's old rows in place, and can be repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillflow.functions import parse_latlng
from tillflow.functions.columns import whole_degrees
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import CLIENTS, TRANSACTIONS


@pytest.fixture()
def warehouse(spark, scratch):
    name = f"failing_{scratch.rpartition('-')[2].lower()}"
    wh = Warehouse(spark, database=name, location=f"{scratch}/{name}")
    wh.create()
    yield wh
    spark.sql(f"DROP DATABASE {name} CASCADE")


def rows(spark, spec, **columns):
    values = {name: F.lit(None).cast(kind) for name, kind in spec.columns}
    values |= {name: value.cast(dict(spec.columns)[name]) for name, value in columns.items()}
    return spark.range(3).select(*(value.alias(name) for name, value in values.items()))


def broken(spec, frame):
    """``frame`` with a row that fails when it is written."""
    name = spec.column_names[1]
    bad = F.when(F.col(name) == "2", F.raise_error(F.lit("made to fail"))).otherwise(F.col(name))
    return frame.withColumn(name, bad.cast("string"))


def test_overwriting_clients(spark, warehouse):
    old = rows(spark, CLIENTS, id=F.col("id"), name=F.lit("old"))
    warehouse.overwrite(old, CLIENTS)
    new = rows(spark, CLIENTS, id=F.col("id") + 10, name=F.col("id").cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.overwrite(broken(CLIENTS, new), CLIENTS)
    assert {r.name for r in warehouse.read(CLIENTS).collect()} == {"old"}
    warehouse.overwrite(new, CLIENTS)
    assert {r.id for r in warehouse.read(CLIENTS).collect()} == {"10", "11", "12"}


@pytest.mark.parametrize("whole", [True, False])
def test_replacing_dates(spark, warehouse, whole):
    def day(date, hour, number):
        given = {"date": F.lit(date), "hour": F.lit(hour), "transaction_id": number}
        return rows(spark, TRANSACTIONS, **given)

    text = F.col("id").cast("string")
    for date, hour in (("2025-03-01", 8), ("2025-03-01", 9), (None, 8), ("2025-03-02", 8)):
        warehouse.append(day(date, hour, text), TRANSACTIONS)
    new = day("2025-03-01", 9, text).unionByName(day("2025-03-01", 10, text))

    def write(frame):
        if whole:
            warehouse.overwrite(frame, TRANSACTIONS)
        else:
            warehouse.replace_dates(frame, ["2025-03-01", None])

    with pytest.raises(Exception, match="made to fail"):
        write(broken(TRANSACTIONS, new))
    assert warehouse.read(TRANSACTIONS).count() == 12
    write(new)
    left = {(str(r.date), r.hour) for r in warehouse.read(TRANSACTIONS).collect()}
    kept = set() if whole else {("2025-03-02", 8)}
    assert {(d, int(h)) for d, h in left} == {("2025-03-01", 9), ("2025-03-01", 10)} | kept


def test_odd_coordinates_are_null(spark):
    texts = ["(nan,2)", "(1.5f,-1.55)", "(9999999999,inf)"]
    table = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_latlng("t").alias("p"))
    found = table.select(whole_degrees("p.lat"), whole_degrees("p.lng")).collect()
    assert [tuple(row) for row in found] == [(None, 2), (None, -1), (None, None)]
