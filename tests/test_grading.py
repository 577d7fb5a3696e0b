from pyspark.sql import functions as F

from fleetscope.functions import hi, lo, pct0
from fleetscope.operators.findings import grade_metrics


def grades(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_high_band_edges(spark):
    assert grades(spark, [69.99, 70.0, 90.0, 90.01, None], lambda v: hi(v, 80, 10)) == \
        ["OK", "WARN", "WARN", "ALERT", "WARN"]


def test_low_band_edges(spark):
    assert grades(spark, [79.0, 80.0, 90.0, 91.0, None], lambda v: lo(v, 85, 5)) == \
        ["ALERT", "WARN", "WARN", "OK", "WARN"]


def test_round_then_grade(spark):
    # 1,000 gets and 96 misses: 90.4 % unrounded would be OK, the whole percent 90 is WARN.
    df = spark.createDataFrame([(1000.0, 96.0)], "gets double, misses double")
    pct = pct0((F.col("gets") - F.col("misses")) / F.col("gets"))
    row = df.select(pct.alias("p"), lo(pct, 85, 5).alias("s")).first()
    assert (row.p, row.s) == (90, "WARN")


def test_grade_metrics_drops_rows_without_rule(spark):
    metrics = spark.createDataFrame(
        [(1, None, "cpu", 95.0), (1, None, "cpu", 95.0), (1, None, "hit", 50.0), (1, None, "other", 1.0)],
        "db_id bigint, snap_date date, metric string, value double")
    rules = spark.createDataFrame([("cpu", 80.0, 10.0, "hi"), ("hit", 70.0, 10.0, "lo")],
                                  "metric string, limit double, margin double, direction string")
    got = sorted((r.metric, r.severity) for r in grade_metrics(metrics, rules).collect())
    assert got == [("cpu", "ALERT"), ("hit", "ALERT")]


def test_union_all_keeps_every_row_of_every_frame(spark):
    from fleetscope.operators.findings import union_all
    schema = "a long, b string"
    frames = [spark.createDataFrame([(1, "x"), (1, "x")], schema),
              spark.createDataFrame([(None, None)], schema),
              spark.createDataFrame([], schema),
              spark.createDataFrame([(2, "y")], schema)]
    got = sorted(union_all(frames).collect(), key=lambda r: (r.a is None, r.a or 0))
    assert [tuple(r) for r in got] == [(1, "x"), (1, "x"), (2, "y"), (None, None)]
    assert union_all(frames[:1]).count() == 2
    assert union_all(frames).schema == frames[0].schema

