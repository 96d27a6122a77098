"""Ordering across range partitions must give the same answer as one window per key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from affinis.operators.ordering import global_position, next_in_order, running_total, with_position


def _events(spark):
    rows = [(1, t, t % 7, float(t % 3)) for t in range(300)]          # one hot key
    rows += [(2, t, t, 1.0) for t in range(5)] + [(3, 0, 9, 2.0)]      # ordinary keys
    rows += [(None, 5, 1, 1.0), (None, 6, 2, 1.0)]                     # null key
    return spark.createDataFrame(rows, "k long, t long, item long, w double").repartition(7)


def _large(spark, folder):
    """400,000 rows in several files, most of them with one of two keys."""
    df = (spark.range(400_000, numPartitions=9)
          .select(F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(-(F.col("id") % 2)).alias("k"),
                  F.xxhash64("id").alias("t"), (F.col("id") % 97).alias("item"), F.lit(1.0).alias("w")))
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _check(df):
    w = Window.partitionBy("k").orderBy("t")
    up_to = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = ["k", "t", "item", "w", "x"]
    pairs = [
        (next_in_order(df, "k", ["t"], "item", "x"), df.withColumn("x", F.lead("item").over(w))),
        (with_position(df, "k", ["t"], "x"), df.withColumn("x", (F.row_number().over(w) - 1).cast("long"))),
        (running_total(df, "k", ["t"], "w", "x"), df.withColumn("x", F.sum("w").over(up_to))),
    ]
    for got, want in pairs:
        got, want = got.select(columns), want.select(columns)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_matches_window(spark):
    _check(_events(spark))


def test_matches_window_on_many_rows_in_several_files(spark, tmp_path):
    _check(_large(spark, str(tmp_path / "rows")))


def test_global_position(spark):
    df = _events(spark).where("k is not null")
    got = [r["position"] for r in global_position(df, ["k", "t"]).orderBy("k", "t").collect()]
    assert got == list(range(1, df.count() + 1))
