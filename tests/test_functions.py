"""Title case, labels and season expressions."""

from pyspark.sql import functions as F
from stopaudit.functions.stats import season_of_month


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_season(spark):
    assert one(spark, season_of_month, [1, 3, 5, 6, 9, 11, 12, None, 13], "int") == [
        "Winter", "Spring", "Spring", "Summer", "Fall", "Fall", "Winter", "Winter", "Winter"]
