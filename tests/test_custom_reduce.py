from pyspark.sql import functions as F

from tideflow.operators.custom import reduce_by_key


def test_two_level_reduction_equals_builtin(spark):
    # One hot key with most rows, several cold ones, and a null key.
    rows = [("hot", i % 97) for i in range(3000)] + [(f"k{i % 7}", i) for i in range(200)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k STRING, v BIGINT")
    got = {r["k"]: r["reduced"] for r in reduce_by_key(df, ["k"], "v", lambda s: int(s.max()), "bigint").collect()}
    want = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.max("v").alias("m")).collect()}
    assert got == want
    total = {r["k"]: r["reduced"] for r in reduce_by_key(df, ["k"], "v", lambda s: int(s.sum()), "bigint",
                                                        buckets=5).collect()}
    assert total == {r["k"]: r["s"] for r in df.groupBy("k").agg(F.sum("v").alias("s")).collect()}
