import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripcast.functions.numbers import parse_number, truncate_int
from tripcast.operators.ranking import latest_per_key, number_rows_distributed, top_n_per_key


def test_distributed_numbering_matches_one_window(spark):
    rnd = random.Random(3)
    # Skewed keys: most share one long prefix.
    keys = [("hot-" if rnd.random() < 0.8 else "k") + f"{rnd.randrange(10**9):09d}" for _ in range(5000)]
    df = spark.createDataFrame([(k,) for k in set(keys)], "k string").repartition(5)
    for buckets in (1, 3, 16):
        got = number_rows_distributed(df, "k", buckets=buckets)
        want = df.withColumn("position", F.row_number().over(Window.orderBy("k")))
        assert sorted(got.collect()) == sorted(want.collect())


def test_top_n_and_latest_per_key(spark):
    rows = [("a", 3, "x"), ("a", 3, "y"), ("a", 1, "z"), ("b", None, "p"), ("b", 2, "q"), (None, 5, "n")]
    df = spark.createDataFrame(rows, "key string, t int, id string")
    order = [F.col("t").desc_nulls_last(), F.col("id").desc()]
    top2 = {(r.key, r.rn): r.id for r in top_n_per_key(df, ["key"], order, 2).collect()}
    assert top2 == {("a", 1): "y", ("a", 2): "x", ("b", 1): "q", ("b", 2): "p", (None, 1): "n"}
    latest = {r.key: r.id for r in latest_per_key(df, ["key"], order).collect()}
    assert latest == {"a": "y", "b": "q", None: "n"}


def test_parse_number_edge_cases(spark):
    # Made-up rate texts, including malformed ones.
    texts = ["1,245.04", " 8.29 ", "\t12\n", "NaN", "12d", "1.2.3", "-", "", None, "-3.5", "+7", "5.", ".5", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [1245.04, 8.29, 12.0, None, None, None, None, None, None, -3.5, 7.0, 5.0, 0.5, None]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (None,), (-0.5,)], "x double")
    assert [r[0] for r in df.select(truncate_int(F.col("x"))).collect()] == [2, -2, None, 0]


def test_parse_number_against_python_rule(spark):
    import re
    rnd = random.Random(11)
    alphabet = "0123456789" * 3 + "+-.,,  \t" + "eEdN"
    # Made-up rate texts: random mixes of digits, signs, separators, spaces and letters.
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(3000)]

    def rule(t):
        s = t.replace(",", "").strip(" \t\n\r\f\v")
        return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == rule(t), (t, got[i], rule(t))
