import random


from tuneframe.functions.exprs import exact_round, lenient_int, strip
from tuneframe.operators.ids import dense_ids


def test_exact_round_matches_python_round(spark):
    rng = random.Random(7)
    values = [i / 2000 for i in range(-4000, 4001)] + [rng.uniform(-100, 100) for _ in range(3000)]
    values += [0.0005, 0.05, 0.005, 2.05, 0.125, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", exact_round("x", 1).alias("r1"), exact_round("x", 3).alias("r3")).collect()
    bad = [(r.x, r.r1, r.r3) for r in got if r.r1 != round(r.x, 1) or r.r3 != round(r.x, 3)]
    assert bad == []


def test_strip_and_lenient_int(spark):
    df = spark.createDataFrame([("\t a  ",), (" 12.7 ",), ("-1e2",), ("1,5",)], "s string")
    got = df.select(strip("s").alias("t"), lenient_int("s").alias("i")).collect()
    assert [r.t for r in got] == ["a", "12.7", "-1e2", "1,5"]
    assert [r.i for r in got] == [None, 12, -100, None]


def test_dense_ids_follow_binary_order_whatever_the_partitioning(spark):
    names = [f"n{i:04d}" for i in range(500)] + ["Zed", "alpha", "Émile", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = [(r.name, r.id) for r in dense_ids(df, "name", "id").orderBy("id").collect()]
    assert got == [(n, i + 1) for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))]
