import os

from tripcast.__main__ import main


def test_query_command_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "collisions")
    main(["query", "currency_code_collisions", "--tables", sf0001, "--out", out])
    got = spark.read.parquet(out)
    assert got.columns == ["code", "units", "quotes"] and got.count() > 0
