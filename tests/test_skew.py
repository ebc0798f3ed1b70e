"""Joins that split hot keys give exactly the plain join's rows."""

from pyspark.sql import functions as F

from holdmark.operators.skew import hot_keys, in_bucket, keep_known, split_hot_join, written_hot_keys


def make(spark):
    # One hot key holding about a third of the rows, a block of identical
    # copies, NULL keys, repeated small-side keys and keys without partners.
    large_rows = [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 50), "v") for i in range(3000)]
    large_rows += [(-1, 9, "copy")] * 900
    small_rows = [(k, f"name{k}") for k in range(0, 45)] + [(7, "again"), (9, "nine"), (None, "null")]
    large = spark.createDataFrame(large_rows, "row int, k int, payload string")
    small = spark.createDataFrame(small_rows, "sk int, name string")
    return large, small


def test_every_key_above_the_bucket_size_is_hot(spark):
    large, _ = make(spark)
    hot = {r[0]: r[1] for r in hot_keys(large, "k", rows_per_bucket=100).collect()}
    counts = {r[0]: r[1] for r in large.groupBy("k").count().collect()}
    expected = {k: -(-n // 100) for k, n in counts.items() if k is not None and n >= 100}
    assert hot == expected and set(hot) == {7, 9}


def test_a_key_with_a_two_thousandth_of_the_rows_is_split(spark):
    large = spark.range(20_000).selectExpr("if(id < 10, -1, id) AS k")
    assert [tuple(r) for r in hot_keys(large, "k", rows_per_bucket=5).collect()] == [(-1, 2)]


def test_inner_and_left_match_plain_join(spark):
    large, small = make(spark)
    for how in ("inner", "left"):
        plain = large.join(small, large.k == small.sk, how)
        split = split_hot_join(large, small, "k", "sk", how, rows_per_bucket=100)
        assert split.columns == plain.columns
        assert split.count() == plain.count()
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_hot_key_rows_are_spread(spark):
    # Force a shuffled join with every shuffle partition kept, as on large inputs.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        large, small = make(spark)
        split = split_hot_join(large, small, "k", "sk", "inner", rows_per_bucket=100)
        tasks = split.where(F.col("k") == 7).select(F.spark_partition_id().alias("p")).distinct().count()
        plain = large.join(small, large.k == small.sk).where(F.col("k") == 7)
        plain_tasks = plain.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain_tasks == 1 and tasks > 1


def test_switching_the_split_off_gives_the_same_rows(spark, data_root):
    import os

    from holdmark.operators.quality import dropped_holdings
    from holdmark.plans.report import valued_holdings
    from holdmark.sources import tables

    folder = os.path.join(data_root, "odd")
    holders, quotes = tables.read_holders(spark, folder), tables.read_quotes(spark, folder)
    typed, raw = tables.read_holdings(spark, folder), tables.read_raw_holdings(spark, folder)
    for on, off in [
        (valued_holdings(holders, typed, quotes, "2022-12-12"),
         valued_holdings(holders, typed, quotes, "2022-12-12", split_hot_owners=False)),
        (dropped_holdings(holders, raw, quotes), dropped_holdings(holders, raw, quotes, split_hot_owners=False)),
    ]:
        assert on.count() == off.count() > 0
        assert on.exceptAll(off).count() == 0 and off.exceptAll(on).count() == 0


def test_holdings_are_never_shuffled_by_owner_alone(spark, data_root):
    import os
    import re

    from holdmark import jobs

    settings = {"spark.sql.autoBroadcastJoinThreshold": "20480", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job in (jobs.attach_owner, jobs.project_holdings, jobs.valued_holdings):
            plan = job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
            lines = plan.splitlines()
            dealt = [(re.search(r"Exchange hashpartitioning\((.*?), \d+\)", line), below) for line, below in zip(lines, lines[1:])]
            # What is shuffled by one key are the counts that tell which owners are hot.
            rows = [found[1].split(", ") for found, below in dealt if found and "partial_count" not in below]
            assert rows and all(len(keys) == 2 for keys in rows), plan
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_known_keys_spread_hot_ones(spark):
    large = spark.range(4000).selectExpr("id AS Id", "IF(id % 4 = 0, id % 100, 7) AS Client_Id")
    small = spark.createDataFrame([(7,), (7,), (8,), (500,)], "Id bigint")
    hot = written_hot_keys(large, "Client_Id", rows_per_bucket=100)
    kept = keep_known(large, small, "Client_Id", "Id", hot, spread_by="Id")
    expected = large.where("Client_Id IN (7, 8)")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, expected.collect()))
    dealt = in_bucket(large, "Client_Id", hot, "Id").where("Client_Id = 7").groupBy("_hot_salt").count().collect()
    assert len(dealt) == 30 and max(r["count"] for r in dealt) < 300
