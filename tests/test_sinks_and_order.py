import os

from pyspark.sql import functions as F

from storefront.operators import activity as A
from storefront.operators import alerts as AL
from storefront.operators import logs as L
from storefront.sources import sinks
from storefront.streaming import logs as SL
from tests.compare import data_dir, spark_rows


def test_compact_keeps_current_rows(spark, scratch):
    table, target = os.path.join(scratch, "t"), os.path.join(scratch, "t2")
    for b, v in enumerate([1, 2, 3]):
        sinks.write_batch(spark.createDataFrame([("k", v), (f"only{b}", v)], "key string, v int"), table, b)
    before = spark_rows(sinks.read_upserted(spark, table, ["key"]))
    sinks.compact(spark, table, ["key"], target)
    assert spark_rows(sinks.read_upserted(spark, target, ["key"])) == before
    assert ("k", 3) in before


def test_day_range_read_prunes_to_those_days(spark, scratch):
    logs = spark.read.parquet(f"{data_dir('sf0.001')}/app_logs.parquet")
    table = A.first_launches(L.launches(L.decode_logs(logs)))
    path = os.path.join(scratch, "dau")
    sinks.write_partitioned_batch(table, path, 0, ["log_date"])
    got = SL.read_daily_active_devices(spark, path, "2024-03-03", "2024-03-04")
    assert {r.log_date.isoformat() for r in got.select("log_date").distinct().collect()} == {"2024-03-03", "2024-03-04"}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan.split("PartitionFilters")[1][:300]
    want = table.where(F.col("log_date").between("2024-03-03", "2024-03-04"))
    assert spark_rows(got) == spark_rows(want)


def test_results_do_not_depend_on_input_order(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.001')}/app_logs.parquet")
    shuffled = logs.orderBy(F.rand(3)).repartition(7)
    for op in (
        lambda df: A.first_launches(L.launches(L.decode_logs(df))),
        lambda df: AL.coupon_alerts(AL.window_activity(AL.action_rows(L.actions(L.decode_logs(df))))),
        lambda df: L.late_arrival_profile(df, block_size=64),
    ):
        assert spark_rows(op(logs)) == spark_rows(op(shuffled))


def test_large_partition_value_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(200_000).select(F.lit("hot").alias("topic"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        sinks.publish(rows, os.path.join(scratch, "topics"), 0)
    finally:
        spark.conf.set(size, before)
    files = os.listdir(os.path.join(scratch, "topics", "topic=hot", "batch_id=0"))
    assert len([f for f in files if f.endswith(".parquet")]) > 1
