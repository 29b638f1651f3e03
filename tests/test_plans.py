"""Physical plan properties that matter at scale."""

from pyspark.sql import functions as F

from shelfspark.operators import ids
from shelfspark.plans import book_reports as br
from shelfspark.plans import change_jobs as cj


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_category_top_k_is_limited_before_the_shuffle(spark, root):
    plan = _plan(br.top_liked_per_category(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_aggregates_partially_before_the_exchange(spark, root):
    from shelfspark.operators import change_log
    snap = spark.read.parquet(f"{root}/book_snapshot.parquet")
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    plan = _plan(change_log.apply_changes(snap, changes))
    assert "partial_max_by" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max_by")


def test_reports_read_only_needed_columns(spark, root):
    plan = _plan(br.category_summary(spark, root))
    assert "ReadSchema: struct<category:string,stars:string,price:double,availability:string>" in plan
    plan = _plan(cj.change_volume_daily(spark, root))
    assert "name:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dense_ids_keep_many_partitions(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).alias("k"))
    keyed = ids.assign_dense_ids(df, ["k"], partitions=8)
    assert keyed.rdd.getNumPartitions() > 1
    sizes = keyed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 20000
