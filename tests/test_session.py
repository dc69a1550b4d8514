"""Settings that the jobs pin in any session."""

from civicflow import session as sess
from civicflow.sources.tables import gathered


def test_rows_reach_the_files_of_their_month_without_a_sort(spark, tmp_path):
    spark = sess.prepare(spark)
    spark.sql(f"create table by_month (n long, created_month long) using parquet partitioned by (created_month) location '{tmp_path}/table'")
    try:
        plan = spark.sql("explain insert overwrite by_month select id, id % 12 from range(100)").first()[0]
        assert "by_month" in plan and "Sort" not in plan
        spark.sql("insert overwrite by_month select id, id % 12 from range(100)")
        assert spark.table("by_month").where("n % 12 = created_month").count() == 100
    finally:
        spark.sql("drop table by_month")


def test_generated_methods_stay_below_the_size_that_the_jvm_compiles(spark):
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    assert int(sess.prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_rows_go_to_their_month_without_being_held_in_memory(spark):
    """Spark sorts a task's rows in memory before a shuffle into more than 200 partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        rows = gathered(spark.range(100).selectExpr("id", "id % 12 as created_month"), ["created_month"])
        assert "hashpartitioning(created_month" in (plan := rows._jdf.queryExecution().executedPlan().toString())
        assert ", 200), REBALANCE_PARTITIONS_BY_COL" in plan
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
