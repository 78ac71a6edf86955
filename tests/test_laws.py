"""Laws that tie jobs together and make them independent of physical layout."""

from pyspark.sql import functions as F

from strata.plans import marts, star
from tests.conftest import sf_dir

SRC = sf_dir("0.01")


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_user_grain_fact_sums_to_daily_fact(spark):
    daily = star.run_fact_daily_usage(spark, SRC)
    by_user = star.run_fact_daily_usage_by_user(spark, SRC)
    keys = ["date_key", "model_key", "tenant_id"]
    summed = by_user.groupBy(*keys).agg(F.sum("total_requests").alias("r"), F.sum("total_tokens").alias("t"),
                                        F.sum("total_cost_usd").cast("decimal(18,6)").alias("c"))
    assert rows(summed) == rows(daily.select(*keys, F.col("total_requests").alias("r"),
                                             F.col("total_tokens").alias("t"), F.col("total_cost_usd").alias("c")))


def test_results_do_not_depend_on_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(marts.run_dim_users(spark, SRC)), rows(marts.run_daily_request_metrics(spark, SRC))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows(marts.run_dim_users(spark, SRC)), rows(marts.run_daily_request_metrics(spark, SRC))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_new_users_bounded_by_group_users(spark):
    daily = star.run_fact_daily_usage(spark, SRC)
    bad = daily.where((F.col("new_users") > F.col("unique_users")) | (F.col("returning_users") < 0)
                      | (F.col("unique_users") < 1))
    assert bad.count() == 0
