"""Jobs that hand in predictions: files, ties and odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkwright.operators.impute import impute_random_donor
from sparkwright.operators.sampling import rank_by_draw
from sparkwright.plans import classifiers
from sparkwright.session import shared_dir


def test_submission_is_written_and_covers_every_test_row(spark, small_dir):
    found = classifiers.promotion_classifier(spark, small_dir)
    asked = spark.read.parquet(f"{small_dir}/employees.parquet").where("split = 'test'")
    assert found.count() == asked.count() and {r[0] for r in found.select("is_promoted").distinct().collect()} <= {0, 1}
    assert found.inputFiles() and all(shared_dir(spark).split(":")[-1] in f for f in found.inputFiles())


def test_equal_draws_are_ranked_by_content(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    ranks = [{r["id"]: r["p"] for r in rank_by_draw(df.repartition(n), F.lit(0.5), pos_col="p").collect()} for n in (1, 7)]
    assert ranks[0] == ranks[1] and sorted(ranks[0].values()) == list(range(100))


def test_random_donors_fill_gaps_only(spark):
    df = spark.range(200).withColumn("v", F.when(F.col("id") % 4 > 0, F.col("id")))
    found = {r["id"]: r["v"] for r in impute_random_donor(df, ["v"], df, "id").collect()}
    assert len(found) == 200
    assert all(v == i if i % 4 else v % 4 for i, v in found.items())
