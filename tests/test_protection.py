"""Published tables hold no sensitive value in clear, and roles can read theirs later."""

import os
from arrears.plans import jobs
from arrears.sources.feeds import load_feeds
from tests.helpers import land, pay, tx

SECRET, KEY = "made-up secret", bytes(range(32))


def test_a_policy_that_grants_nothing(spark, tmp_path):
    root = land(spark, str(tmp_path / "in"), [tx("a", "t1")], [pay("a", "t1", "p1", "2024-12-20")])
    spark.read.parquet(f"{root}/access_policy.parquet").limit(0).write.parquet(str(tmp_path / "none"))
    report = jobs.write_role_tables({"payments": jobs.ingest_payments(spark, root)}, spark.read.parquet(str(tmp_path / "none")), SECRET, str(tmp_path / "views"))
    assert report.count() == 0
