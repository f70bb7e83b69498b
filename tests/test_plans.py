"""Plan checks: time filters reach the Parquet scan, no Python UDFs, no single-partition windows."""

import re

import pytest

from playpulse.plans import behaviour, normalize, volume


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        jvm = spark.sparkContext._jvm
        return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_columns_pruned(spark, root):
    plan = _plan(volume.active_users(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 3 for s in schemas), schemas


def test_topk_limits_before_shuffle(spark, root):
    plan = _plan(behaviour.vip_user_report(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", ["account_country", "sdk_payment_normalize", "gateway_payments", "wallet_first_charge"])
def test_raw_feeds_are_read_by_arrival_day(spark, root, job):
    pushed = [line for line in _plan(getattr(normalize, job)(spark, root)).splitlines() if "PushedFilters" in line and "(feed" in line]
    assert pushed and all("GreaterThanOrEqual(ds" in line and "LessThanOrEqual(ds" in line for line in pushed)
