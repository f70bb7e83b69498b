"""Library operators without a job of their own: folds, top-up rules, CCU layouts, catalog reads, keep_first."""

import datetime as dt

from pyspark.sql import functions as F

from playpulse.operators.first_seen import keep_first
from playpulse.operators.fold import Source, fold
from playpulse.plans import normalize as n
from playpulse.sources.tables import read_catalog

T = dt.datetime(2025, 11, 15, 10)


def test_fold_unions_dedups_and_joins(spark):
    # Made-up login and logout feeds of one title, plus a device lookup.
    logins = spark.createDataFrame([("a", T, "x"), ("a", T, "x"), ("b", T, "")], "acc string, t timestamp_ntz, dev string")
    logouts = spark.createDataFrame([("a", T + dt.timedelta(hours=1))], "acc string, t timestamp_ntz")
    devices = spark.createDataFrame([("a", "phone")], "id string, model string")
    out = fold([
        Source(logins, {"id": "acc", "log_date": "t", "action": F.lit("login")}, where=F.col("dev") != "",
               keep_one=(["id"], [("log_date", "asc")])),
        Source(logouts, {"id": "acc", "log_date": "t", "action": F.lit("logout")}),
        Source(devices, {"id": "id", "device": "model"}, combine="join", on=["id"]),
    ])
    got = sorted((r.id, r.action, r.device) for r in out.collect())
    assert got == [("a", "login", "phone"), ("a", "logout", "phone")]


def test_topup_rules(spark):
    df = spark.createDataFrame(
        [("D1", 10.0, "1", "bank", "s1"), ("D2", 0.0, "1", "bank", "s1"), ("X3", 5.0, "1", "bank", "s1"),
         ("D4", 5.0, "0", "bank", "s1"), ("D5", 5.0, "1", "card", "s1"), ("D6", 5.0, "1", "bank", "test")],
        "trans_id string, gross_amt double, code string, pay_channel string, sid string",
    )
    got = n.keep_topups(df, result_code="code", success_codes=[1], allowed_channels=["bank"], trans_prefix="D",
                        excluded_servers=["test"])
    assert [r.trans_id for r in got.collect()] == ["D1"]


def test_unpivot_os_counts(spark):
    wide = spark.createDataFrame([("g", T, "3", "7", "2")], "game_code string, log_date timestamp_ntz, sid string, a string, i string")
    got = sorted((r.os, r.ccu) for r in n.unpivot_os_counts(wide, {"android": "a", "ios": "i"}).collect())
    assert got == [("android", 7), ("ios", 2)]


def test_read_catalog_prunes_days(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2025, 11, 14)), (2, dt.date(2025, 11, 15))], "v int, ds date")
    df.write.partitionBy("ds").format("parquet").option("path", str(tmp_path / "t")).saveAsTable("catalog_probe")
    try:
        got = read_catalog(spark, "catalog_probe", select={"w": "v * 10"}, where=["v > 0"], days=["2025-11-15"])
        assert [r.w for r in got.collect()] == [20]
    finally:
        spark.sql("DROP TABLE IF EXISTS catalog_probe")


def test_keep_first_on_a_hot_key_matches_brute_force(spark):
    # One key holds most rows; the pick must equal sorting all of its rows.
    rows = [("hot", T + dt.timedelta(seconds=i % 97), f"os{i % 5}", i) for i in range(5000)]
    rows += [("cold", T, None, 1), ("cold", T, "ios", 2)]
    df = spark.createDataFrame(rows, "k string, log_date timestamp_ntz, os string, n int")
    got = {r.k: (r.os, r.log_date, r.n) for r in keep_first(df, ["k"], [("os", "desc"), ("log_date", "asc")],
                                                           ["os", "log_date", "n"]).collect()}
    hot = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (r[2] or "", -r[1].timestamp(), r[3]), reverse=True)[0]
    assert got["hot"] == (hot[2], hot[1], hot[3])
    assert got["cold"][0] == "ios"


def test_title_dimension_replaces_table_scan(spark, root, tmp_path):
    from playpulse.plans import volume
    from playpulse.sources.tables import TITLES_PATH_KEY

    spark.createDataFrame([("starfall",), ("newtitle",)], "game_code string").write.parquet(str(tmp_path / "titles"))
    spark.conf.set(TITLES_PATH_KEY, str(tmp_path / "titles"))
    try:
        got = {(r.game_code, r.timing): r.active for r in volume.active_users(spark, root).collect()}
    finally:
        spark.conf.unset(TITLES_PATH_KEY)
    assert {g for g, _ in got} == {"starfall", "newtitle"} and got[("newtitle", "a1")] == 0


def test_read_days_merges_drifting_schemas_and_skips_missing_days(spark, tmp_path):
    # Five made-up day folders whose columns drift, plus one day that was never written.
    layouts = [("mark",), ("name", "age"), ("mark", "name", "age"), ("mark", "name"), ("address",)]
    paths = []
    for i, cols in enumerate(layouts):
        path = str(tmp_path / f"ds=2025-11-0{i + 1}")
        row = tuple({"mark": 1, "name": "n", "age": 30, "address": "x"}[c] for c in cols)
        types = ", ".join(f"{c} {'int' if c in ('mark', 'age') else 'string'}" for c in cols)
        spark.createDataFrame([row], types).write.parquet(path)
        paths.append(path)
    paths.append(str(tmp_path / "ds=2025-11-09"))
    df = n.read_days(spark, paths)
    assert set(df.columns) == {"mark", "name", "age", "address"} and df.count() == 5
    assert n.read_days(spark, [str(tmp_path / "nothing")]) is None
