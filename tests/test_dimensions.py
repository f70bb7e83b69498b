"""Dimension reports against their check SQL, plus packed-JSON checks."""

import json

from pyspark.sql import functions as F

import pytest

from playpulse.plans import dimensions as dm
from playpulse.plans import volume
from tests.compare import assert_same

CASES = [
    (dm.kpi_group_pack, dm.KPI_GROUP_PACK_SQL),
    (dm.os_kpi_report, dm.OS_KPI_REPORT_SQL),
    (dm.platform_device_report, dm.PLATFORM_DEVICE_REPORT_SQL),
    (dm.device_kpi_report, dm.DEVICE_KPI_REPORT_SQL),
    (dm.device_breakdown, dm.DEVICE_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_group_report_sums_to_title(spark, root):
    rows = dm.group_kpi_daily_report(spark, root).collect()
    by_key = {(r.game_code, r.kpi_id): json.loads(r.kpi_value) for r in rows}
    title = {(r.game_code, r.timing): r for r in volume.revenue(spark, root, timings=("a1", "a7")).collect()}
    for (game, timing), r in title.items():
        kid = 16000 + (1 if timing == "a1" else 7)
        if r.payers:
            assert abs(sum(by_key[(game, kid)].values()) - float(r.net_revenue)) < 0.01
    for (game, kid), obj in by_key.items():
        assert list(obj) == sorted(obj)


def test_os_one_per_account(spark):
    import datetime as dt

    t = dt.datetime(2025, 12, 14, 10)
    act = spark.createDataFrame(
        [("g", t, "a", "Android", "login"), ("g", t, "a", "iPhone OS", "login"), ("g", t, "b", "", "login")],
        "game_code string, log_date timestamp_ntz, id string, os string, action string",
    )
    pay = spark.createDataFrame([], "game_code string, log_date timestamp_ntz, id string, os string, net_amt double, gross_amt double")
    got = {(r.os, r.active) for r in dm.os_kpis(act, pay, "2025-12-14", ["a1"]).collect()}
    assert got == {("ios", 1), ("other", 1)}


@pytest.mark.parametrize("job,sql", [(dm.group_kpi_daily_report, dm.GROUP_KPI_DAILY_REPORT_SQL),
                                     (dm.country_kpi_report, dm.COUNTRY_KPI_REPORT_SQL)],
                         ids=["group_kpi_daily_report", "country_kpi_report"])
def test_packed_and_country_match_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def test_attribute_breakdown_matches_sql(spark, root, duck):
    assert_same(dm.device_attribute_breakdown(spark, root), duck.execute(dm.DEVICE_ATTRIBUTE_BREAKDOWN_SQL))


def test_rules_fill_templates(spark):
    df = spark.createDataFrame([("Galaxo A52",), ("iPad Air",), ("",), (None,), ("Điện thoại",)], "device string")
    got = [r.b for r in df.select(dm.apply_rules(F.col("device"), dm.ATTRIBUTE_RULES["brand"]).alias("b")).collect()]
    assert got == ["galaxo", "apple", "other", "other", "other"]


GROUP_EXTRA_SQL = """
WITH w AS (SELECT * FROM (VALUES ('a1', DATE '2025-12-14', DATE '2025-12-13', 1),
                                 ('a7', DATE '2025-12-08', DATE '2025-12-07', 7)) v(timing, ws, lag, off)),
a AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CASE WHEN sid IS NULL OR sid = '' THEN 'other' ELSE sid END AS grp
      FROM activity_log WHERE id <> '' AND CAST(log_date AS DATE) <= DATE '2025-12-14'),
p AS (SELECT game_code, id, CAST(log_date AS DATE) AS d, CASE WHEN sid IS NULL OR sid = '' THEN 'other' ELSE sid END AS grp,
             CAST(coalesce(net_amt, 0) AS DECIMAL(20,4)) AS net, CAST(gross_amt AS DECIMAL(20,4)) AS gross
      FROM (SELECT DISTINCT * FROM payment_log WHERE id <> '' AND CAST(log_date AS DATE) <= DATE '2025-12-14')),
reg AS (SELECT game_code, id, min(d) AS rd FROM a GROUP BY 1, 2),
fp AS (SELECT game_code, id, min(d) AS fd FROM p GROUP BY 1, 2),
nu AS (SELECT a.game_code, 11000 + w.off AS kpi_id, a.grp, CAST(count(DISTINCT a.id) AS DOUBLE) AS value
       FROM a JOIN w ON a.d BETWEEN w.ws AND DATE '2025-12-14' JOIN reg USING (game_code, id)
       WHERE reg.rd BETWEEN w.ws AND DATE '2025-12-14' GROUP BY 1, 2, 3),
fc AS (SELECT p.game_code, w.off, p.grp, count(DISTINCT p.id) AS n, sum(p.net) AS net, sum(p.gross) AS gross
       FROM p JOIN w ON p.d BETWEEN w.ws AND DATE '2025-12-14' JOIN fp USING (game_code, id)
       WHERE fp.fd BETWEEN w.ws AND DATE '2025-12-14' GROUP BY 1, 2, 3),
nr AS (SELECT p.game_code, w.off, p.grp, count(DISTINCT p.id) AS n, sum(p.net) AS net, sum(p.gross) AS gross
       FROM p JOIN w ON p.d BETWEEN w.ws AND DATE '2025-12-14' JOIN reg USING (game_code, id)
       WHERE reg.rd BETWEEN w.ws AND DATE '2025-12-14' GROUP BY 1, 2, 3),
nc AS (SELECT DISTINCT a.game_code, w.off, a.grp, a.id FROM a JOIN w ON a.d = w.lag JOIN reg USING (game_code, id)
       WHERE reg.rd = w.lag),
nret AS (SELECT nc.game_code, nc.off, nc.grp, count(*) AS c,
                count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a x WHERE x.game_code = nc.game_code AND x.id = nc.id
                                               AND x.grp = nc.grp AND x.d = DATE '2025-12-14')) AS r
         FROM nc GROUP BY 1, 2, 3),
pc AS (SELECT DISTINCT p.game_code, w.off, p.grp, p.id FROM p JOIN w ON p.d = w.lag JOIN fp USING (game_code, id)
       WHERE fp.fd = w.lag),
pret AS (SELECT pc.game_code, pc.off, pc.grp, count(*) AS c,
                count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p x WHERE x.game_code = pc.game_code AND x.id = pc.id
                                               AND x.grp = pc.grp AND x.d = DATE '2025-12-14')) AS r
         FROM pc GROUP BY 1, 2, 3),
s AS (SELECT game_code, sid, os, date_trunc('hour', log_date) + INTERVAL 1 MINUTE * (5 * (minute(log_date) // 5)) AS b,
             max(ccu) AS ccu FROM ccu_log WHERE sid <> 'all' AND ccu IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT game_code, CASE WHEN sid IS NULL OR sid = '' THEN 'other' ELSE sid END AS grp, b, sum(ccu) AS total
      FROM s GROUP BY 1, 2, 3),
cc AS (SELECT t.game_code, w.off, t.grp, avg(total) AS acu, max(total) AS pcu FROM t
       JOIN w ON CAST(t.b AS DATE) BETWEEN w.ws AND DATE '2025-12-14' GROUP BY 1, 2, 3)
SELECT * FROM nu
UNION ALL SELECT game_code, 19000 + off, grp, CAST(n AS DOUBLE) FROM fc
UNION ALL SELECT game_code, 20000 + off, grp, CAST(net AS DOUBLE) FROM fc
UNION ALL SELECT game_code, 53000 + off, grp, CAST(gross AS DOUBLE) FROM fc
UNION ALL SELECT game_code, 25000 + off, grp, CAST(n AS DOUBLE) FROM nr
UNION ALL SELECT game_code, 26000 + off, grp, CAST(net AS DOUBLE) FROM nr
UNION ALL SELECT game_code, 54000 + off, grp, CAST(gross AS DOUBLE) FROM nr
UNION ALL SELECT game_code, 27000 + off, grp, CAST(r AS DOUBLE) FROM nret
UNION ALL SELECT game_code, 28000 + off, grp, 100.0 * r / c FROM nret
UNION ALL SELECT game_code, 32000 + off, grp, 100.0 * r / c FROM pret
UNION ALL SELECT game_code, 30000 + off, grp, CAST(acu AS DOUBLE) FROM cc
UNION ALL SELECT game_code, 31000 + off, grp, CAST(pcu AS DOUBLE) FROM cc
"""


def test_extra_group_kpis_match_brute_force(spark, root, duck):
    from playpulse.sources import tables

    got = dm.grouped_measures(
        tables.activity(spark, root), tables.payments(spark, root), "2025-12-14", ("a1", "a7"), "sid",
        extra=dm.EXTRA_GROUP_KPIS, ccu=tables.ccu(spark, root),
    ).where(~F.col("base").isin(dm.ACTIVE, dm.PAYERS, dm.NET, dm.GROSS, dm.RETENTION_RATE)).select(
        "game_code", "kpi_id", "grp", "value")
    assert_same(got, duck.execute(GROUP_EXTRA_SQL))


def test_kpis_by_mapping_hand_case(spark):
    import datetime as dt

    t = dt.datetime
    act = spark.createDataFrame(
        [("g", t(2025, 12, 13, 9), "a"), ("g", t(2025, 12, 14, 9), "a"), ("g", t(2025, 12, 13, 9), "b"),
         ("g", t(2025, 12, 14, 10), "c")],
        "game_code string, log_date timestamp_ntz, id string",
    )
    pay = spark.createDataFrame([("g", t(2025, 12, 14, 11), "c", 5.0, 6.0), ("g", t(2025, 12, 14, 12), "a", 1.0, 1.0)],
                                "game_code string, log_date timestamp_ntz, id string, net_amt double, gross_amt double")
    # a is seen in VN on the lag day and TH on the report day; b only in VN; c has no observation.
    mapping = spark.createDataFrame(
        [("g", t(2025, 12, 13, 8), "a", "VN"), ("g", t(2025, 12, 14, 8), "a", "TH"), ("g", t(2025, 12, 13, 8), "b", "VN")],
        "game_code string, log_date timestamp_ntz, id string, value string",
    )
    got = {(r.timing, r.group_value): (r.active, r.payers, float(r.gross_revenue), r.cohort, r.retained)
           for r in dm.kpis_by_mapping(act, pay, mapping, "2025-12-14", ["a1", "a7"]).collect()}
    assert got[("a1", "TH")] == (1, 1, 1.0, 0, 0)
    assert got[("a1", "other")] == (1, 1, 6.0, 0, 0)
    assert got[("a1", "VN")] == (0, 0, 0.0, 2, 0)
    assert got[("a7", "VN")] == (2, 1, 1.0, 0, 0)
