"""Raw-text normalization against check SQL and made-up lines."""

import datetime as dt

import pytest

from playpulse.plans import normalize as n
from tests.compare import assert_same

CASES = [
    (n.delimited_log_parse, n.DELIMITED_LOG_PARSE_SQL),
    (n.ccu_normalize, n.CCU_NORMALIZE_SQL),
    (n.client_standardize, n.CLIENT_STANDARDIZE_SQL),
    (n.currency_convert, n.CURRENCY_CONVERT_SQL),
    (n.canonical_conform, n.CANONICAL_CONFORM_SQL),
    (n.schema_merge_scan, n.SCHEMA_MERGE_SCAN_SQL),
    (n.gateway_payments, n.GATEWAY_PAYMENTS_SQL),
    (n.wallet_first_charge, n.WALLET_FIRST_CHARGE_SQL),
    (n.payment_enrich_from_login, n.PAYMENT_ENRICH_FROM_LOGIN_SQL),
    (n.topup_filter, n.TOPUP_FILTER_SQL),
    (n.identifier_cleanup, n.IDENTIFIER_CLEANUP_SQL),
    (n.session_to_activity, n.SESSION_TO_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))


def _sdk(spark, rows):
    return spark.createDataFrame(rows, "game_code string, ds date, feed string, line string")


def test_sdk_payments_dedup_and_enrich(spark):
    d = dt.date(2025, 11, 15)
    # Made-up SDK lines for the test: a retry, a text result code, a truncated line and a failed payment.
    rows = [
        ("g", d, "login", '{"updatetime":"2025-11-14 20:00:00","userID":"u1","device_id":"dev1","type":"email"}'),
        ("g", d, "login", '{"updatetime":"2025-11-15 01:00:00","userID":"u1","device_id":"dev2","type":"fb"}'),
        ("g", d, "payment", '{"updatetime":"2025-11-15 02:00:00","userID":"u1","resultCode":1,"pmcNetChargeAmt":"50000",'
                            '"pmcGrossChargeAmt":60000,"transactionID":"t1"}'),
        ("g", d, "payment", '{"updatetime":"2025-11-15 02:00:05","userID":"u1","resultCode":"1","pmcNetChargeAmt":50000,'
                            '"pmcGrossChargeAmt":60000,"transactionID":"t1"}'),
        ("g", d, "payment", '{"updatetime":"2025-11-15 03:00:00","userID":"u2","resultCode":0,"transactionID":"t2"}'),
        ("g", d, "payment", '{"updatetime":"2025-11-15 03:00:00","userID":"u3","resultCode":1,"transact'),
    ]
    got = n.sdk_payments(_sdk(spark, rows), "2025-11-15").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.trans_id, r.id, r.did, r.channel) == ("t1", "u1", "dev1", "email")
    assert float(r.net_amt) == 50000 and float(r.gross_amt) == 60000
    assert r.log_date == dt.datetime(2025, 11, 15, 9, 0, 0)


def test_country_map_prefers_detect_country(spark):
    d = dt.date(2025, 11, 15)
    rows = [
        ("g", d, "login", '{"updatetime":"2025-11-15 01:00:00","userID":"a","detect_country":"vn","country":"TH"}'),
        ("g", d, "login", '{"updatetime":"2025-11-15 02:00:00","userID":"a","country":"ID"}'),
        ("g", d, "login", '{"updatetime":"2025-11-15 02:00:00","userID":"b","country":" "}'),
    ]
    got = {r.id: r.country_code for r in n.country_map(_sdk(spark, rows), d).collect()}
    assert got == {"a": "VN", "b": "not_field"}


def test_event_day_align_crosses_midnight(spark):
    rows = [
        ("g", dt.date(2025, 11, 14), "login", '{"updatetime":"2025-11-14 18:00:00","userID":"a"}'),
        ("g", dt.date(2025, 11, 15), "login", '{"updatetime":"2025-11-15 17:00:00","userID":"b"}'),
        ("g", dt.date(2025, 11, 15), "login", '{"updatetime":"2025-11-15T01:00:00","userID":"c"}'),
    ]
    got = {r.user_id for r in n.aligned_events(_sdk(spark, rows), "2025-11-15").collect()}
    assert got == {"a"}


def test_json_parse_drops_broken_lines(spark):
    rows = [("g", dt.date(2025, 11, 15), "payment", '{"resultCode":"1","pmcNetChargeAmt":"12.5"}'),
            ("g", dt.date(2025, 11, 15), "payment", '{"resultCode":1'),
            ("g", dt.date(2025, 11, 15), "payment", '[1]')]
    got = n.json_payments(_sdk(spark, rows)).collect()
    assert len(got) == 1 and got[0].result_code == 1 and float(got[0].net_amt) == 12.5


def test_ingame_daily_rerun_replaces_day(spark, root, tmp_path):
    out = str(tmp_path / "norm")
    first = n.ingame_daily_normalize(spark, root, out=out).count()
    again = n.ingame_daily_normalize(spark, root, out=out).count()
    assert first == again > 0
    assert spark.read.parquet(f"{out}/payment/ds=2025-11-15").count() >= 0


def test_conform_fills_defaults(spark):
    df = spark.createDataFrame([("g", 5, "x")], "game_code string, ccu int, extra string")
    row = n.conform(df, n.CCU_SCHEMA).collect()[0]
    assert row.asDict() == {"game_code": "g", "log_date": None, "sid": "", "os": "", "channel": "", "ccu": 5}


def test_price_overrides_pick_most_specific(spark):
    purchases = spark.createDataFrame(
        [("g", "t1", "pack_5", 5, 1), ("g", "t2", "pack_5", 50, 30), ("g", "t3", "pack_5", 50, 5), ("g", "t4", "gift", 1, 1)],
        "game_code string, trans_id string, package string, quantity int, level int",
    )
    prices = spark.createDataFrame([("g", "pack_5", 100.0)], "game_code string, package string, price double")
    overrides = spark.createDataFrame(
        [("g", "pack_5", 10, 0, 90.0), ("g", "pack_5", 10, 20, 80.0)],
        "game_code string, package string, min_quantity int, min_level int, price double",
    )
    got = {r.trans_id: (r.price, r.price_source) for r in n.price_packages(purchases, prices, overrides).collect()}
    assert got == {"t1": (100.0, "list"), "t2": (80.0, "override"), "t3": (90.0, "override"), "t4": (None, None)}


SDK_CASES = [
    (n.json_log_parse, n.JSON_LOG_PARSE_SQL),
    (n.event_day_align, n.EVENT_DAY_ALIGN_SQL),
    (n.account_country, n.ACCOUNT_COUNTRY_SQL),
    (n.sdk_payment_normalize, n.SDK_PAYMENT_NORMALIZE_SQL),
    (n.sdk_daily_normalize, n.SDK_DAILY_NORMALIZE_SQL),
    (n.ingame_daily_normalize, n.INGAME_DAILY_NORMALIZE_SQL),
    (n.wallet_payment_normalize, n.WALLET_PAYMENT_NORMALIZE_SQL),
]


@pytest.mark.parametrize("job,sql", SDK_CASES, ids=[c[0].__name__ for c in SDK_CASES])
def test_raw_feeds_match_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck.execute(sql))
