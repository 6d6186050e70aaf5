"""Cleansing rules on hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from lifeflow.functions import parse_text_date, parse_text_timestamp
from lifeflow.plans import rules
from lifeflow.sources.schemas import CUSTOMERS_RAW, POLICIES_RAW


def _policies(spark, rows):
    return spark.createDataFrame(rows, POLICIES_RAW)


def test_status_sentinels_dates_and_missing_premium(spark):
    raw = _policies(spark, [
        (7, None, None, "  lapsed", "Rider for dental care", "2016-02-29 08:30:00", "2017-02-28 08:30:00", 75.25,
         "2016-02-29 08:30:00"),
        (8, None, None, "Active ", "n/a", "2018-11-05 00:00:01", "2028-11-04 00:00:01", None, "2018-11-05 00:00:01"),
        (9, None, None, "cancelled", "", "2019-02-30 00:00:00", None, 310.0, "2019-03-01 00:00:00"),
    ])
    got = {r.policy_id: r for r in rules.cleanse_policies(raw).collect()}
    assert [got[i].policy_status for i in (7, 8, 9)] == ["LAPSED", "ACTIVE", "CANCELLED"]
    assert got[7].coverage_details == "Rider for dental care" and got[9].coverage_details is None
    assert got[7].effective_date == dt.date(2016, 2, 29) and got[7].end_date == dt.date(2017, 2, 28)
    assert got[9].effective_date is None and got[9].end_date is None
    assert got[7].premium_amount == 75.25 and got[8].premium_amount == 0.0


def test_second_sixty_is_unreadable_as_date_and_as_time(spark):
    row = spark.createDataFrame([("2020-01-01 00:00:60",)], "t string").select(
        parse_text_date("t").alias("d"), parse_text_timestamp("t").alias("ts")).first()
    assert row.d is None and row.ts is None


def test_status_trims_spaces_only(spark):
    raw = _policies(spark, [(1, None, None, "\tactive", None, None, None, 1.0, None),
                            (2, None, None, "  ", None, None, None, 1.0, None),
                            (3, None, None, None, None, None, None, 1.0, None)])
    got = {r.policy_id: r.policy_status for r in rules.cleanse_policies(raw).collect()}
    assert got == {1: "\tACTIVE", 2: "", 3: None}


def test_sentinels_are_exact(spark):
    raw = _policies(spark, [(i, None, None, "A", text, None, None, 1.0, None)
                            for i, text in enumerate(["n/a", "null", " N/A", "N/A", "NULL", "", None])])
    got = [r.coverage_details for r in rules.cleanse_policies(raw).orderBy("policy_id").collect()]
    assert got == ["n/a", "null", " N/A", None, None, None, None]


def test_date_texts(spark):
    texts = ["2020-01-15 10:00:00", "2020-01-15", "2020-02-30 00:00:00", "2020-01-15 10:00:00.0",
             "2020-01-15 10:00:00.123456", "2020-01-15 10:00:00.1234567", "", "2020-1-15 10:00:00",
             " 2020-01-15 10:00:00", "2020-01-15 24:00:00", "2020-01-15 10:00:00\n", "9999-12-31 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.d, r.t) for r in df.select(parse_text_date("s").alias("d"), parse_text_timestamp("s").alias("t")).collect()]
    dates = [d for d, _ in got]
    assert dates == [dt.date(2020, 1, 15), None, None, dt.date(2020, 1, 15), dt.date(2020, 1, 15), None, None,
                     None, None, None, None, dt.date(9999, 12, 31), None]
    assert got[4][1] == dt.datetime(2020, 1, 15, 10, 0, 0, 123456)
    assert got[3][1] == dt.datetime(2020, 1, 15, 10, 0, 0)


def test_timestamps_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2020-06-01 23:30:00",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_text_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2020, 6, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_premium_defaults(spark):
    raw = _policies(spark, [(1, None, None, "A", None, None, None, None, None),
                            (2, None, None, "A", None, None, None, math.nan, None),
                            (3, None, None, "A", None, None, None, -5.5, None)])
    got = [r.premium_amount for r in rules.cleanse_policies(raw).orderBy("policy_id").collect()]
    assert got == [0.0, 0.0, -5.5]


def test_customer_names_gender_email(spark):
    # made-up customers for the test
    rows = [(1, "mary-jane o'NEIL", "M", "  Mary@Example.COM ", None, None, None, None, None, None, None),
            (2, "  McDONALD  jr ", "Male", None, None, None, None, None, None, None, None),
            (3, None, "F", "x", None, None, None, None, None, None, None),
            (4, "ana", "Female", "y", None, None, None, None, None, None, None),
            (5, "bo", "m", "z", None, None, None, None, None, None, None),
            (6, "bo", "MALE", "z", None, None, None, None, None, None, None),
            (7, "bo", " M", "z", None, None, None, None, None, None, None),
            (8, "bo", None, "z", None, None, None, None, None, None, None)]
    got = {r.customer_id: r for r in rules.cleanse_customers(spark.createDataFrame(rows, CUSTOMERS_RAW)).collect()}
    assert got[1].full_name == "Mary-jane O'neil" and got[2].full_name == "Mcdonald  Jr" and got[3].full_name is None
    assert [got[i].gender for i in range(1, 9)] == ["MALE", "MALE", "FEMALE", "FEMALE", "UNKNOWN", "UNKNOWN",
                                                     "UNKNOWN", "UNKNOWN"]
    assert got[1].email == "mary@example.com" and got[2].email is None
