"""Brute-force and law checks on the sample tables."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lifeflow.functions import parse_text_date, parse_text_timestamp
from lifeflow.plans import customers, expected_sql
from lifeflow.plans.stages import Stages
from tests.compare import assert_same

LAYOUT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _plain_python_parse(text):
    if text is None or not LAYOUT.fullmatch(text) or not text.isascii():
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    fraction = text[20:]
    return base + dt.timedelta(microseconds=int(fraction.ljust(6, "0")) if fraction else 0)


TEXTS = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.builds(lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{frac}",
              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 60), st.integers(0, 60),
              st.sampled_from(["", ".0", ".5", ".123456", ".1234567", ".", " ", "Z"])),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_date_time_parsing_matches_a_plain_python_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_text_timestamp("s").alias("t"), parse_text_date("s").alias("d")).collect()
    for row in rows:
        want = _plain_python_parse(row.s)
        assert row.t == want, row.s
        assert row.d == (want.date() if want else None), row.s


def test_households_match_union_find(spark, odd_dir):
    dim = Stages(spark, odd_dir).dimension
    rows = dim.select("customer_id", "email", "street_address", "postal_code").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = []
        if r.email is not None and re.search(r".@.", r.email, re.S):
            keys.append(("e", r.email))
        street = None if r.street_address is None else re.sub(r"\s+", " ", r.street_address.upper()).strip(" ")
        postal = None if r.postal_code is None else r.postal_code.strip(" ")
        if street and postal:
            keys.append(("a", street, postal))
        for k in keys:
            find(r.customer_id)
            if k in owner:
                a, b = find(r.customer_id), find(owner[k])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.customer_id
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    got = {r.customer_id: (r.household_id, r.household_size) for r in customers.household_linking(spark, odd_dir).collect()}
    assert got == want and len(got) > 0


def test_incremental_merges_equal_a_full_rebuild_for_any_cut_off(spark, odd_dir):
    statements = expected_sql.load_all()
    for since in ("2015-06-01T00:00:00", "2021-03-15T12:00:00", "2026-12-30T00:00:00"):
        assert_same(customers.incremental_policy_merge(spark, odd_dir, since=since), odd_dir,
                    statements["incremental_policy_merge"])
        assert_same(customers.incremental_customer_merge(spark, odd_dir, since=since), odd_dir,
                    statements["incremental_customer_merge"])


def test_increment_read_is_pushed_into_the_scan(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/policies_raw.parquet")
    plan = customers.changed_after(raw, dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(update_timestamp), GreaterThanOrEqual(update_timestamp" in plan
