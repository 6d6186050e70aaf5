"""Generic operators against brute-force versions on small random data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lifeflow.operators.asof import asof_join
from lifeflow.operators.components import connected_components
from lifeflow.sources.imports import modulo_predicates, range_predicates


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    versions, events = [], []
    for key in range(20):
        starts = sorted({rnd.randrange(0, 60) for _ in range(rnd.randrange(1, 5))})
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            versions.append((key, s, end, f"v{key}-{s}"))
    # one hot key with many events
    events = [(i, rnd.choice([0] * 10 + list(range(25))), rnd.randrange(-5, 70)) for i in range(600)]
    iv = spark.createDataFrame(versions, "k int, start int, stop int, label string")
    ev = spark.createDataFrame(events, "id int, k int, t int")
    got = {r.id: r.label for r in asof_join(ev, iv, "k", "t", "start", "stop").collect()}
    for i, k, t in events:
        candidates = [(s, label) for key, s, _, label in versions if key == k and s <= t]
        want = max(candidates)[1] if candidates else None
        assert got[i] == want
    assert len(got) == len(events)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(e, f"v{rnd.randrange(40)}") for e in range(120) for _ in range(rnd.randrange(0, 2))]
    edges += [(e, "hot") for e in range(0, 120, 3)]          # one value shared by a third of entities
    edges += [(e, f"chain{e // 2}") for e in range(200, 260)]  # long chains of pairs
    edges += [(e + 1, f"chain{e // 2}") for e in range(200, 260, 2)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for e, v in edges:
        find(e)
        if v in by_value:
            a, b = find(e), find(by_value[v])
            parent[max(a, b)] = min(a, b)
        else:
            by_value[v] = e
    members = {}
    for e in parent:
        members.setdefault(find(e), []).append(e)
    want = {e: min(ms) for ms in members.values() for e in ms}
    df = spark.createDataFrame(edges, "entity long, value string")
    got = {r.entity: r.component for r in connected_components(df, "entity", "value").collect()}
    assert got == want


def test_range_and_modulo_predicates_read_every_row_once(spark):
    keys = [None, -7, -1, 0, 1, 5, 99, 100, 101, 1000, None]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for preds in (range_predicates("k", 0, 100, 16), range_predicates("k", 5, 5, 8), modulo_predicates("k", 16)):
        total = sum(df.where(p).count() for p in preds)
        assert total == len(keys)
        for k in keys:
            hits = sum(df.where(p).where(F.col("k").eqNullSafe(F.lit(k))).count() > 0 for p in preds)
            assert hits == 1
    assert range_predicates("k", None, None, 8) == ["1 = 1"]


class _FakeReader:
    """Stands in for spark.read: records JDBC calls instead of connecting."""

    def __init__(self, bounds):
        self.bounds = bounds
        self.calls = []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append({"url": url, "table": table, "predicates": predicates, "properties": properties})
        bounds = self.bounds

        class _Result:
            def first(self):
                return bounds

        return _Result()


class _FakeSpark:
    def __init__(self, bounds):
        self.read = _FakeReader(bounds)


def test_jdbc_import_splits_by_key_range_with_credentials_from_a_file(tmp_path):
    from lifeflow.sources.imports import JdbcSource, import_table

    secret = tmp_path / "db.properties"
    # made-up credentials for the test
    secret.write_text("user=etl_reader\npassword=not-a-real-secret\n# comment\n")
    fake = _FakeSpark((1, 1000))
    source = JdbcSource(fake, "jdbc:postgresql://db.example/insurance", str(secret))
    import_table(source, "POLICIES", "policy_id", 16, ["policy_id", "customer_id"])
    bounds_call, read_call = fake.read.calls
    assert "MIN(policy_id)" in bounds_call["table"] and "MAX(policy_id)" in bounds_call["table"]
    assert read_call["table"] == "(SELECT policy_id, customer_id FROM POLICIES) lifeflow_q"
    assert len(read_call["predicates"]) == 16
    assert read_call["predicates"][0].endswith("OR policy_id IS NULL)")
    assert read_call["properties"]["user"] == "etl_reader"
    assert read_call["properties"]["password"] == "not-a-real-secret"


def test_long_chain_converges_in_few_rounds(spark):
    # entities 0..255 linked in a single chain: i and i+1 share value "c{i}"
    edges = [(i, f"c{i}") for i in range(255)] + [(i + 1, f"c{i}") for i in range(255)]
    df = spark.createDataFrame(edges, "entity long, value string")
    got = connected_components(df, "entity", "value", max_rounds=20)
    assert {r.component for r in got.collect()} == {0}
    assert got.count() == 256


def test_version_intervals_match_brute_force_with_a_hot_key(spark):
    from lifeflow.operators.history import consecutive_pairs, version_intervals

    rnd = random.Random(11)
    base = 1_600_000_000
    rows = []
    for key in range(15):
        n = 300 if key == 0 else rnd.randrange(1, 6)   # key 0 holds most versions
        for _ in range(n):
            t = base + rnd.randrange(0, 40) * 86_400 + rnd.choice([0, 60, 3_600, 50_000])
            rows.append((key, t, rnd.choice(["A", "B", None])))
    df = spark.createDataFrame(rows, "k int, t long, s string")
    hist = version_intervals(df, ["k"], F.timestamp_seconds("t"), ["t", "s"])
    got = {(r.k, r.valid_from): (r.valid_to, r.is_current, r.s) for r in hist.collect()}
    want = {}
    by_key = {}
    for k, t, s in rows:
        by_key.setdefault(k, {}).setdefault(t, []).append(s)
    for k, versions in by_key.items():
        times = sorted(versions)
        for i, t in enumerate(times):
            nxt = times[i + 1] if i + 1 < len(times) else None
            winner = sorted(versions[t], key=lambda v: (v is None, v or ""))[0]
            want[(k, t)] = (nxt, nxt is None, winner)
    def seconds(ts):
        return None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp())

    as_seconds = {(k, seconds(vf)): (seconds(vt), c, s) for (k, vf), (vt, c, s) in got.items()}
    assert as_seconds == want
    pairs = consecutive_pairs(hist, ["k"], ["s", "valid_from"]).collect()
    assert sum(r.previous_valid_from is None for r in pairs) == len(by_key)
