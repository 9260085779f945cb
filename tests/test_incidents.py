"""Bursts, intrusion sequences, incident groups and as-of states against plain Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.components import connected_components
from tidewatch.functions.order import as_of
from tidewatch.operators import incidents as G

MINUTE = 60_000_000
DAY = 1440 * MINUTE
AUTH = "event_id string, at long, hostname string, user string, source_ip string, action string"


def table(spark, rows, schema, times=("at",)):
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({c: F.timestamp_micros(c) for c in times})


def test_as_of_equals_a_plain_search(spark):
    r = random.Random(3)
    time = lambda: r.choice([r.randrange(0, 6 * DAY), r.randrange(0, 6) * DAY, None])
    events = [(i, r.choice(["a", "b", "c", None]), time()) for i in range(200)]
    states = [(r.choice(["a", "b", None]), time(), r.randrange(9)) for _ in range(60)]
    e = table(spark, events, "id int, k string, at long")
    s = table(spark, states, "k string, at long, v int")
    for later in (False, True):
        sign = -1 if later else 1
        want = {}
        for i, k, at in events:
            found = [(sign * t, v) for key, t, v in states if None not in (k, t, at) and key == k and sign * t <= sign * at]
            want[i] = max(found)[1] if found else None
        got = as_of(e, s, ["k"], "at", F.col("v"), "v", tie=F.col("v"), later=later)
        assert got.columns == ["id", "k", "at", "v"] and got.count() == len(events)
        assert {row.id: row.v for row in got.collect()} == want


def logins(seed, n=400):
    """Invented login rows on two days, with repeated rows, missing parts and exact half hours."""
    r = random.Random(seed)
    out = []
    for i in range(n):
        at = r.choice([r.randrange(23 * 60, 26 * 60), r.randrange(0, 2880, 30)]) * MINUTE
        row = (f"e{i}", at, r.choice(["h1", "h1", "h2", None]), r.choice(["ann", "bob", "", "-", None]), r.choice(["8.8.8.8", "10.0.0.1", "1.1.1.1", "", None]))
        out += [(*row, r.choice(["failed_login", "failed_login", "login", "escalation"]))] * r.choice([1, 1, 2])
    return out


def test_login_bursts_equal_a_plain_scan(spark):
    rows = logins(1)
    want = set()
    for kind in ("source", "account"):
        subjects = {}
        for _, at, host, user, source, action in set(rows):
            parts = (source,) if kind == "source" else (user, host)
            if not {None, "", "-"} & set(parts):
                subjects.setdefault("@".join(parts), []).append((at, host, user, source, action))
        for subject, mine in subjects.items():
            bursts = []
            for x in sorted((x for x in mine if x[4] == "failed_login"), key=lambda x: x[0]):
                if not bursts or x[0] - bursts[-1][-1][0] >= 30 * MINUTE:
                    bursts.append([])
                bursts[-1].append(x)
            for b in bursts:
                start, end = b[0][0], b[-1][0]
                success = min((x[0] for x in mine if x[4] == "login" and start <= x[0] < end + 30 * MINUTE), default=None)
                sources = {x[3] for x in b} - {None, "", "-"}
                want.add((kind, subject, start, end, len(b), len(sources), len({x[1:3] for x in b if x[2] is not None}), success))
    random.Random(2).shuffle(rows)
    got = G.login_bursts(table(spark, rows, AUTH).withColumnRenamed("at", "time"))
    micros = lambda c: F.unix_micros(c)
    got = got.select("kind", "subject", micros("started_at"), micros("ended_at"), "failures", "sources", "accounts", micros("success_at")).collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_attack_sequences_equal_a_plain_scan(spark):
    r = random.Random(5)
    rows = logins(7)
    step = lambda name: [(r.choice(["h1", "h2"]), r.choice([r.randrange(1300, 1700), 1500]) * MINUTE) for _ in range(12)]
    hops, changes = step("ssh"), step("account_change")
    moves = [(at, i, host) for i, found in enumerate((changes, hops)) for host, at in found]
    want, distinct = set(), set(rows)
    for event, at, host, user, source, action in distinct:
        if action != "login" or source not in ("8.8.8.8", "1.1.1.1") or user is None or host is None:
            continue
        up = min((x[1] for x in distinct if x[5] == "escalation" and x[2:4] == (host, user) and x[1] >= at), default=None)
        then = min((m for m in moves if up is not None and m[2] == host and m[0] >= up), default=None)
        if then and then[0] <= at + 60 * MINUTE:
            failures = sum(x[5] == "failed_login" and x[2:4] == (host, user) and at - 60 * MINUTE <= x[1] < at for x in distinct)
            want.add((event, at, host, user, source, up, then[0], ("account_change", "ssh")[then[1]], failures))
    assert len(want) > 5 and {row[7] for row in want} == {"ssh", "account_change"}
    to = lambda found: table(spark, found, "hostname string, at long").withColumnRenamed("at", "time")
    got = G.attack_sequences(table(spark, rows, AUTH).withColumnRenamed("at", "time"), to(changes), to(hops))
    assert got.columns == ["event_id", "login_at", "hostname", "user", "source_ip", "escalated_at", "next_at", "next_step", "failures"]
    got = got.withColumns({c: F.unix_micros(c) for c in ("login_at", "escalated_at", "next_at")})
    assert sorted(map(tuple, got.collect())) == sorted(want)


def groups_of(nodes, links):
    """Least member of each node's group, by merging sets."""
    of = {n: {n} for n in nodes}
    for a, b in links:
        if of[a] is not of[b]:
            of[a] |= of[b]
            for n in of[b]:
                of[n] = of[a]
    return {n: min(of[n]) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_merged_sets(spark, seed):
    r = random.Random(seed)
    order = r.sample(range(300), 60)
    links = list(zip(order, order[1:])) + [(r.randrange(300, 500), r.randrange(300, 500)) for _ in range(110)] + [(0, r.randrange(500)) for _ in range(30)] * 2 + [(600, 600)]
    nodes = {n for link in links for n in link}
    got = connected_components(spark, spark.createDataFrame([*links, (None, 7)], "a long, b long"))
    assert dict(map(tuple, got.collect())) == groups_of(nodes, links)


def test_incident_groups_equal_comparing_all_pairs(spark):
    r = random.Random(9)
    items = []
    for i in range(160):
        start = r.choice([r.randrange(0, 20 * 24) * 60 * MINUTE, None])
        end = None if start is None else start + r.choice([60, 60, 60, 3000, -5, 0]) * MINUTE
        items.append((r.choice(["alert", "case"]), f"n{i}", r.choice(["i-1", "i-2", "i-3", "", None]), r.choice([f"a{r.randrange(40)}", "common", None]), start, end))
        if i % 9 == 0:
            items.append((*items[-1][:2], "i-2", None, start, end))
    names = {f"{x[0]}:{x[1]}" for x in items}
    links = []
    for x in items:
        for y in items:
            shared = any(a and a == b for a, b in zip(x[2:4], y[2:4]))
            if shared and None not in (x[4], y[4]) and x[4] <= x[5] and y[4] <= y[5] and x[4] <= y[5] and y[4] <= x[5]:
                links.append((f"{x[0]}:{x[1]}", f"{y[0]}:{y[1]}"))
    want = groups_of(names, links)
    got = G.incident_groups(spark, table(spark, items, "source string, item_id string, instance string, address string, start long, end long", ("start", "end"))).collect()
    assert {f"{row.source}:{row.item_id}": row.incident_id for row in got} == want and len(got) == len(names)
    assert all(row["items"] == list(want.values()).count(row.incident_id) for row in got)
