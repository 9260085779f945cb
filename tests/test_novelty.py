"""Baselines, first uses and log templates against plain Python over invented rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewatch.operators import novelty as V

START = datetime(2025, 6, 1)


def test_hours_are_compared_with_the_week_before(spark):
    r = random.Random(3)
    flows = [(r.choice(["i-1", "i-2", None]), START + timedelta(minutes=r.randrange(20 * 1440)), r.choice([1, 2, 2]), r.choice([None, 5, 70, 900])) for _ in range(900)]
    flows += [("i-3", START + timedelta(hours=h), 2, h + 1) for h in range(21)]
    got = {(x.instance_uid, x.hour): tuple(x[2:]) for x in V.traffic_baselines(V.hourly_sent(spark.createDataFrame(flows, "instance_uid string, time timestamp, direction_id int, bytes long"))).collect()}
    sums = defaultdict(int)
    for instance, time, direction, size in flows:
        if instance and direction == 2:
            sums[instance, time.replace(minute=0)] += size or 0
    want = {}
    for (instance, hour), size in sums.items():
        past = sorted(s for (i, h), s in sums.items() if i == instance and timedelta(0) < hour - h <= timedelta(hours=168))
        usual = next((p for p in past if sum(q <= p for q in past) * 100 >= 95 * len(past)), None)
        want[instance, hour] = (size, len(past), usual, usual is not None and size > usual)
    assert got == want
    assert got["i-3", START + timedelta(hours=20)] == (21, 20, 19, True)


def test_only_new_operations_of_known_actors_are_reported(spark):
    day = lambda n: START + timedelta(days=n)
    calls = [
        ("aws", "1", day(1), "ann", "List", 1), ("aws", "2", day(25), "ann", "List", 1),
        ("aws", "3", day(26), "ann", "Delete", 1), ("aws", "3", day(26), "ann", "Delete", 2), ("aws", "4", day(27), "ann", "Delete", 1),
        ("aws", "5", day(26), "new", "Delete", 1), ("aws", "6", day(31), "ann", "Later", 1),
        ("gcp", "7", day(26), "ann", "Delete", 1), ("aws", "8", day(26), None, "Delete", 1), ("aws", None, day(23), "ann", "Edge", None),
    ]
    df = spark.createDataFrame(calls, "provider string, event_uid string, time timestamp, actor string, operation string, status_id int")
    got = V.first_time_actions(df, F.lit("2025-07-01").cast("timestamp")).collect()
    assert [tuple(x) for x in got] == [("aws", "ann", "Delete", day(26), 2, 1, 1)]


def plain_templates(logs):
    lines = []
    for host, program, text in logs:
        lines.append((host, program, tuple(V.SLOT if any(c in "0123456789" for c in w) else w for w in text.split())))
    distinct = {(p, w) for _, p, w in lines}
    out = defaultdict(int)
    for host, program, words in lines:
        shape = []
        for i, word in enumerate(words):
            same = {w[i] for p, w in distinct if p == program and len(w) == len(words) and w[:i] == words[:i] and w[i + 1 :] == words[i + 1 :]}
            shape.append(V.SLOT if len(same) >= 10 else word)
        out[host, program, " ".join(shape)] += 1
    return out


def test_words_that_vary_become_slots(spark):
    r = random.Random(8)
    names = ["ada", "bo", "cy", "dee", "eli", "fay", "gus", "hal", "ivy", "jo", "kit", "lou"]
    texts = [f"session opened for {n}" for n in names] + [f"session closed for {n}" for n in names[:9]] + ["port 22 open", "port 23 open", "a  b\tc", "", "for"]
    logs = [(r.choice(["h1", "h2"]), r.choice(["sshd", "su"]), r.choice(texts)) for _ in range(500)] + [("h3", "", "no header at all"), ("h3", "", "")]
    message = lambda p, t: f"Jun  1 10:00:00 host {p}{r.choice(['', '[17]'])}: {t}" if p else t
    df = spark.createDataFrame([(h, START, message(p, t)) for h, p, t in logs] + [("h3", START, None)], "hostname string, time timestamp, message string")
    got = V.log_templates(V.message_lines(df)).collect()
    want = plain_templates([*logs, ("h3", "", "")])
    assert {(x.hostname, x.program, x.template): x.lines for x in got} == dict(want)
    assert {x.hosts for x in got if x.template == "session opened for <*>"} == {2}
