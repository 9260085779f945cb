"""What stands out against the past: unusual traffic, first uses of API operations, rare log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
#: Different words at one place of otherwise equal lines that make the place a slot.
SLOT_WORDS = 10
SLOT = "<*>"


def hourly_sent(flows: DataFrame) -> DataFrame:
    """Bytes that each instance sent in each UTC hour with outbound flows."""
    sent = flows.filter((F.col("direction_id") == 2) & F.col("instance_uid").isNotNull() & F.col("time").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / HOUR) * HOUR)
    return sent.groupBy("instance_uid", hour.alias("hour")).agg(F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))


def traffic_baselines(hourly: DataFrame, past_hours: int = 168) -> DataFrame:
    """Each hour beside what 95 % of the instance's hours in the past week stayed within.

    An hour looks back on at most ``past_hours`` rows, so the exact percentile comes from a short list.
    """
    week = Window.partitionBy("instance_uid").orderBy(F.unix_seconds("hour")).rangeBetween(-past_hours * HOUR, -1)
    past = hourly.withColumn("_past", F.array_sort(F.collect_list("bytes").over(week)))
    past = past.withColumn("past_hours", F.size("_past").cast("long"))
    rank = F.expr("cast((95 * past_hours + 99) div 100 as int)")
    usual = F.when(F.col("past_hours") > 0, F.get("_past", rank - 1))
    return past.withColumn("usual_bytes", usual).select(
        "instance_uid", "hour", "bytes", "past_hours", "usual_bytes",
        F.coalesce(F.col("bytes") > F.col("usual_bytes"), F.lit(False)).alias("unusual"),
    )


def first_time_actions(calls: DataFrame, now: Column, days: int = 7) -> DataFrame:
    """Operations that an actor known for longer than ``days`` used for the first time since then.

    ``calls`` has ``(provider, event_uid, time, actor, operation, status_id)``; a call delivered again counts once.
    """
    recent = now - F.make_dt_interval(F.lit(days))
    known = calls.dropna(subset=["actor", "operation", "time"]).filter(F.col("time") <= now)
    once = known.groupBy("provider", "event_uid", "time", "actor", "operation").agg(
        F.max(F.coalesce(F.col("status_id") == 2, F.lit(False))).alias("failed")
    )
    uses = once.groupBy("provider", "actor", "operation").agg(
        F.min("time").alias("first_time"), F.count("*").alias("events"), F.count_if("failed").alias("failures")
    )
    established = uses.groupBy("provider", "actor").agg(F.min("first_time").alias("_since")).filter(F.col("_since") <= recent)
    actors = uses.groupBy("provider", "operation").agg((F.count("*") - 1).alias("other_actors"))
    return (
        uses.filter(F.col("first_time") > recent)
        .join(established, ["provider", "actor"], "left_semi")
        .join(actors, ["provider", "operation"])
        .select("provider", "actor", "operation", "first_time", "events", "failures", "other_actors")
    )


def message_lines(logs: DataFrame) -> DataFrame:
    """Different messages of each host and program as ``words``, those with a digit masked, with their number and times."""
    message = F.coalesce("message", F.lit(""))
    header = r"(?s)^[A-Za-z]{3}\s+\d{1,2}\s+\d\d:\d\d:\d\d\s+\S+\s+([^\s:\[]+)(?:\[\d+\])?:(?:\s+(.*))?$"
    program = F.regexp_extract(message, header, 1)
    text = F.when(program != "", F.regexp_extract(message, header, 2)).otherwise(message)
    words = F.filter(F.split(text, r"[ \t\r\n]+"), lambda w: w != "")
    masked = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(SLOT)).otherwise(w))
    return logs.select("hostname", "time", program.alias("program"), masked.alias("words")).groupBy("hostname", "program", "words").agg(
        F.count("*").alias("lines"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )


def slots(lines: DataFrame) -> DataFrame:
    """``(program, words, slots)``: the places, from 0, where at least ten different words occur among otherwise equal lines.

    Lines meet by what stands before and after a place, so no two lines are compared with each other.
    """
    places = lines.select("program", "words").distinct().select("program", "words", F.posexplode("words").alias("slot", "_word"))
    before, after = F.slice("words", F.lit(1), F.col("slot")), F.slice("words", F.col("slot") + 2, F.size("words"))
    keyed = places.select("program", "words", "slot", F.size("words").alias("_size"), F.xxhash64(before).alias("_before"), F.xxhash64(after).alias("_after"))
    key = ["program", "slot", "_size", "_before", "_after"]
    varying = keyed.groupBy(*key).count().filter(F.col("count") >= SLOT_WORDS)
    return keyed.join(varying, key, "left_semi").groupBy("program", "words").agg(F.collect_set("slot").alias("slots"))


def log_templates(lines: DataFrame) -> DataFrame:
    """Message templates of each host, with how many hosts have them; each line belongs to exactly one.

    ``lines`` comes from :func:`message_lines`, best from a written table, as it is read twice.
    """
    filled = F.transform("words", lambda w, i: F.when(F.array_contains(F.coalesce("slots", F.array().cast("array<int>")), i), F.lit(SLOT)).otherwise(w))
    shaped = lines.join(slots(lines), ["program", "words"], "left").withColumn("template", F.array_join(filled, " "))
    per_host = shaped.groupBy("hostname", "program", "template").agg(
        F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    hosts = per_host.groupBy("program", "template").agg(F.count("hostname").alias("hosts"))
    return per_host.join(hosts, ["program", "template"]).select("hostname", "program", "template", "lines", "hosts", "first_seen", "last_seen")
