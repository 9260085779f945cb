"""Judge URLs by rules and, where none fits, by how much they read like allowed or like blocked ones."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table, fold, materialize

#: Which hosts and paths are known to be wanted; the longest rule that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Every URL is spelled in these 40 letters: others count as ``*``, and ``^`` marks the start.
LETTERS = ascii_lowercase + "0/.-_?&=%#:+*^"
CONTEXT = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits the host or a parent domain and starts the path."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)])


def letter_runs(url: Column) -> Column:
    """Each letter of ``url`` with the ``CONTEXT`` letters before it."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]", "0"), r"[^a-z0/.\-_?&=%#:+]", "*")
    padded = F.concat(F.lit("^" * CONTEXT), plain, F.lit("^"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - CONTEXT), lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))


def letter_preferences(runs: DataFrame, smoothing: float = 4.0) -> DataFrame:
    """``(run, preference)``: log-odds of a run's last letter, given those before it, in allowed and in blocked URLs.

    ``runs(run, allow, block)`` has each run's count in either kind.  Each kind has a Markov model of variable
    order: the estimate after a context is drawn towards the one after the context without its first letter,
    by as much as ``smoothing`` observations, down to all letters being equally likely.
    """
    logs = []
    for kind in ("allow", "block"):
        chance = F.lit(1 / len(LETTERS))
        for order in range(CONTEXT + 1):
            begin = CONTEXT + 1 - order
            context = Window.partitionBy(F.substring("run", begin, order))
            ending = Window.partitionBy(F.substring("run", begin, order + 1))
            chance = (F.sum(kind).over(ending) + smoothing * chance) / (F.sum(kind).over(context) + smoothing)
        logs.append(F.log(chance))
    return runs.select("run", (logs[0] - logs[1]).alias("preference"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages(page_id, url)``.

    The longest rule that fits decides.  The other URLs go by their score: the mean log-odds per letter of the
    URL under a model of the URLs that rules allow and one of those they block.  A fifth of the ruled URLs is
    kept out of the models; the threshold lies where it best splits the allowed from the blocked ones there.

    Without ruled URLs of both kinds nothing speaks against a URL, and it is allowed.  A null URL has an
    empty host and path.  Repeated rows are judged each time.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")] if rules else F.lit(None).cast("string")
    ruled = ruled.withColumns({"known": verdict, "held_out": fold("url") == 0, "row": F.monotonically_increasing_id()})
    spelled = ruled.withColumn("run", F.explode(letter_runs(F.col("url"))))

    learns = lambda kind: F.count_if((F.col("known") == kind) & ~F.col("held_out")).alias(kind)
    # at most 40 ** 4 different runs, in practice some thousands: small enough for every executor
    model = materialize(spark, letter_preferences(spelled.groupBy("run").agg(learns("allow"), learns("block"))), "url-letters")
    scored = spelled.join(F.broadcast(model), "run").groupBy("row", "page_id", "host", "path", "rule", "known", "held_out").agg(F.avg("preference").alias("score"))
    scored = materialize(spark, scored, "url-scores")

    # scores lie within a few units of 0, so rounded ones are few
    steps = scored.where("held_out and known is not null").groupBy(F.round("score", 3).alias("step")).agg(
        F.count_if(F.col("known") == "allow").alias("allow"), F.count_if(F.col("known") == "block").alias("block")
    )
    below, every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda kind: F.try_divide(F.coalesce(F.sum(kind).over(below), F.lit(0)), F.sum(kind).over(every))
    right = share("block") - share("allow")
    cuts = steps.select("step", F.lag("step").over(Window.orderBy("step")).alias("before"), right.alias("right"))
    best = cuts.where("right is not null").agg(F.max_by((F.col("step") + F.coalesce("before", "step")) / 2, F.struct("right", "step"))).first()[0]
    threshold = float("-inf") if best is None else best
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("known", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
        "score",
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every URL of ``pages``."""
    return judge_urls(spark, corpus_table(spark, tables, "pages"))
