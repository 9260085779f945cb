"""Threat indicators: feed parsing, validation, enrichment and the TTL-managed table.

Feeds land as text lines (one row per line per fetch).  Parsing, address
validation and reserved-range filtering are built-in expressions; the
indicator table is maintained by an upsert keyed on ``ioc_id`` and expired by
TTL.  :func:`replay_indicator_history` computes the table that successive
upserts would leave, in one pass over the history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ip
from ..functions.ids import sha256_hex

FEODO = "feodo_tracker"
EMERGING = "emerging_threats"
IPSUM = "ipsum"
KNOWN_FEEDS = [FEODO, EMERGING, IPSUM]

# Per-feed threat category, confidence (1-3) and TTL in days; unknown feeds get the default.
FEED_PROFILES = {
    FEODO: ("c2", 3, 30),
    EMERGING: ("compromised", 2, 7),
    IPSUM: ("reputation", None, 7),
}
DEFAULT_PROFILE = ("unknown", 1, 7)

# Address space that is never a useful indicator: private, loopback, link-local,
# carrier-grade NAT, IPv6 loopback and unique-local.
RESERVED_BLOCKS = [
    "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "127.0.0.0/8",
    "169.254.0.0/16", "100.64.0.0/10", "::1/128", "fc00::/7",
]

RAW_IOC_COLUMNS = [
    "ioc_raw_value", "indicator_type_hint", "feed_name", "fetch_timestamp", "extra_fields",
    "_ingested_at",
]

IOC_COLUMNS = [
    "ioc_id", "ioc_value", "feed_name", "is_network_range", "network_address", "prefix_length",
    "ip_version", "threat_category", "confidence_score", "dest_port", "malware_family",
    "first_seen_at", "last_seen_at", "ttl_days", "expires_at",
]


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


# ------------------------------------------------------------ feed parsing


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Raw indicator rows from feed lines ``(feed_name, fetched_at, line)``.

    Lines are stripped of surrounding whitespace; blank lines and ``#``
    comments are dropped.  The C2 feed is CSV whose header (the line naming
    ``dst_ip`` or ``ip_address``) gives field positions per fetch; the
    blocklist has one address or range per line; the scored feed is
    ``address<TAB>score``.  Other feed names are ignored.
    """
    kept = (
        lines.filter(F.col("feed_name").isin(KNOWN_FEEDS))
        .select("feed_name", "fetched_at", ip.strip_ws(F.col("line")).alias("line"))
        .filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    )
    return (
        _parse_c2(kept.filter(F.col("feed_name") == FEODO))
        .unionByName(_parse_blocklist(kept.filter(F.col("feed_name") == EMERGING)))
        .unionByName(_parse_scored(kept.filter(F.col("feed_name") == IPSUM)))
    )


def _finish(df: DataFrame, value: Column, hint: Column, extra: Column) -> DataFrame:
    return df.select(
        value.alias("ioc_raw_value"),
        hint.alias("indicator_type_hint"),
        "feed_name",
        F.col("fetched_at").alias("fetch_timestamp"),
        extra.alias("extra_fields"),
        F.col("fetched_at").alias("_ingested_at"),
    )


def _csv_fields(line: Column) -> Column:
    return F.transform(
        F.split(line, ","), lambda f: F.regexp_replace(ip.strip_ws(f), r'^"(.*)"$', "$1")
    )


def _parse_c2(lines: DataFrame) -> DataFrame:
    fields = lines.select("feed_name", "fetched_at", _csv_fields(F.col("line")).alias("fields"))
    is_header = F.array_contains("fields", "dst_ip") | F.array_contains("fields", "ip_address")
    header = (
        fields.filter(is_header)
        .groupBy("feed_name", "fetched_at")
        .agg(F.min("fields").alias("header"))
    )
    rows = fields.filter(~is_header).join(header, ["feed_name", "fetched_at"], "inner")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), name)
        return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))

    value = F.coalesce(ip.strip_ws(field("dst_ip")), ip.strip_ws(field("ip_address")))
    staged = rows.withColumn("_value", F.coalesce(F.when(value != "", value), F.lit("")))

    def extra(name: str) -> Column:
        return F.coalesce(ip.strip_ws(field(name)), F.lit(""))

    return _finish(
        staged.filter(F.col("_value") != ""),
        F.col("_value"),
        F.lit("ipv4"),
        F.create_map(
            F.lit("port"), extra("dst_port"),
            F.lit("status"), extra("c2_status"),
            F.lit("malware"), extra("malware"),
        ),
    )


def _parse_blocklist(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return _finish(
        lines, line, F.when(line.contains("/"), "cidr4").otherwise("ipv4"), _empty_map()
    )


def _parse_scored(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t")
    staged = lines.withColumn("_parts", parts).filter(F.size("_parts") >= 2)
    value = ip.strip_ws(F.get(F.col("_parts"), 0))
    staged = staged.withColumn("_value", value).filter(F.col("_value") != "")
    return _finish(
        staged,
        F.col("_value"),
        F.lit("ipv4"),
        F.create_map(F.lit("score"), ip.strip_ws(F.get(F.col("_parts"), 1))),
    )


def retain_raw_iocs(raw: DataFrame, now, retention_days: int = 14) -> DataFrame:
    """Drop raw indicator rows ingested more than ``retention_days`` before ``now``."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(retention_days))
    return raw.filter(F.col("_ingested_at") >= cutoff)


def latest_feed_batch(raw: DataFrame) -> DataFrame:
    """Rows at each feed's newest ``fetch_timestamp``.

    The newest fetch per feed is a tiny aggregate joined back on
    (feed, fetch time); Spark broadcasts it by size.
    """
    newest = raw.groupBy("feed_name").agg(F.max("fetch_timestamp").alias("fetch_timestamp"))
    return raw.join(newest, ["feed_name", "fetch_timestamp"], "left_semi")


# ------------------------------------------------------- address validation


def canonicalize_iocs(raw: DataFrame) -> DataFrame:
    """Validate indicator values as IPv4/IPv6 addresses or ranges; drop the rest.

    Adds ``ioc_value`` (canonical network address, plus ``/n`` when a suffix
    was given), ``network_address`` (host bits cleared), ``prefix_length``,
    ``is_network_range`` and ``ip_version``.
    """
    staged = ip.with_network(raw, "ioc_raw_value", "_net").filter(F.col("_net_ver").isNotNull())
    ver, pre = F.col("_net_ver"), F.col("_net_prefix")
    staged = staged.select(
        "*",
        ver.alias("ip_version"),
        pre.alias("prefix_length"),
        ip.mask_hi(ver, F.col("_net_hi"), pre).alias("_hi"),
        ip.mask_lo(ver, F.col("_net_lo"), pre).alias("_lo"),
    )
    staged = ip.with_address_text(staged, "ip_version", "_hi", "_lo", "network_address")
    return staged.withColumn(
        "ioc_value",
        F.when(
            F.col("_net_suffix"),
            F.concat_ws("/", "network_address", F.col("prefix_length").cast("string")),
        ).otherwise(F.col("network_address")),
    ).withColumn(
        "is_network_range",
        F.col("prefix_length") < F.when(F.col("ip_version") == 4, 32).otherwise(128),
    ).drop("_net_ver", "_net_hi", "_net_lo", "_net_prefix", "_net_suffix", "_hi", "_lo")


def with_network_key(iocs: DataFrame) -> DataFrame:
    """Add ``_ver, _hi, _lo`` parsed from ``network_address``."""
    staged = ip.with_address(iocs, "network_address", "_addr")
    return staged.withColumnsRenamed({"_addr_ver": "_ver", "_addr_hi": "_hi", "_addr_lo": "_lo"})


def overlaps_reserved(ver: Column, hi: Column, lo: Column, prefix: Column) -> Column:
    """Whether a range overlaps reserved address space."""
    hit = F.lit(False)
    for block in RESERVED_BLOCKS:
        hit = hit | ip.overlaps(ver, hi, lo, prefix, block)
    return F.coalesce(hit, F.lit(False))


def drop_reserved_iocs(iocs: DataFrame) -> DataFrame:
    """Remove indicators whose range overlaps reserved address space.

    Overlap means either range contains the other, so a supernet of a
    reserved block (``8.0.0.0/6``) goes as well as an address inside one.
    """
    reserved = overlaps_reserved(F.col("_ver"), F.col("_hi"), F.col("_lo"), F.col("prefix_length"))
    return with_network_key(iocs).filter(~reserved).drop("_ver", "_hi", "_lo")


# -------------------------------------------------------------- enrichment


def enrich_iocs(iocs: DataFrame) -> DataFrame:
    """Add ``ioc_id``, category, confidence, TTL, port and malware family per feed.

    ``ioc_id`` is SHA-256 of ``ioc_value|feed_name``.  The scored feed's
    confidence is its score clamped to 1-3.  Port and malware come only
    from the C2 feed.
    """
    feed = F.col("feed_name")
    extra = F.col("extra_fields")
    category = F.lit(DEFAULT_PROFILE[0])
    confidence = F.lit(DEFAULT_PROFILE[1])
    ttl = F.lit(DEFAULT_PROFILE[2])
    score = F.element_at(extra, "score").try_cast("int")
    for name, (cat, conf, days) in reversed(list(FEED_PROFILES.items())):
        category = F.when(feed == name, F.lit(cat)).otherwise(category)
        ttl = F.when(feed == name, F.lit(days)).otherwise(ttl)
        if conf is not None:
            confidence = F.when(feed == name, F.lit(conf)).otherwise(confidence)
    ipsum_conf = F.when(score >= 3, 3).when(score == 2, 2).otherwise(1)
    confidence = F.when(feed == IPSUM, ipsum_conf).otherwise(confidence)
    malware = F.element_at(extra, "malware")
    return iocs.select(
        "*",
        sha256_hex(F.col("ioc_value"), feed, sep="|").alias("ioc_id"),
        category.alias("threat_category"),
        confidence.cast("int").alias("confidence_score"),
        F.when(feed == FEODO, F.element_at(extra, "port").try_cast("int")).alias("dest_port"),
        F.when((feed == FEODO) & (malware != ""), malware).alias("malware_family"),
        ttl.cast("int").alias("ttl_days"),
    )


def dedupe_batch(enriched: DataFrame, keys: tuple[str, ...] = ("ioc_id",)) -> DataFrame:
    """One row per ``keys``: highest confidence, then lowest port (null last)."""
    w = Window.partitionBy(*keys).orderBy(
        F.desc("confidence_score"), F.asc_nulls_last("dest_port"), F.asc_nulls_last("malware_family")
    )
    return enriched.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _expiry(last_seen: Column, ttl_days: Column) -> Column:
    whole = F.timestamp_seconds(F.unix_seconds(last_seen))
    return F.timestamp_add("DAY", ttl_days * 2, whole)


def batch_rows(batch: DataFrame) -> DataFrame:
    """Indicator rows for one fetch: deduplicated on ``ioc_id``, seen at the fetch time."""
    b = dedupe_batch(batch)
    return b.select(
        "ioc_id", "ioc_value", "feed_name", "is_network_range", "network_address", "prefix_length",
        "ip_version", "threat_category", "confidence_score", "dest_port", "malware_family",
        F.col("fetch_timestamp").alias("first_seen_at"),
        F.col("fetch_timestamp").alias("last_seen_at"),
        "ttl_days",
        _expiry(F.col("fetch_timestamp"), F.col("ttl_days")).alias("expires_at"),
    )


def upsert_iocs(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Next indicator table after one fetch's batch (see :func:`batch_rows`).

    A known ``ioc_id`` only gets ``last_seen_at`` and ``expires_at``
    refreshed; a new one is inserted.  A full outer join on ``ioc_id`` does
    both in one shuffle.
    """
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in IOC_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in IOC_COLUMNS])
    j = s.join(b, s["s_ioc_id"] == b["b_ioc_id"], "full_outer")
    known = F.col("s_ioc_id").isNotNull()
    cols = []
    for c in IOC_COLUMNS:
        if c == "last_seen_at":
            v = F.coalesce(F.col("b_last_seen_at"), F.col("s_last_seen_at"))
        elif c == "expires_at":
            v = F.when(
                known & F.col("b_ioc_id").isNotNull(),
                _expiry(F.col("b_last_seen_at"), F.col("s_ttl_days")),
            ).otherwise(F.coalesce(F.col("s_expires_at"), F.col("b_expires_at")))
        else:
            v = F.when(known, F.col(f"s_{c}")).otherwise(F.col(f"b_{c}"))
        cols.append(v.alias(c))
    return j.select(*cols)


def expire_iocs(state: DataFrame, now) -> DataFrame:
    """Delete rows with ``expires_at`` before ``now``; a row at equality stays (inactive)."""
    return state.filter(F.col("expires_at") >= F.lit(now).cast("timestamp"))


def active_iocs(state: DataFrame, now) -> DataFrame:
    """Indicators that match: ``expires_at`` strictly after ``now``."""
    return state.filter(F.col("expires_at") > F.lit(now).cast("timestamp"))


def replay_indicator_history(enriched: DataFrame, now: datetime | str) -> DataFrame:
    """The indicator table left by upserting every fetch in time order, then expiring.

    Equivalent to running :func:`upsert_iocs` and :func:`expire_iocs` once per
    distinct fetch time ``t`` (expiring at ``t``) and a final expiry at
    ``now``, but computed with one window over each ``ioc_id``'s sightings:
    a row is deleted between sightings ``t_k`` and ``t_k+1`` exactly when the
    last run before ``t_k+1`` comes after ``t_k``'s expiry, which starts a new
    episode with fresh attributes.  Runs are the distinct fetch times, a set
    bounded by the fetch schedule, not by data volume.
    """
    sightings = dedupe_batch(enriched, ("ioc_id", "fetch_timestamp")).withColumn(
        "_exp", _expiry(F.col("fetch_timestamp"), F.col("ttl_days"))
    )
    runs = sightings.select(F.col("fetch_timestamp").alias("_t_next")).distinct()
    everything = Window.partitionBy()
    runs = runs.withColumn("_prev_run", F.lag("_t_next").over(Window.orderBy("_t_next"))).withColumn(
        "_last_run", F.max("_t_next").over(everything)
    )
    w = Window.partitionBy("ioc_id").orderBy("fetch_timestamp")
    s = sightings.withColumn("_t_next", F.lead("fetch_timestamp").over(w)).join(
        runs.drop("_last_run"), "_t_next", "left"
    )
    s = s.withColumn("_break_after", F.coalesce(F.col("_prev_run") > F.col("_exp"), F.lit(False)))
    s = s.withColumn(
        "_episode",
        F.sum(F.coalesce(F.lag("_break_after").over(w), F.lit(False)).cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    s = s.withColumn("_last_episode", F.max("_episode").over(Window.partitionBy("ioc_id")))
    current = s.filter(F.col("_episode") == F.col("_last_episode"))
    first_in_episode = Window.partitionBy("ioc_id").orderBy("fetch_timestamp")
    current = current.withColumn("_rn", F.row_number().over(first_in_episode)).withColumn(
        "_last_seen", F.max("fetch_timestamp").over(Window.partitionBy("ioc_id"))
    )
    table = current.filter("_rn = 1").select(
        "ioc_id", "ioc_value", "feed_name", "is_network_range", "network_address", "prefix_length",
        "ip_version", "threat_category", "confidence_score", "dest_port", "malware_family",
        F.col("fetch_timestamp").alias("first_seen_at"),
        F.col("_last_seen").alias("last_seen_at"),
        "ttl_days",
        _expiry(F.col("_last_seen"), F.col("ttl_days")).alias("expires_at"),
    )
    # a row survives the runs after its last sighting only if none came after its expiry
    last_run = runs.select(F.col("_t_next").alias("last_seen_at"), "_last_run")
    table = table.join(last_run, "last_seen_at", "inner").filter(F.col("expires_at") >= F.col("_last_run"))
    return expire_iocs(table.drop("_last_run"), now)
