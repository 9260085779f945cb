"""Configuration history and the EC2 inventory derived from it.

The change log is append-only; current state is the newest row per resource,
taken with ``max_by`` so the work is an aggregation with map-side combine (a
resource with very many versions does not pin one task to a sort).
Nested configuration objects may arrive as objects or as escaped JSON text;
reading them as text first and parsing that text again handles both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order import as_of, with_previous
from ..functions.time import iso_ts

INSTANCE = "AWS::EC2::Instance"
NETWORK_INTERFACE = "AWS::EC2::NetworkInterface"
VOLUME = "AWS::EC2::Volume"
SECURITY_GROUP = "AWS::EC2::SecurityGroup"
SUBNET = "AWS::EC2::Subnet"
VPC = "AWS::EC2::VPC"

CHANGE_TYPES = {
    "ResourceDiscovered": "INSERT",
    "OK": "UPDATE",
    "ResourceDeleted": "DELETE",
    "ResourceNotRecorded": "NOT_RECORDED",
}

CHANGE_COLUMNS = [
    "resource_type", "resource_id", "aws_account_id", "aws_region", "availability_zone",
    "capture_time", "status", "change_type", "config_state_id", "configuration", "tags",
    "relationships", "resource_creation_time", "_source_file",
]

RELATIONSHIP_SHAPE = "array<struct<resourceType: string, resourceId: string, resourceName: string, name: string>>"

INSTANCE_SHAPE = (
    "struct<instanceType: string, imageId: string, keyName: string, state: string, "
    "launchTime: string, platform: string, architecture: string, rootDeviceType: string, "
    "rootDeviceName: string, privateDnsName: string, privateIpAddress: string, "
    "publicDnsName: string, publicIpAddress: string, vpcId: string, subnetId: string, "
    "iamInstanceProfile: string>"
)


def land_raw(deliveries: DataFrame) -> DataFrame:
    """Delivery records unchanged plus provenance (``_source_file``, ``_ingested_at``)."""
    return deliveries.withColumn("_source_file", F.col("source_file")).withColumn(
        "_ingested_at", F.col("landed_at")
    )


def config_changes(landed: DataFrame) -> DataFrame:
    """One change row per configuration item, with a change type by item status.

    Configuration and tags stay JSON text exactly as delivered;
    relationships become a JSON array that keeps null fields.
    """
    items = landed.select(F.col("_source_file"), F.explode("configurationItems").alias("ci"))
    status = F.col("ci.configurationItemStatus")
    change = F.lit("UNKNOWN")
    for s, c in reversed(list(CHANGE_TYPES.items())):
        change = F.when(status == s, c).otherwise(change)
    return items.select(
        F.col("ci.resourceType").alias("resource_type"),
        F.col("ci.resourceId").alias("resource_id"),
        F.col("ci.awsAccountId").alias("aws_account_id"),
        F.col("ci.awsRegion").alias("aws_region"),
        F.col("ci.availabilityZone").alias("availability_zone"),
        iso_ts(F.col("ci.configurationItemCaptureTime")).alias("capture_time"),
        status.alias("status"),
        change.alias("change_type"),
        F.col("ci.configurationStateId").alias("config_state_id"),
        F.col("ci.configuration").alias("configuration"),
        F.col("ci.tags").alias("tags"),
        F.when(
            F.col("ci.relationships").isNotNull(),
            F.to_json(F.col("ci.relationships"), {"ignoreNullFields": "false"}),
        ).alias("relationships"),
        iso_ts(F.col("ci.resourceCreationTime")).alias("resource_creation_time"),
        "_source_file",
        F.col("ci.ARN").alias("arn"),
        F.col("ci.resourceName").alias("resource_name"),
        F.col("ci.configurationItemVersion").alias("config_item_version"),
    )


def latest_resource_state(changes: DataFrame) -> DataFrame:
    """Newest change per (account, type, id): greatest capture time, then the
    numerically greatest state id.  Deleted resources stay."""
    keys = ["aws_account_id", "resource_type", "resource_id"]
    rest = [c for c in changes.columns if c not in keys]
    order = F.struct(F.col("capture_time"), F.col("config_state_id").try_cast("long"), F.col("config_state_id"))
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in rest])


def _fields(configuration: Column) -> Column:
    """Top-level fields as a map to JSON text with sorted keys; nulls are left out.

    A string that holds a JSON object counts as that object.
    """

    def text(_: Column, value: Column) -> Column:
        inner = F.try_variant_get(value, "$", "string")
        as_object = F.when(F.ltrim(inner).startswith("{"), F.try_parse_json(inner))
        return F.to_json(F.coalesce(as_object, value))

    fields = F.try_variant_get(F.try_parse_json(configuration), "$", "map<string,variant>")
    present = F.map_filter(fields, lambda _, value: value.isNotNull() & ~F.is_variant_null(value))
    return F.coalesce(F.transform_values(present, text), F.create_map().cast("map<string,string>"))


def config_field_changes(changes: DataFrame) -> DataFrame:
    """Fields of ``configuration`` that differ between successive states of a resource.

    States follow each other by capture time, then state id; one delivered
    again counts once.  The first state of a resource has nothing to differ from.
    """
    resource = ["aws_account_id", "resource_type", "resource_id"]
    states = changes.groupBy(*resource, "capture_time", "config_state_id").agg(
        F.max("configuration").alias("configuration")
    )
    compared = with_previous(
        states, resource,
        F.struct("capture_time", F.col("config_state_id").try_cast("long"), "config_state_id"),
        F.date_trunc("day", F.col("capture_time")), F.struct("configuration"), "before",
    ).filter(F.col("before").isNotNull() & ~F.col("configuration").eqNullSafe(F.col("before.configuration")))
    fields = compared.select(
        *resource, "capture_time", "config_state_id",
        _fields(F.col("before.configuration")).alias("_old"), _fields(F.col("configuration")).alias("_new"),
    )
    names = F.array_union(F.map_keys("_old"), F.map_keys("_new"))
    old, new = F.col("_old")[F.col("field")], F.col("_new")[F.col("field")]
    return fields.withColumn("field", F.explode(names)).filter(~old.eqNullSafe(new)).select(
        *resource, "capture_time", "config_state_id", "field",
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
        old.alias("old_value"), new.alias("new_value"),
    )


def _nested(text: Column, field: str) -> Column:
    """``field`` of a nested object given as JSON text (object or escaped string alike)."""
    return F.get_json_object(text, f"$.{field}")


def instance_attributes(latest: DataFrame) -> DataFrame:
    """Instance fields from each current EC2 instance configuration (null when deleted)."""
    inst = latest.filter(F.col("resource_type") == INSTANCE)
    c = F.from_json(F.col("configuration"), INSTANCE_SHAPE)
    staged = inst.select("*", c.alias("_c"))
    return staged.select(
        "aws_account_id",
        F.col("resource_id").alias("instance_id"),
        F.col("_c.instanceType").alias("instance_type"),
        F.col("_c.imageId").alias("image_id"),
        F.col("_c.keyName").alias("key_name"),
        _nested(F.col("_c.state"), "name").alias("state"),
        iso_ts(F.col("_c.launchTime")).alias("launch_time"),
        F.col("_c.platform").alias("platform"),
        F.col("_c.architecture").alias("architecture"),
        F.col("_c.rootDeviceType").alias("root_device_type"),
        F.col("_c.rootDeviceName").alias("root_device_name"),
        F.col("_c.privateDnsName").alias("private_dns_name"),
        F.col("_c.privateIpAddress").alias("private_ip"),
        F.col("_c.publicDnsName").alias("public_dns_name"),
        F.col("_c.publicIpAddress").alias("public_ip"),
        F.col("_c.vpcId").alias("vpc_id"),
        F.col("_c.subnetId").alias("subnet_id"),
        _nested(F.col("_c.iamInstanceProfile"), "arn").alias("iam_instance_profile_arn"),
    )


ASSET_FIELDS = ["instance_type", "state", "private_ip", "public_ip", "subnet_id", "vpc_id"]


def assets_at(events: DataFrame, changes: DataFrame, at: str) -> DataFrame:
    """``events(account_id, instance_uid, ...)`` with the instance as it was configured at the time ``at``.

    The state is the last one recorded by then; of several at that time, the one with the numerically greatest
    id.  Without any, the added columns are null.  Late and repeated deliveries make no difference.
    """
    c, rest = F.from_json(F.col("configuration"), INSTANCE_SHAPE), ["change_type", "config_state_id"]
    groups = F.filter(F.from_json(F.col("relationships"), RELATIONSHIP_SHAPE), lambda r: (r["resourceType"] == SECURITY_GROUP) & r["resourceId"].isNotNull())
    ids = F.coalesce(F.array_sort(F.array_distinct(F.transform(groups, lambda r: r["resourceId"]))), F.array().cast("array<string>"))
    states = changes.where(F.col("resource_type") == INSTANCE).select("*", c.alias("_c")).select(
        F.col("aws_account_id").alias("account_id"), F.col("resource_id").alias("instance_uid"), F.col("capture_time").alias(at), *rest,
        F.col("_c.instanceType").alias("instance_type"), _nested(F.col("_c.state"), "name").alias("state"),
        F.col("_c.privateIpAddress").alias("private_ip"), F.col("_c.publicIpAddress").alias("public_ip"),
        F.col("_c.subnetId").alias("subnet_id"), F.col("_c.vpcId").alias("vpc_id"), ids.alias("security_group_ids"),
    )
    added = F.struct(F.col(at).alias("state_time"), *rest, *ASSET_FIELDS, "security_group_ids")
    newest = F.struct(F.col("config_state_id").try_cast("decimal(38,0)"), "config_state_id")
    return as_of(events, states, ["account_id", "instance_uid"], at, added, "_asset", tie=newest).select(*events.columns, "_asset.*")


def resource_relationships(latest: DataFrame) -> DataFrame:
    """One row per related resource of each current instance."""
    inst = latest.filter(F.col("resource_type") == INSTANCE)
    rel = F.explode(F.from_json(F.col("relationships"), RELATIONSHIP_SHAPE))
    return inst.select("aws_account_id", F.col("resource_id").alias("instance_id"), rel.alias("r")).select(
        "aws_account_id",
        "instance_id",
        F.col("r.resourceType").alias("related_type"),
        F.col("r.resourceId").alias("related_id"),
        F.col("r.name").alias("relation"),
    )


def attached_resources(links: DataFrame, latest: DataFrame) -> DataFrame:
    """Per instance: interfaces, volumes and security groups with current attributes.

    Relations are matched to the related resource's current state in the
    same account; relations without a state row are skipped.
    """
    kinds = [NETWORK_INTERFACE, VOLUME, SECURITY_GROUP]
    rel = links.filter(F.col("related_type").isin(kinds)).select(
        "aws_account_id", "instance_id", "related_type", "related_id"
    ).distinct()
    state = latest.filter(F.col("resource_type").isin(kinds)).select(
        "aws_account_id",
        F.col("resource_type").alias("related_type"),
        F.col("resource_id").alias("related_id"),
        F.get_json_object("configuration", "$.privateIpAddress").alias("_ip"),
        F.get_json_object("configuration", "$.size").try_cast("long").alias("_size"),
        F.get_json_object("configuration", "$.groupName").alias("_group"),
    )
    j = rel.join(state, ["aws_account_id", "related_type", "related_id"], "inner")
    t = F.col("related_type")

    def ids(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(t == kind, F.col("related_id"))))

    return j.groupBy("aws_account_id", "instance_id").agg(
        ids(NETWORK_INTERFACE).alias("eni_ids"),
        F.array_sort(F.collect_list(F.when(t == NETWORK_INTERFACE, F.col("_ip")))).alias("eni_private_ips"),
        ids(VOLUME).alias("volume_ids"),
        F.sum(F.when(t == VOLUME, F.col("_size"))).alias("volume_gib"),
        ids(SECURITY_GROUP).alias("security_group_ids"),
        F.array_sort(F.collect_list(F.when(t == SECURITY_GROUP, F.col("_group")))).alias("security_group_names"),
    )


INVENTORY_COLUMNS = [
    "aws_account_id", "instance_id", "instance_type", "state", "private_ip", "public_ip",
    "subnet_id", "subnet_cidr", "vpc_id", "vpc_cidr", "name_tag", "eni_ids", "volume_ids",
    "security_group_ids", "last_change_type", "last_capture_time",
]


def build_inventory(latest: DataFrame) -> DataFrame:
    """Current instances with attributes, attachment arrays (never null), subnet
    and VPC CIDRs, Name tag and last change.  Extra columns (tags, DNS name,
    region, zone, group names) ride along for the views built on it."""
    attrs = instance_attributes(latest)
    attached = attached_resources(resource_relationships(latest), latest)
    inst_state = latest.filter(F.col("resource_type") == INSTANCE).select(
        "aws_account_id",
        F.col("resource_id").alias("instance_id"),
        F.col("change_type").alias("last_change_type"),
        F.col("capture_time").alias("last_capture_time"),
        F.from_json(F.col("tags"), "map<string,string>").alias("tags"),
        "aws_region",
        "availability_zone",
    )

    def cidr(kind: str, key: str) -> DataFrame:
        return latest.filter(F.col("resource_type") == kind).select(
            "aws_account_id",
            F.col("resource_id").alias(key),
            F.get_json_object("configuration", "$.cidrBlock").alias(f"{key.split('_')[0]}_cidr"),
        )

    empty = F.array().cast("array<string>")
    inv = (
        attrs.join(inst_state, ["aws_account_id", "instance_id"], "left")
        .join(attached, ["aws_account_id", "instance_id"], "left")
        .join(cidr(SUBNET, "subnet_id"), ["aws_account_id", "subnet_id"], "left")
        .join(cidr(VPC, "vpc_id"), ["aws_account_id", "vpc_id"], "left")
    )
    return inv.select(
        "aws_account_id", "instance_id", "instance_type", "state", "private_ip", "public_ip",
        "subnet_id", "subnet_cidr", "vpc_id", "vpc_cidr",
        F.coalesce(F.element_at(F.col("tags"), "Name"), F.lit("")).alias("name_tag"),
        F.coalesce("eni_ids", empty).alias("eni_ids"),
        F.coalesce("volume_ids", empty).alias("volume_ids"),
        F.coalesce("security_group_ids", empty).alias("security_group_ids"),
        "last_change_type", "last_capture_time",
        F.coalesce("security_group_names", empty).alias("security_group_names"),
        F.coalesce("tags", F.create_map().cast("map<string,string>")).alias("tags"),
        "private_dns_name", "aws_region", "availability_zone",
    )


def upsert_inventory(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch: an instance is replaced only by a strictly newer capture;
    equal times keep the existing row; new instances are inserted."""
    keys = ["aws_account_id", "instance_id"]
    both = state.withColumn("_existing", F.lit(1)).unionByName(batch.withColumn("_existing", F.lit(0)))
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("last_capture_time"), F.desc("_existing"))
    return both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_existing")


def describe_instances(inventory: DataFrame) -> DataFrame:
    """Instance list for investigators, ordered by name then instance id."""
    return inventory.select(
        "instance_id", "aws_account_id", F.col("name_tag").alias("name"), "state", "instance_type",
        "private_ip", "public_ip", "tags", "security_group_names",
    ).orderBy("name", "instance_id")


def ip_host_labels(inventory: DataFrame) -> DataFrame:
    """Short host label per instance address; the newest capture wins a shared address."""
    label = F.coalesce(
        F.when(F.col("private_dns_name") != "", F.substring_index(F.col("private_dns_name"), ".", 1)),
        F.col("private_ip"),
    )
    addrs = inventory.select(
        "instance_id", "last_capture_time", label.alias("label"),
        F.explode(F.array("private_ip", "public_ip")).alias("ip"),
    ).filter((F.col("ip").isNotNull()) & (F.col("ip") != ""))
    w = Window.partitionBy("ip").orderBy(F.desc_nulls_last("last_capture_time"), F.asc("instance_id"))
    return addrs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("ip", "label", "instance_id")


def change_profile(changes: DataFrame) -> DataFrame:
    """Change counts by change type, by resource type and by account (one grouping-sets pass)."""
    g = changes.groupingSets(
        [["change_type"], ["resource_type"], ["aws_account_id"]], "change_type", "resource_type", "aws_account_id"
    ).agg(F.count(F.lit(1)).alias("changes"), F.grouping_id().alias("_gid"))
    return _label_sets(g, ["change_type", "resource_type", "aws_account_id"],
                       ["change_type", "resource_type", "account"]).select("dimension", "value", "changes")


def _label_sets(g: DataFrame, cols: list[str], names: list[str]) -> DataFrame:
    """Name the dimension of each grouping-set row from its grouping id."""
    n = len(cols)
    dim = None
    val = None
    for i, (c, name) in enumerate(zip(cols, names)):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        dim = F.when(cond, F.lit(name)) if dim is None else dim.when(cond, F.lit(name))
        val = F.when(cond, F.col(c).cast("string")) if val is None else val.when(cond, F.col(c).cast("string"))
    return g.select("*", dim.alias("dimension"), val.alias("value"))


def inventory_profile(inventory: DataFrame) -> DataFrame:
    """Instance and attachment counts by account, state, type, region and zone."""
    cols = ["aws_account_id", "state", "instance_type", "aws_region", "availability_zone"]
    names = ["account", "state", "instance_type", "region", "zone"]
    att = F.size("eni_ids") + F.size("volume_ids") + F.size("security_group_ids")
    g = inventory.withColumn("_att", att).groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias("instances"), F.sum("_att").cast("long").alias("attachments"),
        F.grouping_id().alias("_gid"),
    )
    return _label_sets(g, cols, names).select("dimension", "value", "instances", "attachments")
