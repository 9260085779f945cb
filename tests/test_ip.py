import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.functions import ip
from tidewatch.operators import intel


def _canonical(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df = ip.with_network(df, "v", "n")
    df = df.select(
        "v", F.col("n_prefix").alias("p"), F.col("n_ver").alias("ver"),
        ip.mask_hi(F.col("n_ver"), F.col("n_hi"), F.col("n_prefix")).alias("hi"),
        ip.mask_lo(F.col("n_ver"), F.col("n_lo"), F.col("n_prefix")).alias("lo"),
    )
    df = ip.with_address_text(df, "ver", "hi", "lo", "net")
    return {r.v: (r.net, r.p) for r in df.collect()}


def _expected(v):
    s = v.strip()
    try:
        if "/" in s and not s.split("/", 1)[1].isdigit():
            raise ValueError
        n = ipaddress.ip_network(s, strict=False)
        return str(n.network_address), n.prefixlen
    except ValueError:
        return None, None


def test_documented_forms(spark):
    got = _canonical(spark, ["203.0.113.9/24", "2001:DB8:0:0::1", "1.2.3.256", "01.2.3.4", "::", "1::", "1:2:3:4:5:6:7:8::"])
    assert got["203.0.113.9/24"] == ("203.0.113.0", 24)
    assert got["2001:DB8:0:0::1"] == ("2001:db8::1", 128)
    assert got["1.2.3.256"] == (None, None)
    assert got["01.2.3.4"] == (None, None)
    assert got["::"] == ("::", 128)
    assert got["1::"] == ("1::", 128)
    assert got["1:2:3:4:5:6:7:8::"] == (None, None)


v4 = st.builds(lambda a, p: f"{ipaddress.IPv4Address(a)}/{p}", st.integers(0, 2**32 - 1), st.integers(0, 32))
v6 = st.builds(
    lambda groups, p, exploded: (
        (ipaddress.IPv6Address(sum(g << (16 * i) for i, g in enumerate(groups))).exploded if exploded
         else str(ipaddress.IPv6Address(sum(g << (16 * i) for i, g in enumerate(groups)))).upper()) + f"/{p}"
    ),
    st.lists(st.sampled_from([0, 0, 0, 1, 0xFFFF, 0xDB8, 0x2001]), min_size=8, max_size=8),
    st.integers(0, 128),
    st.booleans(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(v4, v6), min_size=20, max_size=60))
def test_matches_python_ipaddress(spark, values):
    got = _canonical(spark, values)
    for v in values:
        assert got[v] == _expected(v), v


def test_reserved_overlap_matches_ipaddress(spark):
    values = ["172.31.0.1", "172.32.0.1", "8.0.0.0/6", "10.1.2.3", "0.0.0.0/0", "100.64.0.1", "100.128.0.1",
              "fd00::1", "fe00::1", "::1", "::2", "2001:db8::/32", "169.254.1.1", "127.0.0.1", "192.168.1.0/24"]
    df = spark.createDataFrame([(v,) for v in values], "ioc_raw_value string")
    canon = intel.canonicalize_iocs(df)
    kept = {r.ioc_raw_value for r in intel.drop_reserved_iocs(canon).collect()}
    blocks = [ipaddress.ip_network(b) for b in intel.RESERVED_BLOCKS]
    for v in values:
        net = ipaddress.ip_network(v, strict=False)
        reserved = any(net.version == b.version and (net.subnet_of(b) or net.supernet_of(b)) for b in blocks)
        assert (v in kept) == (not reserved), v
