"""IPv4 / IPv6 addresses and CIDR ranges as Spark column expressions.

Spark has no address type, so an address is kept as three numbers:
``ver`` (4 or 6) and the 128-bit value split into two longs ``hi`` and ``lo``
(IPv4 uses ``lo`` only).  Everything here is built from built-in functions,
so parsing stays inside whole-stage code generation and never calls Python.

Parsing is staged over several projections (``with_*`` functions) rather
than one nested expression: a parsed value is referenced many times, and a
column holding it keeps the expression tree small while Catalyst keeps the
stages in one generated function.

Accepted text follows Python's ``ipaddress`` rules for the common forms:
IPv4 is four decimal octets 0-255 without leading zeros; IPv6 is hex groups
of one to four digits with at most one ``::``.  Canonical IPv6 text is
lower case with the longest run (two or more) of zero groups compressed,
the first run winning ties (RFC 5952).
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
_HEXTET = r"^[0-9a-f]{1,4}$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, CR, LF)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")



_T = "__ip_"


def _emit(df: DataFrame, cols: dict[str, Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``cols`` through a one-row generator.

    Optimizer rules substitute a projected expression into every predicate
    and projection that reads it; over several dependent stages that copies
    each parse many times.  Columns produced by a generator are not
    substituted, so the parsed values are computed once per row and later
    filters stay small.
    """
    gen = F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return df.select("*", gen).drop(*drop)


def _v4_value(parts: Column) -> Column:
    return (
        F.get(parts, 0).cast("long") * F.lit(16777216)
        + F.get(parts, 1).cast("long") * F.lit(65536)
        + F.get(parts, 2).cast("long") * F.lit(256)
        + F.get(parts, 3).cast("long")
    )


def _pack(g: Column, start: int) -> Column:
    """Four 16-bit groups starting at ``start`` packed into one long."""
    out = None
    for i in range(4):
        part = F.shiftleft(F.conv(F.get(g, start + i), 16, 10).cast("long"), 48 - 16 * i)
        out = part if out is None else out.bitwiseOR(part)
    return out


def with_address(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``{out}_ver``, ``{out}_hi``, ``{out}_lo`` parsed from column ``text``.

    All three are null when the text is not a valid address.  Results are
    flat columns: a struct would be inlined into every field access.
    """
    t, s, halves, lg, rg, g, kind = (
        f"{_T}{n}" for n in ("t", "s", "halves", "lg", "rg", "g", "kind")
    )
    empty = F.array().cast("array<string>")
    df = df.withColumn(t, strip_ws(F.col(text)))
    # the IPv6 work runs only for text that has a colon
    df = df.withColumn(s, F.when(F.col(t).contains(":"), F.lower(F.col(t))))
    df = df.withColumn(halves, F.split(F.col(s), "::"))
    left, right = F.get(F.col(halves), 0), F.get(F.col(halves), 1)
    df = df.withColumn(lg, F.when(left == "", empty).otherwise(F.split(left, ":"))).withColumn(
        rg, F.when(right == "", empty).otherwise(F.split(right, ":"))
    )
    fill = F.lit(8) - F.size(F.col(lg)) - F.size(F.col(rg))
    n_double = F.size(F.col(halves)) - 1
    groups = F.when(n_double == 0, F.split(F.col(s), ":")).when(
        (n_double == 1) & (fill >= 1),
        F.concat(F.col(lg), F.array_repeat(F.lit("0"), F.greatest(fill, F.lit(0))), F.col(rg)),
    )
    df = df.withColumn(g, groups)
    v6_ok = (
        F.col(s).rlike(r"^[0-9a-f:]+$")
        & (F.size(F.col(g)) == 8)
        & F.forall(F.col(g), lambda x: x.rlike(_HEXTET))
    )
    is_v4 = F.col(t).rlike(IPV4_PATTERN)
    df = df.withColumn(kind, F.when(is_v4, 4).when(F.coalesce(v6_ok, F.lit(False)), 6))
    k = F.col(kind)
    return _emit(
        df,
        {
            f"{out}_ver": k,
            f"{out}_hi": F.when(k == 4, F.lit(0).cast("long")).when(k == 6, _pack(F.col(g), 0)),
            f"{out}_lo": F.when(k == 4, _v4_value(F.split(F.col(t), r"\."))).when(
                k == 6, _pack(F.col(g), 4)
            ),
        },
        (t, s, halves, lg, rg, g, kind),
    )


def with_network(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``{out}_ver, _hi, _lo, _prefix, _suffix`` from an address or ``address/n`` text.

    The address keeps its host bits (see :func:`mask_hi` / :func:`mask_lo`).
    All are null when the address or the prefix length is not valid;
    ``_suffix`` tells whether a ``/n`` was written.
    """
    t, at, suf, a, pre = (f"{_T}n{n}" for n in ("t", "at", "suf", "a", "pre"))
    df = df.withColumn(t, strip_ws(F.col(text)))
    has_suffix = F.col(t).contains("/")
    df = df.withColumn(at, F.when(has_suffix, F.substring_index(F.col(t), "/", 1)).otherwise(F.col(t)))
    df = df.withColumn(suf, F.when(has_suffix, F.substring(F.col(t), F.instr(F.col(t), "/") + 1, 1000)))
    df = with_address(df, at, a)
    ver = F.col(f"{a}_ver")
    max_len = F.when(ver == 4, F.lit(32)).otherwise(F.lit(128))
    df = df.withColumn(
        pre,
        F.when(ver.isNull(), F.lit(None).cast("int"))
        .when(~has_suffix, max_len)
        .when(F.col(suf).rlike(r"^[0-9]{1,3}$") & (F.col(suf).try_cast("int") <= max_len), F.col(suf).try_cast("int")),
    )
    ok = F.col(pre).isNotNull()
    return _emit(
        df,
        {
            f"{out}_ver": F.when(ok, ver),
            f"{out}_hi": F.when(ok, F.col(f"{a}_hi")),
            f"{out}_lo": F.when(ok, F.col(f"{a}_lo")),
            f"{out}_prefix": F.col(pre),
            f"{out}_suffix": F.when(ok, has_suffix),
        },
        (t, at, suf, pre, f"{a}_ver", f"{a}_hi", f"{a}_lo"),
    )


def _clear_low_bits(x: Column, k: Column) -> Column:
    """``x`` with its ``k`` low bits cleared, 0 <= k <= 64 (Java shifts wrap at 64)."""
    return F.when(k >= 64, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.call_function("shiftright", x, k), k)
    )


def mask_hi(ver: Column, hi: Column, prefix: Column) -> Column:
    """High 64 bits of an address with every bit after ``prefix`` cleared (plain column refs)."""
    v6_hi = F.when(prefix >= 64, hi).otherwise(_clear_low_bits(hi, F.lit(64) - prefix))
    return F.when(ver == 4, F.lit(0).cast("long")).otherwise(v6_hi)


def mask_lo(ver: Column, lo: Column, prefix: Column) -> Column:
    """Low 64 bits of an address with every bit after ``prefix`` cleared (plain column refs)."""
    v4_lo = _clear_low_bits(lo, F.lit(32) - prefix)
    v6_lo = F.when(prefix <= 64, F.lit(0).cast("long")).otherwise(
        _clear_low_bits(lo, F.lit(128) - prefix)
    )
    return F.when(ver == 4, v4_lo).otherwise(v6_lo)


def with_address_text(df: DataFrame, ver: str, hi: str, lo: str, out: str) -> DataFrame:
    """Add ``out``, the canonical text of the address in columns (ver, hi, lo)."""
    groups, hexs, run = (f"{_T}x{n}" for n in ("groups", "hexs", "run"))
    h, l_ = F.col(hi), F.col(lo)
    df = df.withColumn(
        groups,
        F.when(
            F.col(ver) == 6,
            F.array(
                *[F.shiftright(h, s).bitwiseAND(65535).cast("int") for s in (48, 32, 16, 0)],
                *[F.shiftright(l_, s).bitwiseAND(65535).cast("int") for s in (48, 32, 16, 0)],
            ),
        ),
    )
    df = df.withColumn(hexs, F.transform(F.col(groups), lambda x: F.lower(F.hex(x))))
    init = F.struct(
        F.lit(0).alias("cs"), F.lit(0).alias("cl"), F.lit(0).alias("bs"), F.lit(0).alias("bl")
    )

    def step(acc: Column, i: Column) -> Column:
        zero = F.get(F.col(groups), i) == 0
        cs = F.when(zero & (acc["cl"] == 0), i).otherwise(acc["cs"])
        cl = F.when(zero, acc["cl"] + 1).otherwise(F.lit(0))
        better = cl > acc["bl"]
        return F.struct(
            cs.alias("cs"),
            cl.alias("cl"),
            F.when(better, cs).otherwise(acc["bs"]).alias("bs"),
            F.when(better, cl).otherwise(acc["bl"]).alias("bl"),
        )

    # longest zero run encoded as start * 16 + length in one integer column
    df = df.withColumn(
        run,
        F.aggregate(
            F.sequence(F.lit(0), F.lit(7)), init, step, lambda acc: acc["bs"] * 16 + acc["bl"]
        ),
    )
    bs, bl = (F.col(run) / 16).cast("int"), F.col(run) % 16
    head = F.array_join(F.slice(F.col(hexs), 1, bs), ":")
    tail = F.array_join(F.slice(F.col(hexs), bs + bl + 1, F.lit(8) - bs - bl), ":")
    v6 = F.when(bl >= 2, F.concat(head, F.lit("::"), tail)).otherwise(F.array_join(F.col(hexs), ":"))
    v4 = F.concat_ws(".", *[F.shiftright(l_, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])
    return _emit(df, {out: F.when(F.col(ver) == 4, v4).when(F.col(ver) == 6, v6)}, (groups, hexs, run))


def _literal_block(block: str) -> tuple[int, int, int, int]:
    net = ipaddress.ip_network(block)
    value = int(net.network_address)
    hi, lo = value >> 64, value & ((1 << 64) - 1)
    return net.version, _signed64(hi), _signed64(lo), net.prefixlen


def _signed64(x: int) -> int:
    return x - (1 << 64) if x >= (1 << 63) else x


def overlaps(ver: Column, hi: Column, lo: Column, prefix: Column, block: str) -> Column:
    """True when the range (ver, hi, lo)/prefix overlaps the literal CIDR ``block``.

    Two ranges overlap exactly when one contains the other, that is when they
    agree on the bits of the shorter prefix.  Ranges of different versions
    never overlap.
    """
    b_ver, b_hi, b_lo, b_prefix = _literal_block(block)
    shorter = F.least(prefix, F.lit(b_prefix))
    bh, bl = F.lit(b_hi).cast("long"), F.lit(b_lo).cast("long")
    return (
        (ver == b_ver)
        & (mask_hi(ver, hi, shorter) == mask_hi(F.lit(b_ver), bh, shorter))
        & (mask_lo(ver, lo, shorter) == mask_lo(F.lit(b_ver), bl, shorter))
    )
