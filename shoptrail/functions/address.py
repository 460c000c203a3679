"""IPv4 address and CIDR network expressions.

An address is valid only when it is exactly four groups of ASCII decimal
digits separated by dots, each group 0 to 255. Leading zeros are allowed and
read as decimal, so ``010.001.002.003`` and ``10.1.2.3`` are the same number.
Anything else (spaces, carriage returns, signs, IPv6, three or five groups)
maps to NULL. ``\\z`` anchors the pattern at the very end of the text: Java's
``$`` would also accept a trailing line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions._util import as_col

IPV4_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"
CIDR_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]{1,2}\z"


def _octets(text: Column) -> list[Column]:
    parts = F.split(text, r"\.")
    return [F.get(parts, i).try_cast("bigint") for i in range(4)]


def valid_ipv4(c: Column | str) -> Column:
    """True when the text is four dotted decimal octets 0-255."""
    text = as_col(c)
    octets = _octets(text)
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    return F.coalesce(text.rlike(IPV4_PATTERN) & in_range, F.lit(False))


def ip_to_number(c: Column | str) -> Column:
    """Dotted IPv4 text to its 32-bit number as a bigint; NULL when invalid."""
    text = as_col(c)
    a, b, cc, d = _octets(text)
    number = a * 16777216 + b * 65536 + cc * 256 + d
    return F.when(valid_ipv4(text), number).cast("bigint")


def network_address(c: Column | str) -> Column:
    """The address part of ``a.b.c.d/p`` as a number, host bits still set."""
    text = as_col(c)
    return F.when(text.rlike(CIDR_PATTERN), ip_to_number(F.split_part(text, F.lit("/"), F.lit(1))))


def network_prefix(c: Column | str) -> Column:
    """The prefix length ``p`` of ``a.b.c.d/p``; NULL unless it is 0 to 32."""
    text = as_col(c)
    p = F.split_part(text, F.lit("/"), F.lit(2)).try_cast("int")
    return F.when(text.rlike(CIDR_PATTERN) & (p <= 32), p)


def shift_left(c: Column, bits: Column | int) -> Column:
    """``c << bits`` where ``bits`` may be a column."""
    return F.call_function("shiftleft", c, bits if isinstance(bits, Column) else F.lit(bits))


def shift_right(c: Column, bits: Column | int) -> Column:
    """``c >> bits`` where ``bits`` may be a column."""
    return F.call_function("shiftright", c, bits if isinstance(bits, Column) else F.lit(bits))


def block_size(prefix: Column) -> Column:
    """Number of addresses in a ``/prefix`` block, as a bigint."""
    return shift_left(F.lit(1).cast("bigint"), 32 - prefix)


def network_start(c: Column | str) -> Column:
    """First address of the block: the network number with host bits cleared."""
    host_bits = 32 - network_prefix(c)
    return shift_left(shift_right(network_address(c), host_bits), host_bits)


def network_end(c: Column | str) -> Column:
    """Last address of the block, inclusive."""
    return network_start(c) + block_size(network_prefix(c)) - 1


def parse_network(c: Column | str) -> Column:
    """``a.b.c.d/p`` as ``struct<ip_start, ip_end, prefix>``; NULL when malformed.

    One split feeds every field, and the start clears the host bits, so
    ``10.1.2.3/24`` covers ``10.1.2.0`` to ``10.1.2.255``.
    """
    text = as_col(c)
    parts = F.split(text, r"[./]")
    a, b, cc, d, p = (F.get(parts, i).try_cast("bigint") for i in range(5))
    ok = text.rlike(CIDR_PATTERN) & (a <= 255) & (b <= 255) & (cc <= 255) & (d <= 255) & (p <= 32)
    number = a * 16777216 + b * 65536 + cc * 256 + d
    size = shift_left(F.lit(1).cast("bigint"), (32 - p).cast("int"))
    start = number - F.pmod(number, size)
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(start.alias("ip_start"), (start + size - 1).alias("ip_end"), p.cast("int").alias("prefix")),
    )


def number_to_ip(c: Column | str) -> Column:
    """32-bit number to dotted text without leading zeros."""
    n = as_col(c).cast("bigint")
    return F.concat_ws(
        ".",
        F.shiftright(n, 24) % 256,
        F.shiftright(n, 16) % 256,
        F.shiftright(n, 8) % 256,
        n % 256,
    )
