"""Numeric operations on IPv4 addresses and CIDR blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def ipv4_to_long(ip: Column) -> Column:
    """Convert a dotted IPv4 address to its 32-bit value; null for IPv6, hostnames and octets above 255."""
    octets = F.split(ip, r"\.")
    ip_long = sum(octets[i].cast("long") * 256 ** (3 - i) for i in range(4))
    return F.when(ip.rlike(rf"^{_IPV4_PATTERN}\z"), ip_long)


def mask_address(address: Column, prefix_length: Column) -> Column:
    """Clear the host bits of ``address``, keeping the first ``prefix_length`` bits."""
    host_bits = ADDRESS_BITS - prefix_length
    return F.call_function(
        "shiftleft", F.call_function("shiftright", address, host_bits), host_bits
    )


def parse_prefix_length(cidr: Column) -> Column:
    """The length of a block like ``10.30.16.0/20``; null if the block is malformed."""
    is_valid_cidr = cidr.rlike(rf"^{_IPV4_PATTERN}/(?:3[0-2]|[0-2]?[0-9])\z")
    return F.when(is_valid_cidr, F.substring_index(cidr, "/", -1).cast("int"))


def parse_network_address(cidr: Column) -> Column:
    """Return the network address of a CIDR block, ignoring any host bits, or null if it is malformed."""
    return mask_address(
        ipv4_to_long(F.substring_index(cidr, "/", 1)), parse_prefix_length(cidr)
    )


def format_cidr(network: Column, prefix_length: Column) -> Column:
    """A network number and prefix length written like ``10.30.16.0/20``."""
    octets = [F.shiftright(network, shift).bitwiseAND(255) for shift in (24, 16, 8, 0)]
    return F.format_string("%d.%d.%d.%d/%d", *octets, prefix_length)
