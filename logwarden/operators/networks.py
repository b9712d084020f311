"""Matching addresses against a watch list of IPv4 and IPv6 networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.session import stage

#: Dotted IPv4 addresses without leading zeros.
IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(?!$)|$)){4}$"
GROUPS = r"^([0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4})*)?$"


def _bits(numbers: Column, width: int) -> Column:
    """Numbers in hexadecimal text as one text of zeros and ones."""
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.conv(n, 16, 2), width, "0")), "")


def address_bits(address: Column) -> Column:
    """An address as 32 or 128 zeros and ones; null when it is not an IPv4 or IPv6 address.

    IPv6 may leave out one run of zeros (``::``) and end in a dotted IPv4 address.
    """
    def octets(text: Column) -> Column:
        return F.transform(F.split(text, r"\."), lambda n: F.conv(n, 10, 16))

    dotted = F.substring_index(address, ":", -1)
    pair = octets(dotted)
    as_groups = F.concat(F.substring(address, F.lit(1), F.length(address) - F.length(dotted)),
                         F.concat(pair[0], F.lpad(pair[1], 2, "0")), F.lit(":"), F.concat(pair[2], F.lpad(pair[3], 2, "0")))
    text = F.when(address.contains(".") & dotted.rlike(IPV4), as_groups).otherwise(address)
    sides = F.split(text, "::", 2)
    groups = F.transform(sides, lambda side: F.filter(F.split(side, ":"), lambda g: g != ""))
    before, after = F.get(groups, F.lit(0)), F.coalesce(F.get(groups, F.lit(1)), F.array().cast("array<string>"))
    missing = 8 - F.size(before) - F.size(after)
    good = F.forall(sides, lambda side: side.rlike(GROUPS)) & F.when(F.size(sides) == 2, missing >= 1).otherwise(missing == 0)
    whole = F.concat(before, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), after)
    return F.when(address.rlike(IPV4), _bits(octets(address), 8)) \
        .when(address.contains(":") & good, _bits(whole, 16))


def networks(ranges: DataFrame) -> DataFrame:
    """The readable networks of a watch list, each once: ``prefix, bits, range``.

    ``prefix`` holds the fixed bits and ``bits`` the length of the whole address.  Of
    equal networks the one with the smallest ``range_id`` stays.
    """
    parts = F.regexp_extract_all(F.regexp_replace("cidr", r"^\s+|\s+$", ""), F.lit(r"^([^/\s]+)(?:/([0-9]{1,3}))?$"), F.lit(0))
    text = F.get(parts, F.lit(0))
    read = ranges.select("range_id", "cidr", "kind", address_bits(F.substring_index(text, "/", 1)).alias("address"),
                         F.when(text.contains("/"), F.substring_index(text, "/", -1).cast("int")).alias("length"))
    fixed = F.coalesce("length", F.length("address"))
    return read.where(fixed <= F.length("address")) \
        .groupBy(F.substring("address", F.lit(1), fixed).alias("prefix"), F.length("address").alias("bits")) \
        .agg(F.min_by(F.struct("range_id", "cidr", "kind"), "range_id").alias("range"))


def watchlist_contacts(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Login attempts and connections whose address lies in a watched network, the longest prefix winning.

    Few of the addresses in the events differ.  Each different one is looked up
    once, with its first bits at every prefix length that the list has, by plain
    equality; then the events are joined with the addresses that were found.
    """
    remote = F.translate(F.regexp_extract("remote_address", r"(?s)^(.*):", 1), "[]", "")
    address = F.when(F.col("type").isin("auth_failure", "auth_success"), F.col("source_ip")) \
        .when(F.col("type") == "network_connection", remote)
    seen = events.withColumn("address", address).where("address is not null")
    listed = stage(networks(ranges), "networks")
    # At most one length for each bit of an address.
    lengths = sorted(r[0] for r in listed.select(F.length("prefix")).distinct().collect())
    candidates = seen.select("address").distinct().withColumn("all", address_bits(F.col("address"))) \
        .where("all is not null").withColumn("bits", F.length("all")) \
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))).where("length <= bits") \
        .withColumn("prefix", F.substring("all", F.lit(1), F.col("length")))
    found = candidates.join(listed, ["prefix", "bits"]).groupBy("address").agg(F.max_by("range", "length").alias("range"))
    return seen.join(found, "address") \
        .select("partition", "offset", "type", "agent_ip", "event_time", "address", "range.range_id", "range.cidr", "range.kind")
