"""Routing addresses to the narrowest of many nested address ranges.

A range is written as its lowest address, a slash and the number of leading
bits its addresses share: ``10.20.0.0/15``.  Ranges of one length don't
overlap, so of each length only the last one that begins at or before an
address can hold it.  One pass over the ranges and addresses of a network, in
order, therefore finds the narrowest range of each address, and a network's
size bounds how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.logs import ADDRESS_SHAPE

NETWORK = 16  # leading bits that the addresses of a network share


def address_number(address: Column) -> Column:
    """The 32-bit number of a dotted address; NULL if it isn't four numbers from 0 to 255 without leading zeros."""
    number = F.aggregate(F.split(address, "\\."), F.lit(0).cast("long"), lambda high, octet: high * 256 + octet.cast("long"))
    return F.when(address.rlike(ADDRESS_SHAPE), number)


def address_text(number: Column) -> Column:
    """The dotted address of a 32-bit number."""
    return F.concat_ws(".", *[F.shiftright(number, 8 * (3 - k)).bitwiseAND(255).cast("string") for k in range(4)])


def lowest_address(number: Column, bits: Column) -> Column:
    """The lowest address number that shares the first `bits` bits with `number`."""
    return number - F.pmod(number, F.pow(F.lit(2), F.lit(32) - bits).cast("long"))


def narrowest_range(lines: DataFrame, ranges: DataFrame, address: str = "address", address_range: str = "address_range") -> DataFrame:
    """`lines` plus the range with the most bits that contains their address, NULL if there is none.

    Repeated ranges are harmless; invalid addresses are in no range.
    """
    number, bits = F.col("_number"), F.col("_bits")
    known = ranges.select(address_number(F.substring_index(address_range, "/", 1)).alias("_number"),
                          F.substring_index(address_range, "/", -1).cast("int").alias("_bits")).distinct() \
        .where(number == lowest_address(number, bits))
    # A range wider than a network is listed in every network that it covers.
    network = F.shiftright(number, 32 - NETWORK)
    networks = F.pow(F.lit(2), F.greatest(NETWORK - bits, F.lit(0))).cast("long")
    known = known.select(number, bits, F.explode(F.sequence(network, network + networks - 1)).alias("_network"))
    # Every address is looked up once, not every line.
    asked = lines.select(address_number(F.col(address)).alias("_number")).where(number.isNotNull()).distinct() \
        .select(number, F.lit(None).cast("int").alias("_bits"), network.alias("_network"))
    # Wide ranges come first, and a range before the addresses from its lowest on.
    so_far = Window.partitionBy("_network").orderBy(F.when(bits <= NETWORK, 0).otherwise(1), "_number", bits.isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wide = F.max(F.when(bits <= NETWORK, bits)).over(so_far)
    begun = {n: F.last(F.when(bits == n, number), ignorenulls=True).over(so_far) for n in range(NETWORK + 1, 33)}
    holding = known.union(asked.select(known.columns)).select("_number", "_bits", wide.alias("_wide"), *[c.alias(f"_begun_{n}") for n, c in begun.items()]) \
        .where(bits.isNull()) \
        .select("_number", F.coalesce(*[F.when(F.col(f"_begun_{n}") == lowest_address(number, F.lit(n)), n) for n in reversed(begun)], "_wide").alias("_bits"))
    found = holding.where(bits.isNotNull()).select(
        address_text(number).alias("_address"),
        F.concat_ws("/", address_text(lowest_address(number, bits)), bits.cast("string")).alias(address_range))
    return lines.join(found, F.col(address) == F.col("_address"), "left").drop("_address")
