"""A table of bits that tells which rows may have a partner, so that a join shuffles few of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1,024 rows of 4 kB: the table never takes more than 4 MB, whatever it is made from.
_BITS = 2**25
_ROW = 2**15


def with_partner_flag(rows: DataFrame, key: Column, partners: DataFrame, partner_key: Column, flag: str) -> DataFrame:
    """`rows` with a column `flag` that is false only where no partner has the row's key.

    Keys are 64-bit hashes. Every row with a partner is flagged, and so are a few others: a share
    of at most (number of partners) / 2^25. An exact join of the flagged rows has to follow.
    """
    place = lambda of: F.pmod(of, F.lit(_BITS))
    bits = partners.select(place(partner_key).alias("place")).groupBy(F.expr(f"place div {_ROW}").alias("partner row"))
    bits = bits.agg(F.bitmap_construct_agg(F.expr(f"place % {_ROW}")).alias("partner bits"))
    joined = rows.join(F.broadcast(bits), F.floor(place(key) / _ROW) == F.col("partner row"), "left")
    bit = place(key) % _ROW
    byte = F.conv(F.hex(F.substring("partner bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return joined.withColumn(flag, found).drop("partner row", "partner bits")
