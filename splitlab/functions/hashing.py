"""Deterministic bucketing of users into experiment variants.

Two hashes are offered, both as plain Spark SQL expressions (no Python in the tasks):
* MurmurHash3 x86 32-bit, seed 0, read unsigned -- the canonical bucketing. Spark's built-in ``hash()`` is a
  Murmur3 variant with seed 42 and a different tail rule, so the function is spelled out here over the UTF-8
  bytes: 4-byte little-endian blocks folded with ``aggregate``, the tail, and the final mix. Values are kept
  as non-negative longs below 2^32; 32-bit products are formed from 16-bit halves so that no intermediate
  leaves the long range (ANSI arithmetic stays exact).
* The first 32 bits of MD5, read unsigned -- computable with built-in SQL in any store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import let

BUCKETS = 10000

# MurmurHash3 x86-32 constants: block multipliers, block mixing addend, and finalisation multipliers.
C1, C2 = 0xCC9E2D51, 0x1B873593
BLOCK_ADD = 0xE6546B64
FMIX1, FMIX2 = 0x85EBCA6B, 0xC2B2AE35
MASK32 = 0xFFFFFFFF


def _mul32(a: Column, c: int) -> Column:
    """(a * c) mod 2^32 for 0 <= a < 2^32 and a constant c, without overflowing a long."""
    lo, hi = c & 0xFFFF, c >> 16
    return let(a, lambda x: ((x * F.lit(lo)) + F.shiftleft((x * F.lit(hi)).bitwiseAND(F.lit(0xFFFF)), 16))
                .bitwiseAND(F.lit(MASK32)))


def _rotl32(x: Column, r: int) -> Column:
    return let(x, lambda v: F.shiftleft(v, r).bitwiseOR(F.shiftright(v, 32 - r)).bitwiseAND(F.lit(MASK32)))


def _xorshift(h: Column, r: int) -> Column:
    return let(h, lambda v: v.bitwiseXOR(F.shiftright(v, r)))


def _mix_block(k: Column) -> Column:
    return _mul32(_rotl32(_mul32(k, C1), 15), C2)


def _murmur3_hex(hexed: Column) -> Column:
    """MurmurHash3 of the bytes whose hex text is ``hexed`` (a lambda variable)."""
    n = (F.length(hexed) / 2).cast("int")
    nblocks = F.floor(n / 4).cast("int")
    blocks = F.when(nblocks > 0, F.sequence(F.lit(0), nblocks - 1)).otherwise(F.array().cast("array<int>"))

    def word(i: Column) -> Column:
        little_endian = F.concat(*[F.substring(hexed, i * 8 + off, 2) for off in (7, 5, 3, 1)])
        return F.conv(little_endian, 16, 10).cast("long")

    def fold(h: Column, i: Column) -> Column:
        mixed = _rotl32(h.bitwiseXOR(_mix_block(word(i))), 13)
        return (mixed * 5 + F.lit(BLOCK_ADD)).bitwiseAND(F.lit(MASK32))

    h = F.aggregate(blocks, F.lit(0).cast("long"), fold)
    rem = n % 4

    def tail(j: int) -> Column:
        byte = F.conv(F.substring(hexed, (nblocks * 4 + j) * 2 + 1, 2), 16, 10).cast("long")
        return F.when(rem > j, byte).otherwise(F.lit(0).cast("long"))

    k1 = _mix_block(F.shiftleft(tail(2), 16).bitwiseXOR(F.shiftleft(tail(1), 8)).bitwiseXOR(tail(0)))
    h = F.when(rem > 0, h.bitwiseXOR(k1)).otherwise(h).bitwiseXOR(n.cast("long"))
    h = _mul32(_xorshift(h, 16), FMIX1)
    h = _mul32(_xorshift(h, 13), FMIX2)
    return _xorshift(h, 16)


def murmur3_32(text: Column) -> Column:
    """Unsigned MurmurHash3 x86 32 (seed 0) of the UTF-8 bytes of ``text`` (NULL stays NULL)."""
    return F.when(text.isNotNull(), let(F.hex(F.encode(text, "UTF-8")), _murmur3_hex))


def murmur3_bucket(key: Column, buckets: int = BUCKETS) -> Column:
    return (murmur3_32(key) % F.lit(buckets)).cast("int")


def md5_prefix_unsigned(key: Column) -> Column:
    """First 8 hex digits of md5(key) as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def md5_bucket(key: Column, buckets: int = BUCKETS) -> Column:
    return (md5_prefix_unsigned(key) % F.lit(buckets)).cast("int")
