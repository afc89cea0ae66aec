import hashlib

from pyspark.sql import functions as F

from splitlab.functions.hashing import md5_bucket, murmur3_32

# Published MurmurHash3 x86 32 (seed 0) check values.
VECTORS = {"": 0, "foo": 4138058784, "user123:seed-1:s": 299385813, "user456:seed-1:s": 1746910457,
           "a": 1009084850}


def plain_murmur3(data: bytes) -> int:
    """Straightforward MurmurHash3 x86 32 (seed 0) used as the independent check."""
    c1, c2, h, n = 0xCC9E2D51, 0x1B873593, 0, len(data)

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[n - n % 4:], 0
    for j in reversed(range(len(tail))):
        k = (k << 8) | tail[j]
    if tail:
        h ^= rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
    h ^= n
    for s, m in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        h = ((h ^ (h >> s)) * m) & 0xFFFFFFFF
    return h ^ (h >> 16)


def test_plain_version_matches_vectors():
    assert {k: plain_murmur3(k.encode()) for k in VECTORS} == VECTORS


def test_spark_expression(spark):
    keys = list(VECTORS) + ["café:ß:ü", "x" * 37, "ab", "abc", "abcd", "abcde", "user_0_000459:seed-9:s"] + \
        [str(i) * (i % 11) for i in range(40)]
    rows = [(k,) for k in keys] + [(None,)]
    got = spark.createDataFrame(rows, "k string").select("k", murmur3_32(F.col("k")).alias("h")).collect()
    by_key = {r.k: r.h for r in got}
    assert by_key[None] is None
    for k in keys:
        assert by_key[k] == plain_murmur3(k.encode("utf-8")), k
    for k, v in VECTORS.items():
        assert by_key[k] == v


def test_md5_bucket_is_unsigned_prefix(spark):
    keys = ["user_0_000001:seed-1", "x", ""]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select(md5_bucket(F.col("k")).alias("b")).collect()
    assert [r.b for r in got] == [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) % 10000 for k in keys]
