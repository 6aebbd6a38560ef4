"""Keyed pseudonyms of network addresses that keep shared prefixes."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ripplekit.session import ship_package

_NUMBER = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
valid_address = re.compile(rf"{_NUMBER}(?:\.{_NUMBER}){{3}}").fullmatch


@lru_cache(maxsize=1 << 16)
def flipped(key: bytes, prefix: int) -> int:
    """Whether the bit behind ``prefix`` (its bits behind a leading 1) changes: a keyed hash, so no one can tell without the key."""
    return hashlib.blake2b(prefix.to_bytes(5, "big"), key=key, digest_size=1).digest()[0] & 1


def pseudonym(address: str, key: bytes) -> str | None:
    """The pseudonym of a valid address, null for any other text.

    Each bit is changed or not by the key and the bits before it. Two
    addresses that agree in exactly their first n bits therefore have
    pseudonyms that do the same.
    """
    if not valid_address(address):
        return None
    bits = int.from_bytes(map(int, address.split(".")), "big")
    changed = 0
    for place in range(31, -1, -1):
        changed = changed << 1 | flipped(key, (1 << 32 | bits) >> (place + 1))
    return ".".join(map(str, (bits ^ changed).to_bytes(4, "big")))


def register_pseudonym(spark: SparkSession, secret: str, name: str = "pseudonym") -> str:
    """Register ``name(address)`` for SQL queries, with the secret bound to it. Each
    address is worked out once for a batch of rows."""
    ship_package(spark)
    key = hashlib.sha256(secret.encode()).digest()

    def pseudonyms(addresses: pa.Array) -> pa.Array:
        distinct = pc.unique(addresses)
        found = pa.array([a and pseudonym(a, key) for a in distinct.to_pylist()], pa.string())
        return pc.take(found, pc.index_in(addresses, distinct))

    spark.udf.register(name, F.arrow_udf(pseudonyms, "string"))
    return name
