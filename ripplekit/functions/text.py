"""String expressions with the semantics of the JVM string methods event jobs rely on.

All of these are plain Column expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_regex_literal(sep: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def jvm_split(col: Column | str, sep: str) -> Column:
    """Split on a literal separator the way ``String.split`` does on the JVM.

    Trailing empty tokens are dropped, leading and inner ones are kept, an
    empty string gives ``[""]`` and a string of separators only gives ``[]``.
    Spark's own ``split`` keeps trailing empties, so they are stripped first.
    """
    c = F.col(col) if isinstance(col, str) else col
    pat = _java_regex_literal(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{pat})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pat, -1)))


def jvm_field_count_at_least(fields: Column, n: int) -> Column:
    """Whether ``String.split`` would give at least ``n`` fields, given the fields of
    a split that kept trailing empties: some field at index ``n - 1`` or later is non-empty."""
    return F.exists(F.slice(fields, n, 1 << 30), lambda x: x != "")


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, as the JVM counts it (an emoji counts 2)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def jvm_hash_sql(arg: str, factor: int = 1) -> str:
    """SQL text of ``arg.hashCode * factor`` with 32-bit two's-complement wraparound.

    The hash is the base-31 polynomial over the UTF-16 code units of the
    string. The units are extracted once as 4-digit hex chunks and folded
    modulo 2^32 in ``bigint`` (so ANSI overflow checks never trip); the
    product with ``factor`` is taken in ``decimal`` and shifted into the
    signed range in the same expression.
    """
    units = f"regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '(.{{4}})', 1)"
    h = f"aggregate({units}, 0L, (acc, u) -> pmod(acc * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296L))"
    return (f"CAST(pmod(CAST({h} AS DECIMAL(38, 0)) * {factor % 4294967296} + 2147483648, 4294967296)"
            f" - 2147483648 AS INT)")


def integer_text(col: Column, sql_type: str = "bigint") -> Column:
    """``col`` as an integer when it is base-10 digits with an optional sign and
    fits ``sql_type``; null otherwise (no spaces, no decimal point)."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast(sql_type))

