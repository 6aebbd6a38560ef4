"""Fill-in-the-middle training texts.

A document is cut at two random places into prefix, middle and suffix, which
are then written in another order behind markers, so that a model learns to
write what stands between two known parts. Whole batches are cut at once with
Arrow's compute functions: units become list arrays, each unit gets its place
in its text, and the units of each part are joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import bounded_slices, identified_texts
from ripplekit.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SCHEMA = ("doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, "
          "output string, restored string")


def split_units(texts: pa.LargeStringArray, unit: str = "character") -> pa.LargeListArray:
    """Each text as a list of its units: code points, or words with the white space behind them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
    if unit == "character":
        opens = data & 0xC0 != 0x80  # not a later byte of a code point
    elif unit == "word":
        blank = (data == 32) | (data >= 9) & (data <= 13)
        opens = ~blank
        opens[1:] &= blank[:-1]
    else:
        raise ValueError(f"unknown unit {unit!r}")
    offsets = offsets - first
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(opens), len(data))
    units = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, offsets)), units)


def parts(units: pa.LargeListArray, cuts: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each list, cut at the two ascending places in ``cuts``."""
    parent = pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(parent))), pc.take(pc.subtract(units.offsets[:-1], units.offsets[0]), parent))
    values = pc.list_flatten(units)
    sizes = pc.list_value_length(units).to_numpy()
    edges = [np.zeros(len(units), np.int64), *cuts.T, sizes]
    joined = []
    for start, end in zip(edges, edges[1:]):
        own = pc.and_(pc.greater_equal(ordinal, pc.take(pa.array(start), parent)), pc.less(ordinal, pc.take(pa.array(end), parent)))
        ends = np.concatenate([[0], np.cumsum(end - start)])
        joined.append(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), values.filter(own)), pa.scalar("", pa.large_string())))
    return joined


def restore(output: str, form: str) -> str:
    """The original text of an output."""
    if form == PLAIN:
        return output
    if form == PREFIX_FIRST:
        prefix, rest = output[len(PREFIX):].split(SUFFIX, 1)
        suffix, middle = rest.split(MIDDLE, 1)
    else:
        suffix, rest = output[len(SUFFIX):].split(PREFIX, 1)
        prefix, middle = rest.split(MIDDLE, 1)
    return prefix + middle + suffix


def _transformed(batch: pa.RecordBatch, unit: str, rate: int, suffix_first: int) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    units = split_units(texts, unit)
    sizes = pc.list_value_length(units).to_numpy()
    draws = np.stack([batch.column(f"draw{i}").to_numpy() for i in range(4)], 1)
    cuts = np.sort(draws[:, :2] % (sizes + 1)[:, None], 1)
    prefix, middle, suffix = parts(units, cuts)
    marked = [pc.match_substring(texts, marker).to_numpy(zero_copy_only=False) for marker in (PREFIX, SUFFIX, MIDDLE)]
    plain = pa.array((sizes == 0) | np.any(marked, 0) | (draws[:, 2] % 100 >= rate))
    form = pc.if_else(plain, PLAIN, pc.if_else(pa.array(draws[:, 3] % 100 < suffix_first), SUFFIX_FIRST, PREFIX_FIRST))
    markers = [pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE, "")]
    output = pc.if_else(plain, texts, pc.if_else(
        pc.equal(form, SUFFIX_FIRST),
        pc.binary_join_element_wise(markers[1], suffix, markers[0], prefix, markers[2], middle, markers[3]),
        pc.binary_join_element_wise(markers[0], prefix, markers[1], suffix, markers[2], middle, markers[3])))
    restored = pa.array(map(restore, output.to_pylist(), form.to_pylist()), pa.string())
    lengths = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), form.cast(pa.string()), *lengths,
                                       output.cast(pa.string()), restored],
                                      ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output", "restored"])


def fill_in_middle(docs: DataFrame, unit: str = "character", rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Each document's text with its middle moved to the end.

    ``rate`` percent of the texts are changed, ``suffix_first`` percent of
    those start with the suffix. All draws come from a hash of ``seed`` and
    ``doc_id``, so a repeated run gives the same result. Returns ``n_units``,
    the ``form`` (``plain``, ``psm`` or ``spm``), the lengths of prefix and
    middle in code points (null if plain), the ``output`` and the text that
    ``restore`` makes of it.

    Null and empty texts, and those that hold a marker themselves, stay plain
    (null becomes empty). Rows without an id share their draws, repeated rows
    are kept, other columns are dropped, an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = identified_texts(docs).select("doc_id", "text", *[
        F.conv(F.substring(draw, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)])

    def run(batches):
        for batch in bounded_slices(batches):
            yield _transformed(batch, unit, rate, suffix_first)

    return drawn.mapInArrow(run, SCHEMA)
