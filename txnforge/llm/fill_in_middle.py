"""Rearrangement of texts so that a left-to-right model learns to fill in their middle.

A text is cut into units: runs of letters, and any other single character. It is
then divided between units into a prefix, a middle and a suffix, and the middle
moves to the end, behind a marker. Two layouts differ in whether the prefix (psm)
or the suffix (spm) comes first. Some texts stay plain.

The work is a chain of Arrow kernels over whole batches: the units of all texts
lie in one array beside the number of their text, and are dealt to the three
pieces by their place in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_ANY_MARKER = "<[PSM]>"
_UNIT = r"[A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*"  # over the bytes of UTF-8
_END = b"\xff"  # a byte that UTF-8 never uses
_SLICE_BYTES = 1 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``_SLICE_BYTES`` of text each, so that memory stays bounded."""
    part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // _SLICE_BYTES
    bounds = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    return (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]))


def _joined(units: pa.Array, chosen: pa.Array, counts: np.ndarray) -> pa.Array:
    """For each text, the chosen ones of its units (``counts`` of them) as one piece."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, chosen)), b"")


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    text = batch["text"].cast(pa.binary())
    lists = pc.split_pattern(pc.replace_substring_regex(text, pattern=_UNIT, replacement=b"\\0" + _END), pattern=_END)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64) - 1  # the last one is always empty
    cuts = np.sort([batch[name].to_numpy() % (n + 1) for name in ("cut_a", "cut_b")], axis=0)

    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    place = pc.subtract(pa.array(np.arange(len(units))), pc.take(pa.array(np.cumsum(n + 1) - (n + 1)), parent))
    before, within = (pc.less(place, pc.take(pa.array(cut), parent)) for cut in cuts)
    prefix = _joined(units, before, cuts[0])
    middle = _joined(units, pc.and_not(within, before), cuts[1] - cuts[0])
    suffix = _joined(units, pc.invert(within), n + 1 - cuts[1])

    form = pc.if_else(batch["plain"], "plain", pc.if_else(batch["suffix_first"], "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b"")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b"")
    output = pc.if_else(batch["plain"], text, pc.if_else(batch["suffix_first"], spm, psm))
    sizes = [pc.if_else(batch["plain"], None, pc.utf8_length(piece.cast(pa.string())).cast(pa.int64())) for piece in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(n), form, *sizes, output.cast(pa.string())],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each text with its middle moved to the end.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns one row per row of ``docs``: doc_id, n
    (number of units), form (plain, psm or spm), prefix_chars and middle_chars (null if plain) and output (the
    text to train on). :func:`restored` turns the output back into the text.

    Cuts and form are drawn from a hash of ``seed`` and doc_id, so a repeated run gives the same output. Texts that
    are null (taken as empty), empty or hold a marker stay plain. Repeated rows get the same output each, and rows
    without a doc_id all draw the same numbers. No rows give no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", text.alias("text"), drawn[0].alias("cut_a"), drawn[1].alias("cut_b"),
        ((text == "") | text.rlike(_ANY_MARKER) | (drawn[2] % 100 >= 100 - plain_percent)).alias("plain"),
        (drawn[3] % 100 < suffix_first_percent).alias("suffix_first"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_rearranged, _slices(batch))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made of. Only markers put there by the rearrangement can stand in it."""
    pieces = F.split(output, _ANY_MARKER)
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
