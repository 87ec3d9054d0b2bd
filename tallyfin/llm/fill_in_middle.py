"""Fill-in-the-middle examples: texts cut in three between lines, with the middle moved to the end.

A text is laid out in blocks of a fixed size. A Fenwick tree holds how many lines end and how many
code points start in each block. Descending it finds the block that a cut falls into together with
the code points before it, so only that one block is searched.
"""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import map_batches

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes that continue a code point in UTF-8.
_INNER = bytes(range(0x80, 0xC0))


def code_points(data: bytes) -> int:
    return len(data.translate(None, _INNER))


class LineTree:
    """Finds the end of any line of ``data`` (UTF-8) and the code points up to it."""

    def __init__(self, data: bytes, block_bytes: int = BLOCK_BYTES) -> None:
        self.data, self.block_bytes = data, block_bytes
        blocks = [data[at : at + block_bytes] for at in range(0, len(data), block_bytes)]
        self.ends = [0, *(block.count(b"\n") for block in blocks)]
        self.chars = [0, *map(code_points, blocks)]
        for at in range(1, len(self.ends)):
            above = at + (at & -at)
            if above < len(self.ends):
                self.ends[above] += self.ends[at]
                self.chars[above] += self.chars[at]

    def cut_after(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the first ``lines`` lines."""
        block = ends = chars = 0
        for power in reversed(range(len(self.ends).bit_length())):
            at = block + (1 << power)
            if at < len(self.ends) and ends + self.ends[at] < lines:
                block, ends, chars = at, ends + self.ends[at], chars + self.chars[at]
        start = place = block * self.block_bytes
        for _ in range(lines - ends):
            # The last line may have no line break.
            place = self.data.find(b"\n", place) + 1 or len(self.data)
        return place, chars + code_points(self.data[start:place])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Return (doc_id, n, form, prefix_chars, middle_chars, output), one row per row of ``docs``.

    ``n`` counts the lines. ``percent`` of the documents get two cuts, each after a number of lines
    from none to all, drawn from a hash of ``seed`` and doc_id; reruns agree. ``suffix_first`` percent
    of these have form 'spm' (suffix, prefix, middle), the others 'psm'. All other texts stay as they
    are, with form 'plain' and null lengths, as do empty ones and those that contain a mark. A null
    text is empty. Rows that share a doc_id are cut by the same draws. Texts of any length are taken
    whole. Only doc_id and text are read.
    """
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]

    def rewrite(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("n", "form", "prefix_chars", "middle_chars", "output")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            n = text.count(b"\n") + (text[-1:] not in (b"", b"\n"))
            name = f"{seed}:{'' if doc_id is None else doc_id}"
            one, other, kept, order = struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])
            form, lengths, output = "plain", (None, None), text
            if text and kept % 100 < percent and not any(mark in text for mark in marks):
                tree = LineTree(text)
                (first, before), (second, upto) = map(tree.cut_after, sorted((one % (n + 1), other % (n + 1))))
                prefix, middle, suffix = marks[0] + text[:first], marks[2] + text[first:second], marks[1] + text[second:]
                form = "spm" if order % 100 < suffix_first else "psm"
                output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
                lengths = (before, upto - before)
            for key, value in zip(out, (n, form, *lengths, output), strict=True):
                out[key].append(value)
        return {"doc_id": batch.column("doc_id")} | out

    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    found = map_batches(
        source, rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    )
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` of the given form was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "spm", F.array(F.lit(2), F.lit(3), F.lit(1))).otherwise(F.array(F.lit(1), F.lit(3), F.lit(2)))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(in_order, lambda k: F.get(parts, k)), ""))


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Per document: how it was cut, and digests of its output and of the text restored from that."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
