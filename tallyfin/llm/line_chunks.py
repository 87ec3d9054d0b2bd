"""Line deduplication in content-defined chunks of lines and in pairs of neighbouring lines.

A rolling hash over the hashes of neighbouring lines decides where a chunk ends, so the same
lines fall into the same chunks wherever they stand, also after lines were put in before them.
A chunk that reaches past a repeated passage matches nothing, so every pair of neighbouring lines
is compared as well. Together the pairs cover a repeated passage of any length to its last line.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import cut_spans, likely_in, map_batches, text_key
from tallyfin.session import cut_lineage

LEAST_LINES = 2
MOST_LINES = 32
# Lines that the rolling hash covers, and one in how many of its values ends a chunk.
ROLLING_LINES = 2
ENDS_ONE_IN = 3
_BITS = (1 << 64) - 1


def chunks_of(text: str) -> list[tuple[int, int, int]]:
    """Chunks (start, end, number of lines) that cover ``text``, in code points."""
    hashes: list[int] = []
    chunks: list[tuple[int, int, int]] = []
    first = at = lines = 0
    for line in text.split("\n"):
        at += len(line) + 1
        lines += 1
        hashes.append(xxhash.xxh3_64_intdigest(line.encode()))
        rolled = 0
        for value in hashes[-ROLLING_LINES:]:
            rolled = (rolled * 0x9E3779B97F4A7C15 + value) & _BITS
        if lines >= MOST_LINES or lines >= LEAST_LINES and (rolled >> 20) % ENDS_ONE_IN == 0:
            chunks.append((first, min(at, len(text)), lines))
            first, lines = at, 0
    if lines:
        chunks.append((first, len(text), lines))
    return chunks


def windows_of(text: str) -> list[tuple[int, int, int, int]]:
    """Chunks and pairs of neighbouring lines (start, end, first line's number, number of lines)."""
    found = set()
    line = 0
    for start, end, lines in chunks_of(text):
        found.add((start, end, line, lines))
        line += lines
    starts = [0]
    for row in text.removesuffix("\n").split("\n"):
        starts.append(starts[-1] + len(row) + 1)
    for line in range(len(starts) - 2):
        found.add((starts[line], min(starts[line + 2], len(text)), line, 2))
    return sorted(found)


def joined(matches: list[dict]) -> list[dict]:
    """The lines that ``matches`` of one text cover, each once, in as few repeats as possible.

    Matches that go on at the same first place become one; where two overlap otherwise, the
    lines in common stay with the one that starts first, or with the longer one.
    """
    out: list[dict] = []
    for match in sorted(matches, key=lambda x: (x["start"], -x["length"])):
        last = out[-1] if out else None
        over = max(0, last["start"] + last["length"] - match["start"]) if last else 0
        if over >= match["length"]:
            continue
        if over:
            seen = last["line"] + last["n_lines"] - match["line"]
            match = match | {
                "start": match["start"] + over, "length": match["length"] - over, "first_start": match["first_start"] + over,
                "line": match["line"] + seen, "n_lines": match["n_lines"] - seen,
            }
        if (
            last and last["start"] + last["length"] == match["start"]
            and last["first_start"] + last["length"] == match["first_start"]
            and (last["first_doc_id"], last["first_key"]) == (match["first_doc_id"], match["first_key"])
        ):
            last["length"] += match["length"]
            last["n_lines"] += match["n_lines"]
        else:
            out.append(dict(match))
    return out


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Return the passages of two or more lines that stand at an earlier place as well.

    Columns: doc_id, start, length (code points, the closing line break included), n_lines,
    first_doc_id, first_start (the place that is kept), text_key. Rows of one document do not
    overlap. A passage whose parts have different first places gives a row for each part, which
    can be a single line. Only lines whose bytes equal those of the first place are listed. The
    first place has the smallest doc_id, then the smallest start; null ids come last. A place
    that overlaps the first one is no repeat of it. Rows that repeat both doc_id and text count
    as one document. Blank passages, null texts and texts of one line give nothing.
    """

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {
            k: [] for k in ("doc_id", "text_key", "start", "length", "line", "n_lines", "digest", "chunk")
        }
        ids, keys, texts = (batch.column(k).to_pylist() for k in ("doc_id", "text_key", "text"))
        for doc_id, key, text in zip(ids, keys, texts, strict=True):
            for start, end, line, lines in windows_of(text or ""):
                # The last chunk of a text has no closing line break; it is compared without.
                chunk = text[start:end].removesuffix("\n") if text else ""
                if lines >= LEAST_LINES and not chunk.isspace() and chunk:
                    data = chunk.encode()
                    for name, value in (("doc_id", doc_id), ("text_key", key), ("start", start), ("length", end - start),
                                        ("line", line), ("n_lines", lines), ("digest", xxhash.xxh3_128_digest(data)), ("chunk", data)):
                        out[name].append(value)
        return out

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    found = cut_lineage(map_batches(
        source, cut,
        "doc_id long, text_key long, start int, length int, line int, n_lines int, digest binary, chunk binary",
    ))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "start")
    firsts = cut_lineage(
        found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first < last").select("digest", "first")
    )
    repeated = cut_lineage(
        likely_in(found, firsts, "digest").filter("_likely").withColumn("place", place).join(firsts, "digest")
    )
    kept = repeated.filter("place = first").select("digest", F.col("chunk").alias("kept")).dropDuplicates(["digest"])
    apart = (
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("text_key") != F.col("first.text_key"))
        | (F.col("start") >= F.col("first.start") + F.col("length"))
    )
    match = F.struct(
        "start", "length", "line", "n_lines", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.text_key").alias("first_key"), F.col("first.start").alias("first_start"),
    )
    matches = (
        repeated.filter((F.col("place") > F.col("first")) & apart).join(kept, "digest").filter("chunk = kept")
        .select("doc_id", "text_key", match.alias("match"))
        .groupBy("doc_id", "text_key").agg(F.collect_set("match").alias("matches"))
    )

    def join(batch: pa.RecordBatch) -> dict[str, list]:
        names = ("start", "length", "n_lines", "first_doc_id", "first_start")
        out: dict[str, list] = {k: [] for k in ("doc_id", *names, "text_key")}
        ids, keys, found = (batch.column(k).to_pylist() for k in ("doc_id", "text_key", "matches"))
        for doc_id, key, of_text in zip(ids, keys, found, strict=True):
            for row in joined(of_text):
                out["doc_id"].append(doc_id)
                out["text_key"].append(key)
                for name in names:
                    out[name].append(row[name])
        return out

    return map_batches(
        matches, join,
        "doc_id long, start int, length int, n_lines int, first_doc_id long, first_start int, text_key long",
    )


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks cut out, in the same columns.

    A document of which nothing but blanks is left is removed; one that was blank before stays.
    """
    blank = r"^\s*$"
    was = docs.withColumn("_blank", F.coalesce(F.col("text").rlike(blank), F.lit(True)))
    left = cut_spans(was, repeated_chunks(docs))
    return left.filter(F.col("_blank") | ~F.col("text").rlike(blank)).select(docs.columns)
