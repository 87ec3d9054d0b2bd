"""Repeated passages: whole lines and the sentences in them, hashed and grouped over all documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import cut_spans, likely_in, map_batches, text_key
from tallyfin.session import cut_lineage

# Fewer words repeat by chance inside a line.
LEAST_WORDS = 8
_SENTENCE = re.compile(r"[^.!?。！？｡]+[.!?。！？｡]*")
# Scripts without blanks between words: a Chinese or Japanese character counts as a word, and so
# do four letters of Thai, Lao, Burmese or Khmer.
_WORD = re.compile(
    "[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
    "|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}"
    "|[^\\s\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]+"
)


def count_words(text: str) -> int:
    """Words of ``text``, also where no blanks stand between them."""
    return len(text.split()) if text.isascii() else len(_WORD.findall(text))


def shortest_runs(sizes: list[int], least: int) -> set[tuple[int, int]]:
    """From each item on, and back from each item, the shortest run (first, last) of ``least`` in sum.

    Together they cover every stretch of neighbouring items that has ``least`` in sum.
    """
    runs = set()
    for at in range(len(sizes)):
        for step, stop in ((1, len(sizes)), (-1, -1)):
            total = 0
            for end in range(at, stop, step):
                total += sizes[end]
                if total >= least:
                    runs.add((min(at, end), max(at, end)))
                    break
    return runs


def units_of(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, int]]:
    """Units (start, end, number of words) of ``text``: its lines, and runs of sentences in them."""
    at = 0
    for line in text.split("\n"):
        if line and not line.isspace():
            yield at, at + len(line), count_words(line)
            found = [(x.start(), x.end(), count_words(x[0])) for x in _SENTENCE.finditer(line) if not x[0].isspace()]
            for first, last in sorted(shortest_runs([x[2] for x in found], least_words)):
                if last - first + 1 < len(found):
                    yield at + found[first][0], at + found[last][1], sum(x[2] for x in found[first : last + 1])
        at += len(line) + 1


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Return one row per unit of text that an earlier place in ``docs`` already has.

    Columns: doc_id, start, length (code points in the original text), n_words, first_doc_id,
    first_start (the place that is kept), text_key (tells documents with one doc_id apart).
    Every line that is not blank is a unit, however short. So that a passage is found where it was
    pasted into a line, the shortest runs of sentences with ``least_words`` words are units too;
    they can overlap each other and their line. Units are compared in lower case with single blanks.
    The earliest place is the one with the smallest doc_id, then the smallest start; null ids come
    last. A place that overlaps the earliest one is no repeat of it. Rows that repeat both doc_id
    and text count as one document. Null and blank texts have no units.
    """

    def units(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("doc_id", "text_key", "start", "length", "n_words", "digest")}
        ids, keys, texts = (batch.column(k).to_pylist() for k in ("doc_id", "text_key", "text"))
        for doc_id, key, text in zip(ids, keys, texts, strict=True):
            for start, end, n_words in units_of(text or "", least_words):
                out["doc_id"].append(doc_id)
                out["text_key"].append(key)
                out["start"].append(start)
                out["length"].append(end - start)
                out["n_words"].append(n_words)
                out["digest"].append(xxhash.xxh3_128_digest(" ".join(text[start:end].lower().split()).encode()))
        return out

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    found = cut_lineage(map_batches(
        source, units, "doc_id long, text_key long, start int, length int, n_words int, digest binary"
    ))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "start", "length")
    firsts = cut_lineage(
        found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("places"))
        .filter("places > 1").select("digest", "first")
    )
    apart = (
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("text_key") != F.col("first.text_key"))
        | (F.col("start") >= F.col("first.start") + F.col("first.length"))
    )
    likely = likely_in(found, firsts, "digest").filter("_likely")
    return likely.join(firsts, "digest").filter((place > F.col("first")) & apart).select(
        "doc_id", "start", "length", "n_words", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"), "text_key",
    )


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every repeated passage but the first cut out of the texts."""
    return cut_spans(docs, repeated_passages(docs, least_words))
