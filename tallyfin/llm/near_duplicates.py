"""Near-duplicate documents: fast similarity sketches, banding, then exact confirmation.

A document is the set of its distinct word shingles. The sketch throws the shingles into bins,
round after round; a bin keeps the smallest value of the first round that reached it, and the
last rounds visit the bins in turn, so every coordinate is filled however small the set is.
The share of equal coordinates estimates the Jaccard similarity with the concentration of
independent draws, at a cost near the size of the set. Documents that agree on all rows of a
band become candidates, and every link is then confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import likely_in, map_batches, text_key
from tallyfin.llm.components import components
from tallyfin.session import cut_lineage

BAND_ROWS = 5
# Chance that a pair exactly at the threshold shares no band.
MISSED = 1e-6
# Shingles that one task compares with each other.
BLOCK_SHINGLES = 2_000_000
EMPTY = np.iinfo(np.uint64).max


class WordHashes(dict):
    """64-bit hashes of words; forgets them when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles, in lower-case ASCII letters.

    Words are separated by ASCII white space. Fewer words than ``size`` make one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    coded = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + coded[k : k + count])
    return np.unique(out)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of the fast similarity sketch of a non-empty set."""
    bins = np.full(size, EMPTY, np.uint64)
    done = 0
    while done < 2 * size and (bins == EMPTY).any():
        free = done < size
        rounds = min(max(1, 4 * size // len(items)), size - done) if free else size
        turn = np.arange(done, done + rounds, dtype=np.uint64)[:, None]
        drawn = mixed(items[None, :] ^ mixed((turn + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)))
        at = (drawn & np.uint64(0xFFFF)) % np.uint64(size) if free else turn - np.uint64(size) + drawn * np.uint64(0)
        value = (turn << np.uint64(48)) | (drawn >> np.uint64(16))
        np.minimum.at(bins, at.ravel().astype(np.int64), value.ravel())
        done += rounds
    return bins


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets connected by similarity of ``percent`` or more.

    Each set reached is compared with those not reached yet, which are few in a dense group.
    """
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1, np.int32)
    waiting, pool = np.arange(len(sets)), codes
    links: list[tuple[int, int]] = []
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached = [int(waiting[0])]
            pool, waiting = pool[sizes[waiting[0]] :], waiting[1:]
            continue
        node = reached.pop()
        own = codes[starts[node] : starts[node + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[pool], np.cumsum(sizes[waiting]) - sizes[waiting])
        marked[own] = 0
        close = 100 * shared >= percent * (sizes[node] + sizes[waiting] - shared)
        if close.any():
            links += [(node, int(x)) for x in waiting[close]]
            reached += waiting[close].tolist()
            pool = pool[np.repeat(~close, sizes[waiting])]
            waiting = waiting[~close]
    return links


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the document's own included;
    ``kept`` marks the document with that id. Documents with equal sets are one class from the
    start, so copies are never paired. A null or blank text has no shingles, stays alone and is
    kept. Rows that repeat a doc_id take part each with its own text, and one text of a component
    is kept. Null ids come after all others and are kept only if nothing in their component has
    an id. Only doc_id and text are read. Group members are compared in blocks of bounded size,
    and no link is dropped.
    """
    return _grouped(docs, shingle_words, percent, block_shingles).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """The rows of ``near_duplicates`` with their text_key."""
    n_bands = bands_for(percent)
    hashes = WordHashes()

    def describe(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"n_shingles": [], "set_key": [], "bands": []}
        band = np.arange(n_bands, dtype=np.uint64)
        for text in batch.column("text").to_pylist():
            items = shingle_set(text, shingle_words, hashes)
            out["n_shingles"].append(len(items))
            out["set_key"].append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
            if not len(items):
                out["bands"].append([])
                continue
            rows = sketch(items, n_bands * BAND_ROWS).reshape(n_bands, BAND_ROWS)
            key = band
            for k in range(BAND_ROWS):
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
            out["bands"].append(key.view(np.int64))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key")} | out

    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    rows = cut_lineage(map_batches(
        source, describe, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"
    ))
    # One row per distinct set, with the first document that holds it.
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    classes = cut_lineage(
        rows.filter("set_key IS NOT NULL").groupBy("set_key")
        .agg(F.min(rank).alias("at"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        .select("set_key", "at.doc_id", "at.text_key", "n", "bands", F.monotonically_increasing_id().alias("node"))
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("top")).filter("a < top")
    candidates = banded.join(hubs, "band").select("a", F.col("node").alias("b"))
    groups = components(candidates)
    links = _confirmed(source, classes.drop("bands"), groups, shingle_words, percent, block_shingles)
    found = components(links)
    members = classes.select("node", "set_key", rank.alias("at")).join(found, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    first = members.groupBy("root").agg(F.min("at").alias("first"))
    by_set = cut_lineage(members.drop("at").join(first, "root").select("set_key", "first.doc_id", "first.text_key").toDF(
        "set_key", "component_id", "kept_key"
    ))
    some = rows.filter("set_key IS NOT NULL").join(by_set, "set_key").select(
        "doc_id", "text_key", "n_shingles", "component_id",
        (_same(F.col("doc_id"), F.col("component_id")) & (F.col("text_key") == F.col("kept_key"))).alias("kept"),
    )
    return some.union(rows.filter("set_key IS NULL").select(
        "doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    ))


def without_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Another text with a removed document's id stays, unless it is a duplicate itself. Texts
    without words are all kept.
    """
    found = cut_lineage(
        _grouped(docs, shingle_words, percent, BLOCK_SHINGLES).filter("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.first("kept").alias("_kept"), F.count("*").alias("_rows")).filter("NOT _kept OR _rows > 1")
    )
    keyed = docs.withColumns({"_id": F.col("doc_id").cast("long"), "_key": text_key(F.col("text"))})
    marked = likely_in(keyed, found, "_id", "_key").withColumnsRenamed({"_id": "_doc", "_key": "_text"})
    same = _same(F.col("_doc"), F.col("_id")) & (F.col("_text") == F.col("_key"))
    left = marked.filter("_likely").join(found, same, "left").filter("_kept IS NULL OR _kept")
    # Of rows repeated in full one stays; the others here have a number of their own.
    once = left.withColumn("_row", F.when(F.col("_kept").isNull(), F.monotonically_increasing_id()))
    once = once.dropDuplicates(["_doc", "_text", "_row"])
    return once.select(docs.columns).union(marked.filter("NOT _likely").select(docs.columns))


def _confirmed(
    source: DataFrame, classes: DataFrame, groups: DataFrame, shingle_words: int, percent: int, block: int
) -> DataFrame:
    """Links (a, b) between classes of one candidate group, confirmed on the full sets.

    A group larger than a block is split. Some of its members are in every block, so a dense
    group is connected after one pass over its blocks; the members that are still outside its
    largest part are then compared with every block.
    """
    placed = classes.join(groups, "node")
    blocks = placed.groupBy("root").agg(F.ceil(F.sum("n") / block).alias("blocks"))
    placed = cut_lineage(placed.join(blocks, "root").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks"))
    ))

    def pack(batch: pa.RecordBatch) -> dict[str, list]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        packed = [squeeze(x or b"") for x in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "packed": packed}

    def with_texts(wanted: DataFrame) -> DataFrame:
        # Compressed texts are a fraction of their shingles' size, so these are what is shuffled.
        held = map_batches(
            likely_in(source, wanted, "doc_id", "text_key").filter("_likely"), pack,
            "doc_id long, text_key long, packed binary",
        )
        wanted = wanted.withColumnsRenamed({"doc_id": "at_id", "text_key": "at_key"})
        return held.hint("merge").join(
            wanted, _same(F.col("doc_id"), F.col("at_id")) & (F.col("text_key") == F.col("at_key"))
        ).select("node", "root", "own", "blocks", "packed")

    hashes = WordHashes()

    def sets(packed: pd.Series) -> list[np.ndarray]:
        whole = zstandard.ZstdDecompressor().decompress
        return [shingle_set(whole(x), shingle_words, hashes) for x in packed]

    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), 8 * F.col("blocks")) == 0
    spread = with_texts(placed).withColumn("block", F.explode(F.when(pivot, every).otherwise(F.array("own"))))

    def within(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("node")
        found = linked(sets(frame["packed"]), percent)
        nodes = frame["node"].to_numpy()
        at = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[at[:, 0]], "b": nodes[at[:, 1]]})

    links = cut_lineage(spread.select("root", "block", "node", "packed").groupBy("root", "block")
                        .applyInPandas(within, "a long, b long"))
    split = placed.filter("blocks > 1")
    if split.isEmpty():
        return links
    # Members of split groups that the first pass left outside the largest part.
    parts = components(links).withColumnRenamed("root", "part")
    split = split.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    counts = split.groupBy("root", "part").agg(F.count("*").alias("size"))
    largest = counts.groupBy("root").agg(F.max(F.struct("size", "part")).alias("top"))
    split = cut_lineage(split.join(largest, "root").withColumn("outside", F.col("part") != F.col("top.part")))
    chunks = split.filter("outside").groupBy("root").agg(F.ceil(F.sum("n") / block).alias("chunks"))
    have = cut_lineage(with_texts(split.drop("part", "top", "outside")).join(
        split.select("node", "part", "outside"), "node"
    ).join(chunks, "root"))
    inside = have.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    asking = have.filter("outside").withColumn("own", F.explode(every)).withColumn(
        "chunk", F.pmod(F.xxhash64("node", F.lit("chunk")), F.col("chunks"))
    )
    # Named anew, as both sides come from one table.
    columns = [F.col(x).alias(x) for x in ("root", "own", "chunk", "node", "part", "packed")]

    def across(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int]] = []
        if len(members) and len(asked):
            members = members.drop_duplicates("node")
            held = sets(members["packed"])
            sizes = np.array([len(x) for x in held])
            flat, starts = np.concatenate(held), np.cumsum(sizes) - sizes
            nodes, part = members["node"].to_numpy(), members["part"].to_numpy()
            for node, own, own_items in zip(asked["node"], asked["part"], sets(asked["packed"]), strict=True):
                at = np.minimum(np.searchsorted(own_items, flat), len(own_items) - 1)
                shared = np.add.reduceat((own_items[at] == flat).astype(np.int64), starts)
                close = (100 * shared >= percent * (len(own_items) + sizes - shared)) & (part != own)
                first = np.unique(part[close], return_index=True)[1]
                out += [(node, x) for x in nodes[close][first]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    more = asking.select(columns).groupBy("root", "own", "chunk").cogroup(
        inside.select(columns).groupBy("root", "own", "chunk")
    ).applyInPandas(across, "a long, b long")
    return cut_lineage(links.union(more))
