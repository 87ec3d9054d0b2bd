"""Source divergence audit: how the sources of each language differ in the words they use.

A first pass counts exactly in how many documents each term stands and keeps the frequent ones. These
are put into minimal perfect hashes of a bounded size, which hold their terms to tell them from others.
The hashes are broadcast, and a second pass counts the occurrences in dense slots per language and
source. Shares of the counts are then compared in whole numbers.
"""

from __future__ import annotations

import itertools
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.llm.common import pieces
from tallyfin.llm.near_duplicates import mixed
from tallyfin.session import cut_lineage

# Terms of one perfect hash, about.
SHARD_TERMS = 16_384
# Terms whose hashes are broadcast at a time; more are counted in further passes.
BLOCK_TERMS = 2_000_000
# Terms that a task counts in a first pass, and slots that it fills in a second one, before it hands them on.
MOST_COUNTED = 2_000_000
MOST_SLOTS = 8_000_000
# Terms of a language whose slots a task remembers.
MOST_KNOWN = 300_000
# Displacements tried together while a perfect hash is built.
SHIFTS_AT_ONCE = 128
# Sources that one task compares with each other, or with as many others.
BLOCK_SOURCES = 128
# Keeps ASCII letters (in lower case) and all non-ASCII characters; the rest become blanks.
_BLANKED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
SHARE_UNIT = 1_000_000_000


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_BLANKED).split()


def shard_of(term: bytes, shards: int) -> int:
    """The same as ``pmod(xxhash64(term), shards)`` in Spark."""
    value = xxhash.xxh64_intdigest(term, 42)
    return (value - (value >> 63 << 64)) % shards


class PerfectHash:
    """A bijection from a set of distinct terms to 0 .. size - 1 that tells other terms apart.

    Terms fall into small buckets. Each bucket, largest first, gets the first displacement that sends
    all its terms to free slots; a bucket of one term takes a free slot directly.
    """

    def __init__(self, terms: list[bytes]) -> None:
        self.size = len(terms)
        self.displaced = np.zeros(self.size // 4 + 1, np.int64)
        for self.salt in itertools.count():
            hashes = self._hashes(terms)
            if len(np.unique(hashes)) == self.size:
                break
        buckets = self._buckets(hashes)
        counts = np.bincount(buckets, minlength=len(self.displaced))
        members = np.split(np.argsort(buckets, kind="stable"), np.cumsum(counts)[:-1])
        slots, free = np.empty(self.size, np.int64), np.ones(self.size, bool)
        for bucket in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts > 1)]:
            own = members[bucket]
            for first in itertools.count(0, SHIFTS_AT_ONCE):
                shifts = np.arange(first, first + SHIFTS_AT_ONCE)
                at = self._displace(hashes[own], shifts[:, None])
                ordered = np.sort(at, axis=1)
                fits = free[at].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    break
            best = fits.argmax()
            self.displaced[bucket], slots[own], free[at[best]] = shifts[best], at[best], False
        for bucket, slot in zip(np.flatnonzero(counts == 1), np.flatnonzero(free), strict=True):
            self.displaced[bucket], slots[members[bucket]] = -1 - slot, slot
        by_slot = [terms[k] for k in np.argsort(slots)]
        self.ends = np.cumsum([0, *map(len, by_slot)])
        self.text = b"".join(by_slot)

    def _hashes(self, terms: list[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(x, self.salt) for x in terms), np.uint64, len(terms))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.displaced))).astype(np.int64)

    def _displace(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mixed(hashes ^ mixed(shift.astype(np.uint64))) % np.uint64(self.size)).astype(np.int64)

    def terms(self) -> list[bytes]:
        """The terms in the order of their slots."""
        return [self.text[a:b] for a, b in itertools.pairwise(self.ends)]

    def slots(self, terms: list[bytes]) -> np.ndarray:
        """The slot of each term, -1 for those not in the set."""
        hashes = self._hashes(terms)
        shift = self.displaced[self._buckets(hashes)]
        at = np.where(shift < 0, -1 - shift, self._displace(hashes, shift))
        starts, ends = self.ends[at].tolist(), self.ends[at + 1].tolist()
        held = [self.text[a:b] == term for a, b, term in zip(starts, ends, terms, strict=True)]
        return np.where(held, at, -1)


def term_documents(texts: DataFrame) -> DataFrame:
    """(lang, term, docs): in how many of the rows (lang, source, text) of ``texts`` each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in seen.items():
                columns = [pa.repeat(lang, len(own)), pa.array(list(own), pa.binary()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])
            seen.clear()

        for batch in pieces(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                seen[lang].update(set(terms_of(text)))
            if sum(map(len, seen.values())) > MOST_COUNTED:
                yield from counted()
        yield from counted()

    found = texts.mapInArrow(count, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def perfect_hashes(terms: DataFrame, shard_terms: int) -> DataFrame:
    """(lang, shard, shards, size, function, terms): perfect hashes over the rows (lang, term) of ``terms``."""
    shards = terms.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).cast("int").alias("shards"))
    placed = terms.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards").cast("int"))
    # Dealt anew, as the join may leave all terms of a language in one task.
    placed = placed.repartition("lang", "shard")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        function = PerfectHash(frame["term"].tolist())
        row = frame.iloc[0]
        return pd.DataFrame([{
            "lang": row["lang"], "shard": row["shard"], "shards": row["shards"], "size": function.size,
            "function": pickle.dumps(function), "terms": function.terms(),
        }])

    return placed.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard int, shards int, size int, function binary, terms array<binary>"
    )


class LanguageTerms:
    """The slots of a language's terms in its perfect hashes, numbered through; -1 for other terms.

    Remembers the terms that it was asked for and forgets them when there are many.
    """

    def __init__(self, functions: dict[int, PerfectHash], shards: int) -> None:
        self.known: dict[bytes, int] = {}
        self.shards, self.at = shards, sorted(functions)
        self.functions = [functions[k] for k in self.at]
        self.starts = np.cumsum([0, *(x.size for x in self.functions)])

    def slots(self, terms: list[bytes]) -> np.ndarray:
        # Fast only with a plain dict: the set looks its own terms up instead of reading all that are known.
        new = set(terms).difference(self.known)
        if len(self.known) + len(new) > MOST_KNOWN:
            self.known.clear()
            new = set(terms)
        by_shard = defaultdict(list)
        for term in new:
            by_shard[shard_of(term, self.shards) if self.shards > 1 else 0].append(term)
        self.known.update(dict.fromkeys(new, -1))
        for shard, start, function in zip(self.at, self.starts, self.functions):
            if own := by_shard.get(shard):
                found = function.slots(own)
                self.known.update(zip(own, np.where(found < 0, -1, found + start).tolist(), strict=True))
        return np.fromiter(map(self.known.__getitem__, terms), np.int64, len(terms))


def _blocks(hashes: DataFrame, block_terms: int) -> Iterator[dict[str, tuple[int, dict[int, bytes]]]]:
    """Per language the number of its perfect hashes and some of them, with ``block_terms`` terms at a time."""
    block, size = {}, 0
    for row in hashes.select("lang", "shard", "shards", "size", "function").toLocalIterator():
        if block and size + row["size"] > block_terms:
            yield block
            block, size = {}, 0
        block.setdefault(row["lang"], (row["shards"], {}))[1][row["shard"]] = bytes(row["function"])
        size += row["size"]
    if block:
        yield block


def term_counts(texts: DataFrame, hashes: DataFrame, block_terms: int) -> DataFrame:
    """(lang, source, shard, slot, count): occurrences of each hashed term, where there are any."""
    schema = "lang string, source string, shard int, slots array<int>, counts array<long>"
    found = texts.sparkSession.createDataFrame([], schema)
    for block in _blocks(hashes, block_terms):
        shared = texts.sparkSession.sparkContext.broadcast(block)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = {
                lang: LanguageTerms({k: pickle.loads(x) for k, x in functions.items()}, shards)
                for lang, (shards, functions) in shared.value.items()
            }
            # Occurrences by slot, with those of other terms last.
            dense: dict[tuple[str, str], np.ndarray] = {}

            def counted() -> Iterator[pa.RecordBatch]:
                for (lang, source), slots in dense.items():
                    parts = [np.flatnonzero(x) for x in np.split(slots, known[lang].starts[1:])[:-1]]
                    counts = [slots[start + at] for start, at in zip(known[lang].starts, parts)]
                    columns = [
                        pa.repeat(lang, len(parts)), pa.repeat(source, len(parts)), pa.array(known[lang].at, pa.int32()),
                        pa.array(parts, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "shard", "slots", "counts"])
                dense.clear()

            for batch in pieces(batches):
                groups: dict[tuple[str, str], list[bytes]] = defaultdict(list)
                for lang, source, text in zip(*(batch.column(k).to_pylist() for k in ("lang", "source", "text")), strict=True):
                    if lang in known:
                        groups[lang, source] += terms_of(text)
                for (lang, source), terms in groups.items():
                    if (lang, source) not in dense:
                        dense[lang, source] = np.zeros(known[lang].starts[-1] + 1, np.int64)
                    np.add.at(dense[lang, source], known[lang].slots(terms), 1)
                if sum(map(len, dense.values())) > MOST_SLOTS:
                    yield from counted()
            yield from counted()

        found = found.union(texts.mapInArrow(count, schema))
    slots = found.select("lang", "source", "shard", F.inline(F.arrays_zip("slots", "counts")).alias("slot", "count"))
    return slots.groupBy("lang", "source", "shard", "slot").agg(F.sum("count").alias("count"))


def _share(count: str, total: str = "total") -> Column:
    """Smoothed share of ``count`` in ``total`` over ``kept`` terms, in billionths, rounded down, plus one."""
    scaled = f"CAST({SHARE_UNIT} AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(20,0))"
    return F.expr(f"1 + CASE WHEN kept > 0 THEN {scaled} div CAST({total} + 2 * kept AS DECIMAL(20,0)) ELSE 0 END")


def _pair_divergences(frame: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of sources over the terms of one perfect hash.

    Rows without a slot tell each source's share of absent terms and the number of terms.
    """
    heads = frame[frame["slot"] < 0].sort_values("source")
    names = heads["source"].to_numpy()
    shares = np.repeat(heads["share"].to_numpy()[:, None], int(heads["size"].max()), axis=1)
    seen = frame[frame["slot"] >= 0]
    shares[np.searchsorted(names, seen["source"].to_numpy()), seen["slot"].to_numpy()] = seen["share"].to_numpy()
    own, between = heads["own"].to_numpy(), frame["low"].iloc[0] < frame["high"].iloc[0]
    sources, items, values = [], [], []
    for at in range(len(names) - 1):
        partners = np.arange(at + 1, len(names))
        if between:
            partners = partners[own[partners] != own[at]]
        apart, both = shares[partners] - shares[at], shares[partners] + shares[at]
        sources += [names[at]] * len(partners)
        items += names[partners].tolist()
        values += (apart * apart // both).sum(axis=1).tolist()
    found = pd.DataFrame({"lang": [frame["lang"].iloc[0]] * len(values), "source": sources, "item": items, "value": values})
    # pandas' own strings don't convert to one Arrow array when there are none.
    return found.astype({"lang": object, "source": object, "item": object})


def source_divergence(
    docs: DataFrame, least_docs: int = 10, top_terms: int = 10, shard_terms: int = SHARD_TERMS,
    block_terms: int = BLOCK_TERMS, block_sources: int = BLOCK_SOURCES,
) -> DataFrame:
    """Return (lang, source, part, item, value, rank): what sets each source of a language apart.

    Part 'pair' has every other source of the language; part 'term' has the ``top_terms`` terms that
    the source uses more than the language as a whole. A term counts if at least ``least_docs``
    documents of its language have it. A share p is one plus the billionths of all counted
    occurrences, with two added for each term; the divergence of p and q is (p - q)^2 / (p + q), rounded
    down. Ranks start at 1 with the largest value; ties go by item, in UTF-8 order. A null lang,
    source or text counts as an empty one. A source without counted terms is compared all the same. Texts
    of any length are read whole, repeated rows count each time, and an empty table gives no rows.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.col("text").cast("binary").alias("text"),
    )
    frequent = term_documents(texts.select("lang", "text")).filter(F.col("docs") >= least_docs)
    hashes = cut_lineage(perfect_hashes(frequent.select("lang", "term"), shard_terms))
    counts = cut_lineage(term_counts(texts, hashes, block_terms))

    # All sources with the totals that their shares refer to.
    kept = hashes.groupBy("lang").agg(F.sum("size").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = cut_lineage(
        texts.groupBy("lang", "source").agg(F.lit(0).alias("_")).drop("_").join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left").fillna(0, ["total", "kept"])
    )
    by_lang = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.ceil(F.count("*") / block_sources).alias("blocks")
    )
    groups = cut_lineage(groups.join(by_lang, "lang"))

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("count"))
    # One more row per source and perfect hash, so that sources without any of its terms take part.
    absent = groups.join(hashes.select("lang", "shard", "size"), "lang", "left").select(
        "lang", "source", F.coalesce("shard", F.lit(0)).alias("shard"), F.lit(-1).alias("slot"),
        _share("0").alias("share"), F.coalesce("size", F.lit(0)).alias("size"), "blocks",
    )
    dealt = (
        shares.select("lang", "source", "shard", "slot", "share", F.lit(0).alias("size"), "blocks").union(absent)
        .withColumn("own", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    pairs = dealt.groupBy("lang", "shard", "low", "high").applyInPandas(
        _pair_divergences, "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.union(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    names = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    whole = shares.groupBy("lang", "shard", "slot").agg(
        F.sum("count").alias("count"), F.first("lang_total").alias("lang_total"), F.first("kept").alias("kept")
    ).select("lang", "shard", "slot", _share("count", "lang_total").alias("usual")).join(names, ["lang", "shard", "slot"])
    terms = shares.join(whole, ["lang", "shard", "slot"]).filter("share > usual").select(
        "lang", "source", F.col("item").cast("string").alias("item"),
        F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"),
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, found: DataFrame) -> DataFrame:
        rank = F.row_number().over(order).alias("rank")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)

    return ranked("pair", pairs).union(ranked("term", terms).filter(F.col("rank") <= top_terms))
