"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton of all items reads each document once and knows, after every word, the longest
run of words ending there that some item also has. Runs of at least ``window`` words are hits;
an item shorter than a window is a hit where it occurs whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import pieces
from tallyfin.session import cut_lineage

# Item words held by one automaton; more items are read in further passes.
BLOCK_WORDS = 500_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Keeps ASCII letters (in lower case), digits and all other letters; the rest become blanks.
_BLANKED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words in lower-case ASCII: runs of digits, ASCII letters and non-ASCII characters."""
    return (text or b"").translate(_BLANKED).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int) -> None:
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.codes.setdefault(w, len(self.codes)) for w in words]) for name, words in items if words]
        for _, sequence in coded:
            last = 0
            for code in sequence:
                last = self._extend(last, code)
        #: Per state, the windows that end in it: (words, item).
        self.windows: list[set[tuple[int, object]]] = [set() for _ in self.next]
        for name, sequence in coded:
            width = min(window, len(sequence))
            state = matched = 0
            for code in sequence:
                state, matched = self.next[state][code], min(matched + 1, width)
                while self.length[max(self.link[state], 0)] >= matched:
                    state = self.link[state]
                if matched == width:
                    self.windows[state].add((width, name))
        # A state also ends with whatever its suffixes end with.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.windows[self.link[state]]
            self.windows[state] = self.windows[state] | above if self.windows[state] else above
        self.shortest = min((min(window, len(s)) for _, s in coded), default=window)

    def _extend(self, last: int, code: int) -> int:
        known = self.next[last].get(code)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][code]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, code, known)
        return new

    def _split(self, last: int, code: int, known: int) -> int:
        twin = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = twin
        while last >= 0 and self.next[last].get(code) == known:
            self.next[last][code] = twin
            last = self.link[last]
        return twin

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[object]]:
        """Spans (first word, end) that match windows, and the items matched."""
        spans: list[tuple[int, int]] = []
        items: set[object] = set()
        coded = np.fromiter((self.codes.get(w, -1) for w in words), np.int64, len(words))
        # Only runs of item words can match, and a run must be as long as the shortest window.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], coded >= 0, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start < self.shortest:
                continue
            state = matched = 0
            for at, code in enumerate(coded[start:end].tolist(), int(start)):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if code in self.next[state]:
                    state, matched = self.next[state][code], matched + 1
                found = [x for x in self.windows[state] if x[0] <= matched]
                if found:
                    items.update(name for _, name in found)
                    longest = matched if matched >= self.window else max(width for width, _ in found)
                    first = at + 1 - longest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at + 1))
        return spans, items


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items (item_id, words), as many at a time as have ``block_words`` words."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
    for name, text in rows:
        words = words_of(bytes(text) if text is not None else None)
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Add to ``docs`` (with text): n_words, spans (first word, end of each hit run), item_ids.

    ``items`` has item_id and text. Items without words match nothing; an item with a null id
    marks words but isn't listed. A null or wordless text has no hits. Items are read in blocks
    of a bounded size, each of which passes over all documents, so any number of items works.
    Rows that repeat are each scanned. Columns of ``docs`` named like the new ones are replaced.
    ``finish`` is applied to the rows once all items were read, by the workers that read them.
    """
    docs = docs.drop("n_words", "spans", "item_ids")
    found = docs.selectExpr(
        "*", "0L AS n_words", "CAST(array() AS array<struct<first:int,end:int>>) AS spans",
        "CAST(array() AS array<string>) AS item_ids",
    )
    schema = found.schema
    blocks = _blocks(items, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

        def scan(
            batches: Iterator[pa.RecordBatch], shared=shared, end=finish if following is None else None
        ) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in pieces(batches):
                place = batch.schema.get_field_index
                n_words, spans, names = [], [], []
                old = zip(batch.column("text"), batch.column("spans"), batch.column("item_ids"), strict=True)
                for text, had, known in old:
                    words = words_of(text.as_buffer().to_pybytes() if text.is_valid else None)
                    new, hit = automaton.scan(words)
                    n_words.append(len(words))
                    if had.as_py():
                        new = _merged([(x["first"], x["end"]) for x in had.as_py()] + new)
                    spans.append([{"first": a, "end": b} for a, b in new])
                    names.append(sorted({*known.as_py(), *(x for x in hit if x is not None)}))
                columns = list(batch.columns)
                for name, values in (("n_words", n_words), ("spans", spans), ("item_ids", names)):
                    columns[place(name)] = pa.array(values, batch.schema.field(name).type)
                scanned = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
                yield scanned if end is None else end(scanned)

        found = found.mapInArrow(scan, schema)
        block = following
        if block is not None:
            found = cut_lineage(found)
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: n_words, n_hit, n_items, a digest of the item ids, and contaminated."""
    found = find_contamination(docs.select("doc_id", "text"), items, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw.lower())]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5
) -> DataFrame:
    """``docs`` with the hit passages cut out of their texts, in the same columns.

    A document of which more than ``most_covered`` of the words are hit is removed as a whole.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        for at, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                texts[at] = without_words(texts[at], [(x["first"], x["end"]) for x in spans])
        place = batch.schema.get_field_index("text")
        return batch.set_column(place, batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))

    found = find_contamination(docs, items, window, finish=cut)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.filter(hit <= most_covered * F.col("n_words")).select(docs.columns)
