"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter per language would need one look-up each. Here the filters are bit-sliced: a
slot holds one bit per language, so the AND of an n-gram's slots is the set of all languages
that contain it. Each language's bits are counted over the text and corrected for the false
positives that its filter's fill leads one to expect; the largest count decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import map_batches, pieces
from tallyfin.llm.near_duplicates import mixed
from tallyfin.session import cut_lineage

# Bytes in an n-gram.
GRAM_BYTES = (3, 4, 5)
# An n-gram belongs to a language if it is at least this share of the language's n-grams.
LEAST_SHARE = 1e-4
# Labelled documents per language that the filters are learned from, about.
SAMPLE_DOCS = 2000
PROBES = 3
# A language fits a text if it has at least this share of the text's n-grams. Texts in a learned
# language reach a quarter and more, texts in another language a few hundredths.
LEAST_KNOWN = 0.1
# Bytes of a long text that are looked up together; the counts of all stretches are summed.
STRETCH_BYTES = 1 << 17
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Lower-case letters; whatever stands between them becomes one blank."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def grams(text: bytes) -> np.ndarray:
    """All n-grams of ``text``, each packed with its length into 64 bits."""
    data = np.frombuffer(b" " + text.strip() + b" ", np.uint8).astype(np.uint64)
    out = []
    for size in GRAM_BYTES:
        count = len(data) - size + 1
        if count > 0:
            packed = np.full(count, size, np.uint64)
            for k in range(size):
                packed = (packed << np.uint64(8)) | data[k : k + count]
            out.append(packed)
    return np.concatenate(out) if out else np.empty(0, np.uint64)


class LanguageFilters:
    """Bit-sliced Bloom filters of the n-grams of each language."""

    def __init__(self, by_language: dict[str, np.ndarray]) -> None:
        self.languages = sorted(by_language)
        total = sum(map(len, by_language.values()))
        self.mask = np.uint64((1 << max(10, (4 * PROBES * total).bit_length())) - 1)
        self.slots = np.zeros((int(self.mask) + 1, (len(self.languages) + 7) // 8), np.uint8)
        for number, language in enumerate(self.languages):
            for at in self._places(by_language[language]):
                self.slots[at, number // 8] |= np.uint8(1 << number % 8)
        fill = self._counts(self.slots) / len(self.slots)
        self.false_rate = fill**PROBES

    def _places(self, packed: np.ndarray) -> list[np.ndarray]:
        first = mixed(packed)
        step = (first >> np.uint64(32)) | np.uint64(1)
        return [((first + step * np.uint64(k)) & self.mask).astype(np.int64) for k in range(PROBES)]

    def _counts(self, masks: np.ndarray) -> np.ndarray:
        return np.array([np.count_nonzero(masks[:, k // 8] & (1 << k % 8)) for k in range(len(self.languages))])

    def predict(self, text: bytes, least_known: float = 0.0) -> tuple[str, float]:
        """The language and its share of all languages' corrected counts.

        UNKNOWN and 0 if the language has less than ``least_known`` of the text's n-grams.
        """
        found, total = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), STRETCH_BYTES):
            packed = grams(text[at : at + STRETCH_BYTES])
            places = self._places(packed)
            masks = self.slots[places[0]]
            for place in places[1:]:
                masks = masks & self.slots[place]
            found += self._counts(masks)
            total += len(packed)
        counts = np.maximum((found - self.false_rate * total) / (1 - self.false_rate), 0)
        best = int(np.argmax(counts))
        if not counts[best]:
            return (UNKNOWN if least_known else self.languages[best]), 0.0
        if counts[best] < least_known * total:
            return UNKNOWN, 0.0
        return self.languages[best], float(counts[best] / counts.sum())


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Filters from ``labelled`` (doc_id, text, lang).

    About ``sample_docs`` documents of each language are used, chosen by a hash of the doc_id,
    and all of them for a language that has fewer. Their n-grams are counted by Spark; what
    reaches the driver are the frequent n-grams, at most 1 / LEAST_SHARE for each language.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    # One row per language, of which the filters hold a bit each anyway.
    sample = labelled.join(F.broadcast(sizes), "lang").filter(draw * F.col("n") < sample_docs)

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        languages = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        out: dict[str, list] = {"lang": [], "gram": [], "n": []}
        for language in set(languages.tolist()):
            packed = np.concatenate([grams(texts[i]) for i in np.flatnonzero(languages == language)])
            values, counts = np.unique(packed, return_counts=True)
            out["lang"] += [language] * len(values)
            out["gram"] += values.view(np.int64).tolist()
            out["n"] += counts.tolist()
        return out

    text = letters(F.col("text")).cast("binary").alias("text")
    counted = cut_lineage(map_batches(sample.select("lang", text), count, "lang string, gram long, n long")
                          .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counted.join(totals, "lang").filter(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram")
    table = frequent.toPandas()
    return LanguageFilters({k: v.to_numpy().view(np.uint64) for k, v in table.groupby("lang")["gram"]})


def identify(docs: DataFrame, filters: LanguageFilters, least_known: float = 0.0) -> DataFrame:
    """Add lang_pred and score to ``docs`` (text), from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was
    learned, and one of which no language has ``least_known`` of the n-grams. Columns of ``docs`` with those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    docs = docs.drop("lang_pred", "score", "_letters").withColumn("_letters", letters(F.col("text")).cast("binary"))
    found = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).drop("_letters")

    def predict(batches):
        known = shared.value
        for batch in pieces(batches):
            texts = batch.column("_letters").to_pylist()
            answers = [
                known.predict(x, least_known) if x and x.strip() and known.languages else (UNKNOWN, 0.0) for x in texts
            ]
            rest = batch.drop_columns(["_letters"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array([a for a, _ in answers], pa.string()), pa.array([b for _, b in answers], pa.float64())],
                names=[*rest.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, found.schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that nothing is learned from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, learned from the other documents' lang.

    A document without an id is neither held out nor learned from.
    """
    filters = learn(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    return identify(rows, filters).select("doc_id", "held_out", "lang_pred", "score")
