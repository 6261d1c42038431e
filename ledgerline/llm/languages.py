"""Tell the language of a text from the short byte sequences it holds.

The string kernel compares two texts by the n-grams of one to four bytes that occur in both,
however often, relative to how many each has. A few labelled texts of every language serve as
landmarks (Nyström approximation): a text is described by its kernel values with them, and one
ridge regression per language tells that language from all others.

Only n-grams that occur in a landmark count. The kernel with all landmarks and the regressions are
then one matrix, so a batch of texts is scored by a single product of its n-gram table with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shingles import text_chunks
from ledgerline.llm.tables import stage
from ledgerline.session import read_table

LONGEST = 4
# Labelled texts to learn from at most and landmarks among them, shared evenly by the languages.
FIT_DOCUMENTS = 8_000
FIT_PER_LANGUAGE = 1_000
LANDMARKS = 256
RIDGE = 1e-4
UNDETERMINED = "und"
# Texts in one n-gram table.
TABLE_ROWS = 128
# ASCII letters are lower-cased; all other ASCII characters count as blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def distinct_ngrams(text: bytes, longest: int = LONGEST) -> np.ndarray:
    """Sorted codes of all n-grams of up to ``longest`` bytes: their bytes as one big-endian number."""
    data = np.frombuffer(text.translate(LETTERS), dtype=np.uint8).astype(np.uint32)
    codes, found = data, [np.unique(data)]
    for n in range(1, min(longest, len(data))):
        codes = (codes[:-1] << np.uint32(8)) | data[n:]
        found.append(np.unique(codes))
    return np.concatenate(found)


class NgramTable:
    """Finds the known n-grams of texts by following each one byte by byte from its first."""

    def __init__(self, codes: np.ndarray):
        """``codes`` is sorted and holds the beginnings of all its n-grams as well."""
        self.codes = codes
        last = (codes & np.uint32(255)).astype(np.int64)
        alphabet = np.unique(last)
        self.symbols = np.zeros(256, dtype=np.int64)
        self.symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        # Row 0 stands for unknown n-grams, whose continuations are unknown too; the last row for the empty one.
        self.root = len(codes) + 1
        self.next = np.zeros((len(codes) + 2) * self.width, dtype=np.int32)
        before = np.where(codes < 256, self.root, np.searchsorted(codes, codes >> np.uint32(8)) + 1)
        self.next[before * self.width + self.symbols[last]] = np.arange(1, len(codes) + 1)

    def present(self, texts: list[bytes]) -> np.ndarray:
        """One row per text with 1.0 for each known n-gram that it holds."""
        # The zero byte between texts has no symbol, so that no n-gram crosses it.
        data = np.frombuffer(b"\0".join(t.translate(LETTERS) for t in texts) + b"\0", dtype=np.uint8)
        symbols = self.symbols[data]
        size = len(self.codes) + 1
        rows = np.repeat(np.arange(len(texts)) * size, [len(t) + 1 for t in texts])
        held = np.zeros(len(texts) * size, dtype=bool)
        at = np.full(len(data) + 1, self.root)
        for n in range(LONGEST):
            at = self.next[at[:-1] * self.width + symbols[n:]]
            held[rows[:len(at)] + at] = True
        return held.reshape(len(texts), size)[:, 1:].astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    # One column of n-gram weights per language.
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """One row per text and one column per language."""
        return present @ self.weights / _length(present)


def _length(present: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def _tables(texts: Iterable[bytes | None], table: NgramTable) -> Iterator[np.ndarray]:
    for group in text_chunks(texts):
        for start in range(0, len(group), TABLE_ROWS):
            yield table.present(group[start:start + TABLE_ROWS])


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of every language, chosen by a hash, with their ``place`` in that order."""
    order = Window.partitionBy("lang").orderBy("place")
    hashed = labelled.withColumn("place", F.xxhash64("doc_id", "text"))
    # Only hashes are ranked; the texts stay where they are.
    ends = hashed.select("lang", "place").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= per_language).groupBy("lang").agg(F.max("place").alias("end"))
    return hashed.join(F.broadcast(ends), "lang").where("place <= end").drop("end")


def fit_languages(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS,
                  landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Learn to tell the languages of ``labelled``, which needs ``doc_id``, ``text`` and ``lang``.

    At most ``fit_documents`` texts are learned from. Rows without a language or without a letter
    teach nothing; without any other the result is None.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return None
    share = max(min(FIT_PER_LANGUAGE, fit_documents // len(languages)), 1)
    sample = stage(_sample(known, share).withColumn("text", F.col("text").cast("binary")), "language-sample")
    order = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    chosen = sample.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(landmarks // len(languages), 1))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                yield pa.RecordBatch.from_arrays([pa.array([distinct_ngrams(text.as_py()).tobytes()])], ["codes"])

    held = [np.frombuffer(r.codes, dtype=np.uint32) for r in chosen.select("text").mapInArrow(describe, "codes binary").collect()]
    codes = np.unique(np.concatenate(held))
    marks = np.zeros((len(held), len(codes)), dtype=bool)
    for row, own in enumerate(held):
        marks[row, np.searchsorted(codes, own)] = True
    shared = sample.sparkSession.sparkContext.broadcast((codes, np.packbits(marks, axis=1)))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_codes, packed = shared.value
        table = NgramTable(known_codes)
        others = np.unpackbits(packed, axis=1, count=len(known_codes)).astype(np.float32)
        others = (others / _length(others)).T
        for batch in batches:
            values = [row for present in _tables((t.as_py() for t in batch.column("text")), table)
                      for row in (present @ others / _length(present)).astype(np.float64)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(values, pa.list_(pa.float64()))], ["lang", "kernel"])

    rows = sample.select("lang", "text").mapInArrow(compare, "lang string, kernel array<double>").toPandas()
    kernel = np.array(rows["kernel"].tolist())
    wanted = (rows["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)[None]).astype(float)
    marks = marks.astype(np.float32)
    marks /= _length(marks)
    among = (marks @ marks.T).astype(np.float64)
    # Copies among the landmarks make the system singular without the second term.
    system = kernel.T @ kernel + RIDGE * len(kernel) * (among + 1e-3 * np.eye(len(among)))
    return LanguageModel(languages, codes, marks.T @ np.linalg.solve(system, kernel.T @ wanted).astype(np.float32))


def tell_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The likeliest language of every document.

    ``docs`` needs ``doc_id`` and ``text``. One row per document row: ``doc_id``, ``lang_pred`` and
    ``score``, the language's share of all positive evidence, from 0 to 1.

    Texts that are NULL or have no letter, and all texts without a model, are ``und`` with score 0.
    A text that shares no n-gram with any landmark gets the first language with score 0. Repeated
    rows each get a language; an empty table gives no rows.
    """
    unknown = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    if model is None:
        return docs.select("doc_id", *unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = NgramTable(shared.value.codes)
        for batch in batches:
            best, share = [], []
            for present in _tables((t.as_py() for t in batch.column("text")), table):
                scores = np.maximum(shared.value.scores(present).astype(np.float64), 0)
                best.extend(shared.value.languages[i] for i in scores.argmax(axis=1))
                share.append(scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9))
            found = pa.array(np.concatenate(share) if share else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), found, batch.column("worded")],
                                             ["doc_id", "lang_pred", "score", "worded"])

    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded")
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), worded).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, worded boolean")
    return found.select("doc_id", *(F.when(F.col("worded"), F.col(c.name)).otherwise(F.lit(value)).alias(c.name)
                                    for c, value in zip(found.schema.fields[1:3], (UNDETERMINED, 0.0))))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one labelled document in four is held out from learning to measure by."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return tell_languages(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
