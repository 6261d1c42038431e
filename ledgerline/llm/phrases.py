"""Phrases whose words occur together far more often than apart, by Toivonen mining.

A sample of the documents proposes phrases. A full pass then counts the proposed phrases and
their negative border: phrases that were not proposed although all their parts were. Where a
phrase of the border turns out to be frequent, the proposals grow by it, and a further pass counts
the phrases that this adds, until no pass finds anything new. No frequent phrase is missed.

These passes count 64-bit hashes, as most phrases of the border are rare and never needed as text.
A last pass counts the frequent ones by their words, so equal hashes cannot change a count.

The proposals travel as a bitmap of fixed size. Two phrases may share a bit; this only makes a
pass count a phrase that it need not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shingles import FACTOR, mix, word_hashes
from ledgerline.llm.tables import stage
from ledgerline.session import read_table

LONGEST = 3
LEAST_COUNT = 10
TOP = 2_000
# A phrase is part of a longer one that makes up this share of its occurrences.
COVERED_PERCENT = 50
# One document in so many is in the sample.
SAMPLE_STEP = 8
# Chance that the sample misses a phrase that is just frequent, where it is large enough to tell.
MISS_CHANCE = 0.01
BITMAP_BITS = 1 << 27
BUCKET_BITS = 1 << 15
# Bytes of text counted together.
PART_BYTES = 1 << 23
UNKNOWN_LANGUAGE = "und"
# ASCII letters are lower-cased, tabs are blanks, and all characters that end a piece become dots.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))


class Proposals:
    """A set of phrases, tested by one bit of their hash."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(words: np.ndarray, inside: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash of the phrase of 1, 2, ... words that begins at each place, and whether one piece holds it."""
    within, value = inside, words
    for size in range(1, longest + 1):
        if size > 1:
            within = within[:-1] & inside[size - 1:]
            value = mix(value[:-1] * np.uint64(FACTOR) + words[size - 1:])
        yield value, within


def _due(words: np.ndarray, inside: np.ndarray, longest: int, tests: list[Proposals | None]) -> Iterator[np.ndarray]:
    """Hashes of all occurrences of phrases to be counted.

    A phrase is to be counted if it is proposed or all its parts are, unless that holds for the
    earlier proposals, the second of ``tests``, too. Without proposals everything is.
    """
    held = [np.ones(len(words) + 1, dtype=bool) for _ in tests]
    for value, within in _phrases(words, inside, longest):
        due = []
        for i, test in enumerate(tests):
            if test is None:
                due.append(np.full(len(value), i == 0))
            else:
                own = test(value)
                due.append(own | (held[i][:-1] & held[i][1:]))
                held[i] = own
        yield value[within & due[0] & ~due[1]]


def _distinct(words: np.ndarray, at: np.ndarray, size: int, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different phrase that begins at one of ``at``, and how often it occurs."""
    key, bound = words[at], vocabulary
    for step in range(1, size):
        if bound * vocabulary >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            bound = len(key)
        key, bound = key * vocabulary + words[at + step], bound * vocabulary
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return at[first], counts


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a long text where pieces end."""
    start = 0
    while len(text) - start > PART_BYTES:
        end = text.find(b".", start + PART_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def _parts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to parts of about PART_BYTES, with a dot as a word wherever a piece ends."""
    waiting, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in _parts((text.as_py() or b"").translate(PLAIN)):
                waiting[lang].append(part)
                held += len(part)
                if held >= PART_BYTES:
                    yield from ((own, b".".join(parts).replace(b".", b" . ")) for own, parts in waiting.items())
                    waiting, held = defaultdict(list), 0
    yield from ((own, b".".join(parts).replace(b".", b" . ")) for own, parts in waiting.items())


def _hashes(lang: str, text: bytes) -> np.ndarray:
    """Hashes of all words of ``text``, different ones for each language."""
    return mix(word_hashes([text])[0] ^ word_hashes([lang.encode() + b" "])[0].sum(dtype=np.uint64))


def _frequent_hashes(texts: DataFrame, longest: int, least: int, *tests: Proposals | None) -> DataFrame:
    """Hashes of the phrases of ``texts`` that are due (see ``_due``) and occur ``least`` times."""
    shared = texts.sparkSession.sparkContext.broadcast([test and test.bits for test in tests])

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = [None if bits is None else Proposals(bits) for bits in shared.value]
        for lang, text in _parts_by_language(batches):
            words, end = _hashes(lang, text), _hashes(lang, b".")
            for due in _due(words, words != end[0], longest, tests):
                found, counts = np.unique(due, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["hash", "n"])

    return texts.mapInArrow(tally, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _named_phrases(texts: DataFrame, longest: int, least: int, frequent: Proposals) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and exact count ``n`` of the ``frequent`` phrases; all words of a language have size 0."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent.bits)

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = Proposals(shared.value)
        for lang, text in _parts_by_language(batches):
            number = defaultdict(count().__next__)
            number[b"."]
            found = text.split()
            words = np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found))
            names = pa.array(number, pa.binary())
            blocks = [(0, pa.array([b""], pa.binary()), [int((words > 0).sum())])]
            hashes = _hashes(lang, b" ".join(number))[words]
            for size, (value, within) in enumerate(_phrases(hashes, words > 0, longest), 1):
                at = np.flatnonzero(within)
                at, counts = _distinct(words, at[test(value[at])], size, len(number))
                if len(at):
                    phrase = pc.binary_join_element_wise(*(names.take(pa.array(words[at + i])) for i in range(size)), b" ")
                    blocks.append((size, phrase, counts))
            for size, phrase, counts in blocks:
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(counts), pa.string()), pa.array(np.full(len(counts), size, dtype=np.int32)),
                    phrase, pa.array(counts, pa.int64())], ["lang", "size", "phrase", "n"])

    return texts.mapInArrow(name, "lang string, size int, phrase binary, n long").groupBy("lang", "size", "phrase").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _propose(phrases: DataFrame, before: Proposals | None = None) -> Proposals:
    """Mark the phrases in a bitmap, built in Spark in pieces of 32,768 bits."""
    bit = F.col("hash").bitwiseAND(BITMAP_BITS - 1) + 1
    pieces = phrases.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(BITMAP_BITS // 8, dtype=np.uint8) if before is None else before.bits.copy()
    for row in pieces.toLocalIterator():
        at = (row.piece - 1) * BUCKET_BITS // 8
        bits[at:at + BUCKET_BITS // 8] |= np.frombuffer(row.bits, dtype=np.uint8)
    return Proposals(bits)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, step: int = SAMPLE_STEP) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. One row per phrase: ``lang``, ``size`` in words,
    ``phrase`` and ``n``; a row of size 0 per language holds its number of words.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    # A frequent phrase occurs this often in the sample but for a small chance; single finds propose nothing.
    expected = least / step
    lowered = max(2, int(expected - np.sqrt(2 * expected * np.log(1 / MISS_CHANCE))))
    sampled = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(step)) == 0)
    proposed, counted = _propose(_frequent_hashes(sampled.drop("doc_id"), longest, lowered, None, None)), None
    frequent, texts = Proposals(np.zeros_like(proposed.bits)), texts.drop("doc_id")
    while True:
        found = stage(_frequent_hashes(texts, longest, least, proposed, counted), "frequent-phrases")
        frequent, grown = _propose(found, frequent), _propose(found, proposed)
        if np.array_equal(grown.bits, proposed.bits):
            break
        proposed, counted = grown, proposed
    return _named_phrases(texts, longest, least, frequent).withColumn("phrase", F.col("phrase").cast("string"))


def _exact(column: str):
    return F.col(column).cast("decimal(14,0)")


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP,
                      covered: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how closely they hold together.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Pieces of text end at ``.,;:!?`` and line breaks;
    ASCII letters are lower-cased. A phrase with ``a`` occurrences is cut in two where its parts, with
    ``l`` and ``r`` occurrences, explain it best: ``score`` is 1,000,000 a² / (l r) there, rounded down.
    Phrases that mostly occur inside one longer phrase are left out. Result: ``lang``, ``rank`` from 1,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    NULL texts have no words, documents without a language form the language ``und``. Repeated rows
    count as often as they occur; ties are ordered by count, then phrase. An empty table gives no rows.
    """
    frequent = stage(frequent_phrases(docs, longest, least), "phrases")
    phrases = frequent.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", join(F.lit(1), F.col("cut")).alias("first"),
        join(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    known = frequent.where("size > 0")
    parts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    scored = parts.withColumns({"a_": _exact("a"), "l_": _exact("l"), "r_": _exact("r")}).withColumn(
        "score", F.expr("cast(1000000 as decimal(7,0)) * (a_ * a_) div (l_ * r_)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score")

    inner = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> struct(s, m))))")).alias("part"))
    inside = inner.select("lang", "longer", join(F.col("part.s"), F.col("part.m")).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)).drop("longer")

    # The best of many shares of a language first, so that no task orders all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    front = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))) \
        .where(F.col("rank") <= top)
    ranked = front.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top)
    sizes = frequent.where("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The closest phrases of all documents, language by language."""
    return mine_collocations(read_table(spark, root, "documents"))
