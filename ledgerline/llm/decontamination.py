"""Find benchmark passages in documents with Wu-Manber search over words.

A benchmark item is cut into windows of ten consecutive words; an item with fewer words is
one window. All windows of one length are searched together: a shift table tells how far
the search may jump after looking at a single pair of words, a bucket per closing pair holds
the windows that may end there, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import stage
from ledgerline.session import read_table

WINDOW_WORDS = 10
# Text of benchmark items searched in one pass over the documents; more items take more passes.
# The search tables take some 30 times this room in every Python worker.
BLOCK_BYTES = 8 << 20
# ASCII letters are lower-cased, other ASCII characters except digits separate words, and
# every byte of a non-ASCII character belongs to a word.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber tables for windows of one length.

    Windows are kept as places in the joined words of all items, which are held once. Only where
    different windows end with the same block does the bucket hold them as tuples.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.words: list[bytes] = []
        self.firsts: list[int] = []
        self.names: list[str | None] = []
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], int | dict[tuple[bytes, ...], int]] = {}
        self.also_in: dict[int, set[str | None]] = {}
        known: dict[bytes, bytes] = {}
        for name, words in items:
            first = len(self.words)
            self.firsts.append(first)
            self.names.append(name)
            self.words += [known.setdefault(word, word) for word in words]
            # Later blocks of the item close a window of their own.
            for end in range(self.block, length):
                block = tuple(self.words[first + end - self.block:first + end])
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            for start in range(first, len(self.words) - length + 1):
                self._add(start, name)

    def _add(self, start: int, name: str | None) -> None:
        window = tuple(self.words[start:start + self.length])
        block = window[-self.block:]
        held = self.buckets.setdefault(block, start)
        if isinstance(held, int) and tuple(self.words[held:held + self.length]) != window:
            held = self.buckets[block] = {tuple(self.words[held:held + self.length]): held}
        same = held if isinstance(held, int) else held.setdefault(window, start)
        if same != start:
            self.also_in.setdefault(same, set()).add(name)

    def _items(self, start: int) -> set[str]:
        names = {self.names[bisect_right(self.firsts, start) - 1], *self.also_in.get(start, ())}
        return names - {None}

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start position and items of every window that occurs in ``words``."""
        shift, bucket, furthest, length, pair = self.shift.get, self.buckets.get, self.furthest, self.length, self.block == 2
        end, last = length - 1, len(words)
        while end < last:
            block = (words[end - 1], words[end]) if pair else (words[end],)
            held = bucket(block)
            if held is None:
                end += shift(block, furthest)
                continue
            start = end - length + 1
            if isinstance(held, dict):
                held = held.get(tuple(words[start:end + 1]))
            elif self.words[held:held + length] != words[start:end + 1]:
                held = None
            if held is not None:
                yield start, self._items(held)
            end += 1


def build_searches(items: Iterable[tuple[object, str | None]], size: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search per window length for ``(item_id, text)`` rows."""
    by_length: dict[int, list[tuple[str | None, list[bytes]]]] = {}
    for item, text in items:
        words = words_of(text.encode() if text else None)
        if words:
            by_length.setdefault(min(size, len(words)), []).append((None if item is None else str(item), words))
    return [WindowSearch(found, length) for length, found in by_length.items()]


def find_hits(text: bytes | None, searches: list[WindowSearch]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged word ranges covered by windows, and items with occurring windows."""
    words = words_of(text)
    ranges, items = [], set()
    for search in searches:
        for start, found in search.occurrences(words):
            ranges.append((start, start + search.length))
            items.update(found)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return len(words), merged, items


HITS = ("doc_id long, text_hash long, n_words long, "
        "spans array<struct<first: long, past: long>>, items array<string>")


def _scan(docs: DataFrame, items: list[tuple[object, str | None]], size: int) -> DataFrame:
    searches = docs.sparkSession.sparkContext.broadcast(build_searches(items, size))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))
        for batch in batches:
            found = [find_hits(text.as_py(), searches.value) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([[{"first": a, "past": b} for a, b in ranges] for _, ranges, _ in found], spans),
                pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string())),
            ], ["doc_id", "text_hash", "n_words", "spans", "items"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
                       ).mapInArrow(search, HITS)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark windows found in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. The result has one row per document row: ``doc_id``, ``text_hash``,
    ``n_words``, ``spans`` (merged word ranges covered by occurrences) and ``items`` (distinct
    item ids as text, sorted). Words are counted over the whole text.

    NULL or empty texts have no words and no hits. Items without words are never found; an item
    without an id marks words but adds no id. An empty benchmark finds nothing. Repeated rows
    each get their own result. Benchmarks above ``block_bytes`` are searched in several passes
    whose results are merged, so what each task holds stays bounded.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    if blocks == 1:
        return _scan(docs, [tuple(r) for r in items.collect()], size)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        one = _scan(docs, [tuple(r) for r in items.where(block == number).collect()], size)
        found = one if found is None else found.union(one)
    merged = stage(found, "benchmark-hits").groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("copies"))
    joined = F.expr("""aggregate(spans, cast(array() as array<struct<first: bigint, past: bigint>>), (done, s) ->
        if(size(done) > 0 and s.first <= element_at(done, -1).past,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                  'past', greatest(s.past, element_at(done, -1).past)))),
           concat(done, array(s))))""")
    return merged.withColumn("spans", joined).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "text_hash", "n_words", "spans", "items")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark text, and from which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.past - s.first)")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark window occurs, with all their columns."""
    hits = find_contamination(docs, benchmark).where(F.size("spans") > 0).select("doc_id", "text_hash").distinct()
    keyed = docs.withColumn("__text_hash", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(hits["doc_id"]) & (keyed["__text_hash"] == hits["text_hash"])
    return keyed.join(hits, same, "left_anti").drop("__text_hash")
