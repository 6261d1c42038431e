"""Token ids of a collection in Huffman-coded files.

Texts are encoded with a given tokenizer. Ids get canonical Huffman codes of limited length from
their counts over the whole collection, so the code table is just one length per id. Each
document is a block of its own, decodable without its neighbours; long documents carry the bit
offset of every few thousand ids, and a table of all code prefixes decodes many such stretches
side by side. Files hold documents in ascending order of their ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stage
from ledgerline.session import read_table, run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
LONGEST_CODE = 20
STRETCH = 2048
# A word of Latin letters and the ASCII punctuation behind it. The dotted capital I is left out: its lower case is two characters.
LATIN_WORD = "^(?P<stem>[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+)(?P<ending>[!-/:-@\\[-`{-~]*)$"


class WordEncoder:
    """Encodes whole texts of a lower-casing word tokenizer, asking it once for each distinct word.

    No id of the tokenizer spans a blank or line end, and letters never share an id with the punctuation
    behind them, so the ids of a text are those of its words in a row. A word of plain Latin
    letters needs no normalisation but lower case and goes straight to the tokenizer's model.
    Texts are cut and ids put together for many texts at once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        model = self.tokenizer.model
        # The same model, for lists of words spelled as it wants them. The last id of a word carries a suffix.
        self.speller = Tokenizer(model)
        self.speller.pre_tokenizer = WhitespaceSplit()
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for name, i in self.tokenizer.get_vocab().items() if name.endswith(model.end_of_word_suffix)]] = True
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(ord("a"), 0x250)) if c.isalpha()}

    def _spell(self, words: pa.Array) -> pa.Array:
        """Ids of words of lower-case Latin letters, all words in one call."""
        coded = words.dictionary_encode()
        if not len(coded):
            return pa.array([], pa.binary())
        row = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        text = pc.binary_join(row, " ")[0].as_py().translate(self.spelling)
        ids = np.array(self.speller.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.last[ids]) + 1]).astype(np.int32) * 4
        found = pa.Array.from_buffers(pa.binary(), len(coded.dictionary), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        return found.take(coded.indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Ids of any words, each passed through the whole tokenizer."""
        coded = words.dictionary_encode()
        found = self.tokenizer.encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, dtype="<u4").tobytes() for e in found], pa.binary()).take(coded.indices)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        cut = pc.split_pattern(pc.replace_substring(texts if isinstance(texts, pa.Array) else pa.array(texts), "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        latin = pc.extract_regex(words.dictionary, LATIN_WORD)
        plain = latin.is_valid()
        stems, endings = latin.filter(plain).flatten()
        ids = pa.concat_arrays([
            pc.binary_join_element_wise(self._spell(pc.utf8_lower(stems)), self._tokenize(endings), b""),
            self._tokenize(words.dictionary.filter(pc.invert(plain)))])
        # Latin words come first in ``ids``, each kind in the order of the dictionary.
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        ids = ids.take(pa.array(place[words.indices.to_numpy()]))
        # The ids of all words now lie in a row, so a text's are one stretch of them.
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, dtype=np.int32)[cut.offsets.to_numpy()]
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, read once by each Python worker."""
    return WordEncoder(path)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes longer than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    single, level = [], weights
    for _ in range(longest):
        level = np.concatenate([weights, level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)]) if single else weights
        order = np.argsort(level, kind="stable")
        single.append(order < len(used))
        level = level[order]
    take = 2 * len(used) - 2
    for is_single in reversed(single):
        own = int(is_single[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class CanonicalCode:
    """Codes and decoding tables that follow from code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.longest = int(lengths.max(initial=1))
        spans = 1 << (self.longest - self.lengths[order])
        starts = np.concatenate([[0], np.cumsum(spans)[:-1]]) if len(order) else np.zeros(0, dtype=np.int64)
        self.codes = np.zeros(len(lengths), dtype=np.int64)
        self.codes[order] = starts >> (self.longest - self.lengths[order])
        self.table = np.zeros(1 << self.longest, dtype=np.int32)
        self.table[:int(spans.sum())] = np.repeat(order, spans)

    def encode(self, documents: list[np.ndarray]) -> Iterator[tuple[bytes, list[int]]]:
        """Bits of each document and the bit offset of each of its stretches."""
        ids = np.concatenate(documents)
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        past = np.cumsum([len(d) for d in documents])
        first = past - [len(d) for d in documents]
        bits = ends[past - 1] - ends[first] + sizes[first]
        words = (bits + 31) // 32
        base = np.concatenate([[0], np.cumsum(words)[:-1]])
        shift = base * 32 - (ends[first] - sizes[first])
        at = ends - sizes + np.repeat(shift, past - first)
        value = self.codes[ids] << (64 - (at & 31) - sizes)
        value = value.view(np.uint64)
        # Codes fill separate bits, so sums of at most 32 bits in double precision are exact.
        total = int(words.sum()) + 1
        packed = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), total)
        packed += np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), total + 1)[:total]
        packed = packed.astype(">u4")
        for a, b, start, count in zip(first, past, base, words):
            yield packed[start:start + count].tobytes(), (at[a:b:STRETCH] - start * 32).tolist()

    def decode(self, blocks: list[bytes], counts: list[int], offsets: list[list[int]]) -> list[np.ndarray]:
        """Ids of each block: all stretches of all blocks advance together, one id per step."""
        data = np.frombuffer(b"".join(blocks) + bytes(8), dtype=">u4").astype(np.uint64)
        pairs = (data[:-1] << np.uint64(32)) | data[1:]
        base = np.concatenate([[0], np.cumsum([len(b) for b in blocks])[:-1]]) * 8
        begins = np.concatenate([[0], np.cumsum(counts)])
        at = np.concatenate([np.asarray(o, dtype=np.int64) + b for o, b in zip(offsets, base)])
        target = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(begins, begins[1:])])
        left = np.concatenate([np.minimum(STRETCH, b - np.arange(a, b, STRETCH)) for a, b in zip(begins, begins[1:])])
        order = np.argsort(-left, kind="stable")
        at, target, left = at[order], target[order], left[order]
        out = np.zeros(begins[-1], dtype="<u4")
        running = len(left) - np.searchsorted(left[::-1], np.arange(left.max(initial=0)), side="right")
        drop = np.uint64(64 - self.longest)
        for step, n in enumerate(running):
            at, target = at[:n], target[:n]
            found = self.table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> drop]
            out[target + step] = found
            at = at + self.lengths[found]
        return np.split(out, begins[1:-1])


def _groups(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts whose ``column`` holds about ``size`` bytes."""
    start = held = 0
    for row, value in enumerate(batch.column(column)):
        length = value.as_buffer().size if value.is_valid else 0
        if held and held + length > size:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if len(batch) > start:
        yield batch.slice(start)


def encode_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 16-bit, or 32-bit for large vocabularies) of each text."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(tokenizer)
        kind = id_type(encoder.tokenizer.get_vocab_size())
        last = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            for part in _groups(batch, "text", 32 << 20):
                ids = [np.frombuffer(i, dtype="<u4").astype(kind).tobytes() + last
                       for i in encoder.encode(part.column("text").fill_null(""))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def count_ids(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole collection; tasks add up their counts first."""
    kind = id_type(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for part in _groups(batch, "ids", 4 << 20):
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), dtype=kind)
                total += np.bincount(ids, minlength=vocabulary)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(vocabulary, dtype=np.int64)
    out[rows["id"].to_numpy(dtype=np.int64)] = rows["n"]
    return out


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> str:
    """Encode all texts into Huffman-coded files below a new folder, which is returned.

    ``blocks`` holds one block per document in ascending order of ``doc_id`` (NULL first, ties by
    their ids), ``codes`` the code length of every id.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = id_type(vocabulary)
    encoded = stage(encode_ids(docs, tokenizer, end_id), "token-ids")
    lengths = code_lengths(count_ids(encoded, vocabulary))
    shared = spark.sparkContext.broadcast(lengths)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(shared.value)
        for batch in batches:
            for part in _groups(batch, "ids", 2 << 20):
                ids = [np.frombuffer(i, dtype=kind) for i in part.column("ids").to_pylist()]
                blocks, offsets = zip(*code.encode(ids))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("place"), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(offsets, pa.list_(pa.int64())), pa.array(blocks, pa.binary())],
                    ["doc_id", "place", "n_tokens", "offsets", "bits"])

    path = run_dir(spark, "tokens")
    # Ids are put in order before they are packed: finding the key ranges reads the table once more.
    tie = F.xxhash64("ids").alias("tie")
    encoded.select("*", tie).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie") \
        .withColumn("place", F.monotonically_increasing_id()) \
        .mapInArrow(pack, "doc_id long, place long, n_tokens long, offsets array<long>, bits binary") \
        .write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    spark.createDataFrame([(bytes(lengths),)], "lengths binary").write.parquet(f"{path}/codes")
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files below ``path``: ``doc_id``, ``place`` in the files and ``ids`` (32-bit) per document."""
    shared = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/codes").first()[0]))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(np.frombuffer(shared.value, dtype=np.uint8))
        for batch in batches:
            for part in _groups(batch, "bits", 8 << 20):
                ids = code.decode(*(part.column(c).to_pylist() for c in ("bits", "n_tokens", "offsets")))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("place"), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "place", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(unpack, "doc_id long, place long, ids binary")


def describe_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the files, how many ids it has and their CRC-32.

    Positions are running sums: over the files first, then over the documents of each file.
    """
    sized = stage(read_tokens(spark, path).select(
        "doc_id", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"), F.shiftright("place", 33).alias("file")), "token-places")
    totals = stage(sized.groupBy("file").agg(F.sum("n_tokens").alias("n")), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return sized.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all texts and describe them from the written files.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a vocabulary file every
    machine can read, by default the one in the folder that ``TOKENIZER_DIR`` names. One row per
    document row: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. NULL and empty texts hold
    just the end id. Repeated rows and repeated ids are written each; an empty table gives none.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return describe_tokens(docs.sparkSession, write_tokens(docs, tokenizer))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document in the token files."""
    return tokenize_documents(read_table(spark, root, "documents"))
