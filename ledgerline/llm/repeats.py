"""Remove passages that an earlier document already has, by sorting suffixes.

A passage counts from 50 bytes on. All 50-byte strings of the collection are suffixes cut to
that length; equal ones stand side by side in suffix order, and all but those of the smallest
document are repeats.

Suffixes are not shuffled one by one. Neighbouring ones that share the smallest hash of a short
substring form one stretch of text, and equal strings always lie in stretches with equal hashes.
So the hashes travel first, without text, to find the stretches whose hash other documents have
too. Only those then travel as text to the partition of their hash. Hashes only choose which texts
meet; what is removed is decided by sorting the texts. Stretches are sorted as a whole first,
already before the shuffle, so that one of each remains; of those that differ, all suffixes are
sorted. The stretches at the edges of a passage that very many documents share would all meet in
one partition; they are cut into single passages, which are dealt by a hash of their own. Sorting
is done by multikey quicksort over the first bytes, then by a blind trie that looks only at bytes
which branch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shingles import BYTE_VALUES, FACTOR, _powers, mix, text_chunks
from ledgerline.llm.tables import stage
from ledgerline.session import read_table

PASSAGE = 50
# Bytes of the substrings whose hashes bring passages together: long enough to be rare in unrelated texts.
GRAM = 20
PARTITION_BYTES = 8 << 20
# Hashes take far less room than text, so that many more stretches fit into one partition of them.
HASH_PARTITION_BYTES = 4 * PARTITION_BYTES
SHALLOW = 2
SMALL_SORT = 4096
LAST_ID = (1 << 63) - 1


def multikey_order(keys: np.ndarray, depth: int) -> np.ndarray:
    """Order of the rows of ``keys`` by their first ``depth`` characters (8 bytes each)."""
    out, done = np.empty(len(keys), dtype=np.int64), 0
    waiting = [(np.arange(len(keys)), 0)]
    while waiting:
        rows, at = waiting.pop()
        if at < depth and len(rows) > SMALL_SORT:
            own = keys[rows, at]
            pivot = np.partition(own[::max(1, len(own) // 255)], 127 if len(own) > 254 else 0)[127]
            low, high = own < pivot, own > pivot
            waiting += [(rows[high], at), (rows[~(low | high)], at + 1), (rows[low], at)]
            continue
        if at < depth:
            rows = rows[np.lexsort(keys[rows, at:depth].T[::-1])]
        out[done:done + len(rows)] = rows
        done += len(rows)
    return out


def blind_trie_order(keys: np.ndarray, order: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Finish ``order``, sorted to ``depth``, and number the groups of equal rows.

    Every group with equal beginnings is a trie node. Levels at which all its rows agree are
    skipped unread by the sort; a level where they differ splits the node into children.
    """
    new = np.ones(len(order), dtype=bool)
    if len(order) > 1:
        new[1:] = (keys[order[1:], :depth] != keys[order[:-1], :depth]).any(axis=1)
    for level in range(depth, keys.shape[1]):
        starts = np.flatnonzero(new)
        own = keys[order, level]
        branches = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
        node = np.cumsum(new) - 1
        rows = np.flatnonzero(branches[node])
        if len(rows):
            moved = rows[np.lexsort((own[rows], node[rows]))]
            order[rows] = order[moved]
            own[rows] = own[moved]
            new[rows[1:]] |= own[rows[1:]] != own[rows[1:] - 1]
    return order, np.cumsum(new) - 1


def deep_shallow_sort(keys: np.ndarray, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``keys`` and, in that order, the number of their group of equal rows."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return blind_trie_order(keys, multikey_order(keys, shallow), shallow)


def _spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(FACTOR, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(FACTOR, -1, 1 << 64), len(data))[starts]
               + (ends - starts).astype(np.uint64))


def _window_minima(data: np.ndarray, passage: int, gram: int) -> np.ndarray:
    """For every position, the smallest hash of the ``gram``-byte substrings of the passage that starts there."""
    values, width = BYTE_VALUES[data], 1
    while width < gram:
        step = min(width, gram - width)
        values = mix(values[:len(values) - step] * np.uint64(FACTOR) + values[step:])
        width += step
    reach, width = passage - gram + 1, 1
    while width < reach:
        step = min(width, reach - width)
        values = np.minimum(values[:len(values) - step], values[step:])
        width += step
    return values


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``starts .. starts + lengths`` in a row."""
    firsts = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)


def _later_copies(data: bytes, starts: np.ndarray, lengths: np.ndarray, meeting: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of these pieces of ``data`` (8 bytes or more) a smaller ``doc`` has too, among those with an equal ``meeting``."""
    if not len(starts):
        return np.zeros(0, dtype=bool)
    # Characters of 8 bytes from every byte on; the last of a piece overlaps the one before, so that it ends with it.
    characters = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    keys = np.stack([meeting.view(np.uint64), *[characters[starts + np.minimum(c, lengths - 8)] for c in range(0, lengths.max(), 8)],
                     lengths.astype(np.uint64)], axis=1, dtype=np.uint64, casting="unsafe")
    order, group = deep_shallow_sort(keys)
    smallest = np.minimum.reduceat(doc[order], _cuts(group)[:-1])[group]
    later = np.zeros(len(order), dtype=bool)
    later[order] = doc[order] > smallest
    return later


SPANS = ["doc", "mark", "first", "past"]


def _pack(columns: list[np.ndarray], text: bytes) -> bytes:
    return zstandard.compress(np.stack(columns).astype(np.int64).tobytes() + text, 1)


def _unpack(n: int, body: bytes) -> tuple[np.ndarray, bytes]:
    body = zstandard.decompress(body)
    return np.frombuffer(body, dtype=np.int64, count=5 * n).reshape(5, n), body[40 * n:]


def _stretches(texts: list[bytes], passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of the joined ``texts``: number of the text, first byte, end and smallest hash.

    A stretch ends with the last byte of its last passage. Where a substring repeats itself, as in a
    row of dashes, stretches end after as many passages as can hold one substring.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < passage:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    minima = _window_minima(data, passage, gram)
    inside = owner[:len(minima)] == owner[passage - 1:]
    breaks = np.ones(len(minima), dtype=bool)
    breaks[1:] = (minima[1:] != minima[:-1]) | (owner[1:len(minima)] != owner[:len(minima) - 1]) \
        | (inside[1:] != inside[:-1])
    first = np.flatnonzero(breaks)
    past = np.append(first[1:], len(minima))
    first, past = first[inside[first]], past[inside[first]]
    most = passage - gram + 1
    pieces = -(-(past - first) // most)
    first = np.repeat(first, pieces) + most * _ranges(np.zeros(len(pieces), dtype=np.int64), pieces)
    past = np.minimum(first + most, np.repeat(past, pieces))
    return owner[first], first, past + passage - 1, minima[first]


def _text_groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    """Rows of a batch in groups of bounded size, with their texts and where each begins in the joined ones."""
    row = 0
    for texts in text_chunks(t.as_py() for t in batch.column("text")):
        yield batch.slice(row, len(texts)), texts, np.cumsum([0, *map(len, texts)])[:-1]
        row += len(texts)


def _cuts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows with equal values begin, and the number of rows."""
    new = np.ones(len(columns[0]) + 1, dtype=bool)
    new[1:-1] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new) if len(columns[0]) else np.zeros(1, dtype=np.int64)


HASHED = np.dtype([("doc", "<i8"), ("mark", "<u4"), ("first", "<u4"), ("hash", "<u4")])


def hash_stretches(parts: int, passage: int = PASSAGE, gram: int = GRAM):
    """Task function from texts to the hashes and places of their stretches, packed by partition."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts, offset in _text_groups(batch):
                own, first, _, hashes = _stretches(texts, passage, gram)
                number = (hashes % np.uint64(parts)).astype(np.int64)
                order = np.argsort(number, kind="stable")
                own, number = own[order], number[order]
                values = {"doc": rows.column("doc").to_numpy()[own], "mark": rows.column("mark").to_numpy()[own],
                          "first": first[order] - offset[own], "hash": hashes[order] // np.uint64(parts)}
                cuts = _cuts(number)
                bodies = [zstandard.compress(b"".join(v[a:b].astype(HASHED[c]).tobytes() for c, v in values.items()), 1)
                          for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number[cuts[:-1]].astype(np.int32)), pa.array(np.diff(cuts), pa.int64()),
                     pa.array(bodies, pa.binary())], ["part", "n", "body"])

    return cut


def _short(hashes: np.ndarray, parts: int) -> np.ndarray:
    """What the partition of a hash and its 32 bits there tell of it, as one number."""
    return (hashes // np.uint64(parts)).astype(np.uint32).astype(np.int64) * parts + (hashes % np.uint64(parts)).astype(np.int64)


def find_shared(parts: int, most: int):
    """Group function from packed hashes to ``doc, mark, place`` of the stretches whose hash another document has too.

    ``often`` is the short form of a hash that more than ``most`` stretches have, else NULL. Only 32
    bits of a hash are compared: a chance match costs a needless comparison of texts, no more.
    """
    def find(group: pa.Table) -> pa.Table:
        columns = {name: [] for name in HASHED.names}
        for n, body in zip(group.column("n").to_pylist(), group.column("body").to_pylist()):
            body, at = zstandard.decompress(body), 0
            for name in HASHED.names:
                columns[name].append(np.frombuffer(body, dtype=HASHED[name], count=n, offset=at))
                at += n * HASHED[name].itemsize
        doc, mark, first, hashes = (np.concatenate(c) for c in columns.values())
        order = np.argsort(hashes, kind="stable")
        cuts = _cuts(hashes[order])
        several = np.minimum.reduceat(doc[order], cuts[:-1]) != np.maximum.reduceat(doc[order], cuts[:-1])
        counts = np.zeros(len(order), dtype=np.int64)
        counts[order] = np.repeat(np.diff(cuts), np.diff(cuts))
        rows = order[np.repeat(several, np.diff(cuts))]
        rows = rows[np.lexsort((first[rows], mark[rows], doc[rows]))]
        often = hashes[rows].astype(np.int64) * parts + group.column("part")[0].as_py()
        return pa.table({"doc": pa.array(doc[rows], pa.int64()), "mark": pa.array(mark[rows], pa.int64()),
                         "place": pa.array(first[rows], pa.int32()),
                         "often": pa.array(often, pa.int64(), mask=counts[rows] <= most)})

    return find


def cut_stretches(parts: int, often, hash_parts: int, passage: int = PASSAGE, gram: int = GRAM):
    """Task function from texts to their shared stretches, packed by partition; repeats settled here are marked.

    Stretches whose hash is in the broadcast ``often`` are cut into single passages.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts, offset in _text_groups(batch):
                ids, marks = rows.column("doc").to_numpy(), rows.column("mark").to_numpy()
                joined = b"".join(texts)
                data = np.frombuffer(joined, dtype=np.uint8)
                own, first, ends, hashes = _stretches(texts, passage, gram)
                shared = np.zeros(len(data), dtype=bool)
                for text, start, places in zip(texts, offset, rows.column("places")):
                    at = places.values.to_numpy()
                    shared[start + at[at < len(text)]] = True
                own, first, ends, hashes = (c[shared[first]] for c in (own, first, ends, hashes))
                if not len(first):
                    continue
                copies = _later_copies(joined, first, ends - first, hashes, ids[own])
                later, left = np.flatnonzero(copies), np.flatnonzero(~copies)
                common = np.isin(_short(hashes[left], hash_parts), often.value)
                if common.any():
                    wide, left = left[common], left[~common]
                    counts = (ends - first)[wide] - passage + 1
                    singles, at = np.repeat(own[wide], counts), _ranges(first[wide], counts)
                    single_hashes = _spans_hash(data, at, at + passage)
                    copies = _later_copies(joined, at, np.full(len(at), passage), single_hashes, ids[singles])
                    later = np.append(later, np.flatnonzero(copies) + len(own))
                    left = np.append(left, np.flatnonzero(~copies) + len(own))
                    own, first, ends = np.append(own, singles), np.append(first, at), np.append(ends, at + passage)
                    hashes = np.append(hashes, single_hashes)
                number = np.append(np.full(len(later), -1), (hashes[left] % np.uint64(parts)).astype(np.int64))
                some = np.append(later, left)
                order = np.argsort(number, kind="stable")
                some, number = some[order], number[order]
                cuts = _cuts(number)
                bodies = []
                for a, b in zip(cuts, cuts[1:]):
                    part = some[a:b]
                    lengths = (ends - first)[part]
                    text = data[_ranges(first[part], lengths)].tobytes() if number[a] >= 0 else b""
                    bodies.append(_pack([ids[own[part]], marks[own[part]], (first - offset[own])[part], lengths,
                                         hashes[part].view(np.int64)], text))
                # Settled repeats travel with any partition; they are only passed on.
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(number[cuts[:-1]] < 0, ids[0] % parts, number[cuts[:-1]]).astype(np.int32)),
                    pa.array(number[cuts[:-1]] < 0), pa.array(np.diff(cuts), pa.int64()), pa.array(bodies, pa.binary())],
                    ["part", "settled", "n", "body"])

    return cut


def _shared_passages(columns: np.ndarray, text: bytes, passage: int) -> np.ndarray:
    """``doc, mark, first, past`` of passages in these stretches that a smaller document has too."""
    doc, mark, start, length, meeting = columns
    at = np.cumsum(length) - length

    def in_several(rows: np.ndarray) -> np.ndarray:
        """Those of ``rows`` whose hash occurs in more than one document."""
        order = rows[np.argsort(meeting[rows], kind="stable")]
        if not len(order):
            return order
        cuts = _cuts(meeting[order])
        several = np.minimum.reduceat(doc[order], cuts[:-1]) != np.maximum.reduceat(doc[order], cuts[:-1])
        return order[np.repeat(several, np.diff(cuts))]

    rows = in_several(np.arange(len(doc)))
    copies = _later_copies(text, at[rows], length[rows], meeting[rows], doc[rows])
    whole = rows[copies]
    found = [np.stack([doc[whole], mark[whole], start[whole], (start + length)[whole]])]
    rows = in_several(rows[~copies])
    if len(rows):
        counts = length[rows] - passage + 1
        source = np.repeat(rows, counts)
        place = _ranges(at[rows], counts)
        hit = _later_copies(text, place, np.full(len(place), passage), meeting[source], doc[source])
        runs = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & (source[1:] == source[:-1])]))
        ends = np.flatnonzero(hit & ~np.concatenate([hit[1:] & (source[1:] == source[:-1]), [False]]))
        own = source[runs]
        first = start[own] + place[runs] - at[own]
        found.append(np.stack([doc[own], mark[own], first, first + ends - runs + passage]))
    return np.concatenate(found, axis=1)


def find_repeats(passage: int):
    """Group function from the packed stretches of one partition to repeated spans."""
    def find(group: pa.Table) -> pa.Table:
        settled, columns, texts = [], [], []
        for is_settled, n, body in zip(*(group.column(c).to_pylist() for c in ("settled", "n", "body"))):
            own, text = _unpack(n, body)
            if is_settled:
                settled.append(np.stack([own[0], own[1], own[2], own[2] + own[3]]))
            else:
                columns.append(own)
                texts.append(text)
        if columns:
            settled.append(_shared_passages(np.concatenate(columns, axis=1), b"".join(texts), passage))
        return pa.table(dict(zip(SPANS, np.concatenate(settled, axis=1))))

    return find


def remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple[bytes, int]:
    """``text`` without the bytes of any span, and the number of separate runs removed."""
    text, kept, runs, end = text or b"", [], 0, 0
    last = -1
    for span in sorted((s["first"], s["past"]) for s in spans or []):
        if span[0] > last:
            kept.append(text[end:span[0]])
            runs += 1
        last = end = max(end, span[1])
    return b"".join([*kept, text[end:]]), runs


def deal_stretches(keyed: DataFrame, total: int, passage: int, partition_bytes: int) -> DataFrame:
    """Shared stretches of ``keyed`` texts of ``total`` bytes, packed by the partition that compares them."""
    hash_parts = int(total // HASH_PARTITION_BYTES) + 1
    hashed = keyed.select("doc", "mark", "text").mapInArrow(
        hash_stretches(hash_parts, passage), "part int, n long, body binary").repartitionById(hash_parts, "part")
    # With its place and hash a stretch takes about two passages of room.
    shared = stage(hashed.groupBy("part").applyInArrow(
        find_shared(hash_parts, partition_bytes // (2 * passage)), "doc long, mark long, place int, often long"), "repeat-places")
    often = shared.where("often is not null").groupBy("often").agg(F.count("*").alias("n")).toPandas()
    singles = int(often["n"].sum()) * (passage - GRAM + 1)
    parts = int((total + singles * 2 * passage) // partition_bytes) + 1
    known = keyed.sparkSession.sparkContext.broadcast(often["often"].to_numpy(dtype=np.int64))
    shared = shared.groupBy("doc", "mark").agg(F.collect_list("place").alias("places"))
    # This join and the one that removes the spans read the same columns, so that Spark shuffles the texts once for the two.
    # One partition per task, however many there are.
    return keyed.join(shared, ["doc", "mark"]).select("doc_id", "doc", "mark", "text", "places").mapInArrow(
        cut_stretches(parts, known, hash_parts, passage), "part int, settled boolean, n long, body binary"
    ).repartitionById(parts, "part")


def remove_repeats(docs: DataFrame, passage: int = PASSAGE, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """Cut every passage of at least ``passage`` bytes that a document with a smaller id holds.

    ``docs`` needs ``doc_id`` and ``text``. One row per document row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (separate runs removed) and ``kept``, the bytes that remain, which may
    cut through a character. Every passage is judged on the input, so removing one never saves another.

    NULL and empty texts have no bytes. A passage within one document, or in rows with one id, is no
    repeat. A document without an id comes last. An empty table gives no rows.
    """
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("mark"), F.col("text").cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stretches = deal_stretches(keyed, total, passage, partition_bytes)
    spans = stretches.groupBy("part").applyInArrow(find_repeats(passage), "doc long, mark long, first long, past long")
    spans = spans.distinct().groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "past")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            done = [remove_spans(t, s) for t, s in zip(texts, batch.column("spans").to_pylist())]
            sizes = [len(t or b"") for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([n - len(k) for n, (k, _) in zip(sizes, done)], pa.int64()),
                pa.array([r for _, r in done], pa.int64()), pa.array([k for k, _ in done], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, ["doc", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a checksum of what remains."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
