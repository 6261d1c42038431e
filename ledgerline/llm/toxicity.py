"""Score documents for toxicity from a learned lexicon, misspellings and context.

Terms are learned from labelled documents: words and word stems that toxic documents say far
more often than chance allows. Near duplicates count as one document together, so that copies
teach nothing, and words between quotation marks do not count as said. A word of a text matches a term that is at most one edit away; a Levenshtein automaton
of the word is run over a trie of the lexicon to find such terms. A match between
quotation marks counts apart from one in plain speech, and a small logistic model turns the
counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import words_of
from ledgerline.llm.minhash import group_near_duplicates
from ledgerline.llm.quality import fit_logistic
from ledgerline.llm.tables import stage
from ledgerline.session import read_table

# Labelled documents that lexicon and model are learned from at most, chosen by a hash of their ids.
FIT_DOCUMENTS = 20_000
# Letters of a stem, written with a final asterisk; a stem stands for all words that begin with it.
STEM_LETTERS = range(4, 8)
# A word is a sign of toxicity if more than this share of the documents that say it are toxic.
MOSTLY = 0.5
# A stem also stands for words never seen, so nearly all documents that say one of its words must be toxic.
PURE = 0.9
EDITS = 1
# Shorter terms are matched exactly: one edit away from them are too many ordinary words.
FUZZY_LENGTH = 5
QUOTES = re.compile("|".join("\u201c\u201d\u201e\u00ab\u00bb").encode())
# Marks pair up within a line; one without a partner quotes nothing.
QUOTATION = re.compile(rb'"[^"\n]*"')


class LevenshteinAutomaton:
    """Accepts the strings at most ``edits`` edits away from ``word``.

    A state maps positions in ``word`` to the fewest edits spent to get there.
    """

    def __init__(self, word: str, edits: int = EDITS):
        self.word, self.edits = word, edits

    def start(self) -> dict[int, int]:
        return {i: i for i in range(min(self.edits, len(self.word)) + 1)}

    def step(self, state: dict[int, int], letter: str) -> dict[int, int]:
        after: dict[int, int] = {}
        for at, spent in sorted(state.items()):
            moves = [(at, spent + 1)]
            if at < len(self.word):
                moves.append((at + 1, spent + (self.word[at] != letter)))
            for place, cost in moves:
                while cost <= self.edits and cost < after.get(place, self.edits + 1):
                    after[place] = cost
                    if place == len(self.word):
                        break
                    place, cost = place + 1, cost + 1
        return after

    def accepts(self, state: dict[int, int]) -> bool:
        return len(self.word) in state


class LexiconTrie:
    """Terms of a lexicon, searched with an automaton.

    One edit leaves the first or the second half of a term as it is. So for one edit, terms that
    share a half and their length have a trie of their own, which holds their other halves.
    """

    def __init__(self, terms: Iterable[str], edits: int = EDITS, fuzzy_length: int = FUZZY_LENGTH):
        terms = frozenset(terms)
        self.stems = frozenset(t[:-1] for t in terms if t.endswith("*"))
        self.edits, self.exact, self.root = edits, frozenset(t for t in terms if not t.endswith("*")), {}
        self.by_head: dict[tuple[str, int], dict] = {}
        self.by_tail: dict[tuple[str, int], dict] = {}
        for term in self.exact:
            if len(term) < fuzzy_length:
                continue
            head, tail = term[:len(term) // 2], term[len(term) // 2:]
            self._add(self.root, term)
            self._add(self.by_head.setdefault((head, len(term)), {}), tail)
            self._add(self.by_tail.setdefault((tail, len(term)), {}), head)

    @staticmethod
    def _add(node: dict, text: str) -> None:
        for letter in text:
            node = node.setdefault(letter, {})
        node[""] = {}

    def near(self, word: str) -> bool:
        """Whether a term is within the allowed edits of ``word``."""
        if self.edits != 1:
            return self._search(self.root, word)
        for size in range(max(len(word) - 1, 2), len(word) + 2):
            head, tail = size // 2, size - size // 2
            if (rest := self.by_head.get((word[:head], size))) and self._search(rest, word[head:]):
                return True
            if (rest := self.by_tail.get((word[-tail:], size))) and self._search(rest, word[:-tail]):
                return True
        return False

    def _search(self, trie: dict, word: str) -> bool:
        automaton = LevenshteinAutomaton(word, self.edits)
        open_nodes = [(trie, automaton.start())]
        while open_nodes:
            node, state = open_nodes.pop()
            for letter, below in node.items():
                if not letter:
                    if automaton.accepts(state):
                        return True
                elif after := automaton.step(state, letter):
                    open_nodes.append((below, after))
        return False

    def match(self, word: bytes) -> int:
        """2 for a term, 1 for a misspelled term, else 0."""
        text = word.decode("utf-8", "replace")
        if text in self.exact or any(text[:n] in self.stems for n in STEM_LETTERS):
            return 2
        return int(len(text) >= FUZZY_LENGTH - 1 and self.near(text))


def _straight(text: bytes | None) -> bytes:
    """``text`` with plain quotation marks."""
    text = text or b""
    return QUOTES.sub(b'"', text) if b"\xe2\x80" in text or b"\xc2" in text else text


def _split(text: bytes | None) -> tuple[list[bytes], list[bytes]]:
    """The words outside and those inside quotation marks."""
    text = _straight(text)
    return words_of(QUOTATION.sub(b" ", text)), words_of(b" ".join(QUOTATION.findall(text)))


def _features(text: bytes | None, match) -> list[float]:
    said, cited = _split(text)
    found = {w: kind for w in {*said, *cited} if (kind := match(w))}
    kinds = Counter(found.get(w) for w in said) if found else {}
    plain, close, quoted = kinds.get(2, 0), kinds.get(1, 0), sum(w in found for w in cited)
    return [np.log1p(plain), np.log1p(close), np.log1p(quoted), float(plain > 0),
            min(100.0 * plain / max(len(said) + len(cited), 1), 10.0)]


def _signs(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) >= n)]


def _telling(counts: DataFrame, overall: float, chances: int) -> DataFrame:
    """Terms whose likelihood ratio beats what the best of ``chances`` terms would reach by chance."""
    share = F.col("hits") / F.col("n")
    gain = F.col("hits") * F.log(share / overall) + F.when(
        share < 1, (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - overall))).otherwise(0.0)
    least = F.when(F.col("term").endswith("*"), max(PURE, overall)).otherwise(max(MOSTLY, overall))
    return counts.where((F.col("hits") > 0) & (share > least)).withColumn("gain", gain) \
        .where(F.col("gain") > float(np.log(chances + 1) + 2))


def _widest(counts: dict[str, float]) -> list[str]:
    """Drop stems that stand for one word or longer stem only, then terms that a kept stem covers."""
    inner = {sign for term in counts for sign in _signs(term.rstrip("*")) if sign[-1] == "*" and sign != term
             and counts.get(sign, 0) * PURE <= counts[term]}
    kept = {term for term in counts if term not in inner}
    return sorted(t for t in kept if not any(sign in kept for sign in _signs(t.rstrip("*")) if sign != t and sign[-1] == "*"))


def learn_lexicon(docs: DataFrame, labelled: DataFrame) -> list[str]:
    """Words and stems that mark toxic documents, from ``docs`` joined with the bounded table ``labelled``."""
    if labelled.select("toxic").distinct().count() < 2:
        return []
    texts = stage(docs.join(F.broadcast(labelled), "doc_id").select(
        F.monotonically_increasing_id().alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.col("toxic").cast("int").alias("toxic")), "toxic-texts")
    grouped = stage(group_near_duplicates(texts).where("group is not null").select("doc_id", "group").join(
        texts.select("doc_id", "toxic"), "doc_id"), "toxic-groups")
    copies = grouped.groupBy("group", "toxic").agg(F.count("*").alias("copies")).where("copies > 1")
    weights = stage(grouped.join(copies, ["group", "toxic"], "left").select(
        "doc_id", "toxic", (1 / F.coalesce("copies", F.lit(1))).alias("weight")), "toxic-weights")
    overall = weights.agg(F.sum(F.col("weight") * F.col("toxic")) / F.sum("weight")).first()[0]
    if not overall or overall == 1:
        return []

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label, weight in zip(*(batch.column(c) for c in ("text", "toxic", "weight"))):
                own, weight = seen[label.as_py()], weight.as_py()
                for sign in {sign for word in set(_split(text.as_py())[0]) for sign in _signs(word.decode("utf-8", "replace"))}:
                    own[sign] += weight
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([
                pa.array(terms, pa.string()), pa.array([seen[0][t] + seen[1][t] for t in terms], pa.float64()),
                pa.array([seen[1][t] for t in terms], pa.float64())], ["term", "n", "hits"])

    counts = stage(texts.join(weights.drop("toxic"), "doc_id").select("text", "toxic", "weight").mapInArrow(
        count, "term string, n double, hits double").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")), "toxic-terms")
    found = _telling(counts, overall, counts.count())
    return _widest({r.term: r.n for r in found.collect()})


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Toxicity score of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1);
    lexicon and model are learned from at most ``fit_documents`` of these labels. One row per
    document row: ``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5).

    NULL and empty texts score as texts without matches. Labels that are NULL or repeat an id with
    another value are ignored. Without labels of both kinds every score is the share of toxic
    labels, or 0 without any. Repeated rows each get a score; an empty table gives no rows.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    known = stage(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents), "toxic-labels")
    terms = learn_lexicon(docs, known)
    lexicon = docs.sparkSession.sparkContext.broadcast(terms)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = lru_cache(1 << 18)(LexiconTrie(lexicon.value).match)
        for batch in batches:
            found = pa.array([_features(t.as_py(), match) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "found"])

    described = stage(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        describe, "doc_id long, found array<double>"), "toxic-features")
    sample = described.join(F.broadcast(known), "doc_id").select("found", "toxic").limit(2 * fit_documents).toPandas()
    if sample["toxic"].nunique() == 2:
        weights = fit_logistic(np.array(sample["found"].tolist()), sample["toxic"].to_numpy(dtype=float))
        logit = F.lit(float(weights[-1]))
        for i, w in enumerate(weights[:-1]):
            logit = logit + F.col("found")[i] * float(w)
        score = 1 / (1 + F.exp(-F.greatest(F.least(logit, F.lit(30.0)), F.lit(-30.0))))
    else:
        score = F.lit(float(sample["toxic"].mean()) if len(sample) else 0.0)
    return described.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one label in five is held out from learning to measure by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
