"""Document quality by hierarchical empirical Bayes over sites.

A linear classifier reads the shape of each text: repetition, shouting, symbols, word lengths.
Its evidence is combined with what is known about the site: the share of good text of the host
shrinks toward the global share, that of a path of the host toward the host's. How strongly
is estimated from how much sites differ beyond chance, so sites with few documents, or sites
that do not differ, add nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import words_of
from ledgerline.llm.tables import stage
from ledgerline.session import read_table

# Labelled documents the classifier is fitted on at most, chosen by a hash of their ids.
FIT_DOCUMENTS = 20_000
SHAPES = ["log_words", "distinct_words", "repeated_neighbours", "top_word", "upper_case", "symbols", "exclamations",
          "digits", "bars", "word_length", "repeated_lines"]


def text_shape(text: bytes | None) -> list[float]:
    """The numbers the classifier reads, in the order of ``SHAPES``; all but the first are shares or means."""
    text = text or b""
    words = words_of(text)
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    letters = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    share = lambda drop: (len(text) - len(text.translate(None, drop))) / size
    return [np.log1p(len(words)), len(counts) / n ** 0.8, sum(a == b for a, b in zip(words, words[1:])) / n,
            max(counts.values(), default=0) / n, upper / max(letters, 1), share(b"#$%&*+<=>@\\^_`{}~"), share(b"!?"),
            share(b"0123456789"), share(b"|"), min(sum(map(len, words)) / n, 40.0) / 10,
            1 - len(set(lines)) / max(len(lines), 1)]


def describe_shapes(docs: DataFrame, *keep: Column) -> DataFrame:
    """``keep`` columns and the ``shape`` of each ``text``."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = pa.array([text_shape(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], shapes], [*names, "shape"])

    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*keep, F.col("text").cast("binary").alias("text")).mapInArrow(
        describe, f"{schema}, shape array<double>")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights and, last, the constant of a ridge logistic regression by Newton steps."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ weights
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        weights -= move
        if np.abs(move).max() < 1e-6:
            break
    plain = weights[:-1] / scale
    return np.append(plain, weights[-1] - plain @ centre)


def _shrunk(groups: DataFrame, prior: Column, strength: float) -> Column:
    return (F.col("good") + prior * strength) / (F.col("n") + strength)


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior counts for: large where groups differ no more than by chance."""
    n, square, within = groups.agg(
        F.sum("n"), F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2),
        F.sum(F.col("spread") / F.col("n"))).first()
    between = ((square or 0.0) - (within or 0.0)) / n if n else 0.0
    whole = mean * (1 - mean)
    return 1e6 if between <= whole * 1e-6 else max(whole / between - 1, 1.0)


def score_quality(docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None,
                  fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Probability that each document is good text.

    ``docs`` needs ``doc_id``, ``text`` and, unless ``host`` and ``path`` are given, ``source``
    and ``lang``, which then name the site and its section. ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1). One row per document row: ``doc_id``, ``text_hash``, ``host``,
    ``path``, ``evidence`` (the classifier alone), ``host_share``, ``path_share``, ``score`` and
    ``keep`` (score of at least 0.5).

    The classifier is fitted on at most ``fit_documents`` labelled documents; site shares cover
    every document. Without labels of both kinds the evidence is 0.5 and everything is kept.
    NULL and empty texts have the shape of an empty text. NULL hosts and paths are groups of
    their own. Repeated rows each get a score; an empty table gives no rows.
    """
    host = host if host is not None else F.col("source")
    path = path if path is not None else F.col("lang")
    shaped = stage(describe_shapes(docs, F.col("doc_id"), F.xxhash64("text").alias("text_hash"),
                                   host.cast("string").alias("host"), path.cast("string").alias("path")), "quality-shapes")
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "quality").limit(fit_documents)
    sample = shaped.join(F.broadcast(known), "doc_id").select("shape", "quality").orderBy(F.xxhash64("shape")) \
        .limit(fit_documents).toPandas()
    if sample["quality"].nunique() == 2:
        weights = fit_logistic(np.array(sample["shape"].tolist()), sample["quality"].to_numpy(dtype=float))
    else:
        weights = np.zeros(len(SHAPES) + 1)
    logit = F.lit(float(weights[-1]))
    for i, w in enumerate(weights[:-1]):
        logit = logit + F.col("shape")[i] * float(w)
    scored = shaped.withColumn("logit", F.greatest(F.least(logit, F.lit(30.0)), F.lit(-30.0))) \
        .withColumn("evidence", 1 / (1 + F.exp(-F.col("logit"))))
    spread = F.sum(F.col("evidence") * (1 - F.col("evidence"))).alias("spread")
    paths = stage(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"), spread),
                  "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("spread").alias("spread"))
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    mean = min(max(good / n, 1e-6), 1 - 1e-6) if n else 0.5
    host_share = hosts.select(F.col("host").alias("of_host"),
                              _shrunk(hosts, F.lit(mean), _strength(hosts, mean)).alias("host_share"))
    strength = _strength(paths, mean)
    sites = stage(paths.join(host_share, F.col("host").eqNullSafe(F.col("of_host"))).select(
        F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_share",
        _shrunk(paths, F.col("host_share"), strength).alias("path_share")), "quality-sites")
    odds = F.log(F.col("path_share") / (1 - F.col("path_share"))) - float(np.log(mean / (1 - mean)))
    same = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    score = 1 / (1 + F.exp(-(F.col("logit") + odds)))
    return scored.join(sites, same, "left").withColumn("score", score).select(
        "doc_id", "text_hash", "host", "path", "evidence", "host_share", "path_share", "score",
        (F.col("score") >= 0.5).alias("keep"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the shares of good text of its site."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).drop("text_hash")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier does not reject, with all their columns."""
    poor = score_quality(docs, labels).where("not keep").select(
        F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.xxhash64("text").eqNullSafe(F.col("__hash"))
    return docs.join(stage(poor, "quality-poor"), same, "left_anti")
