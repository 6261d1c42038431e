"""Recover speaker roles in plain-text transcripts and render them as canonical turns.

A hidden Markov model reads a transcript line by line. Each role has a state for the line that
opens a turn and one for the lines that continue it; a line is seen as its speaker marker,
whether it asks something and whether it is long. Viterbi decoding finds the likeliest states.

Long transcripts are cut into pieces. A piece is first reduced to the best score between every
pair of outer states; joining these small tables gives the states at the cuts, and each piece is
then decoded between its fixed ends, with the same result as in one go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stage

ROLES = ("system", "user", "assistant")
PIECE_LINES = 4096
# Names that mark a speaker at the start of a line, by role.
MARKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|client|question|q|me|you",
    "assistant": "assistant|ai|bot|agent|model|answer|a|support",
}
OPEN, CLOSE = r"^\s*[#>*\[(<|-]*\s*", r"\s*[\])>|*]*\s*[:>\]-]\s*[*]*\s?"
SIGNS = 4 * 2 * 2
LONG_LINE = 200
STATES = 2 * len(ROLES)


def line_sign(text: Column) -> Column:
    """What the model sees of a line: 4 x (marked role or none), 2 if it ends in a question mark, 1 if long."""
    marker = F.lit(0)
    for number, role in reversed(list(enumerate(ROLES, 1))):
        marker = F.when(text.rlike(f"(?i){OPEN}(?:{MARKERS[role]}){CLOSE}"), number).otherwise(marker)
    asks = text.rlike(r"\?\s*$").cast("int")
    return F.coalesce(marker * 4 + asks * 2 + (F.length(text) > LONG_LINE).cast("int"), F.lit(0)).cast("int")


def without_marker(text: Column) -> Column:
    return F.regexp_replace(text, f"(?i){OPEN}(?:{'|'.join(MARKERS.values())}){CLOSE}", "")


class SpeakerModel:
    """Log probabilities of the first state, of state changes and of line signs; even states open a turn."""

    def __init__(self, starts: np.ndarray, moves: np.ndarray, signs: np.ndarray):
        # A transcript begins with a turn.
        starts = np.where(np.arange(STATES) % 2 == 0, starts + 1.0, 0.0)
        # A line continues the role before it or opens a turn.
        allowed = np.array([[b % 2 == 0 or a // 2 == b // 2 for b in range(STATES)] for a in range(STATES)])
        with np.errstate(divide="ignore"):
            self.starts = np.log(starts / starts.sum())
            self.moves = np.log(np.where(allowed, moves + 0.5, 0.0) / np.where(allowed, moves + 0.5, 0.0).sum(1, keepdims=True))
            self.signs = np.log((signs + 0.1) / (signs + 0.1).sum(1, keepdims=True))

    def reduce(self, signs: list[int]) -> np.ndarray:
        """Best score of a piece from each state before it to each state at its end."""
        best = np.where(np.eye(STATES, dtype=bool), 0.0, -np.inf)
        for sign in signs:
            best = (best[:, :, None] + self.moves[None]).max(axis=1) + self.signs[:, sign]
        return best

    def decode(self, signs: list[int], before: int | None = None, last: int | None = None) -> list[int]:
        """Likeliest states, after state ``before`` and ending in ``last`` where these are given."""
        score = (self.starts if before is None else self.moves[before]) + self.signs[:, signs[0]]
        back = []
        for sign in signs[1:]:
            reached = score[:, None] + self.moves
            back.append(reached.argmax(axis=0))
            score = reached.max(axis=0) + self.signs[:, sign]
        states = [int(score.argmax()) if last is None else last]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return states[::-1]


def fit_speaker_model(lines: DataFrame) -> SpeakerModel:
    """Count states, changes and signs in labelled lines.

    ``lines`` has ``conv_id``, ``line_no`` (from 0 without gaps), ``text``, ``role`` and ``opens``,
    true on the first line of a turn. Lines with another or no role are left out.
    """
    role = F.lit(None).cast("int")
    for number, name in enumerate(ROLES):
        role = F.when(F.col("role") == name, number).otherwise(role)
    seen = stage(lines.select("conv_id", "line_no", (role * 2 + F.when(F.col("opens"), 0).otherwise(1)).alias("state"),
                              line_sign(F.col("text")).alias("sign")).where("state is not null"), "speaker-lines")
    later = seen.select("conv_id", (F.col("line_no") - 1).alias("line_no"), F.col("state").alias("next"))
    moves, signs, starts = np.zeros((STATES, STATES)), np.zeros((STATES, SIGNS)), np.zeros(STATES)
    for a, b, n in seen.join(later, ["conv_id", "line_no"]).groupBy("state", "next").count().collect():
        moves[a, b] = n
    for a, b, n in seen.groupBy("state", "sign").count().collect():
        signs[a, b] = n
    for a, n in seen.where("line_no = 0").groupBy("state").count().collect():
        starts[a] = n
    return SpeakerModel(starts, moves, signs)


def _pieces(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple, list]]:
    """Rows of each piece in order; a piece may span frames."""
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    for key, piece in groupby(rows, key=lambda r: (r.conv, r.piece)):
        yield key, list(piece)


def label_lines(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """``conv_id``, ``line_no``, ``text`` and decoded ``state`` of every line, with its ``piece``."""
    # Conversations are told apart as text, so that a NULL id is one of its own.
    rows = lines.select("conv_id", "line_no", "text", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
                        F.floor(F.coalesce(F.col("line_no"), F.lit(0)) / PIECE_LINES).alias("piece"),
                        line_sign(F.col("text")).alias("sign"))
    rows = stage(rows, "transcript-lines")
    order = ["conv", "piece", "line_no", "text"]

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece")
        tables = [np.asarray(s).reshape(STATES, STATES) for s in frame["scores"]]
        # The first piece has no state before it: its open states come from decoding with free ends.
        score, back = np.asarray(frame["first"].iloc[0]), []
        for table in tables[1:]:
            reached = score[:, None] + table
            back.append(reached.argmax(axis=0))
            score = reached.max(axis=0)
        last = [int(score.argmax())]
        for step in reversed(back):
            last.append(int(step[last[-1]]))
        last = last[::-1]
        return pd.DataFrame({"conv": frame["conv"], "piece": frame["piece"], "before": [-1, *last[:-1]], "last": last})

    def reduce(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (conv, piece), own in _pieces(frames):
            signs = [r.sign for r in own]
            first = model.starts + model.signs[:, signs[0]]
            rest = model.reduce(signs[1:])
            yield pd.DataFrame({"conv": [conv], "piece": [piece], "scores": [model.reduce(signs).ravel()],
                                "first": [(first[:, None] + rest).max(axis=0)]})

    counts = rows.groupBy("conv", "piece").agg(F.count("*").alias("n"))
    long = stage(counts.groupBy("conv").agg(F.count("*").alias("pieces")).where("pieces > 1"), "transcript-long")
    cut = rows.join(long.select("conv"), "conv", "left_semi").select("conv", "piece", "line_no", "text", "sign")
    ends = stage(cut.repartition("conv", "piece").sortWithinPartitions(*order).mapInPandas(
        reduce, "conv string, piece long, scores array<double>, first array<double>")
        .groupBy("conv").applyInPandas(join, "conv string, piece long, before int, last int"), "transcript-cuts")

    def decode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, own in _pieces(frames):
            given = (None, None) if pd.isna(own[0].last) else (int(own[0].before), int(own[0].last))
            before = None if given[0] in (None, -1) else given[0]
            states = model.decode([r.sign for r in own], before, given[1])
            yield pd.DataFrame([(r.conv_id, r.conv, r.line_no, r.text, r.piece, s) for r, s in zip(own, states)],
                               columns=["conv_id", "conv", "line_no", "text", "piece", "state"]).astype(
                                   {"conv_id": "Int64", "line_no": "Int64"})

    return rows.join(ends, ["conv", "piece"], "left").repartition("conv", "piece").sortWithinPartitions(*order) \
        .mapInPandas(decode, "conv_id long, conv string, line_no long, text string, piece long, state int")


def parse_transcripts(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """Turns of plain-text transcripts.

    ``lines`` needs ``conv_id``, ``line_no`` and ``text``. One row per turn: ``conv_id``, ``turn``
    from 0, ``role``, ``text`` without speaker marker, ``first_line``, ``n_lines`` and ``rendered``,
    the turn between role tags.

    NULL texts are empty lines. Lines without an id form one transcript; lines without a number or
    with an equal one are ordered by their text. An empty table gives no turns.
    """
    states = stage(label_lines(lines, model), "transcript-states").withColumn("opens", (F.col("state") % 2 == 0).cast("int"))
    pieces = states.groupBy("conv", "piece").agg(F.sum("opens").alias("turns"))
    before = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("conv", "piece", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("conv", "piece").orderBy("line_no", "text").rowsBetween(Window.unboundedPreceding, 0)
    numbered = states.withColumn("own", F.sum("opens").over(inside)).join(offsets, ["conv", "piece"]) \
        .withColumn("turn", F.col("earlier") + F.col("own") - 1)
    plain = F.coalesce(F.when(F.col("opens") == 1, without_marker(F.col("text"))).otherwise(F.col("text")), F.lit(""))
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.floor(F.col("state") / 2).cast("int") + 1)
    turns = numbered.groupBy("conv_id", "turn").agg(
        F.min(role).alias("role"), F.min("line_no").alias("first_line"), F.count("*").alias("n_lines"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", plain.alias("text")))),
                                 lambda x: x["text"]), "\n").alias("text"))
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return turns.select("conv_id", "turn", "role", "text", "first_line", "n_lines", rendered.alias("rendered"))
