"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is a system turn, or none, and then user and assistant in turn. The cheapest
edits that make a conversation sound are found by iterative-deepening A*: a depth-first search
tries edits in alphabetical order and never goes beyond a bound on the total cost; if it finds no
way, the bound grows to the least total that exceeded it. A table remembers with how much money
left a state has failed before. The first way found is the cheapest and, among equals, the first
in alphabetical order.

Long conversations are searched in pieces, from each role that may precede a piece to each role
that it may end with, and the cheapest chain of pieces gives the edits. Edits before a turn belong
to the turn, so the result is that of one search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stage

# What an edit costs; a truncated turn that is not deleted costs TRUNCATED more.
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
# The roles by their initials: which may follow which, "" standing for the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# Longer conversations are searched in pieces of PIECE_TURNS, which are short enough to recur.
SEARCH_TURNS = 12
PIECE_TURNS = 4
# Turns that are put in order together.
BLOCK_TURNS = 4096
VISIBLE = r"[^\x20\x09-\x0D]"

Way = tuple[int, tuple[str, ...]]


@lru_cache(1 << 16)
def search_edits(turns: str, before: str, after: str | None) -> Way | None:
    """The cheapest edits that lead from role ``before`` over all ``turns`` to role ``after``.

    A turn is the initial of its role, in upper case if it is truncated, or ``-`` if it must go. The
    result is the cost and, for every turn, its edits by their initials with the roles they
    give: ``Iu`` inserts a user turn, ``D`` deletes. If ``after`` is None, the conversation ends here, and one more
    entry holds the turns to insert at its end. None if there is no way.
    """
    # Nothing leads back to the start, and only a system turn at the start to the state after one.
    if after in ("", "s") and before != after and (before or after == "" or "s" not in turns.lower()):
        return None
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "-" else min(TRUNCATED, DELETE) if turn.isupper() else 0))
    least.reverse()

    def edits(at: int, role: str) -> list[tuple[str, int, int, str]]:
        """Edits in alphabetical order, with cost and the state they lead to."""
        ways = []
        inserted = next((r for r in FOLLOWERS[role] if r != "s"), "")
        if at < len(turns):
            turn, own = turns[at], turns[at].lower()
            extra = TRUNCATED if turn.isupper() else 0
            ways.append(("D", DELETE, at + 1, role))
            ways.append(("I" + inserted, INSERT, at, inserted))
            if turn != "-":
                if own in FOLLOWERS[role]:
                    ways.append(("K" + own, KEEP + extra, at + 1, own))
                if own != inserted:
                    ways.append(("R" + inserted, REROLE + extra, at + 1, inserted))
        elif after is None:
            ways.append(("I" + inserted, INSERT, at, inserted))
        return ways

    def done(at: int, role: str) -> bool:
        return at == len(turns) and (role in ENDS if after is None else role == after)

    # No way costs more than deleting all turns and building the last roles anew.
    most = DELETE * len(turns) + 2 * INSERT
    bound = least[0]
    failed: dict[tuple[int, str], int] = {}
    while bound <= most:
        beyond = most + 1
        path, open_edits, spent = [], [iter(edits(0, before))], [0]
        if done(0, before):
            return 0, _by_turn(path, len(turns), after)
        while open_edits:
            step = next(open_edits[-1], None)
            if step is None:
                open_edits.pop()
                spent.pop()
                if path:
                    path.pop()
                continue
            name, cost, at, role = step
            total = spent[-1] + cost
            if total + least[at] > bound:
                beyond = min(beyond, total + least[at])
                continue
            if done(at, role):
                return total, _by_turn([*path, name], len(turns), after)
            left = bound - total
            if failed.get((at, role), -1) >= left:
                continue
            # Until the search of this state ends, meeting it again would only add cost.
            failed[at, role] = left
            path.append(name)
            open_edits.append(iter(edits(at, role)))
            spent.append(total)
        bound = beyond
    return None


def _by_turn(path: list[str], turns: int, after: str | None) -> tuple[str, ...]:
    """Join the edits before and on each turn."""
    out, waiting = [], ""
    for edit in path:
        waiting += edit
        if edit[0] != "I":
            out.append(waiting)
            waiting = ""
    return (*out, waiting) if after is None else tuple(out)


def _initials(edits: tuple[str, ...]) -> str:
    return "".join(c for edit in edits for c in edit if c.isupper())


def cheapest_edits(turns: str) -> Way:
    """The cheapest edits that make the conversation sound, turn by turn; see ``search_edits``.

    Turns to insert at the end stand with the last turn.
    """
    size = SEARCH_TURNS if len(turns) <= SEARCH_TURNS else PIECE_TURNS
    pieces = [turns[i:i + size] for i in range(0, len(turns), size)]
    if not pieces:
        return 0, ()
    # What the rest of the conversation costs after each role, and the way through its next piece.
    rest = {role: way[0] for role in FOLLOWERS if (way := search_edits(pieces[-1], role, None))}
    ways = [{role: (search_edits(pieces[-1], role, None)[1], "") for role in rest}]
    for piece in reversed(pieces[:-1]):
        costs, chosen = {}, {}
        for before in FOLLOWERS:
            found = [(way[0] + rest[after], _initials(way[1]), after, way[1])
                     for after in rest if (way := search_edits(piece, before, after))]
            if found:
                costs[before], _, after, edits = min(found)
                chosen[before] = edits, after
        rest = costs
        ways.append(chosen)
    role, out = "", []
    for chosen in reversed(ways):
        edits, role = chosen[role]
        out.extend(edits)
    return rest[""], (*out[:-2], out[-2] + out[-1])


def order_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in one order over all conversations and their ``fault``.

    Neither a conversation nor the copies of a turn need to fit into one task.
    """
    missing = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    order = ["conv_id", "turn", "role", "text", "row"]
    placed = stage(turns.select("conv_id", "turn", missing("role"), missing("text"), F.monotonically_increasing_id().alias("row"))
                   .repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                   .withColumn("place", F.monotonically_increasing_id()), "turns-in-order")
    first = placed.where(F.col("text").rlike(VISIBLE)).groupBy("conv_id", "role", F.md5("text")).agg(
        F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("first").isNull(), "duplicate") \
        .when(~last.isin(".", "!", "?"), "truncated")
    return placed.join(first, "place", "left").withColumn("fault", fault).drop("first")


def _decide(turns: DataFrame) -> DataFrame:
    """``place`` and ``edits`` of every turn; the first turn of a conversation has its ``cost`` and ``illegal`` role changes.

    A conversation travels as two characters per turn, about as much as the list of its edits.
    """
    role, fault = F.substring("role", 1, 1), F.col("fault")
    sign = F.when(role.isin(*NAMES), role).otherwise("x")
    state = F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(sign)).otherwise(sign)
    text = lambda name: F.array_join(F.transform("turns", lambda t: t[name]), "").alias(name)
    blocks = turns.groupBy("conv_id", F.shiftright("place", BLOCK_TURNS.bit_length() - 1).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", sign.alias("signs"), state.alias("states")))).alias("turns")) \
        .select("conv_id", F.col("turns")[0]["place"].alias("place"), text("signs"), text("states"))
    conversations = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "signs", "states"))).alias("blocks"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item in batch.column("blocks"):
                blocks = item.as_py()
                signs = "".join(b["signs"] for b in blocks)
                cost, edits = cheapest_edits("".join(b["states"] for b in blocks))
                illegal, at = sum(a + b not in LEGAL for a, b in zip(signs, signs[1:])), 0
                for block in blocks:
                    end = at + len(block["signs"])
                    yield pa.RecordBatch.from_pydict({"place": [block["place"]], "edits": [edits[at:end]],
                                                      "cost": [cost], "illegal": [illegal]})
                    at, cost, illegal = end, 0, 0

    found = conversations.select("blocks").mapInArrow(search, "place long, edits array<string>, cost long, illegal long")
    at = F.col("at") == 0
    return found.select("place", "cost", "illegal", F.posexplode("edits").alias("at", "edits")).select(
        (F.col("place") + F.col("at")).alias("place"), "edits", F.when(at, F.col("cost")).otherwise(0).alias("cost"),
        F.when(at, F.col("illegal")).otherwise(0).alias("illegal"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. One row per turn, in the order of ``place``:
    ``conv_id``, ``turn``, ``fault`` (``blank``, ``duplicate``, ``truncated`` or NULL), ``edits`` by their initials
    (Insert, then Keep, Rerole or Delete), ``messages``, the roles and texts that take the turn's place,
    and, with the first turn of a conversation, its total ``cost`` and ``illegal`` role changes.

    A NULL role or text is one blank; turns without an id form one conversation. Turns without a
    number come first, equal numbers are ordered by role and text. An empty table gives no rows.
    """
    ordered = stage(order_turns(turns), "turns-with-faults")
    edited = ordered.join(_decide(ordered), "place")
    edit = F.regexp_extract_all("edits", F.lit("([DIKR][sua]?)"), 1)
    name = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    message = lambda e: F.struct(
        F.when(e.startswith("K"), F.col("role")).otherwise(F.try_element_at(name, F.substring(e, 2, 1))).alias("role"),
        F.when(e.startswith("I"), "").otherwise(F.col("text")).alias("text"))
    return edited.select("conv_id", "place", "turn", "fault", F.regexp_replace("edits", "[a-z]", "").alias("edits"),
                         F.transform(F.filter(edit, lambda e: e != "D"), message).alias("messages"), "cost", "illegal")


def _read_through(repaired: DataFrame) -> DataFrame:
    """``conv_id``, ``audit`` and ``repaired_sha256`` of each conversation, read turn by turn."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    rows = repaired.select("conv_id", "place", "edits", F.when(F.size("messages") > 0, lines).cast("binary").alias("lines"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result():
            return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array(["".join(audit)]),
                                               pa.array([seen.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

        conv = audit = seen = None
        for batch in batches:
            for own, edits, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "lines"))):
                if audit is None or own != conv:
                    if audit is not None:
                        yield result()
                    conv, audit, seen, between = own, [], hashlib.sha256(), b""
                audit.append(edits)
                if text is not None:
                    seen.update(between + text)
                    between = b"\n"
        if audit is not None:
            yield result()

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(
        digest, "conv_id long, audit string, repaired_sha256 string")


def repair_summary(turns: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired text of every conversation in ``known``.

    ``turns`` as in ``repair_conversations``; ``known`` has the ``conv_id`` of all conversations, also
    of those that have lost every turn: they have no faults, cost nothing and have an empty text.
    """
    repaired = stage(repair_conversations(turns), "repaired-turns")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    ids = known.select("conv_id").distinct()
    same = lambda other: F.col("k.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return ids.alias("k").join(counts.alias("c"), same("c"), "left").join(_read_through(repaired).alias("t"), same("t"), "left").select(
        "k.conv_id", *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
