"""Repair of damaged conversations: the cheapest edits that make the roles alternate again.

A sound conversation may begin with a system turn; then user and assistant take turns, and the
assistant has the last word.  Every turn is kept, deleted or given to the other role, and empty
turns may be inserted.  Blank and repeated turns must go; a cut-off turn costs more to keep.

The choice is a shortest way through a graph whose nodes are (turns read, last role).  A way's
weight is one whole number: its high digits are the cost, its low digits spell the edits by
position, padded with zeros at the end.  So the smaller number is the cheaper way, and of equally
cheap ones the way whose edits come first in the alphabet.

The way is found from a few bytes per turn.  Texts then pass by one at a time, in order, so memory
holds a conversation's list of edits but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.llm.common import saved
from gridseries.operators.folding import fold_groups, fold_ordered
from gridseries.operators.joins import broadcast_if_small

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF_COST = 3

# Whose turn may follow the last role ("" before the first turn), and who speaks next if in doubt.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NEXT = {last: roles[-1] for last, roles in FOLLOWS.items()}
ROLES = {"u": "user", "a": "assistant"}

# Turns whose edits are spelt in one number; at most two insertions go before each turn.
BLOCK = 64
_DIGITS = 3 * BLOCK + 2
_DIGIT_BITS = 3
_RANK = _DIGITS * _DIGIT_BITS
_COST = _RANK + 2
_LETTERS = " DIKR"

# Turns are ordered by these; the first characters and a digest stand for the text.
ORDER = ["turn", "role", "head", "digest"]


class CheapestEdits:
    """The cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self):
        # For each last role the weight of the best way there, and the letters that it has in this block.
        self._ways = {"": (0, 0)}
        self._read = 0
        # For each finished block its letters per last role, and the role before the block.
        self._blocks: list[dict[str, tuple[str, str]]] = []
        self._before = [""]

    @staticmethod
    def _edge(way: tuple[int, int], letter: str, extra: int = 0) -> tuple[int, int]:
        weight, length = way
        digit = _LETTERS.index(letter) << _DIGIT_BITS * (_DIGITS - 1 - length)
        return weight + (COSTS[letter] + extra << _COST) + digit, length + 1

    def _insert(self) -> dict[str, tuple[int, int]]:
        """The best ways after up to two insertions."""
        ways = layer = self._ways
        for _ in range(2):
            layer = _best((NEXT[last], self._edge(way, "I")) for last, way in layer.items())
            ways = _best([*ways.items(), *layer.items()])
        return ways

    def add(self, role: str, fault: str) -> None:
        """The next turn: its role's first letter, and ``blank``, ``duplicate``, ``truncated`` or empty."""
        extra = CUT_OFF_COST if fault == "truncated" else 0
        edges = []
        for last, way in self._insert().items():
            edges.append((last, self._edge(way, "D")))
            if fault not in ("blank", "duplicate"):
                edges.append((NEXT[last], self._edge(way, "R", extra)))
                if role and role in FOLLOWS[last]:
                    edges.append((role, self._edge(way, "K", extra)))
        self._ways = _best(edges)
        self._read += 1
        if self._read % BLOCK == 0:
            self._finish_block()

    def _letters(self, way: tuple[int, int]) -> tuple[str, str]:
        """The role before the block, and the way's letters since."""
        weight, length = way
        return self._before[weight >> _RANK & 3], "".join(
            _LETTERS[weight >> _DIGIT_BITS * (_DIGITS - 1 - i) & 7] for i in range(length))

    def _finish_block(self) -> None:
        """Replace the letters of each way by its rank among the ways, which decides from now on."""
        self._blocks.append({last: self._letters(way) for last, way in self._ways.items()})
        ranked = sorted(self._ways, key=lambda last: self._ways[last][0] & (1 << _COST) - 1)
        self._ways = {last: ((self._ways[last][0] >> _COST << _COST) + (rank << _RANK), 0)
                      for rank, last in enumerate(ranked)}
        self._before = ranked

    def result(self) -> tuple[int, str]:
        """Cost and edits."""
        best = min(way for last, way in self._insert().items() if last in ("", "a"))
        last, letters = self._letters(best)
        parts = [letters]
        for block in reversed(self._blocks):
            last, letters = block[last]
            parts.append(letters)
        return best[0] >> _COST, "".join(reversed(parts))


def _best(ways) -> dict[str, tuple[int, int]]:
    found: dict[str, tuple[int, int]] = {}
    for last, way in ways:
        if last not in found or way < found[last]:
            found[last] = way
    return found


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns without nulls in role and text, and with what orders them."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.substring(text, 1, 32).alias("head"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


def _faults(keyed: DataFrame) -> DataFrame:
    """What the choice of edits needs to know of each turn: ``later`` tells a repeated one."""
    same = F.struct("conv_id", "role", "digest")
    repeated = (keyed.select(same.alias("same"), F.struct("turn").alias("first")).groupBy("same")
                .agg(F.min("first").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    blank = ~F.col("text").rlike(r"[^ \t-\r]")
    cut_off = ~F.col("text").rlike(r"[.!?][ \t-\r]*\z")
    marked = keyed.select("conv_id", *ORDER, F.when(blank, "blank").when(cut_off, "truncated").otherwise("").alias("fault"))
    return (marked.withColumn("same", same).join(broadcast_if_small(saved(repeated)), "same", "left")
            .select("conv_id", *ORDER, "fault", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("later")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: the faults found, and the cheapest ``cost`` and edits (``audit``).

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; further columns are ignored.
    Turns go by number (null first), then role and text; the same row given twice is a repeated turn.
    A null role or text is empty.  Rows with a null ``conv_id`` make up one conversation.  ``gaps`` are
    numbers missing between the first and last turn, ``illegal`` neighbours that may not follow each
    other.  In ``audit``, K keeps, D deletes, R gives the turn to the other role and I inserts an empty one.
    """
    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        edits, before, low, high, numbers = CheapestEdits(), None, None, None, 0
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        for turn, role, _, digest, fault, later in rows:
            if fault != "blank" and (later or (turn, role, digest) == before):
                fault = "duplicate"
            if fault:
                counts[fault] += 1
            if before is not None and before[1][:1] + role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            if turn is not None:
                numbers += turn != high
                low, high = turn if low is None else low, turn
            before = turn, role, digest
            edits.add(role[:1], fault)
        yield 0 if low is None else high - low + 1 - numbers, *counts.values(), *edits.result()

    return fold_groups(_faults(_keyed(turns)), ["conv_id"], ORDER, plan,
                       "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of ``plans``: ``conv_id``, ``place`` from 0, ``edit``,
    ``role`` and ``text``.

    ``turns`` are those that ``plan_repairs`` was given.  Each conversation lies in one partition, in order.
    """
    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, place = "", 0
        for edit in next(rows)[-1]:
            _, _, role, *_, text = next(rows) if edit != "I" else (0, 0, "", "")
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES[NEXT[last]]
            yield place, edit, role, text
            last, place = role[0], place + 1

    keyed = _keyed(turns).select("conv_id", F.lit(1).alias("part"), *ORDER, "text")
    # A conversation's edits come before its turns.
    edits = plans.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    return fold_groups(keyed.unionByName(edits, allowMissingColumns=True), ["conv_id"], ["part", *ORDER], repair,
                       "place long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its ``role:text`` turns joined by line ends, for each conversation with turns.

    ``repaired`` comes straight from ``repaired_turns``, whose order this relies on.
    """
    def digest(turns: Iterator[tuple]) -> Iterator[tuple]:
        state = hashlib.sha256()
        for place, role, text in turns:
            state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield (state.hexdigest(),)

    return fold_ordered(repaired.select("conv_id", "place", "role", "text"), ["conv_id"], digest, "sha256 string")
