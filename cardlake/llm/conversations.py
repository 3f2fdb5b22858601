"""Repairing the structure of conversations by the cheapest edits.

A conversation should start with at most one system turn and then alternate
between user and assistant, ending with the assistant.  Rows are kept, given
another role, deleted or joined by empty turns, whatever costs least; among
equally cheap ways the audit, one letter an edit, that sorts first wins.

Rows are dealt by range of conversation and turn, so that a conversation of
any length spans many tasks.  Each task finds, for every state in which its
rows can be entered and left, the cheapest edits between; one pass over these
few results then picks the way through the whole conversation.  Audits that
compete share their beginnings as linked entries.  An entry knows those
1, 2, 4, ... places before it and a rolling hash of all up to it, so that the
first difference of two audits is found in a logarithmic number of steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_dir

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\f\r"
# Rows whose edits one task searches at once.
PIECE_ROWS = 2048

# Roles by initial: where each may stand, as the state before it and after it.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
# Empty turns that complete a conversation left in each state.
COMPLETED = {START: "", SYSTEM: "IJ", USER: "J", ASSISTANT: ""}
# Internal letters tell the new role apart: I and R make a user turn, J and S an assistant turn.
AUDIT_LETTERS = ("JS", "IR")

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


class Audit:
    """Entries of edits, linked to the audit that they continue."""

    __slots__ = ("entry", "before", "print")

    def __init__(self, entry: str = "", previous: Audit | None = None) -> None:
        self.entry, self.before, self.print = entry, [], 0
        if previous is not None:
            self.print = (previous.print * _BASE + crc32(entry.encode()) + 1) % _MODULUS
            self.before.append(previous)
            while len(self.before[-1].before) >= len(self.before):
                self.before.append(self.before[-1].before[len(self.before) - 1])

    def entries(self) -> list[str]:
        found, at = [], self
        while at.before:
            found.append(at.entry)
            at = at.before[0]
        return found[::-1]

    def precedes(self, other: Audit) -> bool:
        """Whether these entries sort before the equally many ones of ``other``."""
        a, b = self, other
        for k in reversed(range(len(a.before))):
            if k < len(a.before) and a.before[k].print != b.before[k].print:
                a, b = a.before[k], b.before[k]
        if a.before[0] is not b.before[0]:
            # Equal hashes of different entries, or equal entries built apart.
            return self.entries() < other.entries()
        return a.entry < b.entry


Ways = dict[int, tuple[int, Audit]]
Table = dict[int, list[tuple[int, int, str]]]


def advance(ways: Ways, table: Table) -> Ways:
    """The cheapest way to each state after one more row or piece; ``table`` lists (next state, cost, entry) by state."""
    best: dict[int, tuple[int, Audit, str]] = {}
    made: Ways = {}
    for state, (paid, audit) in ways.items():
        for after, cost, entry in table.get(state, ()):
            total, held = paid + cost, best.get(after)
            if held is None or total < held[0]:
                best[after] = (total, audit, entry)
                made.pop(after, None)
            elif total == held[0]:
                if after not in made:
                    made[after] = (total, Audit(held[2], held[1]))
                rival = Audit(entry, audit)
                if rival.precedes(made[after][1]):
                    best[after], made[after] = (total, audit, entry), (total, rival)
    return {s: made.get(s) or (total, Audit(entry, audit)) for s, (total, audit, entry) in best.items()}


@lru_cache(None)
def row_table(initial: str, fault: str) -> Table:
    """Every edit of one row, with the empty turns put before it; ``fault`` is blank, duplicate, truncated or empty."""
    table = {}
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        at, cost, entry = state, 0, ""
        for _ in range(3):
            edits = [(at, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                edits += [(STEPS.get((at, initial)), extra, "K")]
                edits += [(STEPS.get((at, role)), extra + REROLE, letter) for role, letter in (("u", "R"), ("a", "S"))]
            for after, price, letter in edits:
                way = (cost + price, entry + letter)
                if after is not None and way < best.get(after, (way[0] + 1,)):
                    best[after] = way
            role = "a" if at == USER else "u"
            at, cost, entry = STEPS[at, role], cost + INSERT, entry + ("J" if role == "a" else "I")
        table[state] = [(after, *way) for after, way in best.items()]
    return table


def cheapest(ways: Ways) -> tuple[int, list[str]]:
    """Cost and entries of the best complete conversation; empty turns that end it belong to its last entry."""
    ends = {s: [(START, len(tail) * INSERT, tail)] for s, tail in COMPLETED.items()}
    cost, audit = advance(ways, ends)[START]
    *entries, last, tail = audit.entries()
    return cost, [*entries, last + tail]


def _illegal(initials: Iterable[str]) -> int:
    """Neighbouring roles that may not follow each other."""
    initials = list(initials)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _solve_piece(rows: pd.DataFrame) -> pd.DataFrame:
    """Per conversation in a run of rows: the cheapest edits from each state to each state."""
    rows = rows.sort_values("position")
    keys, found, start = rows["key"].tolist(), [], 0
    positions, initials, faults = rows["position"].tolist(), rows["initial"].tolist(), rows["fault"].tolist()
    for end in range(1, len(keys) + 1):
        if end < len(keys) and keys[end] == keys[start]:
            continue
        # Only the first rows can continue a conversation that begins in an earlier run.
        for state in range(4) if start == 0 else (START,):
            ways: Ways = {state: (0, Audit())}
            for i in range(start, end):
                ways = advance(ways, row_table(initials[i], faults[i]))
            for after, (cost, audit) in ways.items():
                found.append((
                    keys[start], positions[start], state, after, cost, "".join(audit.entries()),
                    _illegal(initials[start:end]), initials[start], initials[end - 1],
                ))
        start = end
    return pd.DataFrame(found, columns=["key", "start", "state", "after", "cost", "edits", "illegal", "first", "last"])


_PIECE = "key string, start long, state int, after int, cost long, edits string, illegal long, first string, last string"


def _join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest way through each conversation, whose pieces come in order.

    One row per piece with its edits; the last one also has the conversation's totals.
    """
    out: list[tuple] = []
    ways, table, starts = {START: (0, Audit())}, {}, []
    key, illegal, last = None, 0, None

    def close() -> None:
        cost, entries = cheapest(advance(ways, table))
        # The piece's own edits and the turns that complete the conversation are one entry.
        audit = "".join(entries).translate(str.maketrans(*AUDIT_LETTERS))
        for at, edits in zip(starts, entries):
            out.append((key, at, edits, None, None, None))
        out[-1] = (*out[-1][:3], cost, illegal, audit)

    for batch in batches:
        for row in batch.itertuples(index=False):
            if starts and row.key != key:
                close()
                ways, table, starts, illegal, last = {START: (0, Audit())}, {}, [], 0, None
            if not starts or row.start != starts[-1]:
                if starts:
                    ways = advance(ways, table)
                key, table = row.key, {}
                starts.append(row.start)
                illegal += row.illegal + (last is not None and _illegal((last, row.first)))
                last = row.last
            table.setdefault(row.state, []).append((row.after, row.cost, row.edits))
        if len(out) > PIECE_ROWS:
            yield pd.DataFrame(out, columns=["key", "start", "edits", "cost", "illegal", "audit"])
            out = []
    if starts:
        close()
    yield pd.DataFrame(out, columns=["key", "start", "edits", "cost", "illegal", "audit"])


def _hash_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, which come in order and are never held together."""
    key, digest, started = None, None, False
    for batch in batches:
        out = []
        for k, line in zip(batch["key"], batch["line"]):
            if not started or k != key:
                if started:
                    out.append((key, digest.hexdigest()))
                key, digest, started = k, hashlib.sha256(), True
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(out, columns=["key", "repaired_sha256"])
    if started:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "repaired_sha256"])


class Repair:
    """The cheapest repair of every conversation in a table of turns.

    A conversation's rows count in the order of ``turn``, NULL first, rows of
    one turn as the table holds them.  A NULL role or text counts as one
    blank; rows with a NULL id form one conversation.  Repeated rows are
    duplicates, which must be deleted, as must rows without any text.  Other
    columns are left aside, whatever their names.  An empty table gives empty
    results.  Texts of any length pass through tasks a batch at a time.
    """

    def __init__(
        self, rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
    ) -> None:
        shared_dir(rows.sparkSession)
        read = {"id": id_col, "turn": turn_col, "role": role_col, "text": text_col}
        turns = rows.select(*[F.col(f"`{c}`").alias(name) for name, c in read.items()]).fillna(" ", ["role", "text"])
        order = ["id", "turn", "copy"]
        self.turns = (
            turns.withColumn("copy", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("position", F.monotonically_increasing_id())
            .withColumn("key", F.col("id").cast("string")).drop("copy").checkpoint()
        )
        self.faults = self._faults().checkpoint()
        pieces = self.faults.groupBy(F.floor(F.col("position") / PIECE_ROWS)).applyInPandas(_solve_piece, _PIECE)
        self.pieces = (
            pieces.repartition("key").sortWithinPartitions("key", "start")
            .mapInPandas(_join_pieces, "key string, start long, edits string, cost long, illegal long, audit string").checkpoint()
        )

    def _faults(self) -> DataFrame:
        """(id, key, turn, position, initial, fault) per row."""
        shown = F.rtrim("text", F.lit(BLANKS))
        rows = self.turns.select(
            "id", "key", "turn", "position", F.substring("role", 1, 1).alias("initial"),
            (shown == "").alias("blank"), F.substring(shown, -1, 1).isin(".", "!", "?").alias("ended"),
        )
        first = (
            self.turns.groupBy("key", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
            .select("position", F.lit(True).alias("is_first"))
        )
        fault = (
            F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("ended"), "truncated").otherwise("")
        )
        return rows.join(first, "position", "left").select("id", "key", "turn", "position", "initial", fault.alias("fault"))

    def _edited(self, turn: Column) -> DataFrame:
        """(id, key, position, turns): what each row becomes, an array with ``turn`` made of (role, text) pairs."""
        edits = self.pieces.select("start", F.posexplode(F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0))))
        edits = edits.select((F.col("start") + F.col("pos")).alias("position"), F.filter(F.split("col", ""), lambda e: e.isin(*"IJKRS")).alias("edits"))
        return self.turns.join(edits, "position").select("id", "key", "position", F.transform("edits", turn).alias("turns"))

    @staticmethod
    def _role(edit: Column) -> Column:
        return F.when(edit == "K", F.col("role")).when(edit.isin("I", "R"), "user").otherwise("assistant")

    @staticmethod
    def _text(edit: Column) -> Column:
        return F.when(edit.isin("I", "J"), "").otherwise(F.col("text"))

    def repaired(self) -> DataFrame:
        """(id, position, part, role, text): the repaired turns; ``position`` and ``part`` order them."""
        edited = self._edited(lambda e: F.struct(self._role(e).alias("role"), self._text(e).alias("text")))
        return edited.select("id", "position", F.posexplode("turns").alias("part", "turn")).select("id", "position", "part", "turn.*")

    def report(self) -> DataFrame:
        """One row per conversation: its faults, the cost and audit of its repair, and a hash of the repaired turns.

        ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles
        that may not follow each other.  The hash is that of the lines
        ``role:text``.
        """
        count = F.count(F.lit(1))
        per_turn = self.faults.groupBy("id", "key", "turn").agg(
            *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
        )
        span = F.try_add(F.try_subtract(F.max("turn"), F.min("turn")), F.lit(1) - F.count("turn"))
        faults = per_turn.groupBy("id", "key").agg(
            F.coalesce(span, F.when(F.count("turn") == 0, 0)).cast("long").alias("gaps"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")], count.alias("rows")
        )
        totals = self.pieces.where("audit IS NOT NULL").select("key", "illegal", "cost", "audit")
        lines = self._edited(lambda e: F.concat(self._role(e), F.lit(":"), self._text(e))).where(F.size("turns") > 0)
        hashes = (
            lines.select("key", "position", F.array_join("turns", "\n").alias("line"))
            .repartition("key").sortWithinPartitions("key", "position").select("key", "line")
            .mapInPandas(_hash_conversations, "key string, repaired_sha256 string")
        )
        both = faults.unionByName(totals, allowMissingColumns=True).unionByName(hashes, allowMissingColumns=True)
        numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        return both.groupBy("key").agg(
            F.max("id").alias("id"), *[F.max(c).alias(c) for c in numbers], F.max("audit").alias("audit"),
            F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        ).drop("key")


def repair_report(rows: DataFrame, ids: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``Repair.report`` for every id in ``ids``, also those without any row, which need no repair."""
    report = Repair(rows, id_col).report()
    named = ids.select(F.col(f"`{id_col}`").alias(id_col)).distinct()
    joined = named.join(report, named[id_col].eqNullSafe(report["id"]), "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(id_col, *[
        F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in report.columns if c != "id"
    ])
