"""Conversation repair against an exhaustive search and a plain replay.  All turns are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from cardlake.llm import conversations
from cardlake.llm.conversations import Repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\f\r"


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = text.strip(SPACE)
        if not shown:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def fits(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2))


def replayed(rows):
    """(cost, audit, repaired rows) by keeping the cheapest whole audit per state."""
    best = {"": (0, "", ())}  # state: the last two roles' initials decide what may follow
    after = lambda state, role: (state + role)[-1] if state else role

    def may(state, role):
        return role in {"": "su", "s": "u", "u": "a", "a": "u"}[state]

    def with_inserts(ways):
        ways = dict(ways)
        for _ in range(2):
            for state, (cost, audit, out) in list(ways.items()):
                for role in ("user", "assistant"):
                    if may(state, role[0]):
                        way = (cost + 5, audit + "I", (*out, (role, "")))
                        ways[role[0]] = min(ways.get(role[0], way), way)
        return ways

    for (role, text), fault in zip(rows, faults_of(rows)):
        found = {}
        for state, (cost, audit, out) in with_inserts(best).items():
            options = [(state, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role and may(state, role[0]):
                    options.append((after(state, role[0]), (cost + extra, audit + "K", (*out, (role, text)))))
                for new in ("user", "assistant"):
                    if may(state, new[0]):
                        options.append((new[0], (cost + extra + 1, audit + "R", (*out, (new, text)))))
            for state_after, way in options:
                found[state_after] = min(found.get(state_after, way), way)
        best = found
    return min(way for state, way in with_inserts(best).items() if state in ("", "a"))


def searched(rows):
    """(cost, audit) over every sequence of edits with at most two empty turns at each place."""
    faults = faults_of(rows)
    gaps = ["", "u", "a", "ua", "au"]
    best = None
    for edits in itertools.product("KDua", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        for fills in itertools.product(gaps, repeat=len(rows) + 1):
            roles, audit, cost = fills[0], "I" * len(fills[0]), 5 * len(fills[0])
            for edit, fault, (role, _), fill in zip(edits, faults, rows, fills[1:]):
                roles += {"K": role[:1], "D": ""}.get(edit, edit) + fill
                audit += (edit if edit in "KD" else "R") + "I" * len(fill)
                cost += {"K": 0, "D": 2}.get(edit, 1) + 5 * (fault == "truncated" and edit != "D") + 5 * len(fill)
            if fits(roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def made_up(seed, longest):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "cut short", " ", "", "Why?\n", "Well."]
    roles = ["user", "assistant", "system", "tool"]
    return [(draw.choices(roles, [5, 5, 1, 1])[0], draw.choice(texts)) for _ in range(draw.randrange(1, longest + 1))]


def test_replay_finds_what_an_exhaustive_search_finds():
    for seed in range(25):
        rows = made_up(seed, 3)
        assert replayed(rows)[:2] == searched(rows)


@pytest.mark.parametrize("piece_rows", [3, 2048])
def test_report_equals_a_plain_replay(spark, monkeypatch, piece_rows):
    # Short pieces make conversations span several of them, as very long ones do.
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    cases = {i: made_up(100 + i, 25) for i in range(60)}
    table = spark.createDataFrame([(i, t, *row) for i, rows in cases.items() for t, row in enumerate(rows)], SCHEMA)
    report = {r.conv_id: r for r in repair_report(table, table).collect()}
    assert set(report) == set(cases)
    for i, rows in cases.items():
        cost, audit, repaired = replayed(rows)
        faults = faults_of(rows)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert tuple(report[i]) == (
            i, 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest(),
        )


def test_repaired_turns(spark):
    rows = [(1, 2, "assistant", "Fine."), (1, 0, "user", "How are you?"), (1, 1, "user", "How are you?"), (1, 5, "user", "Bye.")]
    table = spark.createDataFrame(rows, SCHEMA)
    repair = Repair(table)
    turns = [(r.role, r.text) for r in repair.repaired().orderBy("position", "part").collect()]
    assert turns == [("user", "How are you?"), ("assistant", "Fine.")]
    report = repair.report().first()
    assert (report.gaps, report.duplicate, report.illegal, report.cost, report.audit) == (2, 1, 1, 4, "KDKD")


def test_odd_rows(spark):
    longest = "word " * 200_000 + "end."
    rows = [
        (None, 3, "user", "No id."), (None, None, "assistant", "No turn."),
        (1, None, None, None), (2, 0, "user", longest), (2, 0, "user", longest), (2, 1, "assistant", "Ok."),
    ]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA + ", position long, key string")
    ids = spark.createDataFrame([(None,), (1,), (2,), (3,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert (report[None].audit, report[None].cost, report[None].gaps) == ("RR", 2, 0)
    assert (report[1].audit, report[1].blank, report[1].gaps) == ("D", 1, 0)
    assert (report[2].audit, report[2].duplicate) == ("KDK", 1)
    assert report[2].repaired_sha256 == hashlib.sha256(f"user:{longest}\nassistant:Ok.".encode()).hexdigest()
    assert tuple(report[3]) == (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_hashes_of_different_audits_are_told_apart():
    root = conversations.Audit()
    first, second = conversations.Audit("D", root), conversations.Audit("K", root)
    second.print = first.print
    assert conversations.Audit("K", first).precedes(conversations.Audit("D", second))
    assert not conversations.Audit("D", second).precedes(conversations.Audit("K", first))
