"""Finding secrets by patterns, and by automata inferred from what the patterns find.

Patterns find well-known forms.  Their values are labelled credentials: for
each kind, a prefix tree of the values is folded into a probabilistic
automaton by merging states whose outcomes agree statistically.  Every other
long run of credential characters is then scored by how likely each automaton
makes its format, and becomes a find if it is as likely as the labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_dir

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12
_RUN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_VALUE},}}")
# Labelled values of each kind that an automaton learns from.
LEARNED_VALUES = 400
# Share of the labelled values that may be less likely than the least likely find.
QUANTILE = 0.05
MERGE_RISK = 0.05


def pattern_finds(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every pattern match, by start and then kind; positions are code points."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidates(text: str, taken: list[tuple[str, int, int, str]]) -> Iterator[tuple[str, int, int, str]]:
    """Other runs of at least 12 credential characters, as kind ``candidate``; ``taken`` is ordered by start."""
    at, reach = 0, 0
    for m in _RUN.finditer(text):
        while at < len(taken) and taken[at][1] < m.end():
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= m.start():
            yield "candidate", m.start(), m.end(), m[0]


def _symbol(c: str) -> tuple[str, int]:
    """A character's class, and how many characters share it."""
    if c.isdigit():
        return "0", 10
    if c.isalpha():
        low = c.lower() <= "f"
        return ("a" if low else "g") if c.islower() else ("A" if low else "G"), 6 if low else 20
    return c, 1


class FormatAutomaton:
    """Probabilistic automaton of the formats of labelled values."""

    def __init__(self, values: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]  # "" counts the values that end here
        for value in values:
            at = 0
            for c in value:
                symbol = _symbol(c)[0]
                self.seen[at][symbol] += 1
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(defaultdict(int))
                at = self.next[at][symbol]
            self.seen[at][""] += 1
        self._merge()
        scores = sorted(self.likelihood(v) for v in values)
        self.least = scores[int(len(scores) * QUANTILE)] if scores else math.inf

    def _agree(self, a: int, b: int) -> bool:
        """Whether two states, and all that follows them, could be the same (Hoeffding bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            if not n or not m:
                continue
            slack = math.sqrt(0.5 * math.log(2 / MERGE_RISK)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.seen[a].get(s, 0) / n - self.seen[b].get(s, 0) / m) > slack for s in {*self.seen[a], *self.seen[b]}):
                return False
            todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, kept: int, tree: int) -> None:
        """Add a subtree's counts to a state and what follows it."""
        todo = [(kept, tree)]
        while todo:
            kept, tree = todo.pop()
            for symbol, n in self.seen[tree].items():
                self.seen[kept][symbol] += n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[kept]:
                    todo.append((self.next[kept][symbol], child))
                else:
                    self.next[kept][symbol] = child

    def _merge(self) -> None:
        """Keep a growing core of states; fold each state at its edge into the first core state that agrees, or add it."""
        core, edge = [0], [(0, s) for s in sorted(self.next[0])]
        while edge:
            parent, symbol = edge.pop(0)
            state = self.next[parent][symbol]
            if state in core:
                continue
            same = next((c for c in core if self._agree(c, state)), None)
            if same is None:
                core.append(state)
            else:
                self.next[parent][symbol] = same
                self._fold(same, state)
            edge = [(c, s) for c in core for s in sorted(self.next[c]) if self.next[c][s] not in core]

    def likelihood(self, value: str) -> float:
        """Log probability of the value's format for each of its characters."""
        at, total = 0, 0.0
        for c in value:
            symbol, width = _symbol(c)
            n = sum(self.seen[at].values())
            if symbol not in self.next[at]:
                return -math.inf
            total += math.log(self.seen[at][symbol] / n / width)
            at = self.next[at][symbol]
        ends = self.seen[at].get("", 0)
        return (total + math.log(ends / sum(self.seen[at].values()))) / (len(value) + 1) if ends else -math.inf


_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, found, added): pattern finds and further finds of every document as lists of (kind, start, end, value).

    ``added`` never overlaps ``found``.  NULL and empty texts have empty
    lists; repeated rows stay repeated.
    """
    shared_dir(documents.sparkSession)

    @F.pandas_udf(_SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[*(own := pattern_finds(text or "")), *candidates(text or "", own)] for text in texts])

    spans = documents.select(F.col(id_col).alias("id"), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("spans")).checkpoint()
    values = spans.select(F.explode("spans").alias("s")).select("s.kind", "s.value").where("kind != 'candidate'").distinct().checkpoint()
    labelled = {
        kind: [r["value"] for r in values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(LEARNED_VALUES).collect()]
        for kind in KINDS
    }
    automata = {kind: FormatAutomaton(labelled[kind]) for kind in KINDS if labelled[kind]}

    @F.pandas_udf("array<string>")
    def kinds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def of(value: str) -> str | None:
            fits = [(x - a.least, kind) for kind, a in automata.items() if (x := a.likelihood(value)) >= a.least]
            return max(fits)[1] if fits else None

        for lists in batches:
            yield pd.Series([[of(v) for v in values] for values in lists])

    parts = spans.select("id", F.expr("filter(spans, s -> s.kind != 'candidate')").alias("found"), F.expr("filter(spans, s -> s.kind = 'candidate')").alias("other"))
    named = parts.withColumn("kinds", kinds("other.value"))
    return named.select("id", "found", F.expr(
        "filter(zip_with(other, kinds, (s, k) -> named_struct('kind', k, 'start', s.start, 'end', s.end, 'value', s.value)), s -> s.kind IS NOT NULL)"
    ).alias("added"))


def _listed(spans: str) -> Column:
    """kind:start:end of spans by start, then kind in the order of ``KINDS``."""
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    ordered = f"array_sort(transform({spans}, s -> struct(s.start AS start, array_position(array({kinds}), s.kind) AS at, s.end AS end, s.kind AS kind)))"
    return F.expr(f"array_join(transform({ordered}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def secrets_found(spark, sf_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts and a digest of pattern finds, and all spans."""
    spans = secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return spans.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed("found"), 256).alias("base_sha256"), _listed("concat(found, added)").alias("spans"))
