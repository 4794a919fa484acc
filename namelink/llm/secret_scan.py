"""Find secrets in documents by regular expressions, most of which see few texts.

From every expression a Boolean query over trigrams is derived: the three-byte
sequences that any match must contain.  Each task indexes the trigrams of its
own texts, intersects their postings and runs an expression on the texts that
are left.  Expressions without a mandatory trigram are run on all texts.
Nothing is shuffled, and the index of a slice of texts is gone after its use.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.texts import fold_ascii_case, text_bytes, text_slices
from namelink.session import ship_package

MOST_STRINGS = 64

# A clause is a choice of trigram sets, one of which must occur in full.
Clause = frozenset[frozenset[bytes]]


class Rule(NamedTuple):
    """A kind of secret.  Matches whose last group is shorter than ``shortest`` don't count."""

    kind: str
    pattern: str
    shortest: int = 0
    any_case: bool = False

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


# Settings and keys that are told apart by their surroundings or their letters alone.
COMMON_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of tokens and keys.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("github", r"(?:gh[pousr]|github_pat)_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)


def _fold(text: str) -> str:
    return text.encode("utf-8", "replace").lower().decode()


def _clause(strings: Iterable[str]) -> list[Clause]:
    """What a text must hold if it holds one of ``strings``; nothing if one is too short to tell."""
    raw = [s.encode("utf-8", "replace") for s in strings]
    choices = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in raw}
    if frozenset() in choices:
        return []
    return [frozenset(c for c in choices if not any(other < c for other in choices))]


def _sequence(items) -> tuple[set[str] | None, list[Clause]]:
    """All strings that a parsed sequence can match, or None if they are many, with the clauses known by then."""
    strings, clauses, complete = {""}, [], True
    for kind, value in items:
        part, more = _item(kind, value)
        clauses += more
        if part is not None and len(strings) * len(part) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in part}
        else:
            clauses += _clause(strings)
            strings, complete = part or {""}, False
    return (strings, clauses) if complete else (None, clauses + _clause(strings))


def _item(kind, value) -> tuple[set[str] | None, list[Clause]]:
    if kind is kinds.LITERAL:
        return {_fold(chr(value))}, []
    if kind in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT):
        return {""}, []
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {_fold(chr(c)) for _, c in value}, []
    if kind is kinds.SUBPATTERN:
        return _sequence(value[-1])
    if kind is kinds.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        # One clause of each branch is enough for a valid, if weaker, condition.
        firsts = [(_clause(strings) if strings is not None else clauses)[:1] for strings, clauses in parts]
        return None, [frozenset().union(*(c for first in firsts for c in first))] if all(firsts) else []
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, clauses = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, []
        return None, (clauses if strings is None else _clause(strings)) if least else []
    return None, []


def trigram_query(rule: Rule) -> list[Clause]:
    """The clauses that every text with a match of ``rule`` meets, over UTF-8 bytes with A-Z in lower case.

    An empty list means that no trigram is mandatory.
    """
    compiled = rule.compile()
    strings, clauses = _sequence(parser.parse(rule.pattern, compiled.flags))
    return clauses if strings is None else _clause(strings)


class SecretFinder:
    """Searches batches of texts for all rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [(rule, rule.compile(), trigram_query(rule)) for rule in rules]
        grams = sorted({g for _, _, query in self._rules for clause in query for choice in clause for g in choice})
        self._row = {g: i for i, g in enumerate(grams, 1)}
        self._rows = np.zeros(1 << 24, np.uint16)
        self._rows[[int.from_bytes(g) for g in grams]] = np.arange(1, len(grams) + 1)
        self._fold = fold_ascii_case().astype(np.uint32)

    def _postings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of flags for each trigram of the rules: which texts hold it."""
        holds = np.zeros((len(self._row) + 1, len(offsets) - 1), bool)
        if len(data) > 2:
            low = self._fold[data]
            row = self._rows[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
            at = np.flatnonzero(row)
            holds[row[at], np.searchsorted(offsets, at, "right") - 1] = True
        return holds

    def _candidates(self, query: list[Clause], postings: np.ndarray) -> np.ndarray:
        left = np.ones(postings.shape[1], bool)
        for clause in query:
            left &= np.logical_or.reduce([postings[[self._row[g] for g in choice]].all(axis=0) for choice in clause])
        return np.flatnonzero(left)

    def __call__(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """``(start, number of the rule, end)`` of every secret of each text, in order; places count characters."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        data, offsets = text_bytes(texts)
        for i, j in text_slices(offsets):
            postings = self._postings(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            for number, (rule, pattern, query) in enumerate(self._rules):
                for k in self._candidates(query, postings).tolist():
                    for match in pattern.finditer(texts[i + k].as_py() or ""):
                        if not rule.shortest or len(match[pattern.groups]) >= rule.shortest:
                            found[i + k].append((match.start(), number, match.end()))
        return [sorted(spans) for spans in found]


@lru_cache(maxsize=2)
def _finder(rules: tuple[Rule, ...]) -> SecretFinder:
    return SecretFinder(rules)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = COMMON_RULES + FORMAT_RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end)`` by start, then in the order
    of ``rules``; places count characters and ``end`` is exclusive.  Spans of one
    rule never overlap, those of different rules may.  Whole texts are searched.
    Null and empty texts hold no secrets, repeated rows and ids are searched one
    by one, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rules = tuple(rules)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches):
        for batch in batches:
            spans = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in found]
                     for found in _finder(rules)(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
