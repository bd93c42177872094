"""Finding credentials in documents with regular expressions and a trigram index.

Every rule's expression is turned into a Boolean query over three-character
strings that any match must contain.  Each slice of documents gets an inverted
index from those trigrams to the documents that hold them; postings are
intersected and united as the query says, and only the remaining documents are
searched with the expression itself.  A rule without mandatory trigrams, such
as a long run of hexadecimal digits, searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.text import map_texts, text_bytes
from ledgerline.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of a match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Kinds every scan reports.
BASE = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Well-known credential formats beside them.
FORMATS = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login_url", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,256}:[^\s/:@]{1,256}@"),
)

#: A trigram query: ``None`` (anything), a trigram, or ("and" | "or", parts).
Query = None | str | tuple


def both(kind: str, parts: list[Query]) -> Query:
    """Parts joined by "and" or "or", simplified; anything absorbs an "or" and vanishes from an "and"."""
    if kind == "or" and (None in parts or not parts):
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def grams(strings: set[str]) -> Query:
    """What a text holds if it holds one of ``strings``."""
    return both("or", [both("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any text matching ``pattern`` must contain."""
    return _sequence(parser.parse(pattern, re.ASCII))


def _sequence(items) -> Query:
    known, needs = {""}, []
    for kind, value in _flat(items):
        exact = _strings(kind, value)
        if exact and len(known) * len(exact) <= 64:
            known = {a + b for a in known for b in exact}
            continue
        needs.append(grams(known))
        known = exact if exact and len(exact) <= 64 else {""}
        if not exact:
            needs.append(_inner(kind, value))
    return both("and", [*needs, grams(known)])


def _flat(items):
    """Items of a sequence, with plain groups and zero-width conditions taken away."""
    for kind, value in items:
        if kind is op.SUBPATTERN:
            yield from _flat(value[3])
        elif kind not in (op.AT, op.ASSERT, op.ASSERT_NOT):
            yield kind, value


def _strings(kind, value) -> set[str] | None:
    """All texts an item can match, in lower case, if they are few."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.BRANCH:
        ways = [_whole(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if kind is op.MAX_REPEAT and value[:2] in ((0, 1), (1, 1)):
        inner = _whole(value[2])
        return inner and inner | ({""} if value[0] == 0 else set())
    return None


def _whole(items) -> set[str] | None:
    known = {""}
    for kind, value in _flat(items):
        exact = _strings(kind, value)
        if not exact or len(known) * len(exact) > 64:
            return None
        known = {a + b for a in known for b in exact}
    return known


def _inner(kind, value) -> Query:
    if kind is op.BRANCH:
        return both("or", [_sequence(way) for way in value[1]])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
        return _sequence(value[2])
    return None


def trigrams(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


@dataclass
class Scanner:
    """Rules with their queries, and the index of the trigrams they name."""

    rules: tuple[Rule, ...]
    searches: list[re.Pattern] = field(init=False)
    queries: list[Query] = field(init=False)

    def __post_init__(self):
        self.searches = [r.compiled() for r in self.rules]
        self.queries = [trigram_query(r.pattern) for r in self.rules]
        named = sorted(g for q in self.queries for g in trigrams(q) if g.isascii())
        self.slot = {g: i for i, g in enumerate(dict.fromkeys(named), 1)}
        self.table = np.zeros(1 << 21, np.uint8 if len(self.slot) < 256 else np.int32)
        for g, i in self.slot.items():
            a, b, c = g.encode()
            self.table[a << 14 | b << 7 | c] = i
        self.lower = np.arange(256, dtype=np.int32) & 0x7F
        self.lower[0x41:0x5B] += 32
        self.lower[0x80:] = 0

    def index(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each trigram, the texts of this slice that hold it, in order."""
        data, starts = text_bytes(texts)
        low = self.lower[data]
        found = self.table[low[:-2] << 14 | low[1:-1] << 7 | low[2:]] if len(low) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(found)
        owner = np.searchsorted(starts, at, side="right") - 1
        pairs = np.unique(found[at].astype(np.int64) * len(starts) + owner)
        cut = np.searchsorted(pairs, np.arange(1, len(self.slot) + 2) * len(starts))
        return {g: pairs[cut[i - 1] : cut[i]] - i * len(starts) for g, i in self.slot.items()}

    def candidates(self, query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
        """The texts that satisfy a query."""
        if query is None:
            return np.arange(n)
        if isinstance(query, str):
            return postings.get(query, np.arange(n))
        found = [self.candidates(q, postings, n) for q in query[1]]
        out = found[0]
        for more in found[1:]:
            out = np.intersect1d(out, more, True) if query[0] == "and" else np.union1d(out, more)
        return out

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Spans of each text as (start, rule, end), in order."""
        postings = self.index(texts)
        out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for k, (rule, search, query) in enumerate(zip(self.rules, self.searches, self.queries, strict=True)):
            for i in self.candidates(query, postings, len(texts)).tolist():
                for m in search.finditer(texts[i].as_py() or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        out[i].append((m.start(), k, m.end()))
        return [sorted(x) for x in out]


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])


def find_secrets(docs: DataFrame, text: str, keep: list[str], rules: tuple[Rule, ...] = BASE + FORMATS) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``secrets``: kind and characters of every match, in order.

    Matches of one kind never overlap, matches of two kinds may.  They are ordered by
    start, then by the rules' order.  NULL and empty texts have none; repeated rows are
    each reported; there is no limit to a text's length or to its matches.
    """
    def make():
        scanner = Scanner(rules)

        def work(part):
            return [pa.array([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans]
                              for spans in scanner.scan(part.column("text"))],
                             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]
        return work

    return map_texts(docs, text, keep, make, [T.StructField("secrets", T.ArrayType(SPAN))])


def joined(secrets) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their places, and all places."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = find_secrets(docs, "text", ["doc_id"])
    kinds = [r.kind for r in BASE]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
        F.sha2(joined(F.filter("secrets", lambda s: s.kind.isin(kinds))), 256).alias("base_sha256"),
        joined("secrets").alias("spans"))
