"""Secret scan through a trigram index.

Each rule's pattern is turned into a Boolean query over the trigrams that any
match must contain.  The texts that a task holds are indexed by those trigrams
(one posting set per trigram), the postings are intersected and joined as the
query says, and only the texts left are searched with the pattern.  A pattern
without any sure trigram is searched in every text.  The index is split by
document like the texts themselves, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops  # type: ignore[attr-defined]
from re import _parser as parser  # type: ignore[attr-defined]

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import SLICE_ROWS, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of a group (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in self.compiled().finditer(text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of at least 16 is the same match as a longest run that is kept from 16 on.
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: A query is True (any text), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple[str, tuple]
_MOST_STRINGS = 32


def _combine(how: str, queries: list[Query]) -> Query:
    if how == "or" and (not queries or any(q is True for q in queries)):
        return True
    left = tuple(dict.fromkeys(q for q in queries if q is not True))
    return True if not left else left[0] if len(left) == 1 else (how, left)


def _strings(items) -> set[str] | None:
    """All lower-cased strings that a parsed pattern part can match, or None if they are too many."""
    out = {""}
    for op, arg in items:
        if op is ops.LITERAL and arg < 128:
            here = {chr(arg).lower()}
        elif op is ops.IN and all(o is ops.LITERAL and a < 128 for o, a in arg):
            here = {chr(a).lower() for _, a in arg}
        elif op is ops.SUBPATTERN:
            here = _strings(arg[-1])
        elif op is ops.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            here = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and arg[1] == 1:
            here = _strings(arg[2])
            here = None if here is None else here | ({""} if arg[0] == 0 else set())
        else:
            here = None
        if here is None or len(out) * len(here) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in here}
    return out


def _of_strings(strings: set[str]) -> Query:
    return _combine("or", [_combine("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _query(items) -> Query:
    """What holds for every text with a match: trigrams of the runs of known strings, and of inner parts."""
    found: list[Query] = []
    run = {""}
    for item in items:
        here = _strings([item])
        if here is not None and len(run) * len(here) <= _MOST_STRINGS:
            run = {a + b for a in run for b in here}
            continue
        found.append(_of_strings(run))
        run = here if here is not None else {""}
        op, arg = item
        if here is None and op is ops.SUBPATTERN:
            found.append(_query(arg[-1]))
        elif here is None and op is ops.BRANCH:
            found.append(_combine("or", [_query(x) for x in arg[1]]))
        elif here is None and op is ops.MAX_REPEAT and arg[0] > 0:
            found.append(_query(arg[2]))
    return _combine("and", [*found, _of_strings(run)])


def trigram_query(pattern: str) -> Query:
    """The trigrams (lower-cased) that any match of ``pattern`` must contain, or True if none is sure."""
    return _query(parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set() if query is True else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Posting sets, over a list of texts, of the trigrams that some queries ask for."""

    def __init__(self, queries: list[Query]):
        self.slot = {t: i + 1 for i, t in enumerate(sorted(set().union(*map(_trigrams, queries))))}
        self.table = np.zeros(1 << 24, np.uint8)
        for t, i in self.slot.items():
            a, b, c = t.encode("ascii")
            self.table[a << 16 | b << 8 | c] = i
        self.lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def add(self, texts: list[str]) -> None:
        encoded = [t.encode() for t in texts]
        codes = self.lower[np.frombuffer(b"\0\0".join([*encoded, b""]), np.uint8)].astype(np.int32)
        slots = self.table[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        hits = np.flatnonzero(slots)
        ends = np.cumsum([len(e) + 2 for e in encoded])
        self.postings = np.zeros((len(self.slot) + 1, len(texts)), bool)
        self.postings[slots[hits], np.searchsorted(ends, hits, side="right")] = True

    def find(self, query: Query) -> np.ndarray:
        """Which texts satisfy the query."""
        if query is True:
            return np.ones(self.postings.shape[1], bool)
        if isinstance(query, str):
            return self.postings[self.slot[query]]
        parts = [self.find(q) for q in query[1]]
        return (np.logical_and if query[0] == "and" else np.logical_or).reduce(parts)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's secrets: (id, spans) with kind, start and end in code points.

    Matches of a rule are leftmost and do not overlap; spans are ordered by
    start, then by the order of the rules.  A null or empty text has no
    spans.  Repeated rows each give a row; an empty table gives none.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r.pattern) for r in rules]
        index = TrigramIndex(queries)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                index.add(texts)
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                    for i in np.flatnonzero(index.find(query)):
                        spans[i] += [(start, order, end) for start, end in rule.spans(texts[i])]
                rows = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(x)] for x in spans]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(_SPAN))], names=[id_col, "spans"])

    schema = f"`{id_col}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = _of_kinds([r.kind for r in BASE_RULES])
    counts = [F.size(_of_kinds([r.kind])).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
