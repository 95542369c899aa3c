"""Finding credentials in texts with one automaton for all rules.

The automaton reads each byte once and tells at which byte a match of some rule ends.
From there a small automaton of the mirrored rule runs back to the start of the match,
and the rule's own expression, anchored at that start, gives its full extent.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelforge.llm.automaton import Automaton, parse, reverse


@dataclass(frozen=True)
class SecretRule:
    """``prefix`` then ``value``; a match whose value has under ``least`` bytes is dropped, but still uses up its text."""

    kind: str
    prefix: str
    value: str
    least: int = 1
    any_case_prefix: bool = False


# Assignments of long values, cloud access keys and long hexadecimal strings.
BASE_RULES = [
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        any_case_prefix=True,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 14),
    SecretRule("hex", "", "[0-9a-f]{16,}"),
]
# Credentials with a fixed prefix that the rules above may miss.
EXTRA_RULES = [
    SecretRule("github", "gh[opsu]_", "[A-Za-z0-9]+", 36),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    SecretRule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY", "-----"),
]

Span = tuple[int, int, int]


class SecretScanner:
    """Finds the leftmost non-overlapping matches of every rule in one pass over a text's bytes."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        trees = [("cat", [parse(r.prefix, r.any_case_prefix), parse(r.value)]) for r in rules]
        self.search = Automaton(trees, search=True)
        self.back = [Automaton([reverse(tree)], search=False) for tree in trees]
        self.exact = [
            re.compile(f"(?{'i' * r.any_case_prefix}:{r.prefix})(?P<value>{r.value})".encode()) for r in rules
        ]

    def scan(self, text: str | None) -> list[Span]:
        """(start, end, rule number) of all matches, by start, then rule; offsets count code points."""
        data = (text or "").encode("utf-8", "replace")
        step, first_hit, state = self.search.step, self.search.first_hit, self.search.start
        free, found = [0] * len(self.rules), []
        for at, code in enumerate(data.translate(self.search.classes)):
            state = step[state + code]
            if state >= first_hit:
                for rule in self.search.hits[state]:
                    if at >= free[rule]:
                        self._extend(data, at + 1, rule, free, found)
        found.sort()
        if found and len(data) != len(text):
            # How many code points begin before each byte.
            before = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
            found = [(int(before[a]), int(before[b]), rule) for a, b, rule in found]
        return found

    def _extend(self, data: bytes, end: int, rule: int, free: list[int], found: list[Span]) -> None:
        length = self.back[rule].longest(_Backwards(data, free[rule], end))
        match = self.exact[rule].match(data, end - length) if length > 0 else None
        if match:
            free[rule] = match.end()
            if match.end() - match.start("value") >= self.rules[rule].least:
                found.append((match.start(), match.end(), rule))


class _Backwards:
    """The bytes of a stretch from its last to its first, read only as far as needed."""

    def __init__(self, data: bytes, start: int, end: int):
        self.data, self.start, self.end = data, start, end

    def __iter__(self) -> Iterator[int]:
        return (self.data[i] for i in range(self.end - 1, self.start - 1, -1))


def scan_texts(df: DataFrame, id_column: str, text_column: str, rules: Sequence[SecretRule]) -> DataFrame:
    """One row per input row: its id and ``secrets``, an array of (kind, start, end) by start.

    NULL and empty texts give an empty array.
    """
    scanner = SecretScanner(rules)
    kinds = [rule.kind for rule in rules]
    secrets = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kinds[rule], "start": a, "end": b} for a, b, rule in scanner.scan(text.as_py())]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, secrets)], [id_column, "secrets"])

    kind = dict(df.dtypes)[id_column]
    return df.select(id_column, text_column).mapInArrow(
        scan, f"`{id_column}` {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )


def _digest_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base = [rule.kind for rule in BASE_RULES]
    for batch in batches:
        rows = []
        for doc_id, secrets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            spans = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in secrets]
            own = [text for kind, text in spans if kind in base]
            rows.append({
                "doc_id": doc_id,
                **{f"n_{kind}": sum(k == kind for k, _ in spans) for kind in base},
                "base_sha256": hashlib.sha256(",".join(own).encode()).hexdigest(),
                "spans": ",".join(text for _, text in spans),
            })
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in base),
            ("base_sha256", pa.string()), ("spans", pa.string()),
        ]))


def document_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by base kind, a digest of the base spans and all spans as text."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = scan_texts(documents, "doc_id", "text", [*BASE_RULES, *EXTRA_RULES])
    return found.mapInArrow(
        _digest_columns,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    )
