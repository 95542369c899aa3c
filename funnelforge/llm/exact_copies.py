"""Exact copies of texts, found by whole-text comparison in Patricia tries.

Each task first inserts the texts of its own rows into a trie, so that a text with very many
copies leaves the task once. The distinct texts are then partitioned by length and content
hash, where the texts of different tasks meet in one trie for each partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch

#: Bytes of text that a task's trie holds; beyond them, its largest subtrees are handed on and forgotten.
TRIE_BYTES = 64 << 20
#: Bytes and rows that a task collects before it sends them on.
OUTPUT_BYTES = 8 << 20
OUTPUT_ROWS = 10_000


class Node:
    """A trie node: the bytes that lead to it, and what is known of the text that ends here, if one does."""

    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner = label, {}, None


def _common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of a label the text has from ``at`` on; the first one agrees."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed radix trie of whole texts."""

    def __init__(self):
        self.root, self.held = Node(b""), 0

    def node(self, text: bytes) -> Node:
        """The node at which a text ends; it is added if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(child.label)
                return child
            if not text.startswith(child.label, at):
                common = _common_length(child.label, text, at)
                upper = node.children[text[at]] = Node(child.label[:common])
                child.label = child.label[common:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def texts(self, top: Node | None = None) -> Iterator[tuple[bytes, list]]:
        """Every text below a node, or of the whole trie, with its owner."""
        waiting = [(top or self.root, b"")]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            if node.owner is not None:
                yield text, node.owner
            waiting.extend((child, text) for child in node.children.values())

    def spill(self, room: int) -> Iterator[tuple[bytes, list]]:
        """Remove subtrees, the largest first, until at most ``room`` bytes are held; gives their texts."""
        sizes = {first: self._size(child) for first, child in self.root.children.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= room:
                break
            self.held -= sizes[first]
            yield from self.texts(self.root.children.pop(first))

    @staticmethod
    def _size(top: Node) -> int:
        size, waiting = 0, [top]
        while waiting:
            node = waiting.pop()
            size += len(node.label)
            waiting.extend(node.children.values())
        return size


_LOCAL = "row bigint, id bigint, first_row bigint, text binary, copies bigint, last_id bigint, last_row bigint"
_LOCAL_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
_LOCAL_NAMES = ["row", "id", "first_row", "text", "copies", "last_id", "last_row"]


def _newer(id_: int | None, row: int, owner: list) -> bool:
    """Whether a row stays rather than an owner (.., last id, last row); a NULL id is the smallest."""
    if id_ is None or owner[-2] is None:
        return id_ is not None or (owner[-2] is None and row > owner[-1])
    return (id_, row) > (owner[-2], owner[-1])


def _text_rows(texts: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
    """Rows for distinct texts, with the first of a task's rows that holds each."""

    def batch(rows: list) -> pa.RecordBatch:
        none = [None] * len(rows)
        columns = [none, none, *map(list, zip(*rows, strict=True))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _LOCAL_TYPES, strict=True)], _LOCAL_NAMES)

    rows, size = [], 0
    for text, (first, copies, last_id, last_row) in texts:
        rows.append((first, text, copies, last_id, last_row))
        size += len(text)
        if size > OUTPUT_BYTES or len(rows) >= OUTPUT_ROWS:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)


def _combine_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row, the first row of this task with its text; then the distinct texts themselves."""
    trie = TextTrie()
    for batch in batches:
        first_rows = []
        for row, id_, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            node = trie.node(text)
            if node.owner is None:
                node.owner = [row, 0, id_, row]
            elif _newer(id_, row, node.owner):
                node.owner[2:] = id_, row
            node.owner[1] += 1
            first_rows.append(node.owner[0])
        none = [None] * len(first_rows)
        members = [batch.column(0), batch.column(1), first_rows, none, none, none, none]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(members, _LOCAL_TYPES, strict=True)], _LOCAL_NAMES
        )
        if trie.held > TRIE_BYTES:
            yield from _text_rows(trie.spill(TRIE_BYTES // 2))
    yield from _text_rows(trie.texts())


_GROUPS = "first_row bigint, keep_id bigint, keep_row bigint, group_size bigint, sha256 binary"


def _combine_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which row stays of each text. Texts arrive by length and hash; a trie lives as long as one such partition."""

    def groups(trie: TextTrie) -> Iterator[tuple]:
        for text, (firsts, copies, last_id, last_row) in trie.texts():
            digest = hashlib.sha256(text).digest()
            yield from ((first, last_id, last_row, copies, digest) for first in firsts)

    def batch(rows: list) -> pa.RecordBatch:
        types = [pa.int64()] * 4 + [pa.binary()]
        names = ["first_row", "keep_id", "keep_row", "group_size", "sha256"]
        columns = zip(zip(*rows, strict=True), types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    trie, partition, rows = TextTrie(), None, []
    for arrived in batches:
        for length, content, text, first, copies, last_id, last_row in zip(*(c.to_pylist() for c in arrived.columns), strict=True):
            if (length, content) != partition:
                rows.extend(groups(trie))
                trie, partition = TextTrie(), (length, content)
                if len(rows) >= OUTPUT_ROWS:
                    yield batch(rows)
                    rows = []
            node = trie.node(text)
            if node.owner is None:
                node.owner = [[], 0, last_id, last_row]
            elif _newer(last_id, last_row, node.owner):
                node.owner[2:] = last_id, last_row
            node.owner[0].append(first)
            node.owner[1] += copies
    rows.extend(groups(trie))
    if rows:
        yield batch(rows)


def exact_copies(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, keep_id, group_size, kept, sha256) of every row: which row stays of those with an identical text.

    The row with the largest id stays. A NULL text equals an empty one. NULL ids are the
    smallest; of rows with equal ids and texts just one is kept. ``sha256`` is that of the
    text in UTF-8, as lower-case hexadecimal digits.
    """
    rows = df.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    local = store_scratch(rows.mapInArrow(_combine_in_task, _LOCAL), "distinct-texts")
    partition = [F.length("text").alias("length"), F.xxhash64("text").alias("content")]
    texts = local.where("text is not null").select(*partition, "text", "first_row", "copies", "last_id", "last_row")
    groups = (
        texts.repartition("length", "content")
        .sortWithinPartitions("length", "content")
        .mapInArrow(_combine_partitions, _GROUPS)
    )
    members = local.where("row is not null").select("row", "id", "first_row")
    return members.join(groups, "first_row").select(
        "id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("sha256"),
    )


def document_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of those with its exact text stays."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    copies = exact_copies(documents, "doc_id", "text")
    return copies.withColumnsRenamed({"id": "doc_id", "sha256": "text_sha256"})
