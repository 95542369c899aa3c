"""Token ids in compact binary files.

A file is a sequence of blocks, each followed by a newline. A block holds the ids of whole
documents. The ids are numbered by how often the block uses them, so that frequent ones
get small numbers; a number takes one to four bytes, and the lengths of each four numbers
stand together in a separate control byte. All integers are little-endian:

    "TOKS", documents, ids, distinct ids, data bytes   (unsigned 32-bit integers)
    document numbers (64-bit), ids in each document (32-bit), distinct ids by rank (32-bit)
    control bytes, data bytes
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from funnelforge.sources.io import delete_at_exit, scratch_location, store_scratch

MAGIC = b"TOKS"
#: Ids that a block gathers before it is written.
BLOCK_IDS = 4_000_000
#: Bytes of text whose distinct words are encoded together.
PART_BYTES = 16_000_000
#: Blocks in a file at most, as a reader takes in a whole file at once.
FILE_BLOCKS = 40
#: Words whose ids a worker remembers, the bytes of the longest, and how many new ones the tokenizer gets at once.
KNOWN_WORDS = 1_000_000
LONGEST_KNOWN = 100
CALL_WORDS = 20_000

#: For each control byte, how many bytes its four numbers have.
_LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def encode_block(documents: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    times = np.bincount(ids)
    ranked = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    rank = np.zeros(len(times), "<u4")
    rank[ranked] = np.arange(len(ranked), dtype="<u4")
    numbers = rank[ids]
    extra = (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    padded = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = padded @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    head = np.array([len(documents), len(ids), len(ranked), len(data)], "<u4")
    parts = [head, documents.astype("<i8"), counts.astype("<u4"), ranked.astype("<u4"), control, data]
    return MAGIC + b"".join(part.tobytes() for part in parts)


def decode_blocks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document numbers, ids in each document and all ids of every block of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    while at < len(data):
        if data[at : at + 4] != MAGIC:
            raise ValueError("not a token file")
        at += 4
        documents, ids, used, size = (int(x) for x in take("<u4", 4))
        numbers, counts, ranked = take("<i8", documents), take("<u4", documents), take("<u4", used)
        lengths = _LENGTHS[take("u1", -(-ids // 4))].ravel()[:ids]
        packed = np.concatenate([take("u1", size), np.zeros(3, np.uint8)])
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        ranks = packed[starts].astype(np.uint32)
        for k in range(1, int(lengths.max(initial=1))):
            ranks |= np.where(lengths > k, packed[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
        at += 1
        yield numbers, counts, ranked[ranks]


# Byte-level vocabularies write printable Latin-1 characters as themselves and the other
# bytes, in order, as the characters from 256 on.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
#: Symbols of the hidden bytes that a space and letters consist of.
_SYMBOLS = {chr(byte): chr(256 + i) for i, byte in enumerate(_HIDDEN_BYTES) if byte >= 32}


# Marks that form a token of their own after a word; an apostrophe may not.
_MARKS = string.punctuation.replace("'", "")


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<u4"), *found]))


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # Several times faster than to_pylist.


class TextEncoder:
    """Encodes texts with a tokenizer file, each distinct word of many texts once, and remembers the ids of words.

    A byte-level tokenizer never joins a word with the space after it, so a text may be
    encoded in pieces that each begin with one space. Where that space stands inside a run of
    white space, or a special token occurs, the tokenizer gets the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not settings.get("normalizer")
        self.special = [token["content"] for token in settings.get("added_tokens", [])]
        self.by_line = Tokenizer(self.tokenizer.model)
        self.by_line.pre_tokenizer = Split("\n", "removed")
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(_SYMBOLS[" "])]] = True
        self.words, self.word_ids = pa.array([], pa.string()), _lists([])

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def letters(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words of letters after a space, which the tokenizer never splits before its merges."""
        at = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        new = words.filter(at < 0)
        at[at < 0] = np.arange(len(self.words), len(self.words) + len(new))
        found = [self.word_ids]
        for first in range(0, len(new), CALL_WORDS):
            lines = " " + "\n ".join(_strings(new[first : first + CALL_WORDS]))
            lines = lines.encode().decode("latin-1")
            for byte, symbol in _SYMBOLS.items():
                lines = lines.replace(byte, symbol)
            ids = np.array(self.by_line.encode_batch_fast([lines], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.spaced[ids])
            found.append(pa.ListArray.from_arrays(np.append(starts, len(ids)).astype(np.int32), ids))
        self.words, self.word_ids = pa.concat_arrays([self.words, new]), pa.concat_arrays(found)
        ids = self.word_ids.take(pa.array(at))
        if len(self.words) > KNOWN_WORDS:
            self.words, self.word_ids = words, ids
        return ids

    def pieces(self, words: pa.Array, beginnings: list[str]) -> pa.ListArray:
        """The ids of distinct words that stand after a space, then those of the beginnings, then an empty list."""
        bodies = pc.utf8_rtrim(words, _MARKS)
        simple = pc.and_(pc.utf8_is_alpha(bodies), pc.less_equal(pc.binary_length(bodies), LONGEST_KNOWN))
        marked = np.flatnonzero(pc.and_(simple, pc.not_equal(words, bodies)))
        sizes = pc.utf8_length(bodies.take(marked)).to_numpy().tolist()
        marks = pa.array([word[size:] for word, size in zip(_strings(words.take(marked)), sizes, strict=True)], pa.string())
        bodies, marks = bodies.filter(simple).dictionary_encode(), marks.dictionary_encode()
        others = [f" {word}" for word in _strings(words.filter(pc.invert(simple)))]

        # Each piece has a first and a second part; the list after the letters is empty.
        letters = self.letters(bodies.dictionary)
        texts = ["", *_strings(marks.dictionary), *others, *beginnings]
        parts = np.full((len(words) + len(beginnings) + 1, 2), len(letters))
        parts[np.flatnonzero(simple), 0] = bodies.indices
        parts[marked, 1] += 1 + marks.indices.to_numpy()
        rest = np.append(np.flatnonzero(pc.invert(simple)), np.arange(len(words), len(parts) - 1))
        parts[rest, 0] += np.arange(len(texts) - len(rest), len(texts))
        found = pa.concat_arrays([letters, _lists([self.whole(text) for text in texts])]).take(pa.array(parts.ravel()))
        return pa.ListArray.from_arrays(found.offsets.to_numpy()[::2].copy(), found.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and the ids of all texts."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = _lists([self.whole(text) for text in _strings(texts)])
            return np.diff(found.offsets), found.values.to_numpy()

        words = pc.split_pattern(texts, " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words))])
        starts, words = bounds[:-1], words.flatten()
        firsts = words.take(pa.array(starts))
        is_first = np.zeros(len(words), bool)
        is_first[starts] = True
        words = pc.if_else(is_first, None, words).dictionary_encode()
        distinct = words.dictionary
        piece = words.indices.fill_null(0).to_numpy().copy()
        piece[starts] = np.arange(len(distinct), len(distinct) + len(texts))

        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        blank = pc.equal(distinct, "")
        opens = pc.or_(blank, pc.not_equal(pc.utf8_ltrim_whitespace(distinct), distinct))
        closes = pc.or_(blank, pc.not_equal(pc.utf8_rtrim_whitespace(distinct), distinct))
        opens = np.concatenate([opens, np.zeros(len(texts), bool)])
        closes = np.concatenate([closes, pc.not_equal(pc.utf8_rtrim_whitespace(firsts), firsts)])
        inside = np.flatnonzero(opens[piece])
        inside = inside[closes[piece[inside - 1]]]
        whole[np.searchsorted(bounds, inside, "right") - 1] = True
        for i in np.flatnonzero(whole):
            piece[bounds[i] + 1 : bounds[i + 1]] = len(distinct) + len(texts)

        ids = self.pieces(distinct, _strings(pc.if_else(whole, texts, firsts))).take(pa.array(piece))
        return np.diff(ids.offsets.to_numpy()[bounds]), ids.values.to_numpy()


@lru_cache(maxsize=1)
def encoder_of(path: str) -> TextEncoder:
    """The worker's encoder, kept from one task to the next."""
    return TextEncoder(path)


def forget_encoder() -> None:
    """Free the worker's encoder and its words, which later jobs in the same worker don't need."""
    encoder_of.cache_clear()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in parts of about ``PART_BYTES`` of text."""
    sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(batch)]):
        yield batch.slice(first, last - first)


def _block(documents: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([encode_block(documents, counts, ids)], pa.binary())], ["block"])


def write_token_files(
    df: DataFrame, id_column: str, text_column: str, tokenizer: str, end_id: int, path: str
) -> None:
    """Write the ids of every text, then ``end_id``, in ascending order of the integer ids.

    The files' names have the same order. NULL and empty texts have the end id only.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")
        for batch in batches:
            for part in _parts(batch):
                counts, ids = encoder.encode(part.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                numbers, counts, ids = map(np.concatenate, zip(held, (part.column(0), counts + 1, ids), strict=True))
                ends, first, start = np.cumsum(counts), 0, 0
                while ends[-1] - start >= BLOCK_IDS:
                    last = int(np.searchsorted(ends, start + BLOCK_IDS)) + 1
                    yield _block(numbers[first:last], counts[first:last], ids[start : ends[last - 1]])
                    first, start = last, ends[last - 1]
                held = numbers[first:], counts[first:], ids[start:]
        if len(held[0]):
            yield _block(*held)

    ordered = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    blocks = ordered.mapInArrow(encode, "block binary")
    writer = blocks.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS)
    writer.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, id, start, n_tokens, ids_crc32) of every document, ``start`` counting the file's ids before it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                before = 0
                for numbers, counts, ids in decode_blocks(content.as_py()):
                    ends = np.cumsum(counts, dtype=np.int64)
                    raw = memoryview(ids.tobytes())
                    sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([file.as_py()] * len(numbers), pa.string()),
                            pa.array(numbers),
                            pa.array(before + ends - counts),
                            pa.array(counts.astype(np.int64)),
                            pa.array(sums, pa.int64()),
                        ],
                        ["file", "id", "start", "n_tokens", "ids_crc32"],
                    )
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(decode, "file string, id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_tokens(df: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Write the documents' ids to files in the new folder ``path`` and list each document as read back from them.

    (doc_id, start, n_tokens, ids_crc32, file, file_start): ``start`` counts the ids before
    the document in all files, ``file_start`` those in its own. The files stay.
    """
    spark = df.sparkSession
    write_token_files(df, "doc_id", "text", tokenizer, end_id, path)
    found = store_scratch(read_token_files(spark, path), "token-index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return found.join(files, "file").select(
        F.col("id").alias("doc_id"),
        (F.col("start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids_crc32",
        "file",
        F.col("start").alias("file_start"),
    )


def document_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the token files, with a checksum of its ids. The files last as long as the session."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    path = scratch_location(spark, "token-files")
    places = stored_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, path)
    delete_at_exit(spark, path)
    return places.drop("file", "file_start")
