"""Spelling variants: words of a corpus that one inserted, deleted or replaced letter sets apart.

1. Words are counted in each task before the shuffle; frequent ones form the vocabulary.
2. The gram dictionary holds the letter groups that the vocabulary has often. A word is cut
   into one gram for each of its places, which grows while it is in the dictionary, so that
   common letters give longer grams and no index list gets long.
3. One edit leaves the beginning or the end of a word unchanged. Words are therefore grouped
   by their first gram, and reversed ones likewise, and only words of a group are compared.
4. A letter lies in few of a word's grams. All others survive an edit at it, so two near
   words share at least as many; merging the group's index lists finds those that do.
5. The words found are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch

#: Latin letters, with those of Western European languages.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST_GRAM = 2
#: Longest gram at the inner places of a word, and at its beginning.
LONGEST_GRAM = 4
LONGEST_FIRST_GRAM = 10
#: Grams are in the dictionary if more than one in so many places of the vocabulary has them.
PLACES_FOR_EACH_GRAM = 4_000
#: Different words that a task counts before it sends them on.
COUNTED_WORDS = 200_000
#: Words that one task compares on average, and counters that it keeps at a time.
TASK_WORDS = 50_000
COUNTERS = 300_000


def lower_latin(text: str) -> str:
    """A text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(RUN.findall(lower_latin(text.as_py() or "")))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(df: DataFrame, text_column: str, shortest: int, least: int) -> DataFrame:
    """(word, n) of all words with ``shortest`` letters or more that occur ``least`` times or more."""
    counts = df.select(text_column).mapInArrow(_count_words, "word string, n bigint")
    counts = counts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for word in batch.column(0).to_pylist():
            for spelling in (f"^{word}$", f"${word[::-1]}^"):
                counts.update(spelling[:n] for n in range(LONGEST_GRAM, LONGEST_FIRST_GRAM))
                for n in range(SHORTEST_GRAM, LONGEST_GRAM):
                    counts.update([spelling[i : i + n] for i in range(len(spelling) - n + 1)])
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])


def gram_dictionary(words: DataFrame) -> frozenset[str]:
    """The frequent grams. Of each length there are at most twice ``PLACES_FOR_EACH_GRAM``, whatever the vocabulary's size."""
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select("word").mapInArrow(_count_grams, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") > places / PLACES_FOR_EACH_GRAM)
    return frozenset(row["gram"] for row in frequent.select("gram").collect())


def gram_at(spelling: str, start: int, longest: int, dictionary: frozenset[str]) -> str:
    """The gram at a place: as short as the dictionary allows."""
    end = start + SHORTEST_GRAM
    while end < start + longest and end < len(spelling) and spelling[start:end] in dictionary:
        end += 1
    return spelling[start:end]


def _place(dictionary: frozenset[str]):
    """List each word and its reverse under their first grams, for partners of its own length and for shorter ones.

    Of two words, the first gram covers at most half of the shorter one, so that an edit
    leaves the first gram of the words or that of their reverses as it is.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, firsts, words, ns = [], [], [], []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for spelling in (f"^{word}$", f"${word[::-1]}^"):
                    for length in (len(word), len(word) - 1):
                        lengths.append(length)
                        firsts.append(gram_at(spelling, 0, min(LONGEST_FIRST_GRAM, (length + 2) // 2), dictionary))
                        words.append(spelling)
                        ns.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths, pa.int32()), pa.array(firsts, pa.string()), pa.array(words, pa.string()), pa.array(ns, pa.int64())],
                ["length", "first", "spelling", "n"],
            )

    return place


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns agree from the left, for each row."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _index(spellings: np.ndarray, dictionary: frozenset[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams of all words as numbers, the word of each, and how many each word shares at least with a near one."""
    cut = [[gram_at(s, i, LONGEST_GRAM, dictionary) for i in range(len(s) - SHORTEST_GRAM + 1)] for s in spellings]
    grams, counts = [gram for own in cut for gram in own], np.array([len(own) for own in cut])
    # The words lie one after the other, with room for the end of the last gram of each.
    begins = np.cumsum(counts + SHORTEST_GRAM) - counts - SHORTEST_GRAM
    starts = np.arange(len(grams)) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    changes = np.zeros(begins[-1] + counts[-1] + SHORTEST_GRAM, np.int64)
    np.add.at(changes, starts, 1)
    np.add.at(changes, starts + np.array([len(gram) for gram in grams]), -1)
    affected = np.maximum.reduceat(np.cumsum(changes), begins)
    return pd.factorize(np.array(grams, dtype=object))[0], np.repeat(np.arange(len(cut)), counts), counts - affected


def near_pairs(spellings: np.ndarray, groups: np.ndarray, length: int, dictionary: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places of near words in sorted groups, the first of the two having ``length`` letters."""
    grams, owners, bounds = _index(spellings, dictionary)
    # An index list holds the words of one group that have a gram.
    keys = pd.factorize(groups[owners] * (grams.max() + 1) + grams)[0]
    listed = owners[np.argsort(keys, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(keys))])
    first_key = np.searchsorted(owners, np.arange(len(spellings) + 1))
    group_start, group_end = np.searchsorted(groups, groups), np.searchsorted(groups, groups, side="right")

    width = length + 3
    letters = spellings.astype(f"U{width}").view(np.uint32).reshape(-1, width)
    reverse = np.array([s[::-1] for s in spellings], dtype=f"U{width}").view(np.uint32).reshape(-1, width)
    sizes, forward = (letters > 0).sum(axis=1) - 2, letters[:, 0] == ord("^")
    half, found, begin = (length + 2) // 2 - 1, [], 0
    while begin < len(spellings):
        # As many words as the counters allow for; all their partners lie between low and high.
        low = group_start[begin]
        needed = np.arange(1, len(spellings) - begin + 1) * (group_end[begin:] - low)
        end = begin + max(1, int(np.searchsorted(needed, COUNTERS, side="right")))
        high = group_end[end - 1]
        own = slice(first_key[begin], first_key[end])
        lengths = starts[keys[own] + 1] - starts[keys[own]]
        at = np.arange(lengths.sum()) + np.repeat(starts[keys[own]] - np.cumsum(lengths) + lengths, lengths)
        cells = np.repeat(owners[own] - begin, lengths) * (high - low) + listed[at] - low
        shared = np.bincount(cells, minlength=(end - begin) * (high - low)).reshape(end - begin, -1)
        a, b = np.nonzero(shared >= np.maximum(bounds[begin:end, None], bounds[None, low:high]))
        a, b = a + begin, b + low
        usable = (groups[a] == groups[b]) & (sizes[a] == length) & ((sizes[b] > length) | (a < b))
        a, b = a[usable], b[usable]
        before, after = _agreeing(letters[a], letters[b]) - 1, _agreeing(reverse[a], reverse[b]) - 1
        near = before + after >= length - (sizes[b] == length)
        # Words that agree in their first half are found by it, others by their reverses.
        near &= (np.where(forward[a], before, after) >= half) == forward[a]
        found.append((a[near], b[near]))
        begin = end
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _compare(dictionary: frozenset[str]):
    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, own in task.groupby("length"):
            own = own.sort_values("first", kind="stable")
            spellings, ns = own["spelling"].to_numpy(), own["n"].to_numpy()
            a, b = near_pairs(spellings, pd.factorize(own["first"])[0], int(length), dictionary)
            words = np.array([s[1:-1] if s[0] == "^" else s[-2:0:-1] for s in spellings], dtype=object)
            found.append(pd.DataFrame({"word": words[a], "n": ns[a], "near": words[b], "near_n": ns[b]}))
            found.append(pd.DataFrame({"word": words[b], "n": ns[b], "near": words[a], "near_n": ns[a]}))
        return pd.concat(found)

    return compare


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of all pairs of different words that are one edit apart, in both orders.

    ``words`` has (word, n), each word once and with two letters or more.
    """
    dictionary = gram_dictionary(words)
    tasks = 1 + words.count() * 4 // TASK_WORDS
    placed = words.select("word", "n").mapInArrow(_place(dictionary), "length int, first string, spelling string, n bigint")
    task = F.pmod(F.xxhash64("length", "first"), F.lit(tasks)).alias("task")
    return placed.groupBy(task).applyInPandas(_compare(dictionary), "word string, n bigint, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms.

    Each step doubles the length of the chains that are followed.
    """
    current = store_scratch(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = current.join(further, "root", "left")
        longer = store_scratch(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        current = longer.select("word", "root")


def group_spellings(df: DataFrame, text_column: str, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word of the texts.

    Words are runs of Latin letters with A-Z in lower case. ``n`` is how often a word
    occurs, ``n_near`` how many other words are one edit away. Its ``form`` is the most
    frequent of these, the first by code points where several are, if it occurs ``ratio``
    times as often as the word or more, and NULL otherwise. ``root`` is the end of the chain
    of forms that begins at the word. NULL texts have no words. ``shortest`` is 2 or more.
    """
    words = store_scratch(vocabulary(df, text_column, shortest, least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("before"), "near"))
    near = near_words(words).groupBy("word").agg(F.first("n").alias("n"), F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.before") >= F.col("n") * ratio
    near = store_scratch(
        near.select(
            "word",
            "n_near",
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.before")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(near.where("form is not null"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
    )
