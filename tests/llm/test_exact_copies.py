"""Exact copies against plain grouping, with a trie too small for its texts."""

import hashlib
import random
from collections import defaultdict

from funnelforge.llm import exact_copies


def rows_with_copies():
    choose = random.Random(4)
    texts = [None, "", "a", "ab", "abc", "abd", "é", "x" * 50_000, "x" * 49_999 + "y", "\n"]
    rows = [(i, choose.choice(texts)) for i in range(400)]
    return rows + [(None, "ab"), (None, "only without id"), (None, "only without id"), (7, "twice"), (7, "twice"), (900, "once")]


def test_equals_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", 100)
    rows = rows_with_copies()
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int").repartition(5)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    want = []
    for text, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        marks = [i == last and ids[:at].count(last) == 0 for at, i in enumerate(ids)]
        want += [(i, last, len(ids), kept, digest) for i, kept in zip(ids, marks, strict=True)]
    got = [tuple(row) for row in exact_copies.exact_copies(df, "doc_id", "text").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0


def test_trie_holds_what_was_inserted():
    choose, trie, texts = random.Random(1), exact_copies.TextTrie(), set()
    for _ in range(3000):
        text = bytes(choose.choices(b"ab", k=choose.randrange(12)))
        texts.add(text)
        trie.node(text).owner = text
    assert {text: owner for text, owner in trie.texts()} == {text: text for text in texts}
    spilled = list(trie.spill(0))
    assert trie.held == 0 and {text for text, _ in [*spilled, *trie.texts()]} == texts
