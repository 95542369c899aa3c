"""Text operators on small rows against brute force, exact round trips and held-out rows."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelforge.llm import decontaminate, language, mixture, quality, secret_scan, set_join
from funnelforge.llm import token_files, training, url_filter, vector_search, web_archive
from funnelforge.operators.components import connected_components
from funnelforge.sources.io import scratch_location

WORDS = [a + b + c for a in ("ba", "re", "to", "li") for b in ("", "na", "ku", "sé") for c in ("", "m", "st", "ri")]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def texts(spark, rows):
    """Documents with a clashing extra column."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")


def test_url_rules(spark):
    rows = [
        (1, "http://A.Example.ORG/es/x?q"), (2, "https://example.org/en/17#top"), (3, "https://notexample.org/en/17"),
        (4, "http://example.com/de/"), (5, "http://casino.example.net/"), (6, None), (7, "no url"), (8, "http://example.org"), (9, ""),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string")
    found = url_filter.filter_urls(df, "page_id", "url", url_filter.PAGE_RULES, url_filter.BLOCKED_HOST_WORDS)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en/17", "example.org/en/1", "block"),
        3: ("notexample.org", "/en/17", "org/", "allow"), 4: ("example.com", "/de/", "com/de/", "block"),
        5: ("casino.example.net", "/", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("example.org", "", None, "allow"), 9: ("", "", None, "allow"),
    }


def test_url_rules_equal_brute_force(spark):
    choose = random.Random(4)
    hosts, paths = ["org", "example.org", "a.example.org", "com", "xample.com", "b-c.com", ""], ["/", "/e", "/es/", "/en/1", "/en/17", ""]
    rules = {choose.choice(hosts[:6]) + choose.choice(paths[:5]): choose.choice(["allow", "block"]) for _ in range(14)}
    urls = [f"http://{h.upper()}{p}{end}" for h in hosts for p in paths for end in ("", "?x=/es/", "#/e", "x")]
    df = spark.createDataFrame([(i, url, "h", "r") for i, url in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = url_filter.filter_urls(df, "page_id", "url", [(verdict, rule) for rule, verdict in rules.items()])

    def deciding(host, path):
        fits = []
        for rule in rules:
            domain, _, start = rule.partition("/")
            if (host == domain or host.endswith(f".{domain}")) and path.startswith(f"/{start}"):
                fits.append(rule)
        return max(fits, key=len, default=None)

    for row in found.collect():
        rest = re.split(r"[?#]", urls[row.page_id].partition("://")[2])[0]
        host, slash, path = rest.partition("/")
        want = deciding(host.lower(), slash + path)
        assert (row.host, row.path) == (host.lower(), slash + path)
        assert (row.rule, row.verdict) == (want, rules.get(want, "allow")), urls[row.page_id]


def test_documents_with_every_kind_of_secret(spark):
    # Invented credentials.
    parts = ["é ", "token: abcdefghijkl", " ", f"ghp_{'Ab1' * 12}", " ", f"AKIA{'Z' * 14}", " ", "xoxb-1234567890", " ", "0123456789abcdef"]
    kinds = {1: "assign", 3: "github", 5: "access", 7: "slack", 9: "hex"}
    spans = [f"{kinds[i]}:{len(''.join(parts[:i]))}:{len(''.join(parts[: i + 1]))}" for i in kinds]
    folder = scratch_location(spark, "secrets-test")
    texts(spark, [(1, "".join(parts)), (2, None), (3, "")]).write.parquet(f"{folder}/documents.parquet")
    found = {row.doc_id: row for row in secret_scan.document_secrets_job(spark, folder).collect()}
    base = ",".join(span for span in spans if span.split(":")[0] in ("assign", "access", "hex"))
    assert found[1].spans == ",".join(spans) and found[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert all((found[i].spans, found[i].base_sha256) == ("", hashlib.sha256(b"").hexdigest()) for i in (2, 3))


def test_secret_scan_equals_regular_expressions():
    scanner = secret_scan.SecretScanner(secret_scan.BASE_RULES)
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    # Invented fragments that resemble credentials.
    parts = ["password", "Token", "api_key", '"', " ", ":", "=", "AKIA", "Z9", "abcdef0123", "f", "é", "\n", "abcdefghijkl", "-"]
    choose = random.Random(3)
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=choose.randint(0, 14)))
        want = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[1]) >= 12]
        want += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert scanner.scan(text) == sorted(want), text
    assert scanner.scan(None) == []


def jaccard_components(rows, words, percent):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("words,percent,task_shingles", [(3, 90, 2_000_000), (5, 80, 3_000), (5, 80, 300)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, percent, task_shingles):
    monkeypatch.setattr(set_join, "TASK_SHINGLES", task_shingles)
    monkeypatch.setattr(set_join, "TEXTS_IN_ALL_PARTS", 2)
    choose, rows = random.Random(5), [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one")]
    for group in range(6):
        base = prose(group, choose.choice([12, 60, 200])).split()
        for copy in range(12):
            own = list(base)
            for _ in range(copy // 3):
                own[choose.randrange(len(own))] = choose.choice(WORDS)
            rows.append((group * 20 + copy, " ".join(own)))
    found = set_join.near_duplicate_components(texts(spark, rows), "doc_id", "text", words, percent)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == jaccard_components(rows, words, percent)


def test_a_large_group_of_near_copies_is_not_sent_to_every_part(spark, monkeypatch):
    monkeypatch.setattr(set_join, "TASK_SHINGLES", 1_000)
    monkeypatch.setattr(set_join, "TEXTS_IN_ALL_PARTS", 3)
    sent, compare = [], set_join._compare_placed

    def counted(texts, placed, *rest):
        sent.append(placed.count())
        return compare(texts, placed, *rest)

    monkeypatch.setattr(set_join, "_compare_placed", counted)
    base = prose(1, 100).split()
    rows = [(i, " ".join([*base[:i], f"own{i}", *base[i + 1 :]])) for i in range(100)]
    found = set_join.near_duplicate_components(texts(spark, rows), "doc_id", "text", 5, 80)
    assert {row.component_id for row in found.collect()} == {0}
    # A hundred texts in ten parts, a few of them in each: nothing is left to compare between parts.
    assert 100 < sent[0] < 200 and sum(sent[1:]) == 0


@pytest.mark.parametrize("short_list", [1, 3, 8])
def test_near_duplicates_in_long_index_lists_equal_brute_force(spark, monkeypatch, short_list):
    monkeypatch.setattr(set_join, "SHORT_LIST", short_list)
    choose, rows = random.Random(8), []
    for group in range(5):
        base = prose(group, 60 + 50 * group).split()
        for copy in range(14):
            own = base[: len(base) - choose.randrange(8)]
            for _ in range(copy // 4):
                own[choose.randrange(len(own))] = f"own{choose.randrange(9)}"
            rows.append((group * 20 + copy, " ".join(own)))
    found = set_join.near_duplicate_components(texts(spark, rows), "doc_id", "text", 3, 90)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == jaccard_components(rows, 3, 90)


def test_texts_that_share_passages_with_many_others_are_not_compared(spark, monkeypatch):
    sent, compare = [], set_join._compare_placed

    def counted(texts, placed, *rest):
        sent.append(placed.count())
        return compare(texts, placed, *rest)

    monkeypatch.setattr(set_join, "_compare_placed", counted)
    # Every two texts have one passage of their own in common, and nothing else.
    passages = {pair: " ".join(f"w{pair[0]}x{pair[1]}x{i}" for i in range(60)) for pair in itertools.combinations(range(20), 2)}
    rows = [(i, " ".join(text for pair, text in passages.items() if i in pair)) for i in range(20)]
    found = set_join.near_duplicate_components(texts(spark, rows), "doc_id", "text", 3, 90)
    assert all(row.component_id == row.id for row in found.collect())
    assert sum(sent) == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (70, 60), (60, 70)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: v for k, v in got.items() if k != v} == {i: 0 for i in range(1, 41)} | {70: 60}


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 100])
def test_leaks_are_found_and_clean_texts_left_alone(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    items = [(1, prose(101, 60)), (2, prose(102, 20)), (3, prose(103, 7)), (4, "Only this"), (5, None), (6, prose(101, 60))]
    changed = items[0][1].split()
    changed[30] = "other"
    rows = [
        (1, f"{prose(1, 333)} {items[0][1].upper()}, {prose(2, 50)}"), (2, f"{prose(3, 41)} {items[1][1]}"),
        (3, f"{items[2][1]} {prose(4, 9)}"), (4, f"{prose(5, 77)} {' '.join(changed)} {prose(6, 5)}"),
        (5, prose(7, 4000)), (6, None), (7, ""), (8, "only this."), (9, "not only this"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(texts(spark, rows), benchmark, "doc_id", "text", "item_id", "text", 0.8)
    assert {(r.doc_id, r.item_id, r.start_word) for r in found.collect()} == {
        (1, 1, 333), (1, 6, 333), (2, 2, 41), (3, 3, 0), (4, 1, 77), (4, 6, 77), (8, 4, 0)
    }


def test_leaks_equal_brute_force(spark):
    choose = random.Random(8)
    items = {i: prose(300 + i, choose.choice([6, 12, 25, 50, 90])).split() for i in range(20)}
    documents = {}
    for doc_id in range(80):
        own = list(items[doc_id % 20])
        for _ in range(doc_id // 20 * len(own) // 60):
            own[choose.randrange(len(own))] = choose.choice(WORDS)
        documents[doc_id] = prose(doc_id, choose.randrange(40)).split() + own + prose(doc_id + 500, choose.randrange(40)).split()

    def similarity(a, b):
        a, b = (Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) for words in (a, b))
        return (a & b).total() / (a | b).total()

    want = set()
    for (doc_id, text), (item_id, item) in itertools.product(documents.items(), items.items()):
        passages = (text[i : i + len(item)] for i in range(len(text) - len(item) + 1))
        if any(similarity(passage, item) >= 0.8 for passage in passages):
            want.add((doc_id, item_id))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    df = texts(spark, [(i, " ".join(text)) for i, text in documents.items()])
    found = decontaminate.find_leaks(df, benchmark, "doc_id", "text", "item_id", "text", 0.8)
    assert {(row.doc_id, row.item_id) for row in found.collect()} == want
    assert 20 < len(want) < 80


def test_leaks_in_scripts_without_spaces(spark):
    # Random characters, made up for the test.
    def letters(seed, first, count):
        return "".join(chr(first + random.Random(seed * 1000 + i).randrange(40)) for i in range(count))

    starts = {1: 0x4E00, 2: 0x3042, 3: 0x0E01, 4: 0x20000}
    benchmark = spark.createDataFrame([(i, letters(i, at, 40)) for i, at in starts.items()], "item_id long, text string")
    rows = [(i, f"{letters(i + 10, at, 25)}{letters(i, at, 40)}{letters(i + 20, at, 30)}") for i, at in starts.items()]
    rows += [(i + 10, letters(i + 30, at, 90)) for i, at in starts.items()]
    found = decontaminate.find_leaks(texts(spark, rows), benchmark, "doc_id", "text", "item_id", "text", 0.8)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in starts}


def test_mixture_reaches_its_targets(spark):
    rows = [(i, prose(i, 50 + i), "a" if i < 60 else "b" if i < 80 else None) for i in range(100)] + [(200, None, "c"), (201, " ", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, mixed = mixture.mix_sources(df, "doc_id", "source", "text", block_words=16)
    taken = {r.id: r.n for r in mixed.groupBy("id").agg(F.sum(F.expr("end_word - first_word")).alias("n")).collect()}
    documents = {r.id: r for r in sized.collect()}
    assert len(documents) == 102 and all(n <= 2 * documents[i].size for i, n in taken.items())
    for number in {r.number for r in documents.values()}:
        own = [r for r in documents.values() if r.number == number]
        assert abs(sum(taken.get(r.id, 0) for r in own) - own[0].target) <= 0.5
    assert sum({r.number: r.target for r in documents.values()}.values()) == pytest.approx(1.5 * sum(r.size for r in documents.values()))
    words = mixture.mixed_texts(df, "doc_id", "text", mixed).select("text").collect()
    assert sum(len(r.text.split()) for r in words) == sum(taken.values())


def test_small_sources_reach_their_targets(spark):
    sizes = {"a": [65], "b": [9, 11], "c": [700, 31], "d": [64], "e": [1], "f": [150, 3, 40]}
    rows = [(s, prose(n, n)) for s, own in sizes.items() for n in own]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    for share in (0.4, 1.1, 1.5):
        sized, mixed = mixture.mix_sources(df, "doc_id", "source", "text", share=share)
        taken = mixed.groupBy("id").agg(F.sum(F.expr("end_word - first_word")).alias("n"))
        own = sized.join(taken, "id", "left").groupBy("number", "target").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        assert all(abs(r.n - r.target) <= 0.5 for r in own.collect())


def test_classifiers_on_held_out_texts():
    def sample(seed):
        good = [prose(seed + i, 40) for i in range(150)]
        bad = [" | ".join(w.upper() + "!!" for w in prose(seed + 999 + i, 30).split()) for i in range(50)]
        return good + bad, np.array([1.0] * 150 + [0.0] * 50)

    model = quality.QualityModel(*sample(0))
    held_out, marks = sample(5000)
    assert ((model.score(held_out) >= quality.LEAST_SCORE) == marks).mean() > 0.95
    assert np.isfinite(model.score([None, "", "x" * 100_000])).all()
    alphabet = {"xx": "aeiou", "yy": "bcdfg"}
    rows = [{"text": " ".join(random.Random(i).choices(alphabet[k], k=300)), "lang": k} for i in range(60) for k in alphabet]
    network = language.train_network(rows[:80], "text", "lang")
    tables = network.pair_tables()
    right = [network.languages[network.predict(language.text_windows(r["text"]), tables).mean(0).argmax()] == r["lang"] for r in rows[80:]]
    assert np.mean(right) > 0.95


def test_training_samples_take_a_stretch_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(training, "MOST_CHARACTERS", 50)
    whole = {i: prose(i, 4 + i) for i in range(40)} | {90: "", 91: None}
    sample = training.training_sample(texts(spark, whole.items()), "doc_id", "text", "id", 1_000, balanced=False)
    assert [row["doc_id"] for row in sample] == sorted(whole)
    for row in sample:
        text = whole[row["doc_id"]]
        assert row["text"] == text if len(text or "") <= 50 else len(row["text"]) == 50 and row["text"] in text


def test_language_of_odd_texts(spark):
    found = language.identify_languages(texts(spark, [(1, None), (2, ""), (3, "12 !"), (4, "½ ² Ⅷ")]), "doc_id", "text", None)
    assert {tuple(r) for r in found.collect()} == {(i, "und", 0.0) for i in (1, 2, 3, 4)}


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOTS", 5)
    monkeypatch.setattr(vector_search, "TASK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "TASK_QUERIES", 3)
    vectors = np.random.default_rng(2).integers(-6, 7, (300, 4)).astype(float)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1.0])]
    df = spark.createDataFrame([(*row, 7, 8) for row in rows], "vec_id long, vector array<double>, query_id int, score int")
    got = vector_search.search_vectors(df, "vec_id", "vector", F.col("vec_id") % 20 == 0, 7)
    scores = (vectors @ vectors.T).astype(int)
    want = set()
    for q in range(0, 300, 20):
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:7]
        want |= {(q, rank, i, scores[q, i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("block_ids", [4_000_000, 500])
def test_tokens_round_trip(spark, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    monkeypatch.setattr(token_files, "FILE_BLOCKS", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", "a   b", " a", "it's  \n b", "end.\nNext", "tail ", "é 12", "<|endoftext|> x", None, ""]
    rows = [(i * 7 % 101, t) for i, t in enumerate([*odd, *(prose(i, 300) for i in range(20))])]
    whole = Tokenizer.from_file(path)
    want, start = {}, 0
    for doc_id, text in sorted(rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = (start, len(ids), token_files.zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = token_files.stored_tokens(texts(spark, rows), path, 2, scratch_location(spark, "tokens-test"))
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got.collect()} == want
    ids = np.array([5, 70_000, 5, 1 << 20, 5, 0])
    numbers, counts, back = next(token_files.decode_blocks(token_files.encode_block(np.array([-3]), np.array([6]), ids) + b"\n"))
    assert (numbers.tolist(), counts.tolist(), back.tolist()) == ([-3], [6], ids.tolist())


def test_texts_encoded_together_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 300)
    monkeypatch.setattr(token_files, "CALL_WORDS", 7)
    encoder = token_files.TextEncoder(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    odd = ["line\n" * 3000 + "end", "a\n \nb  c", " \n", "x <|endoftext|> y", "été, 中文 don't!! 12", "é" * 200 + " " + "é" * 200, None, ""]
    for seed in range(3):
        rows = odd + [prose(seed * 50 + i, 100) for i in range(50)]
        counts, ids = encoder.encode(pa.array(rows))
        want = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in rows]
        assert counts.tolist() == [len(own) for own in want]
        assert ids.tolist() == [i for own in want for i in own]


def test_known_words_are_not_encoded_again():
    encoder = token_files.TextEncoder(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    rows = pa.array([prose(i, 100) for i in range(20)])
    _, first = encoder.encode(rows)
    encoder.by_line = None
    assert encoder.encode(rows)[1].tolist() == first.tolist()


def test_workers_free_the_encoder_when_token_files_are_read(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_location(spark, "token-files")
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(200)], "id long, text string")

    def encoders() -> int:
        def count(batches):
            held = [token_files.encoder_of.cache_info().currsize for _ in batches]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64())], ["held"])

        return spark.range(0, 64, 1, 64).mapInArrow(count, "held long").agg(F.sum("held")).first()[0]

    # A task for each file, so that all workers read some.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        token_files.write_token_files(docs, "id", "text", path, 2, folder)
        assert encoders() > 0
        assert token_files.read_token_files(spark, folder).count() == 200
        assert encoders() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_extra_columns_pass_through_the_mixture(spark):
    names = ["pass", "ranges", "taken_id", "id", "row", "shard", "first_word", "block"]
    rows = [(i, f"s{i % 3}", prose(i, 40), *[i * 10 + k for k in range(len(names))]) for i in range(30)]
    df = spark.createDataFrame(rows, f"doc_id long, source string, text string, {', '.join(f'`{n}` int' for n in names)}")
    _, mixed = mixture.mix_sources(df, "doc_id", "source", "text")
    texts = mixture.mixed_texts(df, "doc_id", "text", mixed)
    assert texts.columns == df.columns
    assert all([row[n] for n in names] == list(rows[row.doc_id][3:]) for row in texts.collect())


def test_rules_for_hosts_with_very_many_dots(spark):
    long = "a." * 200_000 + "example.org"
    (row,) = url_filter.filter_urls(
        spark.createDataFrame([(1, f"http://{long}/es/")], "page_id long, url string"), "page_id", "url", url_filter.PAGE_RULES, []
    ).collect()
    assert (row.rule, row.verdict) == ("example.org/es/", "block")


def test_secrets_in_long_texts_with_accents():
    # Invented keys.
    text = "é token=abcdefghijkl " * 20_000
    found = secret_scan.SecretScanner(secret_scan.BASE_RULES).scan(text)
    assert found == [(i * 21 + 2, i * 21 + 20, 0) for i in range(20_000)]


def test_archive_of_few_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "u", "<p>"), (1, "u", "<p>"), (2, "v", "<p>")], "page_id long, url string, html string")
    path = scratch_location(spark, "small-archive")
    web_archive.write_archives(df.coalesce(1), "page_id", "url", "html", 0, path)
    found = web_archive.read_archives(spark, path)
    assert sorted((r.id, r.record_type, r.refers_to) for r in found.collect()) == [
        (1, "revisit", 2), (1, "revisit", 2), (2, "response", None)
    ]
    files = spark.read.format("binaryFile").load(path).collect()
    assert all(f.content[:4] == web_archive.struct.pack("<I", web_archive.DICTIONARY_FRAME) for f in files)


@pytest.mark.parametrize("file_frames", [10_000, 7])
def test_archive_round_trip(spark, monkeypatch, file_frames):
    monkeypatch.setattr(web_archive, "FILE_FRAMES", file_frames)
    pages = [(i, f"http://h/{i} x", f"<p>{prose(i % 30, 90)}</p>") for i in range(50)] + [(90, None, None), (91, "u", "")]
    schema = "page_id long, url string, html string, id int, text string, digest string"
    df = spark.createDataFrame([(*page, 1, "t", "d") for page in pages], schema)
    path = scratch_location(spark, "archive-test")
    web_archive.write_archives(df, "page_id", "url", "html", 0, path)
    got = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archive.read_archives(spark, path).collect()}
    latest = {}
    for page_id, _, html in pages:
        latest[html or ""] = max(page_id, latest.get(html or "", -1))
    for page_id, _, html in pages:
        data, last = (html or "").encode(), latest[html or ""]
        kind = ("response", None) if last == page_id else ("revisit", last)
        assert got[page_id] == (len(data), web_archive.payload_digest(data), *kind)


def test_empty_tables(spark):
    none = texts(spark, [])
    assert url_filter.filter_urls(none, "doc_id", "text", url_filter.PAGE_RULES).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_quality_model(none, labels, F.lit(True)) is None
    assert quality.score_quality(none, "doc_id", "text", None).count() == 0
    assert training.training_sample(none, "doc_id", "text", "id", 10, balanced=True) == []
    assert language.identify_languages(none, "doc_id", "text", None).count() == 0
    assert set_join.near_duplicate_components(none, "doc_id", "text", 3, 90).count() == 0
    assert secret_scan.scan_texts(none, "doc_id", "text", secret_scan.BASE_RULES).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(none, items, "doc_id", "text", "item_id", "text", 0.8).count() == 0
    path = scratch_location(spark, "empty-tokens")
    assert token_files.stored_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, path).count() == 0
    sized, mixed = mixture.mix_sources(none, "doc_id", "id", "text")
    assert sized.count() == mixed.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert vector_search.search_vectors(vectors, "vec_id", "vector", F.col("vec_id") % 20 == 0, 3).count() == 0
    path = scratch_location(spark, "empty-archive")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), "page_id", "url", "html", 0, path)
    assert web_archive.read_archives(spark, path).count() == 0
