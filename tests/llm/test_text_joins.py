"""Near duplicates, benchmark passages, URL rules and components."""

import itertools
import random

import numpy as np
import pytest

from shardfit.llm import decontamination, near_duplicates, urls
from shardfit.llm.graph import components

from tests.llm.test_text_models import words_of


def _roots(n, links):
    parent = list(range(n))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(a) for a in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(0, 40)] + [(50, k) for k in range(51, 80)] + [(90, 90)]
    links += [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    want = _roots(200, links)
    edges = spark.createDataFrame(links + links[:5] + [(None, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {k: want[k] for k in {x for pair in links for x in pair}}
    assert components(edges.where("false")).count() == 0


def _documents():
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    shared = draw.choices(vocabulary, k=60)  # a passage that many documents hold
    texts = []
    for k in range(40):
        text = draw.choices(vocabulary, k=draw.choice([3, 12, 80, 150])) + (shared if k % 3 == 0 else [])
        texts.append(text)
        for _ in range(k % 4):  # near copies with a few words replaced
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(copy)
    return [" ".join(t) for t in texts] + [None, "", " \n", "one", "One", texts and " ".join(texts[0])]


@pytest.mark.parametrize("common", [near_duplicates.COMMON, 1])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(near_duplicates, "COMMON", common)
    monkeypatch.setattr(near_duplicates, "DEALS", 5)
    texts = _documents()
    for width, percent in ((5, 80), (4, 85)):
        sets = []
        for text in texts:
            words = words_of(text)
            sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
        links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
                 if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = _roots(len(texts), links)
        docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, size string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.join(docs, width=width, percent=percent).collect()}
        assert got == {k: (len(sets[k]), want[k]) for k in range(len(texts))}


def test_chains_of_a_common_shingle_are_the_same_in_one_deal_and_in_many(spark, monkeypatch):
    draw = random.Random(9)
    sizes = [draw.choice([10, 12, 14, 30, 36, 100, 130, 900]) for _ in range(60)]
    parts = []
    for common, deals in ((0, 1), (1, 1), (1, 7)):
        monkeypatch.setattr(near_duplicates, "DEALS", deals)
        shingle = 5 | common << near_duplicates.BITS
        prints = spark.createDataFrame([(n, bytes([k]), [shingle]) for k, n in enumerate(sizes)], "size long, print binary, prefix array<long>")
        parts.append(sorted(near_duplicates._clusters(prints, 80).collect()))
    assert parts[0] == parts[1] == parts[2]
    assert len({r.component for r in parts[0]}) == 5  # 10 to 14, 30 and 36, 100, 130, 900


def test_unrelated_long_texts_do_not_gather_in_clusters(spark):
    """Every run of five words stands in several texts here, yet only one pair of texts is similar."""
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdefgh", k=204)) for _ in range(600)]
    texts.append("x y z " + texts[7])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shared = spark.sparkContext.broadcast(near_duplicates.frequencies(docs, "text", 5).tobytes())
    prints = near_duplicates._prints(docs, "doc_id", "text", 5, 80, shared)
    sizes = [r["count"] for r in near_duplicates._clusters(prints, 80).groupBy("component").count().collect()]
    assert 2 <= sum(n for n in sizes if n > 1) < 60
    assert {(r.doc_id, r.component_id) for r in near_duplicates.join(docs).where("doc_id <> component_id").collect()} == {(600, 7)}


@pytest.mark.parametrize("percent", [45, 80, 100])
def test_parts_of_long_sets_meet_at_every_size(percent):
    """Sets that are just similar enough share a key, whichever of them is larger."""
    draw = np.random.default_rng(percent)
    counts = np.ones(1 << near_duplicates.FREQUENCY_BITS, np.uint32)
    for size in [*range(40, 170), 319, 320, 640, 2000]:
        for added in {0, (100 - percent) * size // percent // 2, (100 - percent) * size // percent}:
            # the first set lacks shingles of the second, which lacks as many of the first as it may
            union = np.unique(draw.integers(0, 1 << near_duplicates.BITS, size + added, np.uint64))
            gone = max(0, size - -(-percent * len(union) // 100))
            if len(union) - gone < near_duplicates.LONG:
                continue  # a short set meets others by single shingles
            union = draw.permutation(union)
            sets = [np.sort(union[:size]), np.sort(union[gone:])]
            offsets = np.cumsum([0, *map(len, sets)])
            keys, owner = near_duplicates._part_keys(np.concatenate(sets), offsets, counts, percent)
            assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size, (size, added)


def test_near_duplicates_with_odd_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "x y z"), (3, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_duplicates.join(docs).collect(), key=str)
    assert len(got) == len(rows)
    assert {r.component_id for r in got if r.doc_id is not None} == {3}
    assert near_duplicates.join(docs.where("false")).count() == 0


def test_benchmark_passages_with_replaced_words(spark):
    draw = random.Random(6)
    vocabulary = [f"w{k}" for k in range(3000)]
    items = [draw.choices(vocabulary, k=n) for n in (15, 30, 60)]
    noise = lambda n: draw.choices(vocabulary, k=n)
    changed = list(items[1])
    for k in (4, 13, 22):
        changed[k] = "other"
    docs = [noise(50) + items[0] + noise(9), changed, items[2][20:45], items[2][:9] + noise(80), noise(400), items[0]]
    rows = [(k, " ".join(t).upper()) for k, t in enumerate(docs)] + [(None, " ".join(items[0])), (9, None), (9, ""), (5, rows_text := " ".join(items[0]))]
    assert rows_text
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(k, ", ".join(t)) for k, t in enumerate(items)] + [(7, None), (8, "two words"), (10, "?!")], "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (5, 0)]


def test_benchmark_passages_with_every_fourth_word_replaced(spark):
    draw = random.Random(8)
    items = [draw.choices([f"w{k}" for k in range(3000)], k=n) for n in (8, 16, 20, 60)]
    docs = [["other" if k % 4 == 3 else w for k, w in enumerate(item)] for item in items]
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(rows)], f"{key} long, text string")
    found = decontamination.contaminated(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.agreeing, r.compared) for r in found) == [(0, 0, 6, 8), (1, 1, 12, 16), (2, 2, 15, 20), (3, 3, 15, 20)]


def test_short_benchmark_items_match_as_a_whole(spark):
    items = [(0, "Seven"), (1, "four times two is"), (2, "what is the square of nine"), (3, ""), (4, "what is the square")]
    docs = [(0, "Four times, two is eight"), (1, "what is the square of ten"), (2, "seven. What is the square of nine?"), (3, "times two is four"), (4, None)]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(found.collect()) == [(0, 1, 4, 4), (1, 4, 4, 4), (2, 0, 1, 1), (2, 2, 6, 6), (2, 4, 4, 4)]


def test_seeds_hit_every_accepted_pattern_of_replaced_words():
    for width in range(decontamination.LEAST, decontamination.STRETCH + 1):
        seeds = [sum(1 << (at + k) for k, bit in enumerate(mask) if bit == "1")
                 for mask in decontamination.MASKS for at in range(width - len(mask) + 1)]
        for replaced in itertools.combinations(range(width), 3 * width // 10):
            gone = sum(1 << k for k in replaced)
            assert any(not seed & gone for seed in seeds), (width, replaced)


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("b.org", "/x", "allow"), ("b.org", "/x", "block")]
    want = {
        "http://Example.ORG/es/1?a#b": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://m.example.org/en/123": ("m.example.org", "/en/123", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://b.org/xy": ("b.org", "/xy", "b.org/x", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.net/#x": ("a.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in want] * 2, "url string, rule_name string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = urls.judge(pages, table, ["url"]).collect()
    assert len(got) == 2 * len(want)
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.url] for r in got)
    assert {r.verdict for r in urls.judge(pages, table.where("false"), ["url"], default="block").collect()} == {"block"}
