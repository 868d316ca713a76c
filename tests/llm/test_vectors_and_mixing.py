"""Mixing, hard negatives and vector codes against plain computations."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardfit.llm import codes, mixing, negatives, queries
from shardfit.llm.vectors import integer_vectors, products

INF, NAN = float("inf"), float("nan")


@pytest.fixture()
def folder(spark, scratch):
    """Small tables with odd rows; all values are made up for the test."""
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 0.3, (6, 64))
    rows = []
    for i in range(700):
        label = int(draw.integers(0, 6))
        vector = (centres[label] + draw.normal(0, 0.1, 64)).tolist()
        rows.append((i, vector, None if i % 41 == 0 else label))
    rows[50] = (50, rows[51][1], rows[51][2])  # a tie
    rows[100], rows[101] = (100, rows[102][1], 3), (101, rows[102][1], 4)
    rows[3], rows[4], rows[5] = (3, None, 1), (4, [NAN] + [0.0] * 63, 1), (5, [INF] + [0.0] * 63, 1)
    rows[6] = (6, [None] + [0.0] * 63, 1)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    texts = []
    for i in range(900):
        source = None if i % 9 == 0 else "big" if i % 3 == 0 else f"s{i % 7}"
        size = 3000 if i == 500 else int(draw.integers(0, 60))
        texts.append((i, None if i % 53 == 0 else " \n".join(["word"] * size) + "\t", source))
    texts.append((900, "", "wordless"))
    spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def plain_vectors(spark, folder, scale):
    out = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            out.append((r.vec_id, r.label, np.array([math.floor(scale * x) for x in r.embedding], object)))
    return out


def test_products_are_exact():
    draw = np.random.default_rng(5)
    for top in (5, 2**25, 2**28):
        a, b = draw.integers(-top, top, (7, 9)), draw.integers(-top, top, (4, 9))
        assert (products(a, b) == (a.astype(object) @ b.T.astype(object)).astype(np.int64)).all()


def test_vector_codes_equal_a_plain_computation(spark, folder):
    rows = plain_vectors(spark, folder, 4096)
    books = [[rows[e][2][8 * p : 8 * p + 8] for e in range(16)] for p in range(8)]

    def nearest(x, book):
        return min((int(((x - entry) ** 2).sum()), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, _, x in rows:
                groups[nearest(x[8 * p : 8 * p + 8], book)[1]].append(x[8 * p : 8 * p + 8])
            books[p] = [sum(groups[e]) // len(groups[e]) if e in groups else entry for e, entry in enumerate(book)]
    want, per_label = {}, defaultdict(int)
    for key, label, x in rows:
        found = [nearest(x[8 * p : 8 * p + 8], book) for p, book in enumerate(books)]
        want[key] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
        per_label[label] += want[key][1]
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    got = queries.vector_codes(spark, folder)
    assert dict(got.dtypes)["error"] == dict(got.dtypes)["label_error"] == "bigint"
    got = got.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {k: v[:2] for k, v in want.items()} and len(got) == len(want)
    assert all(r.label_error == per_label[want[r.vec_id][2]] and r.codebooks_sha256 == digest for r in got)


def test_hard_negatives_equal_a_plain_search(spark, folder):
    rows = [(k, (label + 1) % 10 if k % 7 == 0 else label, x) for k, label, x in plain_vectors(spark, folder, 256) if label is not None]
    want = set()
    for anchor, label, x in rows:
        if anchor % 50:
            continue
        ranked = sorted((-int((x * y).sum()), key, other) for key, other, y in rows if key != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            band = [(s, k) for s, k, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            want |= {(anchor, positive, n, k, -score, -s) for n, (s, k) in enumerate(band[:3], 1)}
    got = queries.hard_negatives(spark, folder)
    assert dict(got.dtypes)["rank"] == "int"
    assert len(want) > 50 and {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_anchors_in_several_blocks_and_repeated_ids(spark, folder, monkeypatch):
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), ["vec_id", "label"], "embedding", 256)
    vectors = vectors.withColumnRenamed("vec_id", "id")
    whole = {tuple(r) for r in negatives.mine(vectors, "id % 50 = 0").collect()}
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 64 * 8 * 4)
    odd = vectors.limit(1).select(F.lit(None).cast("long").alias("id"), F.lit(1).alias("label"), "ints")
    assert {tuple(r) for r in negatives.mine(vectors.unionByName(vectors).unionByName(odd), "id % 50 = 0").collect()} == whole


def test_mix_meets_its_targets(spark, folder):
    got = queries.source_mix(spark, folder)
    assert [t for _, t in got.dtypes[:5]] == ["bigint", "bigint", "bigint", "double", "bigint"]
    got = {r.doc_id: r for r in got.collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    assert {k: r.size for k, r in got.items()} == size
    sources = defaultdict(list)
    for r in docs:
        sources[r.source].append(r.doc_id)
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    words = {s: sum(size[k] for k in sources[s]) for s in order}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, target = set(), {}
    while True:
        left = 1.5 * sum(words.values()) - sum(2 * words[s] for s in full)
        target = {s: 2 * words[s] if s in full else left * weight[s] / sum(weight[t] for t in order if t not in full) for s in order}
        more = {s for s in order if target[s] > 2 * words[s]}
        if not more:
            break
        full |= more
    for s in order:
        taken = sum(got[k].taken for k in sources[s])
        assert all(abs(got[k].target - target[s]) < 1e-6 and got[k].source_size == words[s] for k in sources[s])
        assert abs(taken - target[s]) <= max(size[k] for k in sources[s]) / 2 + 1e-6
        assert all(got[k].taken in (0, size[k], 2 * size[k]) for k in sources[s])
    again = {r.doc_id: r.taken for r in queries.source_mix(spark, folder).collect()}
    assert again == {k: r.taken for k, r in got.items()}


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    for query in (queries.vector_codes, queries.hard_negatives, queries.source_mix):
        assert query(spark, scratch).collect() == []


def test_large_and_short_vectors(spark):
    rows = [(1, [3.0e5, 1.0]), (2, [1.0]), (3, [1e30]), (None, [5.0, 5.0, 5.0]), (4, [])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    ints = integer_vectors(table, ["id"], "v", 100)
    assert {r.id for r in ints.collect()} == {1, 2, None, 4}
    coded = codes.encode(ints, ["id"], codes.fit(ints, "id", parts=2, entries=4, rounds=2)).collect()
    assert all(r.error == 0 and len(r.code) == 4 for r in coded) and len(coded) == 4


def test_mix_of_one_source_taken_whole(spark):
    rows = mixing.measured(spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (2, None, "x")], "doc_id long, text string, source string"))
    planned = mixing.targets(mixing.source_sizes(rows).withColumn("weight", F.lit(3)), share=2.0)
    assert sorted(r.taken for r in mixing.take(rows, planned).collect()) == [0, 0, 4]
