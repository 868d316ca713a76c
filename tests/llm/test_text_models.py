"""Statistics, quality models, language identification and likelihoods."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from shardfit.llm import language, likelihood, quality, rules
from shardfit.llm.statistics import document_counts, with_counts

ODD = ["", None, "\n\n", "a\na\n a", " a \n a \n", "x", "É é ### THE the\tthe", "one two " * 30, "a" * 3000]


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def test_counts_equal_a_plain_count():
    counts = document_counts(pa.array(ODD))
    for i, text in enumerate(ODD):
        words, lines = words_of(text), (text or "").split("\n")
        grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(8)}
        full = [line for line in lines if words_of(line)]
        assert counts["n_words"][i] == len(words)
        assert counts["word_chars"][i] == sum(map(len, words))
        assert counts["n_distinct"][i] == len(set(words))
        assert counts["n_lines"][i] == len(lines)
        assert counts["n_dup_lines"][i] == len(full) - len(set(full))
        assert counts["n_repeat_words"][i] == len(covered)
        assert counts["n_symbols"][i] == sum(c in "#*$%&|<>" for c in text or "")


def _labelled(spark):
    # made-up texts: good ones are plain, bad ones are full of symbols
    draw = random.Random(1)
    rows = []
    for i in range(600):
        words = [draw.choice(["river", "stone", "green", "walks", "under", "light"]) for _ in range(draw.randrange(20, 60))]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + "###" * (bad and draw.random() < 0.7) for w in words), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_scores_separate_held_out_rows(spark):
    rows = with_counts(_labelled(spark), ["doc_id", "label"]).select("doc_id", "label", *[c.alias(n) for n, c in quality.features().items()])
    model = quality.fit(rows.where("doc_id % 3 > 0"))
    scored = rows.where("doc_id % 3 = 0").select("label", quality.probability(model).alias("p")).collect()
    assert sum((r.p >= 0.5) == (r.label == 1) for r in scored) >= 0.97 * len(scored)
    odd = with_counts(spark.createDataFrame([(t,) for t in ODD], "text string"), []).select(*[c.alias(n) for n, c in quality.features().items()])
    assert all(0 <= r.p <= 1 for r in odd.select(quality.probability(model).alias("p")).collect())


def test_quality_without_examples_of_a_class(spark):
    rows = with_counts(_labelled(spark), ["label"]).select("label", *[c.alias(n) for n, c in quality.features().items()])
    assert rows.limit(1).select(quality.probability(quality.fit(rows.where("label = 1"))).alias("p")).first().p == 1
    assert rows.limit(1).select(quality.probability(quality.fit(rows.where("false"))).alias("p")).first().p == 0.5


def test_rules_find_the_bad_rows(spark):
    counts = with_counts(_labelled(spark), ["doc_id", "label"])
    learned = rules.learn(counts.where("doc_id % 3 > 0"))
    assert 1 <= len(learned) <= 3
    judged = counts.where("doc_id % 3 = 0").select("label", rules.rejected_by(learned).alias("rule")).collect()
    assert sum(r.rule is None for r in judged if r.label == 1) >= 0.98 * sum(r.label for r in judged)
    assert sum(r.rule is not None for r in judged if r.label == 0) >= 0.95 * sum(1 - r.label for r in judged)
    assert rules.learn(counts.where("false")) == []


def test_pipeline_applies_all_base_limits(spark, small):
    # made-up texts: 19 words, 20 words, and one phrase over and over
    texts = [" ".join(f"word{k}" for k in range(19)), " ".join(f"word{k}" for k in range(20)), "one two three " * 20]
    rows = [(-1 - k, text, "en", "made-up", len(text)) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.quality(spark, docs, small).collect()] == [-2]


def test_languages(spark):
    draw = random.Random(2)
    parts = {"aa": ["tok", "rima", "ul"], "bb": ["schen", "ver", "dro"]}  # made-up languages
    text = lambda k, n: " ".join("".join(draw.choices(parts[k], k=2)) for _ in range(n))
    rows = [(i, text(k, 30), k) for i, k in enumerate(itertools.islice(itertools.cycle(parts), 80))]
    known = spark.createDataFrame(rows + [(900, None, "aa"), (901, "tokul", None)], "doc_id long, text string, lang string")
    samples = language.sample(known)
    assert set(samples) == set(parts)
    asked = [(text("aa", 8), "aa"), (text("bb", 2000), "bb"), (None, "und"), ("", "und"), ("12 .. \n", "und"), ("", "und")]
    got = language.predict(spark.createDataFrame(asked, "text string, want string"), samples, ["want"]).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got) and len(got) == len(asked)
    assert {r.lang_pred for r in language.predict(known, {}, []).collect()} == {"und"}


def test_cross_parsing_counts_longest_matches():
    sample, text = "banana bandana", "bandanana xban"
    phrases, at = 0, 0
    while at < len(text):
        size = max((n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample), default=1)
        phrases, at = phrases + 1, at + size
    assert language.costs(pa.array([text]), (sample,))[0, 0] == phrases * math.log2(len(sample))


def test_phrases_go_on_over_the_blocks_of_long_texts():
    draw = random.Random(3)
    words = ["river", "stone", "rivers", "tone", "green", "reed", "aaaaaaa", "e"]
    samples = tuple(" ".join(draw.choices(words, k=60)) for _ in range(2))
    texts = [" ".join(draw.choices(words, k=n)) for n in (1, 90, 700, 3000)] + ["a" * 5000, "q" * 1500, "a" * 700 + " green" * 900, ""]
    got = language.costs(pa.array(texts), samples)
    for k, sample in enumerate(samples):
        for row, text in enumerate(texts):
            at = phrases = 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at : at + size + 1] in sample:
                    size += 1
                at, phrases = at + size, phrases + 1
            # a phrase counts once it is over; a letter that no sample has is one by itself
            assert abs(got[row, k] / math.log2(len(sample)) - phrases) <= 1 + 1e-9, (row, k)
            whole = language._letters(pa.array([text]))[0]
            table, symbol, roots, width, _ = language._parser(samples)
            assert round(got[row, k] / math.log2(len(sample))) == language._breaks(symbol[whole].tobytes(), memoryview(table), int(roots[k]), width)


def test_lattice_sums_over_all_cuts():
    lattice = likelihood.Lattice(likelihood.read_model())
    weights = np.random.default_rng(3).normal(-5, 1, len(lattice.pieces))
    value = dict(zip(lattice.pieces, weights))
    words = [b"there", b"\xc3\xa9t\xc3\xa9", b"a"]
    for rows, grid, sizes in likelihood._grids(pa.array(words)):
        got, uses = lattice.probabilities(grid, sizes, weights, np.ones(len(sizes)))
        for k, row in enumerate(rows):
            whole, total = b" " + words[row], 0.0
            for cuts in itertools.product([0, 1], repeat=len(whole) - 1):
                ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(whole)]
                pieces = [whole[a:b] for a, b in zip([0, *ends], ends)]
                if all(p in value for p in pieces):
                    total += math.exp(sum(value[p] for p in pieces))
            assert abs(got[k] - math.log(total)) < 1e-9
        assert uses.min() >= 0


def test_document_scores_equal_a_plain_sum(spark):
    texts = [(1, "the cat the dog"), (2, None), (3, "dog\tthe"), (3, "dog\tthe"), (4, "unseenword the")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("train", F.col("doc_id") < 4)
    counts = likelihood.word_counts(docs, "text", "train")
    assert {(bytes(r.word), r.n, r.total) for r in counts.collect()} == {
        (b"the", 4, 5), (b"cat", 1, 1), (b"dog", 3, 3), (b"unseenword", 0, 1)}
    scored = likelihood.scored_words(counts, 12, 3, likelihood.read_model()).withColumn("base", F.col("n") * 1.0).persist()
    score = {bytes(r.word).decode(): (r.n, r.score) for r in scored.collect()}
    assert all(s < 0 for _, s in score.values())
    got = likelihood.document_scores(docs, ["doc_id"], "text", scored, "base").collect()
    assert len(got) == len(texts)
    for r in got:
        words = words_of(dict(texts)[r.doc_id])
        assert (r.n_words, r.n_known, r.base) == (len(words), sum(score[w][0] > 0 for w in words), sum(score[w][0] for w in words))
        assert abs(r.score - sum(score[w][1] for w in words)) < 1e-9


def test_rules_from_a_sample_of_many_examples(spark):
    # made-up counts: every statistic is one, but for the number of words, which tells the label
    names = [c for c in with_counts(spark.createDataFrame([("a",)], "text string"), []).columns if c != "text"]
    rows = spark.range(0, 60_000, 1, 12).withColumn("label", (F.col("id") % 3 > 0).cast("int"))
    rows = rows.select(F.col("id").alias("doc_id"), "label", *[(F.col("label") * 9 + 1 if n == "n_words" else F.lit(1)).alias(n) for n in names])
    learned = rules.learn(rows, max_examples=1_000)
    wrong = rows.where(rules.rejected_by(learned).isNull() != (F.col("label") == 1)).count()
    assert wrong == 0


def test_scores_of_texts_without_a_word(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string").withColumn("train", F.lit(True))
    words = spark.createDataFrame([], "word binary, n long, total long, score double, base double")
    got = likelihood.document_scores(docs, ["doc_id"], "text", words, "base").collect()
    assert [(r.n_words, r.n_known, r.base, r.score) for r in got] == [(0, 0, 0.0, 0.0)] * 3
