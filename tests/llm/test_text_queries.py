"""The ready jobs and the whole pipeline, compared with plain computations over small tables with odd rows."""

import hashlib
import math
import re
import tempfile
from binascii import crc32
from collections import Counter, defaultdict

import pytest
import sentencepiece

import corpus_pipeline
from shardfit.llm import pieces, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def left(key, divisor):
    return crc32(str(key).encode()) % divisor


@pytest.fixture(scope="module")
def folder(spark, small):
    """The small tables; a few made-up odd documents and pages stand beside the others."""
    out = tempfile.mkdtemp(prefix="shardfit-texts-")
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    odd = [None, "", " \n\t ", "x", "THE the\tthe É\nthe", "1234 $$$ ..", "word " * 4000]
    docs = [(10_000 + i, text, None if i % 2 else "en", None, None) for i, text in enumerate(odd + odd[-1:])]
    read("documents").select("doc_id", "text", "lang", "source", "n_chars").unionByName(spark.createDataFrame(docs, DOCS)).write.parquet(f"{out}/documents.parquet")
    html = "made-up page " * 100
    pages = [(90_000, None, None), (90_001, "no scheme", ""), (90_002, "http://EXAMPLE.org/es/a?b", html), (90_003, "ftp://a.example.org#x/es/", html + " "),
             (90_004, "http://example.org/en/12", html), (90_005, "https://shop.com/fr/../de/", html)]
    read("pages").select("page_id", "url", "html").unionByName(spark.createDataFrame(pages, "page_id long, url string, html string")).write.parquet(f"{out}/pages.parquet")
    for name in ("labels", "benchmark"):
        read(name).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def types(frame, names):
    return [dict(frame.dtypes)[c] for c in names.split()]


def test_likelihoods(spark, folder, docs):
    frame = queries.document_likelihoods(spark, folder)
    assert types(frame, "held_out n_tokens train_tokens base_score score") == ["boolean", "bigint", "bigint", "double", "double"]
    counts = Counter()
    for key, r in docs.items():
        if left(key, 7) != 2:
            counts.update([*words_of(r.text), None])  # None stands for the end mark
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in frame.collect()}
    assert set(got) == set(docs)
    for key, r in got.items():
        tokens = [*words_of(docs[key].text), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (left(key, 7) == 2, len(tokens), n)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel=1e-9)
        assert r.score < 0


def test_quality_scores(spark, folder, docs):
    frame = queries.quality_scores(spark, folder)
    assert types(frame, "held_out score predicted") == ["boolean", "double", "int"]
    got = {r.doc_id: r for r in frame.collect()}
    assert set(got) == set(docs)
    assert all(r.held_out == (left(k, 3) == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for k, r in got.items())
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.quality is not None}
    held = [got[k].predicted == label for k, label in labels.items() if k in got and got[k].held_out]
    assert sum(held) >= 0.8 * len(held)


def test_quality_rules(spark, folder, docs):
    frame = queries.quality_rules(spark, folder)
    assert types(frame, "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept") == ["bigint"] * 5 + ["boolean"] * 2
    for r in frame.collect():
        text = docs[r.doc_id].text or ""
        words = words_of(text)
        grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(grams)
        repeated = len({k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(8)})
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and not (r.base_failed and r.kept)


def test_languages(spark, folder, docs):
    frame = queries.document_languages(spark, folder)
    assert types(frame, "held_out lang_pred score") == ["boolean", "string", "double"]
    got = {r.doc_id: r for r in frame.collect()}
    assert set(got) == set(docs)
    for key, r in got.items():
        letters = any(c.isalpha() for c in docs[key].text or "")
        assert r.held_out == (left(key, 4) == 2) and (r.lang_pred == "und") == (not letters)
    held = [r.lang_pred == docs[k].lang for k, r in got.items() if r.held_out and docs[k].lang and r.lang_pred != "und" and k < 10_000]
    assert sum(held) >= 0.95 * len(held)


def test_tokens(spark, folder, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = queries.document_tokens(spark, folder).collect()
    assert {r.doc_id for r in got} == set(docs) and len(got) == len(docs)
    for r in got:
        ids = library.encode(docs[r.doc_id].text or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_near_duplicates(spark, folder, docs):
    sets = {}
    for key, r in docs.items():
        words = words_of(r.text)
        sets[key] = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {k: k for k in docs}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    keys, holders = sorted(docs), defaultdict(list)
    for k in keys:
        for other in {o for gram in sets[k] for o in holders[gram]}:
            both = len(sets[k] & sets[other])
            if 100 * both >= 85 * (len(sets[k]) + len(sets[other]) - both):
                a, b = sorted((root(k), root(other)))
                group[b] = a
        for gram in sets[k]:
            holders[gram].append(k)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {k: (len(sets[k]), root(k)) for k in keys}


def test_page_verdicts(spark, folder):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = {r.page_id: r for r in queries.page_verdicts(spark, folder).collect()}
    assert set(got) == set(pages)
    for key, url in pages.items():
        _, found, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if found else "", re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, key=lambda r: len(r[0]), default=(None, None))
        assert (got[key].host, got[key].path, got[key].rule) == (host, path, best[0])
        assert got[key].verdict == (best[1] or got[key].verdict) and got[key].verdict in ("allow", "block")


def test_page_archive(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for key in sorted(pages):
        last[pages[key]] = key
    want = {}
    for key, body in pages.items():
        first = last[body] if len(body) >= 1000 else key
        kind = ("response", None) if first == key else ("revisit", first)
        want[key] = (len(body), hashlib.sha1(body).hexdigest(), *kind)
    got = queries.page_archive(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want and len(got) == len(want)


def test_benchmark_leaks(spark, folder, docs):
    items = [words_of(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
    texts = {k: " " + " ".join(words_of(r.text)) + " " for k, r in docs.items()}
    whole = {k for k, text in texts.items() if any(len(i) >= 8 and " " + " ".join(i) + " " in text for i in items)}
    assert whole <= got


def test_the_whole_pipeline(spark, folder, docs):
    """Every stage keeps some of the rows that it gets, and all rows reach the end as tokens."""
    rows, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, folder)
        assert out.columns == corpus_pipeline.COLUMNS, name
        kept = {r.doc_id: r for r in out.collect()}
        before = {r.doc_id: r for r in rows.collect()}
        assert kept and set(kept) < set(before) and all(before[k] == r for k, r in kept.items()), name
        counts.append(len(kept))
        rows = spark.createDataFrame(list(kept.values()), DOCS)
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == {k: library.encode(r.text) for k, r in kept.items()}
    assert counts == sorted(counts, reverse=True)
