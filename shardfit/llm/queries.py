"""Ready jobs of ``(spark, folder)`` that apply the operators to whole tables."""

from __future__ import annotations

from hashlib import sha256
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm import (
    chat,
    codes,
    decontamination,
    language,
    likelihood,
    mixing,
    near_duplicates,
    negatives,
    pieces,
    quality,
    rules,
    urls,
    warc,
)
from shardfit.llm.statistics import with_counts
from shardfit.llm.tables import agreed_labels, crc_is, documents, saved, with_group_values
from shardfit.llm.vectors import integer_vectors
from shardfit.operators.ranking import with_position
from shardfit.session import new_run_dir
from shardfit.sources.tables import read_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from two thirds of the labels."""
    counts = saved(with_counts(documents(spark, folder), ["doc_id"]), "quality-counts")
    rows = counts.select("doc_id", crc_is("doc_id", 3, 1).alias("held_out"), *[c.alias(n) for n, c in quality.features().items()])
    labels = agreed_labels(read_table(spark, folder, "labels"), "quality")
    model = quality.fit(rows.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = rows.select("doc_id", "held_out", quality.probability(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by base limits, then by learned rejection rules."""
    counts = saved(with_counts(documents(spark, folder), ["doc_id"]), "rule-counts")
    labels = agreed_labels(read_table(spark, folder, "labels"), "quality")
    learned = rules.learn(counts.join(labels, "doc_id"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.fails_base_limits().alias("base_failed"), rules.rejected_by(learned).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    docs = documents(spark, folder).withColumn("held_out", crc_is("doc_id", 4, 2))
    samples = language.sample(docs.where(~F.col("held_out")))
    return language.predict(docs, samples, ["doc_id", "held_out"])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary, and decode it again."""
    rows = pieces.tokenize(documents(spark, folder), ["doc_id"])
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees",
    )


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules_table = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, folder, "pages"), rules_table, ["page_id"])


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them.

    The digest and size of a response are taken from its payload, those of a
    revisit from its header.
    """
    path = new_run_dir(spark, "page-archive")
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    warc.write(warc.deduplicated(pages, "page_id", "html"), path, "page_id", "html", "url")
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    digest = F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha1("payload"))
    return warc.read(spark, path).select(
        number("record_id").alias("page_id"), F.col("size").alias("payload_bytes"), digest.alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's id."""
    return decontamination.contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Rebuild and render conversations; describe them as read back from the rendered text."""
    rendered = chat.render(chat.reconstruct(events))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    rows = rendered.select("conversation", "formatted", chat.turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("trained"))
    return rows.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have a similarity of at least 0.85."""
    return near_duplicates.join(documents(spark, folder), width=4, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them.

    ``base_score`` is that of a word model with add-one smoothing, for comparison.
    """
    docs = documents(spark, folder).withColumn("held_out", crc_is("doc_id", 7, 2)).withColumn("train", ~F.col("held_out"))
    model = likelihood.read_model()
    counts = saved(likelihood.word_counts(docs, "text", "train"), "word-counts")
    ends = docs.where("train").count()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    base = lambda n: F.log10((n + 1) / F.lit(float(tokens + kinds + 1)))
    words = saved(likelihood.scored_words(counts, tokens, kinds - (ends > 0), model).withColumn("base", base(F.col("n"))), "word-scores")
    rows = likelihood.document_scores(docs, ["doc_id", "held_out"], "text", words, "base")
    return rows.select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + base(F.lit(ends))).alias("base_score"),
        ((F.col("score") + F.lit(log((ends or 1) / (tokens + 1)))) / log(10)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source: weights 5, 2 and 1 in turn, one and a half times all words together."""
    rows = mixing.measured(documents(spark, folder))
    ranked = with_position(mixing.source_sizes(rows), [F.col("source").asc_nulls_last()], pos="rank")
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("rank") % 3 + 1).cast("int"))
    planned = mixing.targets(ranked.select("source", "source_size", weight.alias("weight")), share=1.5, most=2.0)
    return mixing.take(rows, planned).select("doc_id", "size", "source_size", "target", "taken", "source")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; a seventh of the labels are moved on by one first."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), ["vec_id", "label"], "embedding", 256)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(vectors.select(F.col("vec_id").alias("id"), moved.alias("label"), "ints"), "id % 50 = 0")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every vector to eight codebook entries, with its error and that of its label."""
    vectors = saved(integer_vectors(read_table(spark, folder, "embeddings"), ["vec_id", "label"], "embedding", 4096), "vectors")
    codebooks = codes.fit(vectors, "vec_id", parts=8, entries=16, rounds=6)
    coded = saved(codes.encode(vectors, ["vec_id", "label"], codebooks), "codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_values(coded, errors, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
