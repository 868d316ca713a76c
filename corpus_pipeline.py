"""From raw documents to tokens for training, in five stages.

Each stage reads all documents that the one before it kept, and returns those it
keeps with the columns of ``documents``; the last returns token ids.  Between
stages the documents are written as Parquet in the shared folder named by
``spark.checkpoint.dir``.

1. ``language``: documents without letters, or in no language clearly, go.
2. ``quality``: documents that a learned rule rejects go, and those with under 20
   words or more than 30 % of their words in repeated eight-word windows.
3. ``near_duplicates``: of documents whose five-word shingles are similar (0.8 or
   more), the one with the smallest id stays.
4. ``benchmarks``: documents that hold a benchmark passage go.
5. ``tokens``: the rest is encoded with a SentencePiece vocabulary.  Ids that
   differ from the sentencepiece library's end the run with an error.

Rows with a null id are kept by stages 3 and 4, which can only name ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.llm import decontamination, near_duplicates, pieces, rules
from shardfit.llm import language as languages
from shardfit.llm.statistics import with_counts
from shardfit.llm.tables import agreed_labels, documents, saved, without
from shardfit.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    docs = docs.select(*COLUMNS)
    found = languages.predict(docs, languages.sample(docs), COLUMNS)
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= 0.3)).select(*COLUMNS)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = agreed_labels(read_table(spark, sf_dir, "labels"), "quality")
    learned = rules.learn(with_counts(docs, ["doc_id"]).join(labels, "doc_id"))
    # the columns travel as one, as a count may have the name of one of them
    rows = with_counts(docs.select("text", F.struct(*COLUMNS).alias("row")), ["row"])
    return rows.where(rules.rejected_by(learned).isNull() & ~rules.fails_base_limits()).select("row.*")


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = near_duplicates.join(docs)
    left = without(docs.select(*COLUMNS), groups.where("doc_id <> component_id"))
    # an id that stands in several rows keeps one of them
    again = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return left
    return without(left, again).unionByName(left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    leaks = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs.select(*COLUMNS), leaks)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = pieces.tokenize(docs, ["doc_id", "lang", "source"])
    wrong = F.raise_error(F.lit("token ids differ from those of the sentencepiece library"))
    rows = rows.withColumn("ids", F.when(F.col("agrees"), F.col("ids")).otherwise(wrong))
    return rows.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicate),
    ("benchmarks", benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
