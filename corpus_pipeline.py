"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` with the columns of ``documents`` and
returns a DataFrame; all but the last return the same columns.  ``run`` writes each
result to the shared checkpoint folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm import bytepairs, decontamination, language, secretscan, similar
from healthspark.session import scratch_path
from healthspark.sources.tables import read_table


#: Texts go to Python in batches of so many bytes, however long they are.
BATCH_BYTES = 8 << 20
#: A document stays if its likeliest language has at least this probability.
LEAST_LANGUAGE_SCORE = 0.35

#: Tells rows apart whose ``doc_id`` is null or repeated.
ROW = "_row_key"
#: Tells different texts apart.
TEXT = "_text_key"


def limit_batches(spark: SparkSession) -> None:
    """Bound the memory that texts take on their way to Python, for this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add a key made from ``doc_id`` and ``text``, which is never null; only copies share it."""
    return docs.withColumn(ROW, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def by_row_key(keyed: DataFrame) -> DataFrame:
    """Texts with their row key in the place of ``doc_id``."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, or in none that stands out; the classifier learns from ``lang``."""
    limit_batches(spark)
    model = language.train_language_model(docs)
    if not model.languages:
        return docs  # no labelled row to learn from, so nothing to judge by
    prefixed = docs.withColumnsRenamed({"lang_pred": "_lang_pred", "score": "_score"})
    judged = language.identify_languages(prefixed, model)
    kept = judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    A document without a ``doc_id`` is kept only if its whole group has none.
    """
    limit_batches(spark)
    # Rows with equal texts go in under one key, so that only different texts have links.
    keyed = with_row_keys(docs).withColumn(TEXT, F.xxhash64(F.col("text").isNull(), "text"))
    texts = keyed.select(F.col(TEXT).alias("doc_id"), "text")
    groups = similar.similar_documents(texts).select(F.col("doc_id").alias(TEXT), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", TEXT, ROW)
    firsts = keyed.groupBy(TEXT).agg(F.min(order).alias("first")).join(groups, TEXT)
    firsts = firsts.groupBy("component_id").agg(F.min("first").alias("first")).select(f"first.{ROW}")
    # Both steps go by the same key, so that the texts are shuffled once.
    return keyed.join(firsts, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    limit_batches(spark)
    keyed = with_row_keys(docs)
    leaks = decontamination.find_leaks(by_row_key(keyed), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and random strings in ``text``, and set ``n_chars`` to match."""
    masked = secretscan.mask_secrets(docs, secretscan.transition_ratios(secretscan.labelled_strings(spark)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` by its byte-level BPE ids, ``token_ids``."""
    limit_batches(spark)
    return bytepairs.encode_documents(docs, bytepairs.read_ranks()).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
