"""Turn a table of raw documents into token ids for training a language model.

Five stages run in order, each over everything its predecessor kept: score
quality and drop poor texts, keep one document of each near-duplicate group,
drop documents that hold benchmark items, replace personal data by marks, and
encode what is left with a byte-level vocabulary.  Every stage takes
``(spark, docs, tables_dir)``; ``tables_dir`` holds the tables that judge the
documents (``labels``, ``benchmark``).  Each result is written as Parquet to
the session's shared folder and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, decontamination, pii, quality, simhash
from starmart.llm.texts import read_table, tokenizer_file
from starmart.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.withColumn("__score", quality.scorer(model)(F.col("text")))
    return scored.where(F.col("__score") >= quality.ACCEPTED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first_of_each_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also a re-parameterised one."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each piece of personal data by its kind in brackets."""
    return pii.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text; a document whose ids don't decode to its text ends the run."""
    coded = docs.withColumn("__coded", byte_bpe.round_trip(tokenizer_file("byte_bpe_50k.tiktoken"))("text"))
    ids, decoded = F.col("__coded.token_ids"), F.col("__coded.decoded")
    failed = F.raise_error(F.lit("token ids don't decode to their text")).cast("array<int>")
    checked = F.when(decoded == F.coalesce("text", F.lit("")).cast("binary"), ids).otherwise(failed)
    return coded.withColumn("token_ids", checked).withColumn("n_tokens", F.size("token_ids").cast("long")).drop("__coded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
