"""Prepares documents for language-model training in five stages.

Each stage works on all documents that the one before it kept, stored as Parquet
in the shared work folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import repeats
from loanrisk.llm.bpe import encode_texts
from loanrisk.llm.decontaminate import drop_contaminated
from loanrisk.llm.jaccard_join import jaccard_groups
from loanrisk.llm.toxicity import drop_toxic, fit_severity
from loanrisk.session import fresh_path


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model does not hold to be toxic."""
    return drop_toxic(docs, fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the smallest id, of each group that shares four fifths of its
    five-word shingles."""
    groups = jaccard_groups(docs, n_words=5, similarity=(8, 10))
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words that occur twice, nor such of
    400 bytes and more, which also finds them in scripts that put no spaces between words."""
    return repeats.cut_repeats(docs, length=400, n_words=51).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item and do not
    consist mostly of an item with fewer words."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), short_share=0.5)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
