"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``docs`` has the
columns of the documents table, and so has every stage's result but the last's.
``run`` writes each result as Parquet and reads it back for the next stage. Stages
name the documents that go by id, so a document with a null id always stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import find_passages
from tillflow.llm.language import fit, identify
from tillflow.llm.line_dedup import without_repeated_lines
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack
from tillflow.llm.queries import documents, tokenizer
from tillflow.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is identified; those that are rejected go."""
    rejected = identify(docs, fit(docs)).filter("NOT accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its distinct runs of five words."""
    copies = near_duplicates(docs, size=5, threshold=80).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = find_passages(docs, benchmark).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    return pack(docs, tokenizer("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("lines", without_repeats),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
