"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_passages
from tillflow.llm.encoding import read_definition
from tillflow.llm.exact_copies import exact_copies
from tillflow.llm.language import fit, identify
from tillflow.llm.line_dedup import repeated_lines
from tillflow.llm.line_quality import clean
from tillflow.llm.model_scores import score
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack
from tillflow.llm.secret_scan import learn_formats, scan
from tillflow.llm.token_alignment import alignment_scores
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.warc import normalise, read_archives, write_archives


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def fold(parts: int) -> Column:
    """A document's part of ``parts``, by the CRC-32 of its id's text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_passages(documents(spark, folder), benchmark)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    rows = documents(spark, folder)
    held_out = (fold(4) == 2).alias("held_out")
    found = identify(rows, fit(rows.filter(fold(4) != 2)))
    return found.select("doc_id", held_out, "lang_pred", "score", "accepted")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    return pack(documents(spark, folder), tokenizer("byte_bpe_50k.json"), end_id=2)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from the pages hold, read back through their offset index."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(normalise(write_archives(pages)), fields)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, read back from them."""
    definition = tokenizer("word_bpe_49k.json")
    return read_token_files(write_token_files(documents(spark, folder), definition, end_id=1))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with formats learned from those that patterns find."""
    rows = documents(spark, folder)
    return scan(rows, learn_formats(rows))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repetition and the verdict of line-first cleaning for every document."""
    return clean(documents(spark, folder)).drop("text")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct runs of three words."""
    return near_duplicates(documents(spark, folder), size=3, threshold=85)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, learned from six sevenths of the documents."""
    scored = score(documents(spark, folder), fold(7) != 2)
    return scored.withColumn("held_out", fold(7) == 2)


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one, up to one word, with that line's place."""
    return repeated_lines(documents(spark, folder))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, and how many there are."""
    return exact_copies(documents(spark, folder))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two vocabularies correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment_scores(documents(spark, folder), tokenizer("byte_bpe_50k.json"), model)
