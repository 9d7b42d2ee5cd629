"""From raw documents to a training mix, in five stages.

Each stage works on all rows its predecessor kept. ``run`` stores every stage's
result and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.decontamination import decontaminate
from carebeam.llm.jaccard_join import drop_near_duplicates
from carebeam.llm.line_dedup import drop_repeated_lines
from carebeam.llm.mixing import mix_sources, mixed_copies
from carebeam.llm.quality import keep_good_texts
from carebeam.llm.texts import free_name
from carebeam.operators.store import materialize
from carebeam.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that were cut."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_texts(docs, read_table(spark, folder, "labels"))


# A document left with a smaller share of its text goes: what remains of a copy is torn out of context.
LEAST_LEFT = 0.2


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that earlier documents hold, and drop documents made of them.

    Null and blank texts are dropped too.
    """
    whole = free_name(docs.columns, "whole_length")
    left = drop_repeated_lines(docs.withColumn(whole, F.char_length("text")))
    enough = F.col("text").rlike(r"\S") & (F.char_length("text") >= LEAST_LEFT * F.col(whole))
    return _recounted(left.where(enough).drop(whole))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages and drop documents that mostly consist of them."""
    return _recounted(decontaminate(docs, read_table(spark, folder, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of words, repeating small sources."""
    return mixed_copies(mix_sources(docs))


STAGES = [
    ("quality classifier", good_texts),
    ("line dedup", new_lines),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
