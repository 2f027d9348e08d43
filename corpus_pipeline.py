"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  Its result is written to the
shared checkpoint folder and read again, so that a lost executor never costs
more than the stage that was running.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.decontamination import benchmark_passages
from statlake.llm.language_id import documents_in_known_languages, learn_languages
from statlake.llm.line_dedup import remove_repeated_lines
from statlake.llm.near_duplicates import near_duplicate_groups
from statlake.llm.packing import pack_documents, tokenizer_definition
from statlake.operators.grouping import sized_for_join, stage
from statlake.sources.tables import read_input


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(sized_for_join(doc_ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str,
                         languages: Collection[str] | None = None) -> DataFrame:
    """Write each text's language to ``lang`` and drop documents in none, or in none of the chosen ``languages``.

    The languages known are those that the table is labelled with.
    """
    return documents_in_known_languages(docs, learn_languages(docs), languages)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut blocks of lines that stand in an earlier document, and drop documents of which nothing is left."""
    cut = remove_repeated_lines(docs).filter((F.col("n_removed_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group with 80 % of their two-word shingles in common.

    A copy with one word in 25 changed still has 85 % of them, but only 67 % of five-word ones.
    """
    return _without(docs, near_duplicate_groups(docs, words=2).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, benchmark_passages(docs, read_input(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = read_input(spark, data_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir))
    return docs
