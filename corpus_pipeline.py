"""From raw documents to a training mix, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame. ``run`` writes every stage's result
to the shared folder and reads it again, so a lost executor never costs more
than one stage.

Every stage takes each row as a document of its own, repeated rows included,
counts a null text as an empty one and leaves an empty table empty. Further
columns of the documents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.decontaminate import leaked_items
from featurekiln.llm.language import fit_languages, identify_languages
from featurekiln.llm.mixing import mix_sources
from featurekiln.llm.personal_data import redact
from featurekiln.llm.simhash import near_duplicates
from featurekiln.session import stage_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, so also those without
    letters."""
    found = identify_languages(docs, fit_languages(docs))
    return docs.join(found.where("not rejected").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest doc_id of every group of near duplicates.
    Texts without words are one group."""
    found = near_duplicates(docs, shingle_words=3, max_distance=2)
    return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark question. Without questions
    all stay."""
    leaks = leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the mix, with the number of copies of each in
    ``mix_copies``, which replaces a column of that name."""
    mix = mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias("mix_copies"))
    return docs.drop("mix_copies").join(mix, "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
