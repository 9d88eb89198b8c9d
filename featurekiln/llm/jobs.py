"""The corpus operators as jobs over a folder of tables.

Each function takes the session and the folder that holds
``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from featurekiln.llm.byte_pairs import read_ranks, token_report
from featurekiln.llm.decontaminate import leak_report
from featurekiln.llm.fill_middle import fill_middle_report
from featurekiln.llm.language import language_report
from featurekiln.llm.licenses import license_report
from featurekiln.llm.minhash import edit_report
from featurekiln.llm.mixing import mix_report
from featurekiln.llm.personal_data import personal_data_report
from featurekiln.llm.repeats import repeat_report
from featurekiln.llm.secrets import secret_report
from featurekiln.llm.simhash import near_duplicate_report
from featurekiln.llm.urls import url_report


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents by source."""
    return mix_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark questions."""
    return leak_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_report(_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    return edit_report(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked."""
    return url_report(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier."""
    return repeat_report(_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document as tokens. ``ranks`` is a rank file; by default the
    multilingual one in the folder that TOKENIZER_DIR names."""
    # The lookup tables are part of the plan. Spark keeps a description of every
    # plan that ran on the driver, which need not repeat them.
    spark.conf.set("spark.sql.maxPlanStringLength", 100_000)
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_report(_table(spark, folder, "documents"), read_ranks(path))


def fill_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example."""
    return fill_middle_report(_table(spark, folder, "documents"))
