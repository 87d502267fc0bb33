"""Prepares the table ``documents`` for training, stage by stage.

Every stage takes the session, the documents that the stage before kept, and the folder of
the tables.  ``run`` writes each result to the shared checkpoint folder and goes on from
there.  The last stage returns packed token sequences, the others documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apiary.llm import mixing, packing, quality_rules, secrets, simhash
from apiary.llm.common import saved
from apiary.llm.queries import vocabulary
from apiary.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.judge_quality(docs, read_table(spark, tables, "labels")).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces secrets by a mark."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or thins out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs, mixing.cycling_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into token sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
