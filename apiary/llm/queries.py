"""The operators applied to the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

Every function takes the session and the folder of the tables, works on all rows, and
returns what the operator found in a compact form: counts, spans and digests, not texts.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm import (
    chat, decontamination, hard_negatives, mixing, packing, periodic_runs, quality_classifier, quality_rules, secrets, simhash, toxicity,
    url_filter, vector_search)
from apiary.llm.common import fold
from apiary.sources.tables import read_table

#: Scores from here on count as label 1.
LABEL_1_FROM = 0.3
VOCABULARY = "byte_bpe_50k.tiktoken"

URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def vocabulary() -> str:
    """The token ranks in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _scored(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LABEL_1_FROM).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, tables, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _scored(toxicity.score_toxicity(read_table(spark, tables, "documents").select("doc_id", "text"), labels), held_out)


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "fingerprint", "component_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the result."""
    done = chat.format_chats(chat.message_records(turns)).withColumns({
        "read": chat.read_turns(F.col("formatted")), "learned": chat.learned_text(F.col("formatted"), F.col("loss"))})
    listed = F.array_join(F.transform("read", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding"), 64).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix with weights 1, 2, 3 by source takes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, mixing.cycling_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def _ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    return pd.Series([zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in ids], dtype="int64")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens; a row per piece."""
    return packing.pack(read_table(spark, tables, "documents"), vocabulary()).select(
        "doc_id", "start", "length", F.pandas_udf(_ids_crc32, "long")("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return quality_rules.judge_quality(docs.select("doc_id", "text", "lang"), labels).drop("text", "lang")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _scored(quality_classifier.score_quality(read_table(spark, tables, "documents").select("doc_id", "text"), labels), held_out)


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict for every page by the rules of this corpus and the links between hosts."""
    return url_filter.judge_urls(read_table(spark, tables, "pages").select("page_id", "url", "html"), URL_RULES).drop("url", "html")


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and digests of them and of the text without repetitions."""
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    index = decontamination.positional_index(read_table(spark, tables, "documents").select("doc_id", "text"))
    found = decontamination.find_leaks(index, read_table(spark, tables, "benchmark").select("item_id", "text"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every 100th embedding for its five best positives."""
    vectors = embeddings.select("vec_id", "label", vector_search.scaled(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)
