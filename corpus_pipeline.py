"""Turn raw documents into training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
before the next one reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope.llm import decontamination, language, near_duplicates, packing, secret_scan
from rigscope.llm.tables import staged
from rigscope.llm.tokens import tokenizer_path

#: Shorter benchmark items, like "yes" or a name, stand in ordinary texts too and are no reason to drop one.
MIN_ITEM_WORDS = 4


def set_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each text's language into ``lang``, whatever stood there, and drop texts
    in which none can be told: null, or without a letter."""
    found = language.language_of(F.col("text"), language.learn_prototypes(docs))
    return docs.withColumn("lang", found["lang_pred"]).where(F.col("lang") != language.UNDETERMINED)


def _with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, an id of every row's own, as ``doc_id`` may be null or repeated.
    Written out, for it could change if it were computed again."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one of the smallest id."""
    rows = _with_row(docs)
    groups = near_duplicates.group_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    kept = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(F.min(order).alias("least")).select("least._row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, or a part of it."""
    rows = _with_row(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(leaks.where(F.col("item_words") >= MIN_ITEM_WORDS).select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and cut them into sequences of power-of-two lengths."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", set_language),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
