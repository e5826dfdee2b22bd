"""Corpus jobs by name: each takes (spark, folder) and reads the folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigscope.llm import alignment, decontamination, language, licenses, near_duplicates, packing, prefix_encoding, quality_classifier, quality_rules
from rigscope.llm import secret_scan, sharding, token_store
from rigscope.llm.tokens import tokenizer_path
from rigscope.workspace import new_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable share of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, and the one document of each that stays."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its similarity to the template."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure it."""
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    scores = quality_classifier.classify(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether rules and outlier test keep it."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, changed words notwithstanding."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16, and its shard among 17."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.deal(docs, 16).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is held out to measure it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.learn_prototypes(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids in byte planes, and describe what is read back."""
    path = new_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places of the patterns' finds, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return secret_scan.scan(_table(spark, folder, "documents")).select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again; checksums of both."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    encoded = prefix_encoding.encode(_table(spark, folder, "documents"), tokenizer)
    decoded = prefix_encoding.decode(encoded, tokenizer, keep=("ids",))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    aligned = alignment.align(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"))
