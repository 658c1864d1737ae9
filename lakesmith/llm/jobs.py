"""The corpus operators applied to the tables of a folder: f(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.contamination import flag_contamination
from lakesmith.llm.conversations import digest_conversations, repair_conversations
from lakesmith.llm.language import held_out, identify_languages, learn_profiles
from lakesmith.llm.mixing import count_words, mix_documents, smoothed_shares, topic_of
from lakesmith.llm.packing import pack_documents, read_ranks
from lakesmith.llm.passages import remove_repeats
from lakesmith.llm.phrases import collocations
from lakesmith.llm.quality import judge_quality
from lakesmith.llm.secret_scan import scan_secrets, starter_findings, train_forest
from lakesmith.llm.sharding import shard_documents
from lakesmith.llm.simhash import simhash_groups
from lakesmith.llm.vectors import near_duplicate_vectors
from lakesmith.sources.inputs import read_input

#: How far the mixture keeps natural shares (1) or evens them out (0).
EVENNESS = {"source": 0.85, "lang": 0.85, "topic": 0.95}


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 1k to 8k tokens."""
    return pack_documents(read_input(spark, folder, "documents"), read_ranks())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in eight shards of near equal bytes."""
    placed = shard_documents(read_input(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most four bits."""
    return simhash_groups(read_input(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed rules and by how anomalous its statistics are."""
    judged = judge_quality(read_input(spark, folder, "documents").select("doc_id", "text"),
                           read_input(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomaly")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of the documents not held out."""
    docs = read_input(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out("doc_id")))
    return identify_languages(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), profiles)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for secrets; the result gives their places, not their values."""
    scanned = scan_secrets(read_input(spark, folder, "documents"), train_forest(starter_findings(spark)))
    spans = F.transform("secrets", lambda s: F.struct(
        s["start"].alias("start"), F.length(s["value"]).alias("length"), s["votes"].alias("votes")))
    return scanned.select("doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), spans.alias("secrets"))


def smoothed_mixture(docs: DataFrame) -> DataFrame:
    """``docs`` with topic, sampling probability and draw for a mixture evened out by ``EVENNESS``."""
    docs = docs.withColumn("topic", topic_of("text"))
    sums = count_words(docs, list(EVENNESS))
    return mix_documents(docs, smoothed_shares(sums, EVENNESS), sums=sums)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document for the evened mixture, and the draw."""
    return smoothed_mixture(read_input(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 20-word passage that occurs earlier in the documents; texts are given by digest."""
    return remove_repeats(read_input(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep one of each connected group."""
    return near_duplicate_vectors(read_input(spark, folder, "embeddings"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every document that quotes a benchmark item; the items found are given by digest."""
    flagged = flag_contamination(read_input(spark, folder, "documents").select("doc_id", "text"),
                                 read_input(spark, folder, "benchmark"))
    return flagged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among all documents."""
    return collocations(read_input(spark, folder, "documents").select("lang", "text"))


def conversation_repairs(conversations: DataFrame, all_ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair; the repaired turns are given by digest.

    Conversations of ``all_ids`` (``conv_id``) that have no turns left are empty and sound.
    """
    summary, repaired = repair_conversations(conversations)
    found = summary.join(digest_conversations(repaired), "conv_id").withColumnRenamed("conv_id", "_conv")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return all_ids.select("conv_id").distinct().join(found, F.col("conv_id") == F.col("_conv"), "left").select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
