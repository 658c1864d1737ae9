"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left.  All but the last
return them with the columns they came with; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.jobs import smoothed_mixture
from lakesmith.llm.packing import pack_documents, read_ranks
from lakesmith.llm.quality import judge_quality
from lakesmith.llm.secret_scan import redacted, scan_secrets, starter_findings, train_forest
from lakesmith.llm.simhash import simhash_groups
from lakesmith.sources.inputs import read_input
from lakesmith.workspace import materialize

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` with extra columns under names that no operator uses, and the
    select list that gives the original columns back."""
    names = {c: f"_extra{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed rules and look ordinary to the isolation forest."""
    plain, original = set_aside(docs)
    return judge_quality(plain, read_input(spark, folder, "labels"), keep_text=True).where("kept").select(original)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of linked fingerprints.

    Groups are formed over numbered rows, so repeated rows and rows without a
    ``doc_id`` are handled like any others.
    """
    plain, original = set_aside(docs)
    rows = materialize(plain.withColumn("_row", F.monotonically_increasing_id()))
    others = simhash_groups(rows, key="_row").where(F.col("_row") != F.col("component_id"))
    return rows.join(others.select("_row"), "_row", "left_anti").select(original)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    plain, original = set_aside(docs)
    scanned = scan_secrets(plain, train_forest(starter_findings(spark)))
    clean = scanned.withColumn("text", redacted())
    changed = F.size("secrets") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(original)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose words are spread more evenly over sources, languages and topics."""
    plain, original = set_aside(docs)
    return smoothed_mixture(plain).where("sampled").select(original)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document, in pieces with their places in the training sequences.

    Sequences can be built from this alone; the raw documents still hold the
    secrets and don't fit the offsets.
    """
    return pack_documents(docs, read_ranks(), keep_tokens=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result to shared storage."""
    docs = read_input(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
