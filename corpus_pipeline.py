"""Prepare a corpus for training: drop toxic text and near copies, mask personal data, mix the sources, pack sequences.

Each stage takes (session, documents, folder of the labelled tables), works on
all documents that the stage before it kept, and returns documents; the last
returns the packed token sequences, piece by piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.llm import mixing, packing, pii, simhash, toxicity
from casualty.llm.queries import table
from casualty.sources.tables import materialize, new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity, learned from the folder's labels."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, name="toxicity_score").where("toxicity_score < 0.3").drop("toxicity_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 3-word SimHash fingerprints differ in 3 bits or fewer: that with the smallest id.

    Documents without id are told apart by a hash of all their columns, and give way to those with one.
    """
    hashes = {"row_hash": F.xxhash64(*docs.columns), "row_check": F.hash(*docs.columns)}
    mark = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash", "row_check")
    marked = simhash.fingerprints(docs.select("text", *(h.alias(n) for n, h in hashes.items()), "doc_id")).select(mark.alias("mark"), "fingerprint")
    grouped = simhash.near_duplicates(materialize(marked, "document-fingerprints"), key="mark")
    kept = grouped.where("mark <=> component_id").select("mark.row_hash", "mark.row_check")
    # rows alike in every column bear the same mark, and one of them is enough
    return docs.withColumns(hashes).join(kept, list(hashes), "left_semi").dropDuplicates(list(hashes)).drop(*hashes)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.mask_personal_data(docs, pii.fit_field(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source makes up its target share of the words."""
    return mixing.repeat_documents(mixing.mix_sources(mixing.measure(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document, and its place in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs.select("doc_id", "source", "text"), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mix_sources", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored in the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
