"""Ready-made jobs over a folder of Parquet tables: ``f(spark, folder)`` for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.llm import alignment, credentials, language, mixing, nearest, packing, pii, similar_vectors, simhash, toxicity, warc, whitening, windows
from casualty.sources.tables import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from; documents without an id are not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    measured = materialize(mixing.measure(table(spark, folder, "documents")).select("doc_id", "source", "size", "coin"), "sizes")
    mixed = mixing.mix_sources(measured)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    marked = materialize(simhash.fingerprints(documents).select("doc_id", "fingerprint"), "document-fingerprints")
    return simhash.near_duplicates(marked).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document goes in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def concatenate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document goes in one line of tokens, cut every 2,048 of them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = windows.pack_windows(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in each document."""
    names = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align_documents(table(spark, folder, "documents").select("doc_id", "text"), *names)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of three quarters of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    learned = ~held_out()
    model = toxicity.fit_toxicity(documents.where(learned), table(spark, folder, "labels").where(learned))
    scored = toxicity.score_toxicity(documents, model).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern matches, and all spans."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.fit_field(documents))
    return found.select("doc_id", *span_columns(pii.KINDS))


def span_columns(kinds: tuple[str, ...]) -> list[Column]:
    """From ``spans`` (sorted): pattern matches by kind, the SHA-256 of their list, and the list of all spans."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.base)"
    return [
        *(F.expr(f"CAST(size(filter(spans, s -> s.base AND s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in kinds),
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    ]


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document and its proportion, learned from three quarters of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(documents.where(~held_out()))
    mixed = language.predict_mixture(documents.drop("lang"), model)
    return mixed.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-identical vectors with the same label."""
    linked = similar_vectors.link_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first four principal components, each scaled to variance one."""
    return whitening.whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as its archived record tells it, after writing all pages to web archives and reading them back."""
    index = warc.write_archives(table(spark, folder, "pages").select("page_id", "url", "html"))
    read = warc.read_records(index)
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    return read.select(F.col("id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the base matches, all spans, and how many look live."""
    found = credentials.find_secrets(table(spark, folder, "documents").select("doc_id", "source", "text"))
    live = F.expr("CAST(size(filter(spans, s -> s.live)) AS BIGINT) AS n_live")
    return found.select("doc_id", *span_columns(tuple(credentials.BASE)), live)
