"""Text-preparation jobs over the tables in a folder.

Each job takes (spark, base), where base holds ``documents``, ``labels``,
``embeddings``, ``pages`` and ``benchmark`` as Parquet, applies one operator to
its whole table and returns a report by document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import (byte_bpe, hard_negatives, importance_resampling, jaccard_join, license_scan, page_text,
                           personal_data, quality_rules, sequence_packing, shard_tree, toxicity, vector_links)
from chirpflow.session import new_run_dir
from chirpflow.sources.tables import read_table


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, decode the ids again, and hash both."""
    tokens = byte_bpe.TokenColumns(spark, byte_bpe.default_rank_file())
    encoded = read_table(spark, base, "documents").select("doc_id", tokens.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", tokens.decode(F.col("ids")).alias("bytes"))
    return decoded.select("doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_links.vector_links(read_table(spark, base, "embeddings"))


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.find_personal_data(read_table(spark, base, "documents"), new_run_dir(spark, "spans"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, by a model trained on the labels not held out."""
    docs = read_table(spark, base, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, read_table(spark, base, "labels")))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality metrics of each document and whether the rules keep it."""
    return quality_rules.quality_report(read_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85% alike."""
    return jaccard_join.jaccard_groups(read_table(spark, base, "documents"), width=4, percent=85)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Packing plan of all documents."""
    return sequence_packing.pack_sequences(read_table(spark, base, "documents"))


def license_statements(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in each document."""
    return license_scan.license_labels(read_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of each document over 24 shards, and its shard if there were 25."""
    tree = shard_tree.even_tree(regions=2, racks=3, shards=4)
    return shard_tree.assign_shards(read_table(spark, base, "documents"), tree, shard_tree.with_new_shard(tree, 24))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each stored page."""
    return page_text.extract_main_text(read_table(spark, base, "pages"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector counts
    under the next of the ten labels, so that close rows differ in label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0, label)


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """The tenth of the documents drawn for its likeness to the benchmark texts."""
    return importance_resampling.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
