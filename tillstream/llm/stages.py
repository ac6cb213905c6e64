"""Pipeline stages that turn raw documents into token files.

Each stage takes the previous stage's output and the data directory containing its other inputs.
All stages but the last are filters that preserve the input columns and values. Filtering is by
``doc_id``: rows with a null id are dropped, and rows with the same id are kept or dropped together.
Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.llm import decontamination, jaccard_join, plans
from tillstream.sources.workspace import materialize_and_free_shuffle


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    scores = plans.score_quality(documents, plans.read(spark, data_dir, "labels"))
    return _drop_rejected(documents, scores.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    components = jaccard_join.find_similar_documents(
        documents, shingle_words=5, similarity=0.8
    )
    return _drop_rejected(documents, components.filter("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark = plans.read(spark, data_dir, "benchmark")
    return _drop_rejected(documents, decontamination.find_leaks(documents, benchmark))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents totalling half of the tokens, balanced by source, language and topic."""
    return _drop_rejected(
        documents, plans.draw_mixture(documents).filter("NOT sampled")
    )


def write_token_files(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Write token ids to the shared workspace and return each document's offset and checksum."""
    return plans.store_tokens(documents)


def _drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents with a null or rejected id.

    The rejected ids are materialised first so Spark knows whether they are few enough to broadcast.
    """
    rejected_ids = materialize_and_free_shuffle(rejected.select("doc_id"))
    valid_docs = documents.filter(col("doc_id").isNotNull())
    return valid_docs.join(
        rejected_ids, valid_docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
