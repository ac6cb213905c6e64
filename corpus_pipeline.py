"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import plans, stages
from tillstream.sources.workspace import materialize_and_free_shuffle

STAGES = [
    ("quality_filter", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("source_mixing", stages.mix_sources),
    ("token_files", stages.write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    documents = plans.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        documents = materialize_and_free_shuffle(stage(spark, documents, sf_dir))
    return documents
