"""Query plans that run the corpus operators on the tables in a data directory.

Plans that write files take a new ``output`` directory, or create one in the shared workspace.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha1,
)

from tillstream.llm import (
    chats,
    decontamination,
    embedding_dedup,
    jaccard_join,
    kneser_ney,
    mixing,
    quality,
    token_counts,
    token_files,
    warc,
)
from tillstream.llm.pieces import tokenizer_path
from tillstream.sources.catalog import table_path
from tillstream.sources.workspace import materialize_to_parquet, new_work_dir

TOKENIZER = "byte_bpe_50k.json"
# Sample half of the tokens. The exponents downweight large sources, languages and topics.
MIX_TOKEN_SHARE = 0.5
MIX_TARGETS = {"topic": 0.7, "lang": 0.7, "source": 0.7}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model on 90% of the documents and score all of them."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 10)
    model = kneser_ney.train(
        documents.filter(~is_held_out), output or new_work_dir(spark, "model")
    )
    scores = kneser_ney.score(documents, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    documents, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_documents(documents, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on a 75% split of the labels and score every document."""
    documents, labels = (
        read(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(2, 4)
    scores = score_quality(documents, labels.filter(~is_held_out))
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and score all documents, with a size bucket as the only metadata."""
    size = coalesce("n_chars", length("text"), lit(0))
    inputs = documents.select("doc_id", "text", floor(log2(size)).alias("size_class"))
    return quality.score(inputs, quality.train(inputs, labels, ["size_class"]))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicates(read(spark, data_dir, "embeddings"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    output = output or new_work_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), output)
    return warc.read_archives(spark, output).select(
        "page_id",
        coalesce(octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every document's token ids, read them back and return a per-document summary."""
    return store_tokens(read(spark, data_dir, "documents"), output)


def store_tokens(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    spark = documents.sparkSession
    output = output or new_work_dir(spark, "tokens")
    token_files.write_tokens(documents, output, tokenizer_path(TOKENIZER))
    tokens = token_files.read_tokens(spark, output)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed ``limit``."""
    documents = read(spark, data_dir, "documents")
    counts = token_counts.count_tokens(documents, tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as text, dropping any that are a prefix or duplicate of another."""
    return chats.format_chats(read(spark, data_dir, "conversations"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a sampling probability and sample a balanced half of the corpus."""
    return draw_mixture(read(spark, data_dir, "documents"))


def draw_mixture(documents: DataFrame) -> DataFrame:
    """Sample a mixture of documents balanced by source, language and topic."""
    return mixing.sample_mixture(
        materialize_to_parquet(mixing.profile_documents(documents)),
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    documents = read(spark, data_dir, "documents")
    return jaccard_join.find_similar_documents(
        documents, shingle_words=3, similarity=0.9
    )
