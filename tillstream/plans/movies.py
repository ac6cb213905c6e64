"""Plans that edit and search the movie collection without modifying the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillstream.reports.movies import get_top_rated_actors, search_movies
from tillstream.schemas import MOVIE, build_schema, build_string_schema
from tillstream.sources.catalog import read_table, stream_table
from tillstream.sources.tables import AppendOnlyTable
from tillstream.sources.workspace import materialize_to_parquet, new_work_dir
from tillstream.streaming.document_edits import DocumentCollection, start_document_edits
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.warehouse import documents


def _read_movies_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(
        spark, data_dir, "movie_requests"
    )


def _build_edited_collection(
    spark: SparkSession, data_dir: str, output: str | None
) -> DocumentCollection:
    output = output or new_work_dir(spark, "movies")
    collection = DocumentCollection(spark, output)
    collection.documents.load_once(read_table(spark, data_dir, "movies"))
    requests = stream_table(spark, data_dir, "movie_requests")
    start_document_edits(
        requests, collection, f"{output}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return collection


def movie_requests_apply_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the request stream to a stored copy of the collection and return the result."""
    return _build_edited_collection(spark, data_dir, output).documents.read()


def movie_live_reads_stream(
    spark: SparkSession,
    data_dir: str,
    text: str = "red sea",
    min_score: float = 5.0,
    start: int = 0,
    k: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Return point-in-time results for get requests, plus search hits after the last edit."""
    collection = _build_edited_collection(spark, data_dir, output)
    get_responses = collection.answers.read().select(
        lit("get").alias("kind"),
        "request_no",
        *MOVIE.names,
        lit(None).cast("string").alias("highlight"),
        col("found").cast("long").alias("total"),
    )
    hits = search_movies(collection.documents.read(), text, min_score, start, k).hits
    return get_responses.unionByName(
        hits.withColumns({"kind": lit("search"), "request_no": lit(0)})
    )


def movie_bulk_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest put request for each id and write the resulting collection."""
    return materialize_to_parquet(
        documents.put_documents(*_read_movies_and_requests(spark, data_dir)), output
    )


def movie_append_auto_id(
    spark: SparkSession,
    data_dir: str,
    write_id: str = "posts",
    output: str | None = None,
) -> DataFrame:
    """Append each posted document to a stored copy of the collection with a generated id."""
    output = output or new_work_dir(spark, "movies")
    movies, requests = _read_movies_and_requests(spark, data_dir)
    collection = AppendOnlyTable(
        spark, output, build_schema(build_string_schema("origin"), MOVIE)
    )
    collection.append(
        movies.withColumn("origin", concat(lit("movie:"), "id")), "initial-load"
    )
    posts = documents.posted_documents(requests, f"{output}/{write_id}")
    origin = concat(lit("post:"), col("request_no").cast("string"))
    collection.append(posts.withColumn("origin", origin), write_id)
    return collection.read()


def movie_partial_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply partial updates and write the collection, saving updates to unknown ids separately."""
    output = output or new_work_dir(spark, "movies")
    movies, requests = _read_movies_and_requests(spark, data_dir)
    documents.find_unmatched_updates(movies, requests).write.parquet(f"{output}/failed")
    return materialize_to_parquet(
        documents.update_documents(movies, requests), f"{output}/documents"
    )


def movie_update_by_query(
    spark: SparkSession,
    data_dir: str,
    field: str = "movie_name",
    term: str = "未定名",
    value: str = "片名待定",
    output: str | None = None,
) -> DataFrame:
    """Set `field` to `value` where it exactly matches `term` and write the collection."""
    movies = read_table(spark, data_dir, "movies")
    if field == "id" or field not in movies.columns:
        raise ValueError(f"{field!r} is not a field that can be updated")
    old_value, new_value = (lit(x).cast(MOVIE[field].dataType) for x in (term, value))
    return materialize_to_parquet(
        documents.update_where(movies, col(field) == old_value, **{field: new_value}),
        output,
    )


def movie_delete_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply delete requests by id and write the remaining documents."""
    return materialize_to_parquet(
        documents.delete_documents(*_read_movies_and_requests(spark, data_dir)), output
    )


def movie_get_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the document for each get request and flag whether it was found."""
    return documents.get_documents(*_read_movies_and_requests(spark, data_dir))


def movie_failed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that would fail because the document does not exist when they are applied."""
    return documents.failed_updates(*_read_movies_and_requests(spark, data_dir))


def movie_filtered_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "red sea",
    min_score: float = 5.0,
    start: int = 0,
    k: int = 1,
) -> DataFrame:
    """Return the top-rated movies that match `text` and meet `min_score`, with highlights."""
    page = search_movies(
        read_table(spark, data_dir, "movies"), text, min_score, start, k
    )
    return page.hits.drop("actor_list")


def actor_top_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` actors by average movie score."""
    return get_top_rated_actors(read_table(spark, data_dir, "movies"), k)
