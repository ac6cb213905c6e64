"""Tests for the corpus plans on the test datasets, and for the pipeline on injected defects."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.parallel import side_by_side
from tillstream.llm import plans, plans_sql
from tillstream.sources.catalog import table_path
from tillstream.sources.workspace import materialize_to_parquet

pytestmark = side_by_side

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REFERENCE_SQL = {
    plans.embedding_duplicates: plans_sql.EMBEDDING_DUPLICATES,
    plans.shingle_components: plans_sql.SHINGLE_COMPONENTS,
    plans.archived_pages: plans_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, small_dir, plan):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(table_path(small_dir, name)).create_view(name)
        expected = connection.sql(REFERENCE_SQL[plan]).to_arrow_table()
    assert_same_table(plan(spark, small_dir).toArrow(), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, large_dir
):
    held_out = plans.language_model_scores(spark, large_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_predicts_quality_of_held_out_documents(spark, large_dir):
    held_out = plans.quality_scores(spark, large_dir).filter("held_out")
    labelled = held_out.join(plans.read(spark, large_dir, "labels"), "doc_id")
    acceptance_rates = dict(labelled.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.25


def test_pipeline_outputs_contiguous_token_offsets(spark, small_dir):
    rows = sorted(corpus_pipeline.run(spark, small_dir).collect())
    assert 0 < len(rows) < plans.read(spark, small_dir, "documents").count()
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Generate documents: 300 clean, 60 low-quality, 40 exact or near duplicates, 20 contaminated."""
    rng = random.Random(14)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = [generate_text(rng, 150) for _ in range(300)]
    items = [generate_text(rng, 20) for _ in range(20)]
    low_quality = [
        generate_text(rng, 150).upper().replace(" ", "$$$ ") for _ in range(60)
    ]
    duplicates = [
        apply_random_edits(rng, text, i % 2) for i, text in enumerate(clean[:40])
    ]
    texts = [
        *clean,
        *low_quality,
        *duplicates,
        *(f"{generate_text(rng, 130)} {item}" for item in items),
    ]
    tables = {
        "labels": (
            [(doc_id, int(doc_id < 300)) for doc_id in range(0, 360, 2)],
            "doc_id long, quality int",
        ),
        "benchmark": (enumerate(items), "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_df(spark, rows, schema).write.parquet(table_path(data_dir, name))
    return [
        (doc_id, text, "en", f"site{doc_id % 3 // 2}", len(text))
        for doc_id, text in enumerate(texts)
    ], data_dir


def test_each_stage_removes_only_expected_documents(spark, planted):
    rows, data_dir = planted
    documents = create_df(
        spark, rows, DOCUMENTS_SCHEMA, "predicted", "component_id", "sampled"
    )
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, documents, data_dir))
        assert (
            output_df.columns == documents.columns
            and output_df.exceptAll(documents).isEmpty()
        )
        removed_ids.append(
            {row.doc_id for row in documents.exceptAll(output_df).collect()}
        )
        documents = output_df
    assert removed_ids[:3] == [
        set(range(300, 360)),
        set(range(360, 400)),
        set(range(400, 420)),
    ]
    assert 120 < len(removed_ids[3]) < 180


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents = create_df(
        spark,
        [*edge_case_rows, *edge_case_rows, (None, "no id", "en", "site0", -1)],
        DOCUMENTS_SCHEMA,
        "topic",
    )
    output_df = stage(spark, documents, planted[1])
    assert output_df.select("doc_id").exceptAll(documents.select("doc_id")).isEmpty()
    assert (
        stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), planted[1]).collect() == []
    )
