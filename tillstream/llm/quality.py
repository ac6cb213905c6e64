"""Document quality classifier: a factorisation machine over word, structure and metadata features.

The model is trained on a bounded sample of labelled documents and has a fixed size of a few
megabytes. Scoring makes a single pass over the full text of each document, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, to_json, xxhash64

from tillstream.llm import factorisation
from tillstream.llm.factorisation import FactorisationMachine, SparseRows
from tillstream.llm.tasks import (
    Batches,
    select_id_and_text,
    to_list_array,
    map_batches,
    split_batches,
)
from tillstream.llm.text_features import NUM_FEATURES, extract_text_features

_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the metadata columns it uses as categorical features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def train(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    max_labels: int = 10_000,
    rank: int = 8,
    steps: int = 600,
) -> QualityModel:
    """Train a model on ``labels``, with columns ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    Samples at most ``max_labels`` labelled documents by id hash and collects only their features
    to the driver. Labels with a null id or any other ``quality`` value are ignored. For duplicate
    ids, the labels are averaged and one of the texts is used. If there are no labelled documents,
    the model scores every text 0.5.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    targets = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        avg("quality").alias("target")
    )
    sampled_targets = targets.orderBy(xxhash64("doc_id")).limit(max_labels)
    texts = _select_model_inputs(documents, metadata_cols).join(
        broadcast(sampled_targets), "doc_id"
    )
    schema = "doc_id long, target double, features array<int>, values array<float>"
    sample = (
        map_batches(texts, _extract_training_features, schema)
        .dropDuplicates(["doc_id"])
        .toArrow()
    )
    sample = sample.sort_by("doc_id")
    feature_rows = SparseRows(
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        pc.list_value_length(sample["features"]).to_numpy(),
    )
    machine = factorisation.fit(
        feature_rows, sample["target"].to_numpy(), NUM_FEATURES, rank, steps
    )
    return QualityModel(machine, tuple(metadata_cols))


def score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold, else 0).

    Produces one row per input row, including null and duplicate ids. Null text is scored as empty,
    null is its own category in each metadata column, and all other columns are ignored.
    """
    score_batches = partial(_score_texts, model.machine)
    scores = map_batches(
        _select_model_inputs(documents, model.metadata),
        score_batches,
        "doc_id long, score double",
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_model_inputs(
    documents: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    categories = (to_json(array(name)) for name in metadata_cols)
    return select_id_and_text(
        documents, *(col.alias(f"metadata_{i}") for i, col in enumerate(categories))
    )


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    metadata = [
        batch[name] for name in batch.column_names if name.startswith("metadata_")
    ]
    return extract_text_features(batch["text"], metadata)


def _extract_training_features(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        feature_rows = _extract_features(batch)
        yield (
            batch.select(["doc_id", "target"])
            .append_column(
                "features", to_list_array(feature_rows.features, feature_rows.lengths)
            )
            .append_column(
                "values", to_list_array(feature_rows.values, feature_rows.lengths)
            )
        )


def _score_texts(machine: FactorisationMachine, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": machine.chances(_extract_features(batch)),
            }
        )
