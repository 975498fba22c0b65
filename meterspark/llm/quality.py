"""Document quality scoring with a supervised classifier.

The model is trained on a size-bounded sample and has a fixed size of 8 MB. Scoring broadcasts the model
and processes each full text within its partition, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.llm.kernels.nbsvm import NbSvm
from meterspark.llm.sampling import SampleSize, sample_rows, sample_texts
from meterspark.llm.workers import CachedBroadcast, map_text_batches
from meterspark.sources.scratch import ScratchScope

TRAINING_SAMPLE = SampleSize(rows=10_000, text_bytes=24 * 2**20)
MIN_SCORE = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: SampleSize = TRAINING_SAMPLE,
    cost: float = 1.0,
) -> NbSvm:
    """Train on up to ``sample_size`` of the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    Other label values, null labels and labels with no matching document are ignored, and examples are
    deduplicated. If either class is missing, all texts get the same score, which is 0.5 when there are
    no examples at all.
    """
    valid_labels_df = labels.select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    ).filter(F.col("label").isin(0, 1))
    with ScratchScope(documents.sparkSession) as scratch:
        matched_df = scratch.materialize(
            valid_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_df = scratch.materialize(sample_rows(matched_df, sample_size.rows))
        examples = sample_texts(
            documents.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id"),
            sample_size,
            "label",
        )
    return NbSvm.fit(examples["text"].tolist(), examples["label"].to_numpy() == 1, cost)


def score_quality(documents: DataFrame, model: NbSvm) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for every row.

    Scores depend only on the text. Null and empty texts are scored as having no n-grams. Null and
    duplicate ids pass through, and empty input produces an empty result.
    """
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: NbSvm, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, unchanged."""
    return documents.filter(_score_column(documents, model) >= min_score)


def _score_column(documents: DataFrame, model: NbSvm) -> Column:
    broadcast_model = CachedBroadcast(documents.sparkSession, model)
    return map_text_batches(
        lambda texts: pa.array(broadcast_model.get().probabilities(texts)), "double"
    )
