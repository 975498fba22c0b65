"""Language identification with a byte-level convolutional neural network.

The network has a few thousand weights and is trained on a size-bounded sample. Inference runs within
each task on the full text of every document and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.kernels.byte_cnn import ByteCnn, NetworkSettings
from meterspark.llm.kernels.ragged import to_struct_array
from meterspark.llm.sampling import SampleSize, sample_texts
from meterspark.llm.workers import map_text_batches

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleSize(rows=4_000, text_bytes=16 * 2**20)

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteCnn


def fit_language_model(
    documents: DataFrame,
    label_col: str = "lang",
    sample_size: SampleSize = TRAINING_SAMPLE,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train on a stratified sample, splitting ``sample_size`` equally across the languages in ``label_col``.

    Documents with a null label or no letters are ignored, and examples are deduplicated.
    """
    labelled_df = documents.select(
        "text", F.col(label_col).cast("string").alias("language")
    ).dropna()
    examples = sample_texts(labelled_df, sample_size, "language", balanced=True)
    examples = examples.iloc[_rows_with_letters(examples["text"])]
    languages, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    network = ByteCnn(len(languages), settings)
    if len(languages):
        network.fit(examples["text"].tolist(), class_ids)
    return LanguageModel(tuple(languages), network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score`` for every row.

    Predictions depend only on the text. Null texts and texts with no letters get ``und`` with score 0, as
    do all texts if the model had no training examples. Ties are broken by language name, ascending.
    Null and duplicate ids pass through, and empty input produces an empty result.
    """
    prediction = map_text_batches(
        partial(_predict_languages, model), "lang_pred string, score double"
    )
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def _predict_languages(model: LanguageModel, texts: list[bytes]) -> pa.Array:
    class_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and (rows := _rows_with_letters(texts)):
        probabilities = model.network.probabilities([texts[row] for row in rows])
        class_ids[rows], scores[rows] = probabilities.argmax(axis=1), probabilities.max(
            axis=1
        )
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(class_ids),
        score=scores,
    )


def _rows_with_letters(texts: list[bytes]) -> list[int]:
    return [
        row
        for row, text in enumerate(texts)
        if _LETTER.search(text.decode(errors="replace"))
    ]
