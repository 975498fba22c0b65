"""Input loaders for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterspark.llm.kernels.tokenizer import BpeTokenizer
from meterspark.sources.files import MissingInputError, SharedPath

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not SharedPath(spark, path).exists():
        raise MissingInputError(
            f"input '{name}' is absent: no {name}.parquet in {data_dir}"
        )
    return spark.read.parquet(path)


def load_tokenizer(
    file_name: str = TOKENIZER_FILE, folder: str | None = None
) -> BpeTokenizer:
    """Load a tokenizer from a local folder, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {file_name}"
        )
    return BpeTokenizer.load(os.path.join(folder, file_name))
