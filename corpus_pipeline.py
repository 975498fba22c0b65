"""From raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input
tables. The four filter stages preserve all columns and do not modify the rows they keep.

Null text is treated as an empty string. During deduplication, rows that share a ``doc_id`` are reduced to
the one with the greatest text. Rows with a null id are filtered on their text but never treated as
duplicates. Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.bpe import encode_documents
from meterspark.llm.decontamination import drop_contaminated
from meterspark.llm.exact_dedup import drop_exact_duplicates
from meterspark.llm.quality import drop_low_quality, fit_quality_model
from meterspark.llm.sampling import is_held_out
from meterspark.llm.simhash import drop_near_duplicates
from meterspark.llm.tables import load_tokenizer, read_table
from meterspark.session import start_session
from meterspark.sources.scratch import ScratchScope, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels outside the holdout set and drop documents scoring below 0.7."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token ids and the SHA-256 digest of the decoded text."""
    return encode_documents(docs, load_tokenizer(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchScope(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_folder", help="a new folder for the token ids")
    args = parser.parse_args()
    run(start_session(), args.input_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
