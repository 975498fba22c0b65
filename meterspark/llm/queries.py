"""One report query per operator, run on a data directory's full ``documents`` table with one row per document.

Texts and lists are reported as SHA-256 digests, which keeps the output small and comparable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.bpe import encode_documents
from meterspark.llm.decontamination import find_contamination
from meterspark.llm.exact_dedup import group_exact_duplicates
from meterspark.llm.language_id import fit_language_model, identify_language
from meterspark.llm.line_dedup import remove_repeated_lines
from meterspark.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from meterspark.llm.sampling import is_held_out
from meterspark.llm.secret_scan import GENERIC_RULES, find_secrets
from meterspark.llm.simhash import group_near_duplicates
from meterspark.llm.substring_dedup import remove_repeated_passages
from meterspark.llm.tables import load_tokenizer, read_table
from meterspark.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        _sha256(format_spans(filter_by_kind(*generic_kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and predicted label, excluding held-out labels from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in benchmark 10-grams, and how many items match."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (_count("hit_words") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of removing passages of 13 or more words that also occur in an earlier document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep_layout=False
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and its near-duplicate group (Hamming distance of at most 2)."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after removing duplicate three-line windows, and the removed line numbers."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        _count("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), load_tokenizer(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), load_tokenizer())
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, excluding held-out documents from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which document in the group is kept."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
