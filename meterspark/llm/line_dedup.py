"""Line-level deduplication of repeated boilerplate such as menus, footers and licence notices.

Every sliding window of consecutive lines is hashed, and only the digests are shuffled to find each
window's first occurrence. The texts are shuffled once, for the join with the line numbers to remove.
No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.llm.corpus import (
    drop_null_ids,
    find_duplicate_occurrences,
    step,
    select_unique_id_texts,
)
from meterspark.sources.scratch import materialize

_TRIM_CHARS = " \t\r"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``removed_lines`` (zero-based) and the deduplicated ``text``.

    A window is ``window_lines`` consecutive lines, skipping blank ones. Lines are compared after trimming
    spaces, tabs and carriage returns. A window is removed, from its first line through its last, if an
    identical window starts earlier in the same document or in one with a smaller ``doc_id``. Windows
    overlap and are all evaluated against the original input. All other lines are preserved exactly.

    A text with too few lines to form a window is unchanged. A null text becomes an empty string with zero
    lines. Rows are deduplicated by id, keeping the greatest text. Rows with a null id are returned intact
    and never cause removals from other rows. Empty input produces an empty result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    texts_df = select_unique_id_texts(documents)
    with step(documents.sparkSession) as scratch:
        duplicates_df = find_duplicate_occurrences(
            scratch.materialize(_windows(drop_null_ids(texts_df), window_lines)),
            scratch,
        )
        line_numbers = F.flatten(
            F.collect_list(F.sequence("position", "last_position"))
        )
        removals_df = materialize(
            duplicates_df.groupBy("doc_id").agg(
                F.sort_array(F.array_distinct(line_numbers)).alias("removed")
            )
        )

    # Avoid a broadcast join: the removals grow with the corpus, and consecutive line numbers compress so well
    # that size estimates are unreliable.
    joined_df = texts_df.join(
        removals_df.hint("shuffle_hash"), "doc_id", "left"
    ).select(
        "doc_id",
        _split_lines().alias("lines"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
    )
    kept_line_numbers = F.array_except(
        F.transform("lines", lambda _, line_number: line_number), "removed_lines"
    )
    text = F.array_join(
        F.transform(kept_line_numbers, lambda line_number: F.col("lines")[line_number]),
        "\n",
    )
    return joined_df.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
        text.alias("text"),
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _windows(texts_df: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window, with its 128-bit digest as ``key`` and its first and last line numbers."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("line")
        )

    non_blank_lines = F.filter(
        F.transform(_split_lines(), to_line_struct), lambda entry: entry["line"] != ""
    )
    window_count = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    line_cols = [f"member_{index}" for index in range(window_lines)]
    shifted_lines = [
        F.slice("lines", index + 1, window_count).alias(name)
        for index, name in enumerate(line_cols)
    ]
    windows_df = texts_df.select("doc_id", non_blank_lines.alias("lines")).select(
        "doc_id", F.inline(F.arrays_zip(*shifted_lines))
    )
    digest = F.sha2(F.concat_ws("\n", *(f"{name}.line" for name in line_cols)), 256)
    return windows_df.select(
        F.unhex(F.substring(digest, 1, 32)).alias("key"),
        "doc_id",
        F.col(f"{line_cols[0]}.number").alias("position"),
        F.col(f"{line_cols[-1]}.number").alias("last_position"),
    )
