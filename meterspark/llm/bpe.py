"""Encode documents to token ids and decode them with a byte-pair encoding (BPE) vocabulary.

The vocabulary is broadcast and each task encodes its own partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.kernels.ragged import slice_by_size, to_struct_array
from meterspark.llm.kernels.tokenizer import BpeTokenizer
from meterspark.llm.workers import CachedBroadcast, map_text_batches

# Larger than the block size of other operators, because each pre-token is looked up once per block.
BLOCK_BYTES = 2**20

_DECODE_BATCH_IDS = 2**19


def encode_documents(
    documents: DataFrame, tokenizer: BpeTokenizer, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, plus the ``decoded`` text if ``round_trip`` is set.

    Special token strings in the text are encoded as those tokens. Null and empty texts produce no token ids.
    Null and duplicate document ids are preserved, and empty input returns an empty result.
    """
    tokenizer_bc = CachedBroadcast(documents.sparkSession, tokenizer)

    def encode(texts: list[bytes]) -> pa.Array:
        ids = tokenizer_bc.get().encode(texts)
        return (
            to_struct_array(token_ids=ids, decoded=tokenizer_bc.get().decode(ids))
            if round_trip
            else to_struct_array(token_ids=ids)
        )

    result_schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    encoded = map_text_batches(encode, result_schema, block_bytes=BLOCK_BYTES)
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``. Null and unknown token ids are skipped.

    A byte-level vocabulary reproduces the original text exactly. A word-level one joins its tokens with spaces.
    """
    tokenizer_bc = CachedBroadcast(encoded.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_IDS
            ):
                yield tokenizer_bc.get().decode(ids[row_slice])

    return encoded.select("doc_id", decode("token_ids").alias("text"))
