"""Small test corpora. All texts, labels and credentials are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from meterspark.sources.literals import create_literal_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["zä", "sch", "rü", "pf"],
    "cc": ["ня", "до", "ви", "ру"],
}

# Column names that collide with the operators' internal or output columns.
COLLIDING_COLUMN_NAMES = """
count key position row digest keep_id group_size kept score label draw stratum fingerprint component_id root
n_words overlap hit_words item_ids lines removed matches tiles secrets token_ids unwanted_id language held_out
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "1234 ?! \N{GRINNING FACE}",
    "one",
    "Two WORDS",
    "two\twords\n",
    "nul\x00inside no\N{NO-BREAK SPACE}break\x85\x1c\N{LINE SEPARATOR}end",
    "ΟΔΟΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT} \N{KELVIN SIGN} 한국어 한 日本語 ½²٣",
    "it's I'LL we've ''s !'t 'sam o'clock'",
    "<|endoftext|>a<|ENDOFTEXT|> !<|startoftext|><|endoftext|>'s",
    "é Token = 'abc123' PASSWORD:short apikey=\"token=abcdef\" secret=token=1 to\N{KELVIN SIGN}en=abcdefgh",
    f"\N{GRINNING FACE} AKIA{'A' * 15} AKIAAKIA{'7' * 12} {'a' * 23} F{'0' * 24}F api_key : {'be' * 12}",
    "again " * 40,
    "again " * 13,
    "x\nx\nx\nx\nx",
]


def prose(rng, words, language="aa"):
    """Generate text in a synthetic language, with about six words per line."""
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return "".join(word + rng.choice("     \n") for word in tokens).strip()


def junk(rng, words, language="aa"):
    """Generate low-quality text: either uppercase with exclamation marks, or a few repeated words."""
    tokens = prose(rng, words, language).split()
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            " ".join(word for word in tokens[:4] for _ in range(words // 4)),
        ]
    )


def awkward_corpus():
    """Build documents, labels and a benchmark with exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(1)
    passage = prose(rng, 60)
    question = prose(rng, 25)
    long_text = prose(rng, 100_000)
    languages = rng.choices(list(SYLLABLES), k=120)
    quality_labels = [int(i % 4 > 0) for i in range(120)]
    texts = [
        (prose if is_clean else junk)(rng, 80, language)
        for is_clean, language in zip(quality_labels, languages)
    ]
    base = prose(rng, 900)
    texts += [texts[1]] * 40 + [
        base,
        f"{base} more",
        f"{base.upper()} ",
        long_text,
        f"{long_text[-5000:]} {question}",
    ]
    texts += [
        f"{prose(rng, 9)}\n{passage[rng.randrange(50) :]}\r\n\n{prose(rng, 9)}"
        for _ in range(30)
    ]
    texts += [*EDGE_CASE_TEXTS, None, "z" * 600_000]
    ids = rng.sample([-(2**63), 2**63 - 1, *range(-5, len(texts) - 7)], len(texts))
    items = [
        (10, question.upper()),
        (9, question),
        (9, passage),
        (2, "two words"),
        (3, None),
        (4, "?"),
        (None, "one"),
    ]
    return {
        "documents": list(zip(ids, texts, languages + [None] * len(texts))),
        "labels": [*zip(ids, quality_labels), (ids[-1], None), (10**6, 0)],
        "benchmark": items,
    }


def write_corpus(folder, documents=(), labels=(), benchmark=()):
    """Write the three input tables, with extra columns to test name collisions, and return the directory."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    }
    for (name, column_types), rows in zip(
        schemas.items(), (documents, labels, benchmark)
    ):
        schema = pa.schema(
            column_types | dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.string())
        )
        records = [
            dict(zip(column_types, row)) | dict.fromkeys(COLLIDING_COLUMN_NAMES, "own")
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            Path(folder) / f"{name}.parquet",
            row_group_size=50,
        )
    return str(folder)


def read_columns(folder, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_literal_df(spark, list(rows), "doc_id long, text string")


def load_reference_tokenizer(file_name="word_bpe_49k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
