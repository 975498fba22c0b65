"""Tests for secret scanning keywords, patterns and checksums. Credentials are synthetic or published test vectors."""

import hashlib
import random
import zlib

import pytest

from meterspark.llm import queries
from meterspark.llm.kernels.checksums import BASE58, BASE62, is_base58check, is_bech32
from meterspark.llm.secret_scan import (
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df
from tests.support import collect_sorted_rows


def encode_base_n(number, alphabet, num_digits):
    base = len(alphabet)
    return bytes(
        alphabet[number // base**exponent % base]
        for exponent in reversed(range(num_digits))
    ).decode()


def with_crc32(prefix, body="MadeUpForTheTest" + "x" * 14):
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


CHECKSUMMED_SECRETS = {
    "github": with_crc32("ghp_"),
    "npm": with_crc32("npm_"),
    "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    "wallet": make_wallet_key(),
}


def find_secret_spans(spark, texts, *rules):
    return [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(
            find_secrets(create_documents_df(spark, enumerate(texts)), *rules)
        )
    ]


def test_checksums_accept_published_vectors():
    assert is_bech32(b"A12UEL5L") and is_bech32(
        b"abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert is_base58check(b"1111111111111111111114oLvT2")


def test_detects_only_tokens_with_valid_checksums(spark):
    corrupted = [
        f"{token[:20]}{'2' if token[20] != '2' else '3'}{token[21:]}"
        for token in CHECKSUMMED_SECRETS.values()
    ]
    spans = find_secret_spans(
        spark, [f"né {token}." for token in [*CHECKSUMMED_SECRETS.values(), *corrupted]]
    )
    assert spans == [
        [(kind, 3, 3 + len(token))] for kind, token in CHECKSUMMED_SECRETS.items()
    ] + [[]] * len(corrupted)


def test_private_key_block_requires_matching_end_marker(spark):
    begin, end = (f"-----{word} EC PRIVATE KEY-----" for word in ("BEGIN", "END"))
    block = f"{begin}\nProc-Type: made-up\n{end}"
    assert find_secret_spans(
        spark, [block, block.replace("END EC", "END RSA"), f"{begin} x " * 20_000]
    ) == [
        [("private_key", 0, len(block))],
        [],
        [],
    ]


def test_keyword_prefilter_preserves_all_regex_matches(spark):
    fragments = "token|Secret|PASSWD|password|api_key|ApiKey|AKIA|=|:| |'|\"|é|\n|ab|F|0123456789abc|QRSTUVWX".split(
        "|"
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    serialized_spans = [
        ",".join(":".join(map(str, span)) for span in spans)
        for spans in find_secret_spans(spark, texts, GENERIC_RULES)
    ]
    assert serialized_spans == [
        row[-1]
        for row in brute_force.secret_scan(dict(enumerate(texts)), whole_matches=False)
    ]
    assert all(rule.kind in "".join(serialized_spans) for rule in GENERIC_RULES)


def test_custom_rules_can_share_a_keyword(spark):
    rules = [
        SecretRule("pin", ("pin",), r"pin (?P<secret>\d+)"),
        SecretRule("word", ("PIN",), r"pin\w*"),
    ]
    assert find_secret_spans(spark, ["pin 12 pine"], rules) == [
        [("word", 0, 3), ("pin", 4, 6), ("word", 7, 11)]
    ]
    with pytest.raises(ValueError, match="at least one rule"):
        find_secret_spans(spark, [], [])


def test_overlapping_secrets_are_masked_once(spark):
    texts = [f"é token='{'ab' * 20}-x' end", "0" * 24, "clean", None]
    masked = collect_sorted_rows(
        mask_secrets(create_documents_df(spark, enumerate(texts)), mask="*")
    )
    assert masked == [(0, "é token='*' end"), (1, "*"), (2, "clean"), (3, "")]


def test_report_includes_key_in_assignment_span_and_checks_value_length(
    spark, tmp_path
):
    texts = [f"é Token = '{'ab' * 12}'", "password=short"]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "assign:2:35,hex:11:35"
    assert collect_sorted_rows(queries.secret_scan(spark, str(tmp_path))) == [
        (0, 1, 0, 1, brute_force.sha256(expected_spans), expected_spans),
        (1, 0, 0, 0, brute_force.sha256(""), ""),
    ]
