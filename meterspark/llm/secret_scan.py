"""Detection and masking of credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is evaluated only where one of
its keywords starts, and a match must pass the rule's minimum length and checksum validation. Each
document is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.llm.kernels.checksums import has_crc32_suffix, is_base58check, is_bech32
from meterspark.llm.workers import map_text_batches


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches are leftmost and non-overlapping.

    Attributes:
        keywords: Every match starts with one of these. Case-insensitive, with all hex digits treated as equal.
        pattern: Regex matched against UTF-8 bytes. The secret is the ``secret`` group if defined, otherwise
            the whole match.
        min_length: Minimum secret length. Shorter secrets are discarded.
        checksum: Optional validator. Secrets that fail it are discarded.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[bytes], bool] | None = None


# Heuristics for assigned values, cloud access key ids and long hex strings. A match may not be a valid credential.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

# Rules for specific credential types with published formats.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksum=is_bech32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksum=is_base58check,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----(?:[^-]++|-(?!----))++-----END \1-----",
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

# Lowercase the automaton's input and map every hex digit to 0, so that one keyword matches all hex strings.
_KEYWORD_FOLD_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(string.hexdigits.encode(), b"0" * len(string.hexdigits)))
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, a list of ``(kind, start, end)``, for every row.

    Offsets are in code points, with an exclusive end. Spans are sorted by start and then by rule, and
    different kinds may overlap. A null or empty text produces an empty list. Rows are scanned
    independently, so null and duplicate ids pass through, and empty input produces an empty result.

    If ``whole_matches``, each span covers the full regex match, such as the key before an assigned value.
    """
    scanner = _SecretScanner(rules, whole_matches)

    def scan_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_to_code_point_spans(text, scanner.scan(text)) for text in texts],
            _SPANS_TYPE,
        )

    spans = map_text_batches(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return documents.select("doc_id", spans.alias("secrets"))


def mask_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans. A null text becomes an empty string."""
    scanner = _SecretScanner(rules)

    def mask_text(text: bytes) -> bytes:
        segments, prev_end = [], -1
        for _, start, end in scanner.scan(text):
            if start > prev_end:
                segments.append(text[max(prev_end, 0) : start])
            prev_end = max(prev_end, end)
        return mask.encode().join([*segments, text[max(prev_end, 0) :]])

    masked_text = map_text_batches(
        lambda batch: pa.array(map(mask_text, batch), pa.binary()), "binary"
    )
    return documents.withColumn("text", masked_text.cast("string"))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule], whole_matches: bool = False):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._rules = list(rules)
        self._whole_matches = whole_matches
        self._patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in {
                _fold_for_keyword_search(keyword.encode()) for keyword in rule.keywords
            }:
                _, rule_indices = self._automaton.get(keyword, (0, ()))
                self._automaton.add_word(
                    keyword, (len(keyword), (*rule_indices, rule_idx))
                )
        self._automaton.make_automaton()
        self._longest = max(length for length, _ in self._automaton.values())

    def scan(self, text: bytes) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, in byte offsets, sorted by start and then by rule."""
        spans = []
        last_match_ends = [0] * len(self._rules)
        for position, rule_indices in self._keyword_starts(text):
            for rule_idx in rule_indices:
                if position >= last_match_ends[rule_idx] and (
                    match := self._patterns[rule_idx].match(text, position)
                ):
                    last_match_ends[rule_idx] = match.end()
                    rule, (start, end) = self._rules[rule_idx], match.span(
                        match.re.groupindex.get("secret", 0)
                    )
                    if end - start >= rule.min_length and (
                        rule.checksum is None or rule.checksum(text[start:end])
                    ):
                        start, end = (
                            match.span() if self._whole_matches else (start, end)
                        )
                        spans.append((start, rule_idx, end))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(spans)
        ]

    def _keyword_starts(self, text: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield the start offset and rule indices of each keyword match, ordered by start offset.

        The automaton emits matches by end offset, so each is buffered in a heap until no later match can
        start before it.
        """
        pending = []
        for end_idx, (length, rule_indices) in self._automaton.iter(
            _fold_for_keyword_search(text)
        ):
            heapq.heappush(pending, (end_idx + 1 - length, rule_indices))
            while pending and pending[0][0] <= end_idx + 1 - self._longest:
                yield heapq.heappop(pending)
        yield from sorted(pending)


def _fold_for_keyword_search(text: bytes) -> str:
    return text.translate(_KEYWORD_FOLD_TABLE).decode("latin-1")


def _to_code_point_spans(
    text: bytes, spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    code_point_offsets, prev_offset = {0: 0}, 0
    for offset in sorted({offset for _, *bounds in spans for offset in bounds}):
        code_point_offsets[offset] = code_point_offsets[prev_offset] + len(
            text[prev_offset:offset].translate(None, _CONTINUATION_BYTES)
        )
        prev_offset = offset
    return [
        (kind, code_point_offsets[start], code_point_offsets[end])
        for kind, start, end in spans
    ]
