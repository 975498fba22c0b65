"""Brute-force reference implementations of the exact reports. Documents are a dict from ID to text."""

import hashlib
import itertools
import re
from collections import defaultdict

import xxhash

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def windows(items, window_size):
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def secret_scan(documents, whole_matches=True):
    rows = []
    for doc_id, text in documents.items():
        spans = sorted(
            (
                match.start(0 if whole_matches else group),
                rule_index,
                kind,
                match.end(group),
            )
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[2] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        rows.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    return sorted(rows)


def decontamination(documents, benchmark_items, window_size=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for window in windows(words, min(window_size, len(words))):
                item_ids_by_window[window] |= {str(item_id)} - {"None"}
    rows = []
    window_sizes = {len(window) for window in item_ids_by_window}
    for doc_id, text in documents.items():
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for size in window_sizes:
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(matched_ids),
                sha256(",".join(sorted(matched_ids))),
                bool(hits),
            )
        )
    return sorted(rows)


def substring_dedup(documents, window_size=13):
    rows, seen = [], set()
    for doc_id, text in sorted(documents.items()):
        words = split_words(text)
        doc_windows = windows(words, window_size)
        removed = {
            start + i
            for start, window in enumerate(doc_windows)
            if window in seen
            for i in range(window_size)
        }
        seen.update(doc_windows)
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        rows.append(
            (doc_id, len(words), len(removed), sha256(" ".join(retained_words)))
        )
    return rows


def simhash(text, shingle_size=3):
    words = split_words(ascii_lower(text))
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def simhash_dedup(documents, max_distance=2):
    hashes = {doc_id: simhash(text) for doc_id, text in documents.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return sorted(
        (doc_id, f"{hashes[doc_id]:016x}", root_id)
        for doc_id, root_id in components(hashes, edges).items()
    )


def line_dedup(documents, window_size=3):
    rows, seen = [], set()
    for doc_id, text in sorted(documents.items()):
        lines, removed = text.split("\n") if text else [], set()
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window in windows(non_blank_lines, window_size):
            indices, content = zip(*window)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(removed),
                sorted(removed),
                "\n".join(retained_lines),
            )
        )
    return rows


def bpe_round_trip(documents, tokenizer):
    rows = []
    for doc_id, text in documents.items():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        rows.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    return sorted(rows)


def token_counts(documents, tokenizer):
    counts = {
        doc_id: count for doc_id, count, *_ in bpe_round_trip(documents, tokenizer)
    }
    return sorted(
        (key, len((text or "").encode()), counts[key], counts[key] > 2048)
        for key, text in documents.items()
    )


def exact_dedup(documents):
    ids_by_text = defaultdict(list)
    for doc_id, text in documents.items():
        ids_by_text[text or ""].append(doc_id)
    return sorted(
        (key, max(ids), len(ids), key == max(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for key in ids
    )
