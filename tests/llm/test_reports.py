"""Check each report against its brute-force reference or held-out labels on the sample, edge-case and empty corpora."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterspark.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import load_reference_tokenizer, read_columns
from tests.support import NO_BROADCAST, configured, collect_sorted_rows, run_sql

EXPECTED_SCHEMAS = {
    "secret_scan": "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    "quality_classifier": "held_out:boolean,score:double,predicted:int",
    "decontamination": "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
    "substring_dedup": "n_words:bigint,n_removed:bigint,kept_sha256:string",
    "simhash_dedup": "fingerprint:string,component_id:bigint",
    "line_dedup": "n_lines:bigint,n_removed:bigint,removed_lines:array<int>,text:string",
    "bpe_round_trip": "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "token_counts": "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "language_id": "held_out:boolean,lang_pred:string,score:double",
    "exact_dedup": "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
}
REFERENCE_SQL = {
    "decontamination": queries_sql.BENCHMARK_OVERLAP_SQL,
    "substring_dedup": queries_sql.REPEATED_PASSAGES_SQL,
    "exact_dedup": queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
}
# Disable broadcast joins for the edge-case corpus to exercise the join strategies used on large tables.
SPARK_CONF_BY_CORPUS = {
    "sample_dir": {},
    "awkward_corpus_dir": NO_BROADCAST,
    "empty_corpus_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_CORPUS)
def folder(request, spark):
    with configured(spark, SPARK_CONF_BY_CORPUS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def report(spark, folder):
    """Return a function that looks up a report's rows by name. Reports run concurrently to save time."""

    def run_report(name):
        df = getattr(queries, name)(spark, folder)
        assert (
            df.schema.simpleString()
            == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[name]}>"
        )
        return collect_sorted_rows(df)

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_report, name) for name in EXPECTED_SCHEMAS}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(folder):
    return dict(read_columns(folder, "documents", "doc_id", "text"))


def with_holdout_flag(doc_ids):
    return [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(doc_ids)
    ]


@pytest.mark.parametrize(
    "name",
    ["secret_scan", "substring_dedup", "simhash_dedup", "line_dedup", "exact_dedup"],
)
def test_report_matches_brute_force(report, texts, name):
    assert report(name) == getattr(brute_force, name)(texts)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql(report, folder, name):
    expected = run_sql(folder, REFERENCE_SQL[name], tables=["documents", "benchmark"])
    assert expected.column_names == [
        "doc_id",
        *(column.split(":")[0] for column in EXPECTED_SCHEMAS[name].split(",")),
    ]
    assert report(name) == sorted(tuple(row.values()) for row in expected.to_pylist())


@pytest.mark.parametrize("name", ["bpe_round_trip", "token_counts"])
def test_tokens_match_reference_tokenizer(report, texts, name):
    assert report(name) == getattr(brute_force, name)(texts, load_reference_tokenizer())


def test_decontamination_matches_brute_force(report, texts, folder):
    benchmark_items = read_columns(folder, "benchmark", "item_id", "text")
    assert report("decontamination") == brute_force.decontamination(
        texts, benchmark_items
    )


def test_quality_classifier_accuracy_on_held_out_documents(report, texts, folder):
    rows = report("quality_classifier")
    labels = dict(read_columns(folder, "labels", "doc_id", "quality"))
    assert [row[:2] for row in rows] == with_holdout_flag(texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    is_correct = [
        labels[key] == pred
        for key, held_out, _, pred in rows
        if held_out and labels.get(key) in (0, 1)
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_language_id_accuracy_on_held_out_documents(report, texts, folder):
    rows = report("language_id")
    languages = dict(read_columns(folder, "documents", "doc_id", "lang"))
    assert [row[:2] for row in rows] == with_holdout_flag(texts)
    for doc_id, _, language, score in rows:
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            language in languages.values() and 0 < score <= 1
            if has_letter
            else (language, score) == ("und", 0)
        )
    is_correct = [
        languages[key] == language
        for key, held_out, language, _ in rows
        if held_out and languages[key]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
