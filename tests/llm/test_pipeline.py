from collections import Counter

import pytest

import corpus_pipeline
from evenkeel.llm import queries
from evenkeel.workspace import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_insults,
    write_corpus,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

BENCHMARK_ITEM = prose(-9, 25)
CLEAN_ROWS = [
    (n, prose(n, 400 if n == 0 else 60), "en", f"source {n % 3}") for n in range(300)
]
TOXIC_ROWS = [(n, with_insults(n, 60), "en", "source 0") for n in range(300, 380)]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[1][1], "en", "source 1"),
    (401, CLEAN_ROWS[0][1].upper(), "en", None),
]
CONTAMINATED_ROWS = [(500, f"{prose(500, 50)} {BENCHMARK_ITEM}", "en", "source 2")]
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
    *make_edge_case_rows(),
]
QUERIES = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.repeated_passages,
    queries.shard_layout,
    queries.personal_data_spans,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.token_alignment,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    labels = [(n, 1, int(n >= 300)) for n in range(380) if n % 5]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), ROWS, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, corpus_dir):
    docs = documents(spark, ROWS)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    ids = [Counter(row.doc_id for row in result.collect()) for result in results]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert set(ids[0] - ids[1]) == {row[0] for row in TOXIC_ROWS}
    assert ids[1] - ids[2] == {400: 1, 401: 1, 9001: 1, 9002: 1, None: 1, 9050: 2}
    assert ids[2] - ids[3] == {500: 1}
    assert set(ids[4]) < set(ids[3]) and max(ids[4][row[0]] for row in CLEAN_ROWS) == 3
    assert set(collect_rows(results[4])) <= set(collect_rows(docs))
    added_columns = ["position", "virtual_slot", "shard", "map_version"]
    assert_same_rows(results[5].drop(*added_columns), collect_rows(results[4]))
    assert sorted(row.position for row in results[5].collect()) == list(
        range(ids[4].total())
    )
    resharded = corpus_pipeline.assign_shards(spark, results[5], corpus_dir)
    assert (
        sorted(resharded.columns) == sorted(results[5].columns)
        and resharded.count() == ids[4].total()
    )
    assert {row.shard for row in results[5].collect()} == set(range(8))


@pytest.mark.parametrize("query", QUERIES[:-1], ids=lambda query: query.__name__)
def test_query_returns_one_result_per_row(spark, corpus_dir, query):
    rows = set(ROWS) if query is queries.source_mix else ROWS
    assert Counter(row.doc_id for row in query(spark, corpus_dir).collect()) == Counter(
        r[0] for r in rows
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_sources]
)
def test_stage_shuffles_documents_once(spark, corpus_dir, strained, stage):
    result = stage(spark, queries.read_documents(spark, corpus_dir), corpus_dir)
    plan = get_executed_plan(result)
    assert (
        plan.count("Exchange hashpartitioning(_work") <= 2
    ), "one for each side of the join"
    assert "(cast(_work" not in plan
