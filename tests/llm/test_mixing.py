import heapq
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from evenkeel.llm.mixing import cycling_weights, apply_mix, plan_mix
from evenkeel.workspace import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose, split_words
from tests.support import assert_same_rows, collect_rows

SOURCES = ["web"] * 6 + ["Web", "books", "books", "é", None]
ROWS = [(n, prose(n, 5 + n % 30), "en", SOURCES[n % 11]) for n in range(440)]


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS)
    return plan_mix(docs, cycling_weights(docs, (5, 2, 1)))


def test_weights_cycle_in_code_point_order_with_nulls_last(mix):
    weights = {row.source: row.weight for row in mix.sources.collect()}
    assert weights == {"Web": 5, "books": 2, "web": 1, "é": 5, None: 2}


def test_targets_split_budget_by_weight_capped_at_three_epochs(mix):
    sources = mix.sources.collect()
    uncapped_sources = [row for row in sources if row.target < 3 * row.source_size]
    assert {row.source for row in sources} - {
        row.source for row in uncapped_sources
    } == {"Web", "é"}
    assert sum(row.target for row in sources) == pytest.approx(
        sum(r.source_size for r in sources)
    )
    assert len({round(row.target / row.weight, 6) for row in uncapped_sources}) == 1


def test_schedule_is_weighted_fair_queue_truncated_at_budget(mix):
    weights = {row.source: row.weight for row in mix.sources.collect()}
    schedule = sorted(mix.schedule.collect(), key=lambda row: row.position)
    scheduled_words = Counter()
    epochs = defaultdict(list)
    for row in schedule:
        source = ROWS[row.doc_id][3]
        scheduled_words[source] += row.size
        epochs[source].append(row.epoch)
        assert row.finish == pytest.approx(scheduled_words[source] / weights[source])
    assert [row.position for row in schedule] == list(range(len(schedule)))
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    assert all(
        source_epochs == sorted(source_epochs) for source_epochs in epochs.values()
    )
    assert (
        0
        <= sum(len(split_words(row[1])) for row in ROWS) - scheduled_words.total()
        < 35
    )


def test_schedule_matches_heap_merge_reference(mix):
    hash_exprs = ", ".join(f"xxhash64(0, {epoch}, key)" for epoch in range(3))
    docs = mix.documents.selectExpr("*", f"array({hash_exprs}) AS draws").collect()

    def schedule_source(source):
        source_docs = [doc for doc in docs if doc.source == source.source]
        scheduled_words = 0
        for epoch in range(3):
            pending = sorted(source_docs, key=lambda doc: doc.draws[epoch])
            while pending:
                if scheduled_words + pending[0].size > source.target:
                    pending.sort(key=lambda doc: (doc.size, doc.draws[epoch]))
                doc = pending.pop(0)
                scheduled_words += doc.size
                yield scheduled_words / source.weight, doc.draws[
                    epoch
                ], doc.doc_id, doc.size

    merged = list(heapq.merge(*map(schedule_source, mix.sources.collect())))
    totals = accumulate(entry[3] for entry in merged)
    budget = sum(doc.size for doc in docs)
    expected = [entry[2] for entry, total in zip(merged, totals) if total <= budget]
    assert [
        row.doc_id for row in mix.schedule.orderBy("position").collect()
    ] == expected


def test_apply_mix_returns_documents_in_schedule_order(spark, mix):
    mixed = apply_mix(documents(spark, ROWS), mix)
    scheduled = mix.schedule.orderBy("position").collect()
    assert [row.doc_id for row in mixed.collect()] == [row.doc_id for row in scheduled]


def test_target_is_filled_when_long_document_would_exceed_it(spark):
    rows = [
        (n, prose(n, 3000 if n < 40 else 10), "en", f"s{n % 4}") for n in range(400)
    ]
    docs = documents(spark, rows)
    report = plan_mix(docs, cycling_weights(docs, (1,)), budget=2000).report()
    sampled_words = report.groupBy("source", "target").sum("taken")
    assert_same_rows(sampled_words, [(f"s{n}", 500.0, 500) for n in range(4)])


def test_each_source_is_within_two_documents_of_target(mix):
    report = mix.report().collect()
    sampled_words = Counter()
    for row in report:
        assert (
            row.size == len(split_words(ROWS[row.doc_id][1]))
            and row.taken <= 3 * row.size
        )
        sampled_words[row.source, row.target] += row.taken
    assert len(report) == len(ROWS)
    assert all(abs(words - target) < 70 for (_, target), words in sampled_words.items())


def test_mix_is_independent_of_partitioning(spark, mix, strained):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    repartitioned_mix = plan_mix(docs, cycling_weights(docs, (5, 2, 1)))
    assert_same_rows(
        repartitioned_mix.schedule.drop("key"), collect_rows(mix.schedule.drop("key"))
    )


def test_preserves_edge_case_rows_and_excludes_unweighted_sources(spark):
    docs = documents(spark, [*make_edge_case_rows(), (1, "left out", "en", "other")])
    weights = create_small_dataframe(
        spark,
        [("odd", 1.0), (None, 1.0), ("other", None)],
        "source string, weight double",
    )
    mixed = apply_mix(docs, plan_mix(docs, weights, budget=10**9, max_epochs=2))
    expected = {
        row for row in collect_rows(docs) if split_words(row[1]) and row[3] != "other"
    }
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, 2 * list(expected))
