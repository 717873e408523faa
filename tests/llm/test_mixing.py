import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.llm import mixing
from adtally.llm.queries import plan_corpus_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose, table, words


def reference_redistributed_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, uncapped = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def test_targets_are_redistributed_and_met_by_full_epochs_plus_sampling(spark):
    rng = random.Random(0)
    sorted_sources = [
        "",
        "B",
        "a",
        "b",
        "empty",
        "hot",
        *(f"s{n:02}" for n in range(30)),
        "é",
        "\uffff",
        "🙂",
        None,
    ]
    sources = [source for source in sorted_sources if source != "empty"] + ["hot"] * 30
    rows = [
        (n, prose(n, rng.randint(1, 60)), "en", sources[n % len(sources)])
        for n in range(1500)
    ]
    rows += [
        (2000 + n, text, None, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 20_000)])
    ]
    rows += [(3000, None, None, "empty"), (None, "no id", "en", "b"), rows[0], rows[0]]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    plan = plan_corpus_mix(docs)
    plan_rows = plan.collect()

    sizes = {
        source: sum(len(words(row[1])) for row in rows if row[3] == source)
        for source in sorted_sources
    }
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    for source, target in reference_redistributed_targets(
        sizes, weights, 1.5 * sum(sizes.values())
    ).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            {row.source_size for row in source_rows}
            == {sum(row.size for row in source_rows)}
            == {sizes[source]}
        )
        assert all(
            row.target == pytest.approx(target) and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )

    copy_counts = {row.doc_id: row.copies for row in plan_rows}
    mixed_docs = mixing.apply_mix(docs, plan)
    assert mixed_docs.columns == docs.columns
    assert Counter(row[:4] for row in mixed_docs.collect()) == Counter(
        row for row in rows for _ in range(copy_counts[row[0]])
    )
    assert Counter(plan_corpus_mix(docs.repartition(5)).collect()) == Counter(plan_rows)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "word", "en", "web" if n < 30_000 else "other") for n in range(31_000)],
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    sampled_rows = (
        mixing.plan_mix(docs, {"web": 1}, 1 / 31, 2, quality)
        .filter("copies > 0")
        .collect()
    )
    sample_counts = Counter((row.source, row.doc_id % 3) for row in sampled_rows)
    assert (
        set(sample_counts) == {("web", 0), ("web", 1)} and sample_counts.total() == 1000
    )
    assert sample_counts["web", 0] == pytest.approx(795, abs=40)


def test_symbols_reduce_prose_weight(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        [(0, "plain words."), (1, "a### b$$$"), (2, None)],
    )
    weights = dict(docs.select("doc_id", mixing.prose_weight("text")).collect())
    assert weights == {0: 1.0, 1: pytest.approx(10 / 110), 2: None}


def test_empty_input_returns_empty_plan(spark):
    assert plan_corpus_mix(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
