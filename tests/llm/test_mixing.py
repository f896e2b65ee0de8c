"""Tests for source mixing: weighted token budgets, shortfall redistribution and exact leaf quotas."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from strainscope.llm import queries
from strainscope.llm.mixing import WILDCARD, MixConfig, allocate_budget, mix_sources
from strainscope.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

PATHS = ["web en a", "web en b", "web de a", "books en c"]
WEIGHTS = {("web",): 3, (WILDCARD, "en"): 2, ("web", WILDCARD, "a"): 3}


@pytest.mark.parametrize(
    ("supplies", "quotas"),
    [
        ((9000, 9000, 9000, 9000), (450, 150, 300, 300)),
        ((100, 9000, 9000, 9000), (200, 400, 300, 300)),
        ((100, 50, 9000, 9000), (200, 100, 600, 300)),
        ((100, 50, 25, 9000), (200, 100, 50, 850)),
        ((9000, 9000, 9000, 1), (598, 200, 400, 2)),
        ((100, 50, 25, 10), (200, 100, 50, 20)),
    ],
    ids=[
        "ample",
        "source short",
        "language short",
        "domain short",
        "rounded",
        "all short",
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, supplies, quotas):
    leaves_df = spark.createDataFrame(
        zip(map(str.split, PATHS), supplies), "path array<string>, supply long"
    )
    allocations = allocate_budget(
        leaves_df, MixConfig(weights=WEIGHTS, total_tokens=1200, max_epochs=2)
    ).collect()
    quota_by_path = {" ".join(row.path): row.quota for row in allocations}
    assert sum(quota_by_path.values()) == sum(quotas)
    assert [quota_by_path[path] for path in PATHS] == pytest.approx(
        quotas, abs=1 if supplies[3] == 1 else 0
    )


def test_larger_budget_selects_a_deterministic_superset(spark, encode):
    rows = [(n, generate_text(n, 5 + n % 20)) for n in range(120)]
    corpus_tokens = sum(len(encode(text)) for _, text in rows)
    docs_df = create_documents_df(spark, rows)
    base_config = MixConfig(corpus_share=1.5, max_epochs=3)
    configs = [
        *(replace(base_config, corpus_share=share) for share in (1.5, 1.8, 2.5)),
        replace(base_config, seed=1),
    ]
    mixes = [mix_sources(docs_df, config).collect() for config in configs]
    for config, mix in zip(configs, mixes):
        assert sum(row.n_budgeted for row in mix) == round(
            config.corpus_share * corpus_tokens
        )
        assert sum(row.n_budgeted < row.n_tokens for row in mix) <= 1
    small, medium, large, reseeded = (
        {(row.doc_id, row.epoch) for row in mix} for mix in mixes
    )
    assert {(n, 0) for n in range(120)} < small < medium < large and reseeded != small
    assert {n for n, epoch in small if epoch == 1} != {
        n for n, epoch in large if epoch == 2
    }
    assert sort_rows(
        mix_sources(docs_df.repartition(7), base_config).collect()
    ) == sort_rows(mixes[0])


def test_handles_edge_cases_and_column_collisions(spark, encode):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*edge_case_rows(), (1, "left out", "fr", "web")])
    )
    mix = mix_sources(
        docs_df, MixConfig({"lost": ["unknown"]}, {(WILDCARD, "fr"): 0}, corpus_share=9)
    ).collect()
    expected = [
        (*row, "other" if row[3] else "lost", epoch, len(encode(row[1])))
        for row in edge_case_rows()
        for epoch in (0, 1)
    ]
    assert sort_rows(
        (*row[:4], row.domain, row.epoch, row.n_tokens) for row in mix
    ) == sort_rows(expected)
    assert {(row.row, row.path, row.quota) for row in mix} == {("mine",) * 3}


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, []), MixConfig()).collect() == []
    assert (
        mix_sources(
            create_documents_df(spark, [(1, "text")]), MixConfig(total_tokens=0)
        ).collect()
        == []
    )


def test_query_matches_domain_weights(spark, sample_dir, encode):
    corpus_tokens = sum(
        len(encode(row.text))
        for row in read_table(spark, sample_dir, "documents").collect()
    )
    tokens_by_domain = Counter()
    epochs_by_doc = defaultdict(list)
    for row in queries.mixed_documents(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.n_budgeted
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert tokens_by_domain.total() == round(0.8 * corpus_tokens)
    shares = {
        domain: n / tokens_by_domain.total() for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "encyclopedia": 0.3, "books": 0.2}, abs=1e-5
    )
    assert {tuple(sorted(epochs)) for epochs in epochs_by_doc.values()} == {
        (0,),
        (0, 1),
    }
