from collections import Counter, defaultdict

import pytest

from logtriage.llm.mixing import MixtureConfig, compute_leaf_budgets, mix_sources
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_clashing_columns
from tests.support import frame, get_query_plan, collect_sorted_rows

DOMAINS = {"blog": "web", "forum": "web", "novel": "books"}


def corpus(spark, documents_per_leaf: dict[tuple[str, str], int]):
    """Create a DataFrame with the given number of ten-token documents per (lang, source) leaf."""
    leaves = [leaf for leaf, count in documents_per_leaf.items() for _ in range(count)]
    return frame(
        spark,
        [(doc_id, "word " * 10, *leaf, 50) for doc_id, leaf in enumerate(leaves)],
        DOCUMENTS_SCHEMA,
    )


@pytest.mark.parametrize(
    "total, budgets",
    [
        pytest.param(160, [40, 60, 30, 30], id="by weight alone"),
        pytest.param(
            400, [100, 150, 40, 110], id="a source's shortage goes to its sibling"
        ),
        pytest.param(
            800, [200, 360, 40, 200], id="a language's shortage stays in the domain"
        ),
        pytest.param(
            1201, [561, 400, 40, 200], id="a domain's shortage goes to the other"
        ),
        pytest.param(9999, [2000, 400, 40, 200], id="everything runs out"),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, total, budgets):
    docs = corpus(
        spark,
        {
            ("en", "novel"): 100,
            ("de", "blog"): 20,
            ("en", "blog"): 2,
            ("en", "forum"): 10,
        },
    )
    config = MixtureConfig(DOMAINS, domain_weights={"web": 3}, total_tokens=total)
    assert [
        row[-1] for row in collect_sorted_rows(compute_leaf_budgets(docs, config))
    ] == budgets


def test_budget_allocation_uses_only_equi_joins(spread_spark):
    plan = get_query_plan(
        compute_leaf_budgets(corpus(spread_spark, {("en", "blog"): 3}), MixtureConfig())
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spread_spark):
    docs = corpus(
        spread_spark,
        {
            ("en", "blog"): 600,
            ("en", "novel"): 30,
            ("en", "forum"): 50,
            ("fr", "blog"): 9,
        },
    )
    config = MixtureConfig(
        DOMAINS,
        lang_weights={"fr": 0},
        source_weights={"blog": 2.5},
        total_tokens=1471,
        max_epochs=3,
    )
    mixed = mix_sources(docs, config)
    full_mixture = mix_sources(
        docs.repartition(3), MixtureConfig(DOMAINS, total_tokens=10**6, max_epochs=3)
    )

    def collect_samples(result) -> dict[str, list]:
        by_source = defaultdict(list)
        for source, *sample in collect_sorted_rows(
            result.filter("lang = 'en'"), "source", "epoch", "draw", "doc_id"
        ):
            by_source[source].append(sample)
        return by_source

    tokens_by_source = dict(mixed.groupBy("source").sum("budgeted_tokens").collect())
    assert tokens_by_source == {"novel": 736, "blog": 525, "forum": 210}
    all_samples = collect_samples(full_mixture)
    assert collect_samples(mixed) == {
        source: all_samples[source][: -(-tokens // 10)]
        for source, tokens in tokens_by_source.items()
    }
    assert [sample[2] for sample in all_samples["novel"][:30]] != [
        sample[2] for sample in all_samples["novel"][30:60]
    ]
    assert "Python" not in get_query_plan(mixed)


def test_budget_cutoff_is_exact_with_many_documents_per_slice(spark):
    docs = spark.range(500_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "'en' AS lang", "'blog' AS source"
    )
    mixed = collect_sorted_rows(
        mix_sources(docs, MixtureConfig(total_tokens=3001)), "draw", "budgeted_tokens"
    )
    first_rows = (
        mix_sources(docs, MixtureConfig()).select("draw").orderBy("draw").take(1001)
    )
    assert mixed == list(zip([row.draw for row in first_rows], [3] * 1000 + [1]))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a", None),
        (2, " \n", "en", "blank", 2),
        (None, "w " * 50_000, None, None, None),
        *[(3, "w w w", "en", "a", 5)] * 4,
    ]
    docs = with_clashing_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "epoch", "leaf", "tokens", "row", "domain"
    )
    mixed = mix_sources(docs, MixtureConfig(total_tokens=40))
    assert Counter(
        collect_sorted_rows(
            mixed, "doc_id", "domain", "epoch", "n_tokens", "budgeted_tokens", "tokens"
        )
    ) == {
        (None, "other", 0, 50_000, 20, "mine"): 1,
        (3, "other", 0, 3, 3, "mine"): 4,
        (3, "other", 1, 3, 2, "mine"): 4,
    }


def test_empty_table(spark):
    assert mix_sources(corpus(spark, {}), MixtureConfig()).collect() == []


@pytest.mark.parametrize(
    "settings", [{"lang_weights": {"en": -1}}, {"total_tokens": -1}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
