from collections import Counter

import numpy as np
import pytest

from rowmill.llm import domains, jobs
from rowmill.llm.domains import predict_domains, train_domain_model
from rowmill.llm.mixing import draw_mixture, fit_mixture
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan
from tests.support.tables import read_rows

DOC_SCHEMA = "doc_id BIGINT, text STRING, source STRING, topic STRING"
SYLLABLES = {"code": "if do for var".split(), "news": "ta ri mon el".split()}


def document(n):
    """Build document ``n`` of a corpus where 3/4 are news, 1/5 mix in the other topic and 2/3 come from ``web``."""
    topic, other_topic = ("code", "news") if n % 4 == 0 else ("news", "code")
    text = (
        generate_text(n, 5 + n % 20, SYLLABLES[topic])
        + "\n"
        + generate_text(n, (n % 5 == 0) * (4 + n % 20), SYLLABLES[other_topic])
    )
    return n, text, ["books", "web", "web"][n % 3], topic


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(spark, map(document, range(1500)), DOC_SCHEMA)


@pytest.fixture(scope="module")
def model(docs):
    return train_domain_model(docs, "topic", docs_per_domain=300)


def test_expected_and_sampled_token_counts_meet_targets(docs, model):
    mixture = fit_mixture(
        docs,
        model,
        {"code": 3, "news": 2},
        {"books": 1, "web": 1, "absent": 5},
        scale=2,
    )
    rates = mixture.rates.toPandas()
    posteriors = np.stack(rates.posteriors)
    tokens = rates.rate * rates.n_tokens
    total = 2 * rates.n_tokens.sum()
    assert ((posteriors > 0.1) & (posteriors < 0.9)).any() and posteriors.sum(
        axis=1
    ) == pytest.approx(1)
    assert tokens.to_numpy() @ posteriors / total == pytest.approx(
        [0.6, 0.4], abs=0.002
    )
    assert tokens.groupby(rates.source).sum().to_numpy() / total == pytest.approx(
        [0.5, 0.5], abs=0.002
    )
    assert mixture.domains["code"]["expected"] == pytest.approx(
        tokens @ posteriors[:, 0]
    )
    assert (
        rates.n_copies * rates.n_tokens
    ).to_numpy() @ posteriors / total == pytest.approx([0.6, 0.4], abs=0.03)
    sampled_counts = Counter(
        row.doc_id for row in draw_mixture(docs, mixture).collect()
    )
    assert sampled_counts == +Counter(dict(zip(rates.doc_id, rates.n_copies)))


def test_rates_match_projected_gradient_descent_for_infeasible_targets(docs, model):
    mixture = fit_mixture(
        docs, model, {"code": 1, "news": 0}, {}, max_rate=2, tolerance=0, max_steps=14
    )
    rates = mixture.rates.toPandas()
    membership = np.column_stack([np.stack(rates.posteriors), np.ones(len(rates))])
    tokens = rates.n_tokens.to_numpy()
    targets = np.array([1, 0, 1]) * tokens.sum()
    expected = np.ones(len(rates))
    for _ in range(14):
        errors = (expected * tokens @ membership - targets) / (tokens @ membership)
        expected = np.clip(expected - 2 / 3 * membership @ errors, 0, 2)
    assert mixture.n_steps == 14 and expected.max() == 2
    assert rates.rate.to_numpy() == pytest.approx(expected)


def test_zero_weight_target_is_met_without_negative_rates(docs, model):
    rates = fit_mixture(
        docs, model, {}, {"books": 1, "web": 0}, tolerance=0.005
    ).rates.toPandas()
    assert rates.rate.min() >= 0 and rates[rates.source == "web"].rate.mean() < 0.01


def test_high_cardinality_sources_each_meet_target(spark, model):
    rows = [
        (n, text, f"site {n}" if n % 3 else "web", topic)
        for n, text, _, topic in map(document, range(2400))
    ]
    rows += [(2400, "if do", "", "code"), (2401, "ta ri mon", None, "news")]
    mixture = fit_mixture(
        make_df(spark, rows, DOC_SCHEMA), model, {}, exponent=0.95, tolerance=0.005
    )
    input_tokens = Counter()
    weighted_tokens = Counter()
    for row in mixture.rates.collect():
        input_tokens[row.source] += row.n_tokens
        weighted_tokens[row.source] += row.n_tokens * row.rate
    weights = {
        source: n_tokens**0.95
        for source, n_tokens in input_tokens.items()
        if source is not None
    }
    tokens_per_weight = (input_tokens.total() - input_tokens[None]) / sum(
        weights.values()
    )
    targets = {
        source: weight * tokens_per_weight for source, weight in weights.items()
    } | {None: input_tokens[None]}
    assert len(targets) == 1603 and weighted_tokens == pytest.approx(targets, rel=0.01)
    assert dict(
        mixture.sources.select("source", "expected").collect()
    ) == pytest.approx(weighted_tokens)


def skewed_document(n):
    """Build one of 10,000 equal-length documents: 1/3 come from ``hot``, one from ``tiny``; ten have topic ``rare``."""
    topic = "rare" if n % 1000 == 7 else "news" if n % 4 else "code"
    source = "tiny" if n == 1 else f"site {n % 19}" if n % 3 else "hot"
    return n, generate_text(n, 40, SYLLABLES.get(topic, ["zu", "qi"])), source, topic


@pytest.fixture(scope="module")
def skewed(spark):
    return make_df(spark, map(skewed_document, range(10_000)), DOC_SCHEMA)


def test_tiny_source_and_rare_domain_meet_targets_under_skew(skewed):
    mixture = jobs.balance_documents(skewed, skewed.select("doc_id"), "topic")
    rates = mixture.rates.join(skewed.select("doc_id", "topic"), "doc_id").toPandas()
    for column in ("source", "topic"):
        weights = rates.groupby(column).n_tokens.sum() ** 0.5
        actual_shares = (rates.rate * rates.n_tokens).groupby(
            rates[column]
        ).sum() / rates.n_tokens.sum()
        assert actual_shares.to_dict() == pytest.approx(
            (weights / weights.sum()).to_dict(), rel=0.01
        )
    assert draw_mixture(skewed, mixture).where("source = 'tiny'").count() in (24, 25)
    assert not mixture.unmet_domains and mixture.unmet_sources.isEmpty()


def test_reports_targets_unmet_due_to_max_rate(skewed, caplog):
    mixture = fit_mixture(
        skewed, train_domain_model(skewed, "topic"), max_rate=8, tolerance=0.05
    )
    assert mixture.unmet_domains == ["rare"] and "miss their targets" in caplog.text
    assert [
        (row.source, row.expected / row.present)
        for row in mixture.unmet_sources.collect()
    ] == [("tiny", 8)]


def test_small_source_converges_when_another_target_is_infeasible(spark):
    rows = [
        (n, generate_text(n, 200, SYLLABLES["news"]), "web", "news") for n in range(100)
    ]
    rows += [(100, "ta ri", "tiny", "news"), (101, "ta ri", "starved", "news")]
    weights = {"web": 10_000, "starved": 9_994, "tiny": 10}
    empty_model = train_domain_model(make_df(spark, [], DOC_SCHEMA), "topic")
    mixture = fit_mixture(
        make_df(spark, rows, DOC_SCHEMA), empty_model, {}, weights, max_rate=8
    )
    assert mixture.sources.where("source = 'tiny'").first().expected == pytest.approx(
        10, abs=0.002
    )


@pytest.mark.parametrize("max_rate", [8, None])
def test_edge_case_rows(spark, model, no_broadcasts, max_rate):
    rows = [
        *map(document, range(30)),
        document(1),
        (None, "if do", "web", None),
        (1, "ta\x0bri\t el ", None, "news"),
    ]
    rows += [
        (40, None, None, "code"),
        (41, " \n", "web", "code"),
        (42, "unknown words", "rare", None),
    ]
    rows += [(43, generate_text(0, 50_000, SYLLABLES["news"]), "web", "news")]
    edge_case_df = with_conflicting_columns(make_df(spark, rows, DOC_SCHEMA))
    assert train_domain_model(edge_case_df, "topic").domains == ["code", "news"]
    mixture = fit_mixture(edge_case_df, model, max_rate=max_rate, max_steps=3)
    rates = mixture.rates.collect()
    expected_counts = Counter(
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, text, source, _ in rows
    )
    assert {
        (row.doc_id, row.source, row.n_tokens): row.n_rows for row in rates
    } == expected_counts
    for row in rates:
        assert (
            0 <= row.rate <= (max_rate or np.inf) and abs(row.n_copies - row.rate) < 1
        )
        assert row.doc_id not in (40, 41) or row.posteriors == pytest.approx(
            [0.25, 0.75]
        )
    sampled_rows = draw_mixture(edge_case_df, mixture).collect()
    assert_conflicting_columns_preserved(sampled_rows)
    assert len(sampled_rows) == sum(row.n_rows * row.n_copies for row in rates)


def test_empty_tables(docs, model):
    assert (
        draw_mixture(docs.limit(0), fit_mixture(docs.limit(0), model)).collect() == []
    )
    mixture = fit_mixture(docs, train_domain_model(docs.limit(0), "topic"), exponent=0)
    expected = dict(mixture.sources.select("source", "expected").collect())
    assert expected["books"] == pytest.approx(expected["web"], rel=0.01)


def test_rejects_too_many_domains(docs):
    with pytest.raises(ValueError, match=str(domains.MAX_DOMAINS)):
        train_domain_model(docs, "doc_id")


def test_classifier_uses_no_python_udfs(docs, model):
    assert not any(
        keyword in get_physical_plan(predict_domains(docs, model))
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_job_classifies_and_rebalances_languages(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    rows = jobs.plan_mixture(spark, data_dir).collect()
    assert len(rows) == len(true_labels)
    assert sum(
        max(row.posteriors, key=row.posteriors.get) == true_labels[row.doc_id]
        for row in rows
    ) >= 0.98 * len(rows)
    tokens = np.array(
        [
            [
                row.n_tokens * posterior
                for _, posterior in sorted(row.posteriors.items())
            ]
            for row in rows
        ]
    )
    weights = np.sqrt(tokens.sum(axis=0))
    assert [row.rate for row in rows] @ tokens / tokens.sum() == pytest.approx(
        weights / weights.sum(), abs=0.002
    )
