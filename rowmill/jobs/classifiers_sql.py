"""DuckDB reference queries for the naive Bayes jobs. The other classifiers have no closed-form solution."""

from rowmill.jobs.inputs_sql import LABELLED_COUNTS


def _naive_bayes_ctes(smoothing: float) -> str:
    """Build the ``model`` and ``predictions`` CTEs, which train naive Bayes on all count rows and score them."""
    return f"""
WITH examples AS MATERIALIZED {LABELLED_COUNTS},
priors AS (
    SELECT label, ln((count(*) + {smoothing}) / sum(count(*) + {smoothing}) OVER ()) AS log_prior
    FROM examples GROUP BY label
),
sums AS (
    SELECT label, feature, sum(value) + {smoothing}::DOUBLE AS total
    FROM (SELECT label, (generate_subscripts(features, 1) - 1)::INT AS feature, unnest(features) AS value FROM examples)
    GROUP BY label, feature
),
model AS (
    SELECT label, feature, log_prior, ln(total / fsum(total) OVER (PARTITION BY label)) AS log_likelihood
    FROM sums JOIN priors USING (label)
),
classes AS (SELECT label AS class, log_prior, list(log_likelihood ORDER BY feature) AS weights FROM model GROUP BY ALL),
predictions AS (
    SELECT line_id, label,
           first(class ORDER BY log_prior + list_dot_product(features::DOUBLE[], weights) DESC, class) AS prediction
    FROM examples, classes GROUP BY line_id, label
)"""


NAIVE_BAYES_PARAMETERS_SQL = f"{_naive_bayes_ctes(1.0)} SELECT * FROM model"

NAIVE_BAYES_PREDICTIONS_SQL = f"{_naive_bayes_ctes(1.0)} SELECT * FROM predictions"

NAIVE_BAYES_CONFUSION_SQL = f"""{_naive_bayes_ctes(0.5)}
SELECT label, prediction, count(*) AS n_rows FROM predictions GROUP BY label, prediction
"""
