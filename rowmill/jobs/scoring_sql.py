"""DuckDB reference queries for the jobs in :mod:`rowmill.jobs.scoring`."""

from rowmill.jobs.inputs_sql import LABELLED_COUNTS, POINTS


def nearest_centre_sql(centres_expr: str) -> str:
    """Build SQL for the 0-based index of the centre nearest to ``features``. Ties resolve to the lowest index."""
    squared_diffs = (
        "list_transform(range(1, 9), lambda i: pow(features[i] - centre[i], 2))"
    )
    squared_distances = (
        f"list_transform({centres_expr}, lambda centre: list_sum({squared_diffs}))"
    )
    return (
        f"(list_position({squared_distances}, list_min({squared_distances})) - 1)::INT"
    )


def _margins_sql(model_name: str) -> str:
    return f"""(
    SELECT line_id, list_dot_product(features, vectors[1]) AS margin FROM {POINTS}, saved_models WHERE path = '{model_name}'
)"""


NEAREST_ZONE_SQL = f"""
SELECT line_id, {nearest_centre_sql("vectors")} AS cluster FROM {POINTS}, saved_models WHERE path = 'zones'
"""

RISK_SQL = f"""
SELECT line_id, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction FROM {_margins_sql("risk")}
"""

SCREEN_SQL = f"SELECT line_id, margin, (margin > 0)::INT AS prediction FROM {_margins_sql('screen')}"

GRADE_SQL = f"""
SELECT line_id, (list_position(scores, list_max(scores)) - 1)::INT AS prediction
FROM (
    SELECT line_id, [0::DOUBLE] || list_transform(vectors, lambda w: list_dot_product(features, w)) AS scores
    FROM {POINTS}, saved_models WHERE path = 'grades'
)
"""

TRIAGE_SQL = f"""
WITH RECURSIVE tree AS (SELECT unnest(nodes, recursive := true) FROM saved_models WHERE path = 'triage'),
walk AS (
    SELECT line_id, features, 1 AS node_id FROM {POINTS}
    UNION ALL
    SELECT line_id, features, 2 * node_id + (features[feature + 1] > threshold)::INT
    FROM walk JOIN tree USING (node_id) WHERE feature IS NOT NULL
)
SELECT line_id, prediction FROM walk JOIN tree USING (node_id) WHERE feature IS NULL
"""

TOPIC_SQL = f"""
SELECT line_id, (list_position(scores, list_max(scores)) - 1)::INT AS prediction
FROM (
    SELECT line_id, list_transform(vectors, lambda w, c: priors[c] + list_dot_product(features::DOUBLE[], w)) AS scores
    FROM {LABELLED_COUNTS}, saved_models WHERE path = 'topics'
)
"""

SIDE_BY_SIDE_SQL = f"""
SELECT line_id, zones.cluster AS zone, risks.prediction AS risk, screens.prediction AS screen,
       triages.prediction AS triage
FROM ({NEAREST_ZONE_SQL}) zones
JOIN ({RISK_SQL}) risks USING (line_id)
JOIN ({SCREEN_SQL}) screens USING (line_id)
JOIN ({TRIAGE_SQL}) triages USING (line_id)
"""
