"""DuckDB reference query for the only deterministic job in :mod:`rowmill.jobs.clustering`."""

from rowmill.jobs.inputs_sql import POINTS
from rowmill.jobs.scoring_sql import nearest_centre_sql

_CENTROID_EXPR = f"[{', '.join(f'avg(features[{i}])' for i in range(1, 9))}]"

_ITERATION_CTES = ",".join(
    f"""
clusters_{i} AS MATERIALIZED (
    SELECT cluster, centre, coalesce(n_points, 0) AS n_points, coalesce(mean, centre) AS moved
    FROM (SELECT (generate_subscripts(vectors, 1) - 1)::INT AS cluster, unnest(vectors) AS centre FROM centres_{i})
    LEFT JOIN (
        SELECT cluster, count(*) AS n_points, {_CENTROID_EXPR} AS mean
        FROM (SELECT features, {nearest_centre_sql("vectors")} AS cluster FROM points, centres_{i}) GROUP BY cluster
    ) USING (cluster)
),
centres_{i + 1} AS MATERIALIZED (SELECT list(moved ORDER BY cluster) AS vectors FROM clusters_{i})"""
    for i in range(11)
)

REFINED_ZONES_SQL = f"""
WITH points AS MATERIALIZED {POINTS},
centres_0 AS (SELECT vectors FROM saved_models WHERE path = 'zones'),{_ITERATION_CTES}
SELECT cluster, (generate_subscripts(centre, 1) - 1)::INT AS feature, unnest(centre) AS coordinate, n_points
FROM clusters_10
"""
