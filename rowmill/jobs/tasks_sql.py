"""DuckDB reference queries for the validation jobs in :mod:`rowmill.jobs.tasks`.

DuckDB accepts trailing commas and NaN in JSON, so flows containing them are tested against Python's parser instead.
"""

from rowmill.sources.tables import SEPARATORS

_TRAINER_NODE_TYPES = "'kmeans', 'fpgrowth', 'logistic-regression', 'word2vec', 'decision-tree', 'svm', 'naive-bayes'"
_TRANSFORM_NODE_TYPES = "'map', 'filter', 'normalization', 'split-col', 'distinct-row', 'distinct-col', 'sort', 'sample', 'cache'"
_UPLOADED_FILES = " UNION ".join(
    f"SELECT owner_id || '/data/' || path FROM {table}" for table in SEPARATORS
)

_FLOW_CTES = f"""
WITH RECURSIVE live AS (SELECT task_id, owner_id FROM tasks WHERE is_deleted IS NOT TRUE),
all_sections AS (
    SELECT task_id, key AS section, value AS content, type
    FROM tasks, json_each(CASE WHEN json_valid(flow) THEN flow ELSE '{{}}' END)
    WHERE key IN ('all_nodes', 'nodes_details', 'all_lines')
    QUALIFY id = max(id) OVER (PARTITION BY task_id, key)
),
sections AS MATERIALIZED (
    SELECT task_id, section, content FROM all_sections WHERE type = 'OBJECT'
    QUALIFY count(*) OVER (PARTITION BY task_id) = 3
),
members AS MATERIALIZED (
    SELECT task_id, section, key, value AS content, type, id AS place FROM sections, json_each(content)
    QUALIFY id = max(id) OVER (PARTITION BY task_id, section, key)
),
nodes AS (
    SELECT task_id, key AS step, CASE WHEN type = 'VARCHAR' THEN content ->> '$' END AS node_type,
           CASE WHEN node_type IN ('data-instream', 'model-instream') THEN 0
                WHEN node_type IN ('data-outstream', 'model-outstream', {_TRAINER_NODE_TYPES}, {_TRANSFORM_NODE_TYPES}) THEN 1
                WHEN node_type = 'predict' THEN 2 END AS n_inputs
    FROM members WHERE section = 'all_nodes'
),
details AS (SELECT task_id, key AS step, content FROM members WHERE section = 'nodes_details'),
parameters AS (
    SELECT task_id, step, key AS parameter, CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text
    FROM details, json_each(content)
    QUALIFY id = max(id) OVER (PARTITION BY task_id, step, key)
),
lines AS (
    SELECT task_id, place, json_type(content, '$[*]') = ['VARCHAR', 'VARCHAR'] AS is_pair,
           CASE WHEN is_pair THEN content ->> 0 END AS out_port, CASE WHEN is_pair THEN content ->> 1 END AS in_port
    FROM members WHERE section = 'all_lines'
),
named_paths AS (
    SELECT task_id, step, n_inputs = 1 AS is_sink,
           owner_id || '/' || split_part(node_type, '-', 1) || '/' || nullif(text, '') AS full_path,
           CASE WHEN full_path IS NULL THEN 'no_path'
                WHEN list_contains(string_split(text, '/'), '..') THEN 'escapes' END AS objection
    FROM nodes JOIN live USING (task_id) LEFT JOIN (FROM parameters WHERE parameter = 'path') USING (task_id, step)
    WHERE regexp_full_match(node_type, '(data|model)-(in|out)stream')
)"""

FLOW_STEPS_SQL = f"""{_FLOW_CTES},
feeders AS (SELECT task_id AS fed_task, in_port, arg_max(out_port, place) AS out_port FROM lines GROUP BY ALL),
consumers AS (SELECT task_id AS feeding_task, out_port, count(*) AS n FROM lines GROUP BY ALL)
SELECT task_id, step, node_type, n_inputs, one.out_port AS from_in1, two.out_port AS from_in2,
       coalesce(n, 0)::INT AS n_consumers
FROM nodes
LEFT JOIN feeders one ON one.fed_task = task_id AND one.in_port = step || 'in1'
LEFT JOIN feeders two ON two.fed_task = task_id AND two.in_port = step || 'in2'
LEFT JOIN consumers ON feeding_task = task_id AND consumers.out_port = step || 'out1'
"""

FLOW_ERRORS_SQL = f"""{_FLOW_CTES},
outputs AS (
    SELECT task_id, step AS feeder, step || 'out1' AS out_port FROM nodes WHERE node_type NOT LIKE '%outstream'
),
inputs AS (SELECT task_id, step, step || 'in' || unnest(range(1, n_inputs + 1)) AS in_port FROM nodes),
wires AS MATERIALIZED (
    FROM lines LEFT JOIN outputs USING (task_id, out_port) LEFT JOIN inputs USING (task_id, in_port)
),
reached AS (
    SELECT task_id, feeder AS origin, step FROM wires
    UNION
    SELECT wires.task_id, origin, wires.step
    FROM reached JOIN wires ON wires.task_id = reached.task_id AND feeder = reached.step
),
faults (task_id, rank, fault) AS (
    SELECT task_id, 1, 'unreadable' FROM live ANTI JOIN sections USING (task_id)
    UNION SELECT task_id, 2, 'unknown_type' FROM nodes WHERE n_inputs IS NULL
    UNION SELECT task_id, 3, 'no_details' FROM nodes ANTI JOIN details USING (task_id, step)
    UNION SELECT task_id, 4, 'bad_line' FROM wires WHERE feeder IS NULL OR step IS NULL
    UNION SELECT task_id, 5, 'double_input' FROM wires GROUP BY task_id, in_port HAVING count(*) > 1
    UNION SELECT task_id, 6, 'open_input' FROM inputs ANTI JOIN lines USING (task_id, in_port)
    UNION SELECT task_id, 7, 'cycle' FROM reached WHERE origin = step
    UNION SELECT task_id, 8, 'unused_output' FROM outputs ANTI JOIN lines USING (task_id, out_port)
)
SELECT task_id, fault, CASE WHEN fault IS DISTINCT FROM 'unreadable' THEN coalesce(n, 0)::INT END AS n_steps
FROM live
LEFT JOIN (SELECT task_id, arg_min(fault, rank) AS fault FROM faults GROUP BY task_id) USING (task_id)
LEFT JOIN (SELECT task_id, count(*) AS n FROM nodes GROUP BY task_id) USING (task_id)
"""

PARAMETER_ERRORS_SQL = f"""{_FLOW_CTES},
rules (node_type, parameter, pattern, message) AS (
    VALUES ('data-instream', 'type', 'file|folder', 'Invalid data type!'),
           ('model-instream', 'type', concat_ws('|', {_TRAINER_NODE_TYPES}), 'Invalid model type!'),
           ('normalization', 'method', 'no|int|float', 'Invalid method!'),
           ('sort', 'columns', '[0-9]+', 'Invalid columns!')
)
SELECT task_id, step, message
FROM nodes JOIN live USING (task_id) JOIN rules USING (node_type) LEFT JOIN parameters USING (task_id, step, parameter)
WHERE regexp_full_match(text, pattern) IS NOT TRUE
"""

OUTPUT_PATH_CHECKS_SQL = f"""{_FLOW_CTES}
SELECT task_id, step, full_path,
       coalesce(objection, if(row_number() OVER by_age = 1, 'free', 'taken')) AS verdict
FROM named_paths WHERE is_sink
WINDOW by_age AS (PARTITION BY full_path ORDER BY task_id, step)
"""

SOURCE_RESOLUTION_SQL = f"""{_FLOW_CTES},
uploads (upload) AS (
    {_UPLOADED_FILES}
    UNION SELECT owner_id || '/data/' || folder FROM stored_files
    UNION SELECT owner_id || '/model/' || path FROM saved_models
),
writers AS (SELECT full_path, min(task_id) AS writer FROM named_paths WHERE is_sink GROUP BY full_path)
SELECT task_id, step, full_path,
       CASE WHEN objection IS NOT NULL THEN objection
            WHEN upload IS NOT NULL THEN 'uploaded'
            WHEN writer < task_id THEN 'written' ELSE 'absent' END AS verdict,
       CASE WHEN verdict = 'written' THEN writer END AS written_by
FROM named_paths LEFT JOIN writers USING (full_path) LEFT JOIN uploads ON upload = full_path WHERE NOT is_sink
"""
