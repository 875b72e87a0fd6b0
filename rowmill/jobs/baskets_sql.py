"""DuckDB reference queries for the jobs in :mod:`rowmill.jobs.baskets`."""

from rowmill.jobs.inputs_sql import BASKET_ITEMS, RECORDS


def _itemset_ctes(items_sql: str) -> str:
    """Build the ``items``, ``total`` and ``itemsets`` CTEs, extending frequent itemsets recursively in item order."""
    return f"""
WITH RECURSIVE items AS MATERIALIZED {items_sql},
total AS (SELECT count(DISTINCT line_id) AS n FROM items),
holders AS (
    SELECT line_id, [item] AS members FROM items
    QUALIFY count(*) OVER (PARTITION BY item) * 128 >= (SELECT n FROM total)
    UNION ALL
    SELECT line_id, list_append(members, item) FROM holders JOIN items USING (line_id) WHERE item > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, item) * 128 >= (SELECT n FROM total)
),
itemsets AS MATERIALIZED (SELECT members, count(*) AS freq FROM holders GROUP BY members)"""


def _format_itemsets_sql(separator: str) -> str:
    itemset = f"array_to_string(members, '{separator}')"
    return (
        f"SELECT {itemset} AS itemset, len(members)::INT AS n_items, freq FROM itemsets"
    )


_RULE_CTES = """,
rules AS (
    SELECT part.members AS antecedent, consequent, whole.freq, whole.freq / part.freq AS confidence
    FROM (SELECT *, unnest(members) AS consequent FROM itemsets) whole
    JOIN itemsets part ON part.members = list_filter(whole.members, lambda member: member <> consequent)
    WHERE whole.freq * 5 >= part.freq * 4
),
baskets AS (SELECT line_id, list(item) AS held FROM items GROUP BY line_id),
suggested AS (
    SELECT line_id, consequent AS item, max(confidence) AS confidence
    FROM baskets JOIN rules ON list_has_all(held, antecedent) AND NOT list_contains(held, consequent)
    GROUP BY line_id, consequent
)"""

_RECORD_VALUES = f"""(
    SELECT line_id, unnest(list_transform([2, 3, 4, 5], lambda pos: pos || '=' || fields[pos + 1])) AS item
    FROM {RECORDS} WHERE len(fields) >= 6
)"""

FREQUENT_ITEMSETS_SQL = f"{_itemset_ctes(BASKET_ITEMS)} {_format_itemsets_sql(',')}"

FREQUENT_RECORD_VALUES_SQL = (
    f"{_itemset_ctes(_RECORD_VALUES)} {_format_itemsets_sql('|')}"
)

ASSOCIATION_RULES_SQL = f"""{_itemset_ctes(BASKET_ITEMS)}{_RULE_CTES}
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, confidence,
       confidence / (single.freq / n) AS lift, rules.freq / n AS support
FROM rules JOIN itemsets single ON single.members = [consequent], total
"""

MINED_SUGGESTIONS_SQL = (
    f"{_itemset_ctes(BASKET_ITEMS)}{_RULE_CTES} SELECT * FROM suggested"
)

SAVED_SUGGESTIONS_SQL = f"""
WITH items AS {BASKET_ITEMS},
itemsets AS (
    SELECT list_sort(entry.members) AS members, entry.freq AS freq
    FROM (SELECT unnest(itemsets) AS entry FROM saved_models WHERE path = 'bundles')
){_RULE_CTES}
SELECT line_id, coalesce(string_agg(item, ',' ORDER BY item), '') AS suggestions
FROM baskets LEFT JOIN suggested USING (line_id) GROUP BY line_id
"""
