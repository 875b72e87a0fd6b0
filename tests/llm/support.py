"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.literals import create_local_df

DOC_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id computed id_key text_key _piece doc twin spans node root first key check count stays smallest slot "
    "bucket word position copy shard offset digest payload original metadata odds lessons fingerprint n_rows rate"
).split()


def make_df(spark, rows, schema=DOC_SCHEMA, partitions=3):
    names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(names, row)) for row in rows], schema
    ).coalesce(partitions)


def with_conflicting_columns(df):
    """Add a string column for each conflicting name, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in (*CONFLICTING_COLUMNS, "a.b c")}
    )


def assert_conflicting_columns_preserved(rows):
    assert rows
    for row in rows:
        assert all(
            row[name] == f"my {name}" for name in (*CONFLICTING_COLUMNS, "a.b c")
        )


def generate_text(seed, n_words, syllables="ka lo mi ren tu so vi pa ne dor".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_connected_components(ids, has_edge):
    """Return the minimum id in each row's connected component, using breadth-first search over ``has_edge(i, j)``."""
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            component = [start]
            for i in component:
                component += [
                    j for j in range(len(ids)) if j not in component and has_edge(i, j)
                ]
            min_ids |= dict.fromkeys(
                component,
                min((ids[i] for i in component if ids[i] is not None), default=None),
            )
    return [min_ids[i] for i in range(len(ids))]
