"""Validation of the paths in stored flows, against each other and against their owners' uploads."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.columns import with_column_evaluated_once
from rowmill.operators.lookup import lookup_join, materialize_with_size
from rowmill.plans.audit import steps_of_types, text_parameter
from rowmill.plans.node_types import NODE_TYPES
from rowmill.sources.scratch import materialize

SOURCES = [name for name, node_type in NODE_TYPES.items() if not node_type.takes]
SINKS = [name for name, node_type in NODE_TYPES.items() if not node_type.gives]


def audit_output_paths(tasks_df: DataFrame) -> DataFrame:
    """Return each sink with its ``full_path`` and a ``verdict``: no_path, escapes, taken or free.

    A path is ``free`` for the first sink that uses it, ordered by task and step. That sink is found by partial
    aggregation and joined back on its own unique key, so a path shared by many tasks causes no skew.
    """
    sinks_df = resolve_step_paths(tasks_df, SINKS)
    first_sink = F.min(F.struct("task_id", "step")).alias("sink")
    first_sinks_df = (
        sinks_df.filter("objection IS NULL").groupBy("full_path").agg(first_sink)
    )
    first_sinks_df = first_sinks_df.select("sink.*", F.lit("free").alias("grant")).hint(
        "merge"
    )
    verdict = F.coalesce("objection", "grant", F.lit("taken")).alias("verdict")
    return sinks_df.join(first_sinks_df, ["task_id", "step"], "left").select(
        "task_id", "step", "full_path", verdict
    )


def audit_source_paths(tasks_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Return each source with its ``full_path`` and a ``verdict``: no_path, escapes, uploaded, written or absent.

    ``uploads_df`` has columns ``(owner_id, area, path)``. A path is ``written`` if a task with a lower ID has a sink
    for it; ``written_by`` is then the first such task. Uploads and sinks are aggregated to one row per path before
    they are joined to the sources, and the join handles skew from frequently read paths.
    """
    steps_df = resolve_step_paths(tasks_df, SOURCES + SINKS)
    sinks_df = steps_df.filter(
        F.col("node_type").isin(SINKS) & F.col("objection").isNull()
    ).select("full_path", "task_id")
    known_paths_df = (
        uploads_df.select(
            F.concat_ws("/", "owner_id", "area", "path").alias("full_path")
        )
        .unionByName(sinks_df, allowMissingColumns=True)
        .groupBy("full_path")
        .agg(
            F.bool_or(F.col("task_id").isNull()).alias("is_uploaded"),
            F.min("task_id").alias("first_writer"),
        )
    )
    sources_df = steps_df.filter(F.col("node_type").isin(SOURCES))
    known_paths_df, n_bytes = materialize_with_size(known_paths_df, "supplies")
    joined_df = lookup_join(
        sources_df,
        known_paths_df,
        ["full_path"],
        "left",
        spread_by=["task_id"],
        n_bytes=n_bytes,
    )
    origin = F.when(F.col("is_uploaded"), "uploaded").when(
        F.col("first_writer") < F.col("task_id"), "written"
    )
    audited_df = joined_df.withColumn(
        "verdict", F.coalesce("objection", origin, F.lit("absent"))
    )
    written_by = F.when(F.col("verdict") == "written", F.col("first_writer"))
    return audited_df.select(
        "task_id", "step", "full_path", "verdict", written_by.alias("written_by")
    )


def resolve_step_paths(tasks_df: DataFrame, type_names: Collection[str]) -> DataFrame:
    """Return matching steps with ``full_path`` and any error in ``objection``, materialized to parse each flow once."""
    steps_df = with_column_evaluated_once(
        steps_of_types(tasks_df, type_names), "path", text_parameter("path")
    )
    area = F.coalesce(
        *(
            F.when(F.col("node_type") == name, NODE_TYPES[name].area)
            for name in type_names
        )
    )
    has_path = F.coalesce("path", F.lit("")) != ""
    full_path = F.when(has_path, F.concat_ws("/", "owner_id", area, "path"))
    error = F.when(~has_path, "no_path").when(
        F.array_contains(F.split("path", "/"), ".."), "escapes"
    )
    paths_df = steps_df.select(
        "task_id",
        "step",
        "node_type",
        full_path.alias("full_path"),
        error.alias("objection"),
    )
    return materialize(paths_df, "named-paths")
