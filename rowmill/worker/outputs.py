"""Readers for the outputs of journaled runs. Files are listed and read on executors to scale to many outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, split_fields_by_column
from rowmill.sources.drafts import read_models
from rowmill.sources.line_ranges import list_files, read_line_ranges
from rowmill.sources.uploads import DATA, MODEL

# Per model kind: the array column holding its parts, and SQL expressions for the name and values of part p at index i.
_WEIGHTS_PART_SPEC = "vectors", "string(i + 1)", "p"
_MODEL_PART_SPECS = {
    "kmeans": ("vectors", "string(i)", "p"),
    "logistic-regression": _WEIGHTS_PART_SPEC,
    "svm": _WEIGHTS_PART_SPEC,
    "decision-tree": (
        "nodes",
        "string(p.node_id)",
        "nvl2(p.feature, array(p.feature, p.threshold), array(p.prediction))",
    ),
    "naive-bayes": (
        "vectors",
        "coalesce(labels[i], string(i))",
        "array_prepend(p, priors[i])",
    ),
    "fpgrowth": (
        "itemsets",
        "array_join(sort_array(p.members), ',')",
        "array(double(p.freq))",
    ),
    "word2vec": ("vectors", "words[i]", "p"),
}


def read_output_lines(runs: DataFrame) -> DataFrame:
    """Read each ``line`` of each output dataset, with its ``task_id``, ``owner_id`` and journal metadata."""
    ranges = read_line_ranges(_list_output_files(runs, DATA), "UTF-8")
    text = F.col("content").cast("string")
    text = F.when(
        (F.col("block") == 0) & text.startswith("\ufeff"), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.split(F.left(text, F.length(text) - 1), "\n", -1)
    return ranges.withColumn("line", F.explode(lines)).drop("content")


def read_output_rows(runs: DataFrame) -> DataFrame:
    """Return ``(owner_id, path, fields)`` for each row written to a data sink."""
    fields = F.when(
        F.col("separator").isNotNull(), split_fields_by_column("line", "separator")
    )
    fields = fields.when(F.col("has_lists"), F.from_json("line", "array<string>"))
    return read_output_lines(runs).select(
        "owner_id", "path", F.coalesce(fields, F.array("line")).alias(FIELDS)
    )


def read_saved_model_parts(runs: DataFrame) -> DataFrame:
    """Return ``(task_id, path, part, kind, numbers)`` per centroid, class, node, itemset or word of each saved model."""
    cases = (
        f"WHEN '{kind}' THEN transform({parts_column}, (p, i) -> struct({name_expr} AS part, {numbers_expr} AS numbers))"
        for kind, (parts_column, name_expr, numbers_expr) in _MODEL_PART_SPECS.items()
    )
    models = read_models(_list_output_files(runs, MODEL), "task_id BIGINT, path STRING")
    parts = models.selectExpr(
        "task_id", "path", "kind", f"inline(CASE kind {' '.join(cases)} END)"
    )
    return parts.select("task_id", "path", "part", "kind", "numbers")


def _list_output_files(runs: DataFrame, area: str) -> DataFrame:
    outputs = runs.select("task_id", "owner_id", F.inline("outputs")).filter(
        F.col("area") == area
    )
    return list_files(outputs.withColumnRenamed("location", "folder"))
