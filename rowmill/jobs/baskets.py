"""Market basket analysis jobs: frequent itemsets, association rules and item suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.fields import FIELDS, get_field
from rowmill.jobs import inputs
from rowmill.jobs.inputs import RecordField
from rowmill.models.base import predict
from rowmill.models.itemsets import MIN_CONFIDENCE, ItemsetModel, train_itemsets
from rowmill.operators.sampling import DEFAULT_SEED, sample
from rowmill.sources.scratch import resolve_output_path
from rowmill.sources.tables import write_table

MIN_SUPPORT = 1 / 128
CATEGORY_FIELDS = (
    RecordField.DEVICE,
    RecordField.SITE,
    RecordField.ACTION,
    RecordField.STATE,
)


def train_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine and save all frequent itemsets, and return each with the number of baskets that contain it."""
    output = resolve_output_path(spark, output, "itemsets")
    model = train_itemsets(inputs.load_baskets(spark, data_dir, source), min_support)
    return _format_itemsets(inputs.save_and_reload(spark, model, output), ",")


def association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules and return them with their confidence, lift and support."""
    rules = train_itemsets(
        inputs.load_baskets(spark, data_dir, source), min_support
    ).rules(min_confidence)
    return rules.withColumn("antecedent", F.array_join("antecedent", ","))


def suggest_basket_items(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules from the baskets and write suggested additional items for each basket."""
    output = resolve_output_path(spark, output, "suggestions")
    baskets = inputs.load_baskets(spark, data_dir, source)
    return write_table(
        train_itemsets(baskets, min_support).suggestions(
            baskets, ["line_id"], min_confidence
        ),
        output,
    )


def score_baskets_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "bundles",
    output: str | None = None,
) -> DataFrame:
    """Score every basket with a saved itemset model and write the suggested items."""
    output = resolve_output_path(spark, output, "suggestions")
    itemset_model = inputs.load_saved_model(spark, data_dir, model, "fpgrowth")
    scored_df = predict(
        itemset_model, inputs.load_baskets(spark, data_dir, source), ["line_id"]
    )
    return write_table(
        scored_df.select(
            "line_id", F.array_join("prediction", ",").alias("suggestions")
        ),
        output,
    )


def record_value_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine frequent itemsets of record device, site, action and state, formatting items as ``position=value``."""
    records = inputs.load_records(spark, data_dir, source).filter(
        F.size(FIELDS) > int(max(CATEGORY_FIELDS))
    )
    items = F.array(
        *(
            F.concat(F.lit(f"{position}="), get_field(position))
            for position in CATEGORY_FIELDS
        )
    )
    return _format_itemsets(
        train_itemsets(records.select(items.alias("items")), min_support), "|"
    )


def sampled_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
    min_support: float = 1 / 32,
) -> DataFrame:
    """Estimate the frequent itemsets and their support from a random sample of the baskets."""
    sampled_df = sample(
        inputs.load_baskets(spark, data_dir, source), fraction, seed, row_id="line_id"
    )
    model = train_itemsets(sampled_df, min_support)
    itemsets = _format_itemsets(model, ",").withColumn(
        "n_sampled", F.lit(model.n_baskets).cast("bigint")
    )
    return itemsets.selectExpr("itemset", "freq / n_sampled AS support", "n_sampled")


def _format_itemsets(model: ItemsetModel, separator: str) -> DataFrame:
    itemset = F.array_join("members", separator)
    return model.itemsets.select(
        itemset.alias("itemset"), F.size("members").alias("n_items"), "freq"
    )
