"""Frequent itemsets, association rules and rule-based item suggestions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowmill.models.base import Model, require_row_key
from rowmill.models.mining import mine_itemsets
from rowmill.models.rule_index import make_suggestion_function
from rowmill.operators.columns import with_column_evaluated_once
from rowmill.operators.lookup import lookup_join, materialize_with_size
from rowmill.session import get_broadcast_limit

MIN_CONFIDENCE = 0.8

# The item a rule implies for a basket containing the rule's index item. The cheap first check rejects most rules.
_IMPLIED_ITEM_SQL = """CASE
    WHEN NOT array_contains(items, get(others, 0)) OR array_contains(items, consequent) THEN NULL
    WHEN size(others) < 2 OR size(array_except(others, items)) = 0 THEN consequent
END"""


@dataclass(frozen=True)
class ItemsetModel(Model):
    """A model backed by a DataFrame of frequent itemsets ``(members, freq)`` that stays distributed at any size.

    For each basket of ``items``, it predicts the sorted list of additional items suggested by its association rules.
    Baskets are not shuffled if the rules are small enough to broadcast.
    """

    itemsets: DataFrame
    n_baskets: int | None = None

    kind = "fpgrowth"
    reads = "items"

    def rules(self, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
        """Return rules from an ``antecedent`` itemset to one ``consequent`` item, with confidence, lift and support.

        Lift and support are null if the model does not record how many baskets it was mined from.
        """
        n_baskets = F.lit(self.n_baskets).cast("bigint")
        rules_df = self._confident_rules(min_confidence).withColumnRenamed(
            "consequent", "item"
        )
        return lookup_join(
            rules_df, self._item_counts(), ["item"], spread_by=["antecedent"]
        ).select(
            "antecedent",
            F.col("item").alias("consequent"),
            "confidence",
            (F.col("confidence") / (F.col("item_freq") / n_baskets)).alias("lift"),
            (F.col("freq") / n_baskets).alias("support"),
        )

    def suggestions(
        self,
        baskets_df: DataFrame,
        keep_cols: Sequence[str],
        min_confidence: float = MIN_CONFIDENCE,
    ) -> DataFrame:
        """Return one row per basket and suggested ``item`` not already in it, with the highest rule ``confidence``."""
        keep_cols, (rule_index_df, n_bytes) = require_row_key(
            keep_cols
        ), self._filed_rules(min_confidence)
        if n_bytes <= get_broadcast_limit(baskets_df.sparkSession):
            suggestions_df = baskets_df.select(
                *keep_cols,
                make_suggestion_function(rule_index_df)("items").alias("_suggested"),
            )
            return suggestions_df.select(*keep_cols, F.inline("_suggested"))
        matched_df = _evaluate_rules(
            baskets_df, keep_cols, rule_index_df, n_bytes
        ).filter("implied IS NOT NULL")
        return matched_df.groupBy(*keep_cols, F.col("implied").alias("item")).agg(
            F.max("confidence").alias("confidence")
        )

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        keep_cols, (rule_index_df, n_bytes) = require_row_key(
            keep_cols
        ), self._filed_rules(MIN_CONFIDENCE)
        if n_bytes <= get_broadcast_limit(df.sparkSession):
            return df.select(
                *keep_cols,
                make_suggestion_function(rule_index_df)("items")["item"].alias(
                    "prediction"
                ),
            )
        # Keep the rows for each basket's first item so that baskets with no matching rule are not dropped.
        evaluated_df = _evaluate_rules(df, keep_cols, rule_index_df, n_bytes).filter(
            "implied IS NOT NULL OR coalesce(pos, 0) = 0"
        )
        return evaluated_df.groupBy(*keep_cols).agg(
            F.sort_array(F.collect_set("implied")).alias("prediction")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        n_baskets = F.lit(self.n_baskets).cast("bigint")
        return self.itemsets.select(
            F.array(F.struct("members", "freq")).alias("itemsets"),
            n_baskets.alias("n_rows"),
        )

    @classmethod
    def from_table(cls, model_df: DataFrame, first_row: Row) -> Self:
        return cls(
            model_df.select(F.inline("itemsets")).withColumn(
                "members", F.sort_array("members")
            ),
            first_row.n_rows,
        )

    def _item_counts(self) -> DataFrame:
        singletons_df = self.itemsets.filter(F.size("members") == 1)
        return singletons_df.select(
            F.get("members", 0).alias("item"), F.col("freq").alias("item_freq")
        )

    def _confident_rules(self, min_confidence: float) -> DataFrame:
        candidates_df = (
            self.itemsets.filter(F.size("members") > 1)
            .select("members", "freq", F.explode("members").alias("consequent"))
            .select(
                F.array_remove("members", F.col("consequent")).alias("antecedent"),
                "consequent",
                "freq",
            )
        )
        return (
            candidates_df.join(
                self.itemsets.toDF("antecedent", "antecedent_freq"), "antecedent"
            )
            .withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
            .filter(F.col("confidence") >= min_confidence)
        )

    def _filed_rules(self, min_confidence: float) -> tuple[DataFrame, int]:
        """Materialize the rule index and return it with its size in bytes.

        Each antecedent is split into its least frequent ``item``, the index key, and the ``others``. A basket therefore
        joins to each rule at most once, and a very common item matches only the few rules that need no rarer item.
        """
        rules_df = self._confident_rules(min_confidence).withColumn(
            "item", F.explode("antecedent")
        )
        rule_index_df = (
            lookup_join(
                rules_df, self._item_counts(), ["item"], spread_by=["antecedent"]
            )
            .groupBy("antecedent", "consequent", "confidence")
            .agg(F.min(F.struct("item_freq", "item"))["item"].alias("item"))
            .select(
                "item",
                F.array_remove("antecedent", F.col("item")).alias("others"),
                "consequent",
                "confidence",
            )
        )
        return materialize_with_size(rule_index_df, "rules")


def _evaluate_rules(
    baskets_df: DataFrame,
    keep_cols: Sequence[str],
    rule_index_df: DataFrame,
    n_bytes: int,
) -> DataFrame:
    """Join baskets to the rule index by item and add the ``implied`` item for each matching rule."""
    # Remove nulls: if the array has one, array_contains returns null instead of false for a missing item.
    baskets_df = baskets_df.select(
        *keep_cols,
        F.array_except("items", F.array(F.lit(None).cast("string"))).alias("items"),
    )
    exploded_df = baskets_df.select(
        *keep_cols, "items", F.posexplode_outer("items").alias("pos", "item")
    )
    candidates_df = lookup_join(
        exploded_df,
        rule_index_df,
        ["item"],
        "left",
        spread_by=keep_cols,
        n_bytes=n_bytes,
    )
    return with_column_evaluated_once(
        candidates_df, "implied", F.expr(_IMPLIED_ITEM_SQL)
    )


def train_itemsets(baskets_df: DataFrame, min_support: float) -> ItemsetModel:
    """Mine all itemsets that occur in at least a ``min_support`` fraction of the non-empty ``items`` baskets."""
    if not 0 <= min_support <= 1:
        raise ValueError(
            f"the minimum support must lie between 0 and 1, not {min_support!r}"
        )
    deduplicated_df = baskets_df.filter(F.size("items") > 0).select(
        F.array_distinct("items").alias("items")
    )
    return ItemsetModel(*mine_itemsets(deduplicated_df, min_support))
