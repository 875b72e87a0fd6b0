"""Vectorized matching of association rules against batches of baskets, for rule sets small enough to broadcast."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate number of (basket, rule) pairs held in memory at a time.
TRIALS_AT_ONCE = 250_000


def make_suggestion_function(rules_df: DataFrame) -> Callable[[str], Column]:
    """Build a UDF that maps a basket to each new ``item`` implied by the rules, with its maximum ``confidence``.

    A rule in ``rules_df`` implies its ``consequent`` when the basket contains its ``item`` and all of its ``others``.
    Suggestions are sorted in code point order. A null basket gets no suggestions.
    """
    broadcast_index = rules_df.sparkSession.sparkContext.broadcast(
        _build_index(rules_df.toArrow())
    )

    @F.arrow_udf("ARRAY<STRUCT<item: STRING, confidence: DOUBLE>>")
    def suggest(baskets: pa.Array) -> pa.Array:
        vocabulary = broadcast_index.value["vocabulary"]
        cells, confidences = _max_confidence_per_cell(
            *map(np.concatenate, zip(*_apply_rules(baskets, broadcast_index.value)))
        )
        offsets = np.searchsorted(
            cells, np.arange(len(baskets) + 1) * len(vocabulary)
        ).astype(np.int32)
        fields = [vocabulary.take(cells % len(vocabulary)), confidences]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["item", "confidence"])
        )

    return suggest.asNondeterministic()


def _build_index(rules: pa.Table) -> dict:
    """Index the rules by ``item``, dictionary-encoding all items against a sorted vocabulary."""
    rules = rules.sort_by("item")
    items, others, consequents = (
        rules[name].combine_chunks() for name in ("item", "others", "consequent")
    )
    vocabulary = (
        pa.concat_arrays([items, others.flatten(), consequents]).unique().sort()
    )

    def encode(names: pa.Array) -> np.ndarray:
        return pc.index_in(names, vocabulary).to_numpy()

    # Pad shorter antecedents with the rule's key item, which every candidate basket is known to contain.
    lengths = others.value_lengths().to_numpy()
    conditions = np.repeat(encode(items)[:, None], lengths.max(initial=0), axis=1)
    conditions[np.arange(conditions.shape[1]) < lengths[:, None]] = encode(
        others.flatten()
    )
    return {
        "vocabulary": vocabulary,
        "first_rules": np.searchsorted(encode(items), np.arange(len(vocabulary) + 1)),
        "conditions": conditions.T.copy(),
        "consequents": encode(consequents),
        "confidences": rules["confidence"].to_numpy(),
    }


def _apply_rules(
    baskets: pa.Array, index: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield implied items missing from each basket, as flat indices into a basket-item matrix, with confidences."""
    vocab_size = len(index["vocabulary"])
    rule_offsets = index["first_rules"]
    vocab_indices = pc.index_in(baskets.flatten(), index["vocabulary"])
    basket_ids = (
        pc.list_parent_indices(baskets).filter(vocab_indices.is_valid()).to_numpy()
    )
    basket_cells = np.sort(
        basket_ids * vocab_size + vocab_indices.drop_null().to_numpy()
    )
    item_ids = basket_cells % vocab_size
    n_rules = rule_offsets[item_ids + 1] - rule_offsets[item_ids]

    def is_in_basket(cells: np.ndarray) -> np.ndarray:
        return basket_cells.take(basket_cells.searchsorted(cells), mode="clip") == cells

    for chunk in np.split(
        np.arange(len(basket_cells)),
        np.flatnonzero(np.diff(n_rules.cumsum() // TRIALS_AT_ONCE)) + 1,
    ):
        counts = n_rules[chunk]
        row_offsets = np.repeat(basket_cells[chunk] - item_ids[chunk], counts)
        rule_ids = np.repeat(
            rule_offsets[item_ids[chunk] + 1] - counts.cumsum(), counts
        ) + np.arange(len(row_offsets))
        for condition in index["conditions"]:
            is_match = is_in_basket(row_offsets + condition[rule_ids])
            row_offsets = row_offsets[is_match]
            rule_ids = rule_ids[is_match]
        consequent_cells = row_offsets + index["consequents"][rule_ids]
        is_new = ~is_in_basket(consequent_cells)
        yield _max_confidence_per_cell(
            consequent_cells[is_new], index["confidences"][rule_ids[is_new]]
        )


def _max_confidence_per_cell(
    cells: np.ndarray, confidences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    max_confidences = np.zeros(len(unique_cells))
    np.maximum.at(max_confidences, inverse, confidences)
    return unique_cells, max_confidences
