"""Resample a corpus to target domain and source weights, using soft domain membership.

Each document gets a sampling rate, its expected number of copies. It contributes rate * tokens to its source and
rate * tokens * posterior to each domain. Starting from rates of 1, projected gradient descent minimises the squared
errors between these totals and their targets, each normalised by the original total. Each step is one aggregation over
a narrow table. Source cardinality is unbounded, so source totals stay in a DataFrame, and little more than one value
per domain is collected to the driver. No Python runs on the executors.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.llm.domains import DomainModel, membership_keys, predict_domains
from rowmill.llm.frames import join_lookup, unpack
from rowmill.operators.columns import with_column_evaluated_once
from rowmill.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join, measure_bytes
from rowmill.sources.scratch import Workspace, materialize

_TOKEN_METRICS = ("present", "target", "expected")

# Domains and sources each add at most 1 to the maximum curvature, so any step size below 1 reduces the loss.
_STEP_SIZE = 2 / 3
_STEPS_PER_CHECKPOINT = 12

# Size of a source row excluding its name: two totals plus one update per step since the last checkpoint.
_SOURCE_ROW_BYTES = ROW_OVERHEAD_BYTES + 16 + 8 * (2 + _STEPS_PER_CHECKPOINT)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with ``present``, ``target`` and ``expected`` token counts per domain and source.

    ``rates`` has the columns of :func:`predict_domains`, ``rate``, and ``n_copies``, the stochastically rounded rate.
    In ``sources``, a null ``source`` aggregates all sources without a target of their own.
    ``unmet_domains`` and ``unmet_sources`` list those that missed their target by more than the tolerance.
    """

    rates: DataFrame
    domains: dict[str, dict[str, float]]
    sources: DataFrame
    n_steps: int
    unmet_domains: list[str]
    unmet_sources: DataFrame


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str, float] | None = None,
    *,
    exponent: float = 0.5,
    scale: float = 1.0,
    max_rate: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> Mixture:
    """Fit non-negative sampling rates, capped at ``max_rate`` if set, for rows of ``doc_id``, ``source`` and ``text``.

    Domains or sources listed in a weight mapping split their combined token count by those weights; the rest keep
    their counts. Without a mapping, each is weighted by its original token count raised to ``exponent``. All targets
    are then multiplied by ``scale``. Fitting stops when every total is within ``tolerance`` of its target, relative to
    its original token count, or has plateaued. Targets left unmet because of conflicts, ``max_rate`` or ``max_steps``
    are listed in the result, and a warning is logged.

    Domains and sources with no tokens are ignored. A null or blank text has no tokens and gets the rate of a document
    from the same source whose posteriors equal the priors. Null sources have no target of their own. Duplicate rows
    are all counted and get the same rate and copy count. Null IDs are allowed, an empty table produces no rates, and
    extra columns are ignored.
    """
    weights = [*(domain_weights or {}).values(), *(source_weights or {}).values()]
    if not all(0 <= value < math.inf for value in (*weights, scale, max_rate or 0)):
        raise ValueError("weights, scale and max_rate must be finite and not negative")
    n_domains = len(model.domains)
    keys = list(membership_keys())
    domain_sums = [F.sum(f"in_{i}") for i in range(n_domains)]
    source_error = (F.col("expected") - F.col("target")) / F.greatest(
        "present", F.lit(1.0)
    )
    is_unmet = F.abs(source_error) > tolerance

    with Workspace(docs.sparkSession, "mixing") as workspace:
        memberships = predict_domains(docs, model).withColumn("rate", F.lit(1.0))
        rated = checkpoint = workspace.store(
            memberships.withColumn("slot", _source_key(source_weights))
        )
        weight = _source_weight(source_weights, exponent)
        source_totals, n_bytes, total_weight, pooled_tokens, *present = (
            workspace.store_with(
                _aggregate_token_totals(checkpoint, n_domains),
                F.sum(F.octet_length("slot") + _SOURCE_ROW_BYTES),
                F.sum(weight),
                F.sum(F.when(weight.isNotNull(), F.col("expected"))),
                *domain_sums,
            )
        )
        target = scale * F.coalesce(
            weight * (pooled_tokens / (total_weight or 1)), "expected"
        )
        sources = source_totals.withColumns(
            {"present": F.col("expected"), "target": target}
        )
        totals = present = np.array(present, float)
        targets = scale * _domain_targets(
            model.domains, present, domain_weights, exponent
        )

        rate, steps, source_tables, n_steps = F.col("rate"), [], [source_totals], 0
        errors = (totals - targets) / np.maximum(present, 1)
        for n_steps in range(1, max_steps + 1):
            if len(steps) == _STEPS_PER_CHECKPOINT:
                checkpoint, rate, steps = (
                    workspace.replace(checkpoint, rated.select(checkpoint.columns)),
                    F.col("rate"),
                    [],
                )
            steps.append(f"step_{len(steps)}")
            rate = _apply_gradient_step(
                rate, _STEP_SIZE * errors, F.col(steps[-1]), max_rate
            )
            passthrough_cols = ["present", "target", *steps]
            updates = sources.withColumn(steps[-1], _STEP_SIZE * source_error).select(
                "slot", *passthrough_cols
            )
            rated = lookup_join(
                checkpoint, updates, ["slot"], spread_by=keys, n_bytes=n_bytes
            ).withColumn("rate", rate)
            is_converging = _is_still_converging(
                source_error, F.col(steps[-1]) / _STEP_SIZE, tolerance
            )
            sources, n_converging, *totals = workspace.store_with(
                _aggregate_token_totals(rated, n_domains, passthrough_cols),
                F.count_if(is_converging),
                *domain_sums,
            )
            # Keep the previous source table, since the rates still depend on it.
            workspace.release(*source_tables[:-1])
            source_tables = [source_tables[-1], sources]
            errors, prev_errors = (totals - targets) / np.maximum(present, 1), errors
            if (
                not n_converging
                and not _is_still_converging(errors, prev_errors, tolerance).any()
            ):
                break

        n_copies = F.floor(
            F.col("rate") + F.pmod(F.xxhash64(*keys), F.lit(2**40)) / 2**40
        )
        rates = materialize(
            rated.select(*memberships.columns, n_copies.alias("n_copies")), "rates"
        )
        sources = materialize(
            sources.select(_source_from_key().alias("source"), *_TOKEN_METRICS),
            "sources",
        )
    domain_metrics = (
        dict(zip(_TOKEN_METRICS, row))
        for row in np.column_stack([present, targets, totals]).tolist()
    )
    unmet_domains = [
        name for name, error in zip(model.domains, errors) if abs(error) > tolerance
    ]
    unmet_sources = sources.filter(is_unmet)
    if (n_unmet := unmet_sources.count()) or unmet_domains:
        _log.warning(
            "after %d steps, %d sources and domains %s miss their targets",
            n_steps,
            n_unmet,
            unmet_domains,
        )
    return Mixture(
        rates,
        dict(zip(model.domains, domain_metrics)),
        sources,
        n_steps,
        unmet_domains,
        unmet_sources,
    )


def draw_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the rows the mixture was fitted on, emitting each ``n_copies`` times with all its columns."""
    keys = membership_keys()
    resampled = mixture.rates.filter("n_copies != 1").select(*keys, "n_copies")
    copies = F.array_repeat(F.lit(0), F.coalesce("n_copies", F.lit(1)).cast("int"))
    return unpack(
        join_lookup(docs, keys, resampled, measure_bytes(resampled)).withColumn(
            "copy", F.explode(copies)
        )
    )


def _source_key(weights: Mapping[str, float] | None) -> Column:
    """Build the source join key: the name prefixed with ``=``, or an empty string if it has no target of its own."""
    source = F.col("source").cast("string")
    if weights is not None:
        source = F.when(
            F.array_contains(array_literal(list(weights), "string"), source), source
        )
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _source_from_key() -> Column:
    return F.when(F.col("slot") != "", F.substr("slot", F.lit(2)))


def _source_weight(weights: Mapping[str, float] | None, exponent: float) -> Column:
    """Return the weight for a row of the initial :func:`_aggregate_token_totals`, or null if it is not reweighted."""
    source = _source_from_key()
    tokens = F.col("expected")
    weight = tokens**exponent
    if weights is not None:
        names = array_literal(list(weights), "string")
        values = array_literal(list(map(float, weights.values())), "double")
        weight = F.try_element_at(F.map_from_arrays(names, values), source)
    return F.when(source.isNotNull() & (tokens > 0), weight)


def _domain_targets(
    names: Sequence[str],
    present: np.ndarray,
    weights: Mapping[str, float] | None,
    exponent: float,
) -> np.ndarray:
    mask = (present > 0) & np.array(
        [weights is None or name in weights for name in names], bool
    )
    shares = (
        present[mask] ** exponent
        if weights is None
        else np.array([weights.get(name, 0) for name in names])[mask]
    )
    targets = present.copy()
    targets[mask] = present[mask].sum() * shares / (shares.sum() or 1)
    return targets


def _aggregate_token_totals(
    rates: DataFrame, n_domains: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``expected`` tokens per source key, overall and by domain, passing through columns constant within a key."""
    tokens = F.col("rate") * F.col("n_rows") * F.col("n_tokens")
    grouped = with_column_evaluated_once(rates, "tokens", tokens).groupBy("slot")
    by_domain = (
        F.sum(F.col("tokens") * F.col("posteriors")[i]).alias(f"in_{i}")
        for i in range(n_domains)
    )
    return grouped.agg(
        F.sum("tokens").alias("expected"),
        *by_domain,
        *(F.first(c).alias(c) for c in passthrough_cols),
    )


def _is_still_converging[T: (Column, np.ndarray)](
    error: T, prev_error: T, tolerance: float
) -> T:
    """Check if each total is off target and still changing, individually so a large error cannot mask a small one."""
    return (error**2 > tolerance**2) & (
        (error**2 - prev_error**2) ** 2 > (tolerance * prev_error**2) ** 2
    )


def _apply_gradient_step(
    rate: Column, domain_steps: np.ndarray, source_step: Column, max_rate: float | None
) -> Column:
    """Apply one descent step using the per-token gradient, then clip the rate to its bounds."""
    by_domain = (
        F.col("posteriors")[i] * step for i, step in enumerate(domain_steps.tolist())
    )
    updated_rate = F.greatest(rate - sum(by_domain, source_step), F.lit(0.0))
    return (
        updated_rate
        if max_rate is None
        else F.least(updated_rate, F.lit(float(max_rate)))
    )
