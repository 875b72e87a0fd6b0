"""Reproducible sampling without replacement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default seed for all sampling and model training.
DEFAULT_SEED = 666


def require_fraction(fraction: float) -> float:
    """Validate that ``fraction`` is between 0 and 1 and return it."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction!r}")
    return fraction


def sample(
    df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    row_id: Column | str | None = None,
) -> DataFrame:
    """Sample each row independently with probability ``fraction``.

    Given a unique ``row_id`` column, sampling uses a hash of that ID and is deterministic across clusters and
    task retries. Otherwise it is reproducible only if partitioning and row order are unchanged.
    """
    require_fraction(fraction)
    if row_id is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11)
    return df.filter(row_hash < int(fraction * 2**53))


def row_is_sampled(row_id: Column, fraction: Column, seed: Column) -> Column:
    """Return whether :func:`sample` would select a row, given a per-row fraction and seed."""
    # A literal seed is hashed as an INT if it fits in one, and the hash skips nulls. Check the range first because a
    # failing cast would incur an exception per row.
    int_seed = F.when(seed.between(-(2**31), 2**31 - 1), seed.try_cast("int"))
    row_hash = F.shiftrightunsigned(
        F.xxhash64(int_seed, F.when(int_seed.isNull(), seed), row_id), 11
    )
    return row_hash < (fraction * 2**53).cast("bigint")


def key_is_sampled(
    keys: Sequence[Column | str], fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the first 32 bits of the MD5 of ``key|...|seed`` fall in the lowest ``fraction`` of their range.

    Any system with MD5 can reproduce the sample, and a smaller fraction yields a subset of a larger one.
    """
    digest = F.md5(F.concat_ws("|", *keys, F.lit(str(seed))))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        < require_fraction(fraction) * 2**32
    )


def sample_keys(
    df: DataFrame,
    keys: Sequence[Column | str],
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a ``fraction`` of the keys and return all rows for those keys."""
    return df.filter(key_is_sampled(keys, fraction, seed))
