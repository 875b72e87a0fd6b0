"""Adding results to documents without disturbing their other columns, whatever those are called."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowmill.operators.lookup import lookup_join


def utf8(column: str) -> Column:
    """The bytes of a text column, with null as the empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_keys() -> dict[str, Column]:
    """Join keys that tell documents apart even where ids are null or repeated. Only repeated rows share them."""
    doc_id = F.col("doc_id").cast("bigint")
    return {
        "id_key": F.coalesce(doc_id, F.lit(0)),
        "text_key": F.xxhash64(doc_id.isNull(), "text"),
    }


def pack(rows: DataFrame, **columns: Column) -> DataFrame:
    """Each row as one struct, ``row``, beside the given columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def project_packed_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Packed rows beside copies of the named columns, for an operator whose results must replace none of the others."""
    return pack(rows, **{name: F.col(name) for name in names})


def unpack(packed: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``row``, followed by the added ones, which replace those of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added
    ]
    columns = {name: F.col("row")[name] for name in names} | added
    return packed.select(*(column.alias(name) for name, column in columns.items()))


def join_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    table: DataFrame,
    n_bytes: int,
    row_id: str = "doc_id",
) -> DataFrame:
    """Packed ``rows`` with the columns of their match, if any, in a table of ``n_bytes``. Hot keys are split."""
    packed = pack(rows, row_id=F.col(row_id), **keys)
    return lookup_join(
        packed, table, list(keys), "left", spread_by=["row_id"], n_bytes=n_bytes
    )


def sample_ids(table: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """A repeatable random choice, by ``doc_id``, of at most ``limit`` rows of a narrow table, marked for broadcast."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**40)) / 2**40
    # Thinning first keeps each task from sending its own ``limit`` rows to the one that makes the choice.
    return F.broadcast(
        table.where(draw * table.count() < limit).orderBy(draw, "doc_id").limit(limit)
    )


def with_computed_columns(
    rows: DataFrame, compute: Callable[..., tuple], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` makes from each row's ``inputs``. Only those go to Python."""
    fields = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fields)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [compute(*(cell.as_py() for cell in cells)) for cells in zip(*columns)],
            arrow_type,
        )

    # Marked as it is, the function is not copied into filters on its result, where it would run a second time.
    computed = F.arrow_udf(compute_batch, fields).asNondeterministic()(*inputs)
    return unpack(
        pack(rows, computed=computed),
        **{name: F.col("computed")[name] for name in fields.names}
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of one or more frames with the same columns."""
    return reduce(lambda rows, more: rows.union(more), frames)


def text_chunks(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of non-null texts, of about ``n_bytes`` each. No text is cut."""
    sizes = pc.binary_length(texts).to_numpy()
    for begin, end in runs((np.cumsum(sizes) - sizes) // n_bytes):
        yield texts.slice(begin, end - begin)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal values begins and ends."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(values)] if len(values) else [])
