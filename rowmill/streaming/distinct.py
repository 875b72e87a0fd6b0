"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rowmill.operators.distinct import column_values


def deduplicate_stream_values(
    stream_df: DataFrame, column: int | str, output_column: str = "value"
) -> DataFrame:
    """Emit each distinct value of a column when it first arrives. There is no watermark, so state never expires.

    Streaming ``dropDuplicates`` shuffles every row, which would send all rows of a hot key to one task.
    To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0).unique()], schema=batch.schema)

    values = column_values(stream_df, column, output_column)
    return values.mapInArrow(deduplicate_batches, values.schema).dropDuplicates()
