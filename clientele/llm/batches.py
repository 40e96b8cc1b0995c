"""Running a per-document Python function over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.config import scratch_path

#: Bytes of text handed to a function at once; one longer text is a slice of its own.
#: Vectorised functions hold arrays of many times this size, in every Python worker of an executor.
SLICE_BYTES = 1 << 20


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def slices(batch: pa.RecordBatch, text_index: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes in one column."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text_index)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def append_columns(
    docs: DataFrame,
    text: str,
    added: T.StructType,
    compute: Callable[..., Sequence[pa.Array]],
    carry: Sequence[str] | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from the texts of a slice.

    ``compute`` gets a list of texts, and a list of values for each column in
    ``more``.
    ``carry`` names the columns to keep (all by default). A carried column
    with the name of an added one is replaced by it.
    """
    names = {f.name for f in added.fields}
    kept = [c for c in (docs.columns if carry is None else carry) if c not in names]
    width = len(kept)
    # A text that is kept anyway is sent to Python once, not twice.
    sent = text in kept and isinstance(docs.schema[text].dataType, T.StringType)
    narrow = docs.select(
        *(F.col(quoted(c)).alias(f"_carried{i}") for i, c in enumerate(kept)),
        *([] if sent else [F.col(quoted(text)).cast("string").alias("_text")]),
        *(F.col(quoted(c)).alias(f"_more{i}") for i, c in enumerate(more)),
    )
    schema = T.StructType([*narrow.schema.fields[:width], *added.fields])
    text_at = kept.index(text) if sent else width
    read = [text_at, *range(width + (not sent), len(narrow.columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_at):
                columns = compute(*(part.column(i).to_pylist() for i in read))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(width)), *columns], names=schema.fieldNames()
                )

    out = narrow.mapInArrow(run, schema)
    return out.toDF(*kept, *(f.name for f in added.fields))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
