"""Run a plain Python function over the rows of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from healthreg.session import ship_package

# Rows turned into Python objects at once. A batch of texts is much larger as
# Python strings than as Arrow memory, so tasks hold only a slice of it.
SLICE_ROWS = 256


def map_slices(
    df: DataFrame,
    added: str,
    start: Callable[[], Callable[[pa.RecordBatch], list]],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add computed columns to ``df``, slice by slice.

    ``start`` runs once in every task and returns the function, so models and
    lookup tables are loaded there. The function gets an Arrow batch of at
    most ``SLICE_ROWS`` rows and returns the columns of the schema ``added``.
    The columns named in ``keep`` stay, unless an added one has their name.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    kept = [name for name in keep if name not in new.names]
    struct = StructType([*(df.schema[name] for name in kept), *new])
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for offset in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(offset, SLICE_ROWS)
                columns = [*(part.column(name) for name in kept), *work(part)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)],
                    schema=arrow,
                )

    return df.mapInArrow(run, struct)
