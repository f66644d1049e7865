"""Run a numpy function over the texts of a table, and keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.tables import work_root
from ..session import ship_package
from .text_arrays import PIECE_BYTES, text_pieces

_TEXT = "__text"

# Takes the bytes of some texts and their offsets; returns an Arrow array per new column.
TextFunction = Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]]


def add_text_columns(
    documents: DataFrame,
    make: Callable[[], TextFunction],
    fields: str,
    keep: Sequence[str],
    text: str = "text",
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """The `keep` columns of each row with the columns that a function derives from its text.

    `make` is called once per task and returns the function. `fields` declares the new
    columns as DDL. A kept column of the same name as a new one is left out. Null texts
    are empty. Rows are not moved, so repeated rows and repeated ids stay apart. The function
    gets texts of about `piece_bytes` at a time.
    """
    ship_package(documents.sparkSession)
    added = T.StructType.fromDDL(fields)
    kept = [c for c in dict.fromkeys(keep) if c not in added.fieldNames()]
    source = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(_TEXT))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])
    n_kept = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch, _TEXT, piece_bytes):
                columns = [batch.column(i).slice(first, end - first) for i in range(n_kept)]
                yield pa.RecordBatch.from_arrays([*columns, *function(data, offsets)], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor repeats at most the reading. The files stay until
    the cluster clears its checkpoint folder.
    """
    folder = work_root(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list per text: the `values` between consecutive `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
