"""Run a Python step over Arrow batches of a DataFrame, a bounded slice of rows at a time."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256


_memory: dict[tuple, object] = {}


def remembered(make: Callable) -> Callable:
    """Keep one result of ``make`` in each worker process, until another operator keeps its own.

    Workers outlive stages, and would otherwise hold the word memories of all of them."""

    @wraps(make)
    def result(*args):
        key = (make.__qualname__, *args)
        if key not in _memory:
            forget()
            _memory[key] = make(*args)
        return _memory[key]

    return result


def map_slices(
    df: DataFrame,
    columns: list[str],
    ddl: str,
    step: Callable[[Iterator[tuple[list, ...]]], Iterator[dict[str, list]]],
) -> DataFrame:
    """Apply ``step`` once per task to an iterator over slices of ``columns``.

    ``step`` receives tuples of Python lists, one list per column and at most
    ``SLICE_ROWS`` rows each, and yields dictionaries of output columns as named
    in ``ddl``.  Other columns of ``df`` are pruned before the rows leave the
    JVM, so their names cannot clash with anything here."""
    schema = StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in step(slices(batches)):
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return df.select(*columns).mapInArrow(run, schema)


def forget() -> None:
    """Drop what earlier operators left in this worker's memory.

    Freed memory goes back to the machine, since the executor needs it beside its workers."""
    _memory.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def map_rows(df: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``df`` with ``change`` applied to slices of at most ``SLICE_ROWS`` whole rows.

    Columns stay as they are; ``change`` may drop rows and set values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield change(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, df.schema)


def with_values(rows: pa.RecordBatch, name: str, values: list | pa.Array) -> pa.RecordBatch:
    """``rows`` with new ``values`` in the column ``name``, of the same type."""
    at = rows.schema.get_field_index(name)
    kind = rows.schema.field(at)
    values = values.cast(kind.type) if isinstance(values, pa.Array) else pa.array(values, kind.type)
    return rows.set_column(at, kind, values)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, ...]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield tuple(column.to_pylist() for column in part.columns)


def ascii_lower_words(text: str | None) -> list[bytes]:
    """Words of ``text`` between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
