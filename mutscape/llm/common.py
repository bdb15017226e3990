"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Text that one step of a scan handles at a time, in bytes. A longer text is a step of its own.
BLOCK_BYTES = 4 << 20


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of at most ``limit`` bytes of text, so memory stays bounded."""
    lengths = batch.column(column).fill_null("").cast(pa.large_string())
    ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(batch) + 1]
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def scan_texts(
    df: DataFrame,
    columns: dict[str, str],
    schema: str,
    scorer: Callable[[], Callable[[list[str | None]], dict[str, object]]],
) -> DataFrame:
    """Add columns computed from each row's text; every row comes back once, in place.

    ``columns`` maps output names to input columns and must name the text ``text``; the text
    itself isn't returned. ``scorer()`` runs once per task and returns a function from a list
    of texts (None where null) to the new columns named in ``schema``.
    """
    kept = [name for name in columns if name != "text"]
    chosen = df.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
    types = dict(chosen.dtypes)
    new_types = StructType.fromDDL(schema)
    out_schema = ", ".join([f"`{name}` {types[name]}" for name in kept] + [schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = None
        for whole in batches:
            score = score or scorer()
            for part in text_blocks(whole, "text"):
                new = score(part.column("text").to_pylist())
                arrays = [part.column(name) for name in kept]
                arrays += [pa.array(values, to_arrow_type(new_types[name].dataType)) for name, values in new.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *new])

    return chosen.mapInArrow(run, out_schema)


def map_texts(df: DataFrame, text_col: str, mapper: Callable[[], Callable[[list[str | None]], list[str | None]]]) -> DataFrame:
    """The input with its text column rewritten; all other columns and all rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = None
        for whole in batches:
            change = change or mapper()
            for part in text_blocks(whole, text_col):
                texts = pa.array(change(part.column(text_col).to_pylist()), pa.string())
                yield part.set_column(part.schema.get_field_index(text_col), text_col, texts)

    return df.mapInArrow(run, df.schema)


def hash_share(key: Column, share: Column | float, salt: str) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1_000_000)) < F.lit(1_000_000) * share


def crc_remainder(key: Column, modulus: int) -> Column:
    """The CRC-32 of a key's text modulo ``modulus``: the fold a row belongs to."""
    return F.crc32(key.cast("string").cast("binary")) % modulus
