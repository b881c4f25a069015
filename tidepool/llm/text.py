"""Column expressions and task-side helpers shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Case folding touches ASCII letters only, so a
text keeps its length in bytes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

MOST_BROADCAST_IDS = 1_000_000
ROWS_AT_ONCE = 2500

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, cutting its lineage."""
    from tidepool.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids`` stored, and marked for broadcast where there are few, so that a join with texts leaves these in place."""
    ids = stored(ids)
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return hash_array(np.array(words, dtype=object), categorize=False)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the pair (left, right), element by element; order matters."""
    mixed = left * _MULTIPLIER + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIXER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive items, built by doubling shorter runs."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, few at a time, since long texts take several times their size as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
    # Workers stay for later tasks and would keep what they no longer use.
    pa.default_memory_pool().release_unused()


def columns_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of Arrow batches as Python lists, some rows at a time."""
    for batch in slices(batches):
        yield tuple(batch.column(name).to_pylist() for name in names)
