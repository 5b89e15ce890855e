"""Whole texts as Arrow slices and distinct words, for operators that run in numpy inside tasks.

Texts hold the same words again and again.  ``split_words`` gives each word of a slice a code into
the slice's distinct words, so that costly work per word is done once per distinct word and then
gathered, and all counting runs on integer arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """``codes[starts[d]:starts[d + 1]]`` are the words of text ``d`` as positions in ``vocab``."""

    codes: np.ndarray
    starts: np.ndarray
    vocab: pa.Array

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for every segment; empty ones give 0."""
    out = np.zeros(len(starts) - 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[:-1][full], dtype=out.dtype)
    return out


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs of characters other than space and U+0009 to U+000D; a null text has none.
    ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, vocab = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    blank = pc.index(vocab, "").as_py()
    starts = offsets - offsets[0]
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
        codes = codes - (codes > blank)
        vocab = pa.concat_arrays([vocab[:blank], vocab[blank + 1 :]])
    return Words(codes, starts, vocab)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends in them."""
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most`` bytes, or its lists so many values;
    no text or list is divided."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(cells.type) else pc.binary_length
        size = pc.fill_null(length(cells), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // most)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def own_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, lengthened until no column of ``df`` has the same name in any letter case."""
    taken = {c.lower() for c in df.columns}
    mark = ""
    while any((name + mark).lower() in taken for name in names):
        mark += "_"
    return [name + mark for name in names]


def add_columns(
    df: DataFrame, text: str, added: T.StructType, compute: Callable[[pa.Array], dict], keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns ``added``, which ``compute`` derives from an Arrow array of texts.

    ``keep`` names the input columns to return (default: all).  An input column with the name of
    an added one is replaced.  ``compute`` runs on slices of whole texts inside tasks, of about
    ``slice_bytes`` each.
    """
    new = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    names = [f.name for f in added]
    schema = T.StructType([df.schema[c] for c in kept] + list(added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, slice_bytes):
            out = compute(pc.fill_null(batch.column(text), ""))
            cols = [batch.column(c) for c in kept] + [
                x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in (out[n] for n in names)
            ]
            yield pa.RecordBatch.from_arrays(cols, names=kept + names)

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def keep_rows(df: DataFrame, text: str, test: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``df`` whose text passes ``test``, which gives a boolean per text of an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(np.asarray(test(pc.fill_null(batch.column(text), "")), dtype=bool)))

    return df.mapInArrow(run, df.schema)


def spell(codes: np.ndarray, starts: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write each text as the values of its words: word ``c`` stands for
    ``values[offsets[c]:offsets[c + 1]]``.  Gives all values in a row and the bounds of the texts."""
    width = np.diff(offsets)[codes]
    ends = np.append(0, np.cumsum(width))
    at = np.repeat(offsets[:-1][codes] - ends[:-1], width) + np.arange(ends[-1])
    return values[at], ends[starts]
