"""Helpers for processing text with NumPy inside Spark tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.columns import sanitize_text

CHUNK_BYTES = 1 << 18
# Fixed per-row overhead, so that chunks of empty strings are bounded too.
ROW_BYTES = 64


def chunks(*columns: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that each hold at most ``size`` bytes of text, plus one row."""
    row_sizes = (
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in columns)
        + ROW_BYTES
    )
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // size
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(row_sizes),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


class TextSlices(NamedTuple):
    """Substrings with their source row indices and their start offsets in code points."""

    texts: pa.Array
    rows: np.ndarray
    starts: np.ndarray


def iter_text_slices(
    texts: pa.Array,
    get_spans: Callable[[str], Iterable[tuple[int, int]]],
    size: int = CHUNK_BYTES,
) -> Iterator[TextSlices]:
    """Slice each text using ``get_spans`` and yield the slices in chunks, so even one huge text is split across chunks."""
    strings = texts.to_pylist()
    spans = [
        (row, start, end)
        for row, text in enumerate(strings)
        for start, end in get_spans(text)
    ]
    substrings = pa.array(
        (strings[row][start:end] for row, start, end in spans),
        pa.string(),
        size=len(spans),
    )
    row_indices, starts, _ = np.array(spans, np.int64).reshape(-1, 3).T
    return (
        TextSlices(substrings[chunk], row_indices[chunk], starts[chunk])
        for chunk in chunks(substrings, size=size)
    )


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives chunks of non-null texts and must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, size=size):
                yield func(texts[chunk])

    return apply_in_chunks(sanitize_text(text))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(
    texts: pa.Array, padding: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text on both sides and return the concatenated code points and the offsets of the padded texts."""
    padded = [f"{padding}{text}{padding}" for text in texts.to_pylist()]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), np.uint32
    ), sizes_to_offsets([len(text) for text in padded])


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must be ``len(values)``. Empty segments sum to 0."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(is_non_empty), values.dtype)
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums
