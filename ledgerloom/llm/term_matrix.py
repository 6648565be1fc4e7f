"""The sparse document-term matrix of a corpus, as compressed sparse row (CSR) shards that share one dictionary.

A corpus has too many distinct words to broadcast and too many word occurrences to join individually. Each shard is
therefore first built on its own sorted vocabulary, and only these vocabularies are joined to the dictionary. The
dictionary is sorted too, so a shard's sorted global term ids form the lookup table for its local ids.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ledgerloom.llm.batches import (
    chunks,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    segment_sums,
)
from ledgerloom.llm.columns import sanitize_text
from ledgerloom.llm.corpus import materialise_compressed, materialise_with_row_ids

SHARD_BYTES = 8 << 20
# A row id from ``materialise_with_row_ids`` is a partition id followed by this many bits for the position within it.
_POSITION_BITS = 33

MetricsFunction = Callable[[pa.Array], dict[str, pa.Array]]


class CsrShard(NamedTuple):
    """One CSR shard, with document metadata in ``rows``. Row ``i`` has the ascending term ids
    ``indices[indptr[i]:indptr[i + 1]]``, and ``data`` holds their counts at the same positions.
    """

    rows: pa.RecordBatch
    indptr: np.ndarray
    indices: np.ndarray
    data: np.ndarray

    def row_sums(self) -> np.ndarray:
        """Return the number of words in each document."""
        return segment_sums(self.data.astype(np.int64), self.indptr)

    def nonzeros(self) -> np.ndarray:
        """Return the number of distinct words in each document."""
        return np.diff(self.indptr).astype(np.int64)


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_local_shard(
    docs: pa.RecordBatch, metrics_fn: MetricsFunction
) -> pa.RecordBatch:
    """Build one row with the documents' sorted ``vocabulary`` and their ``matrix`` over it as an Arrow IPC stream."""
    tokens = pc.ascii_split_whitespace(docs["text"])
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    row_indices = (
        pc.list_parent_indices(tokens).filter(is_word).to_numpy().astype(np.int64)
    )
    cells, counts = np.unique(
        row_indices << 32 | np.argsort(order)[encoded.indices.to_numpy()],
        return_counts=True,
    )
    terms, counts = (
        to_list_array(values.astype(np.int32), cells >> 32, len(docs))
        for values in (cells, counts)
    )
    metadata = to_struct_array(
        **{name: docs[name] for name in docs.column_names if name != "text"},
        **metrics_fn(docs["text"])
    )
    matrix = pa.record_batch({"row": metadata, "terms": terms, "counts": counts})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, matrix.schema, options=options) as stream:
        stream.write_batch(matrix)
    vocabulary = pc.binary_join(
        _to_single_row_list(encoded.dictionary.take(order)), " "
    )
    return pa.record_batch(
        {"vocabulary": vocabulary, "matrix": [sink.getvalue().to_pybytes()]}
    )


def _assign_term_ids(words: DataFrame) -> DataFrame:
    """Assign each distinct ``word`` a consecutive ``term`` id, starting from 0 in byte order."""
    sorted_words = materialise_with_row_ids(words.distinct().orderBy("word"))
    partition = shiftright("row_no", _POSITION_BITS).cast("int")
    sizes = dict(sorted_words.groupBy(partition).count().collect())
    offsets = sizes_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0))]
    ).astype(np.int64)
    return sorted_words.select(
        "word",
        (lit(offsets)[partition] + col("row_no") % (1 << _POSITION_BITS)).alias("term"),
    )


@dataclass(frozen=True)
class TermMatrix:
    """A matrix with a row for each document and a column for each ``term`` of the ``dictionary``."""

    dictionary: DataFrame
    _shards: DataFrame
    _row_schema: StructType

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        metrics_fn: MetricsFunction = lambda texts: {},
        shard_bytes: int = SHARD_BYTES,
    ) -> "TermMatrix":
        """Build the matrix from case-sensitive word counts, splitting each ``text`` on ASCII whitespace.

        Row metadata consists of the other columns (at least one is required) and those that ``metrics_fn`` derives
        from the texts in the same pass. A shard holds up to ``shard_bytes`` of text plus one document. Null and empty
        texts become rows of zeros, and duplicate rows are kept separate.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _build_local_shard(batch[rows], metrics_fn)
                    for rows in chunks(batch["text"], size=shard_bytes)
                )

        shard_rows = docs.withColumn("text", sanitize_text()).mapInArrow(
            build_shards, "vocabulary string, matrix binary"
        )
        local_shards = materialise_compressed(
            shard_rows.withColumn("shard", monotonically_increasing_id())
        )
        words = local_shards.where("vocabulary != ''").select(
            "shard", explode(split("vocabulary", " ")).alias("word")
        )
        dictionary = _assign_term_ids(words.select("word"))
        # Hint both joins to avoid a broadcast: the stored data is so compressed that Spark greatly underestimates its size.
        terms_by_shard = words.join(dictionary.hint("merge"), "word").groupBy("shard")
        term_mappings = terms_by_shard.agg(collect_list("term").alias("terms")).hint(
            "merge"
        )
        metrics_schema = from_arrow_schema(pa.table(metrics_fn(pa.array([" "]))).schema)
        row_schema = StructType([*docs.drop("text").schema, *metrics_schema])
        return cls(
            dictionary, local_shards.join(term_mappings, "shard", "left"), row_schema
        )

    def map_shards(
        self, func: Callable[[CsrShard], pa.RecordBatch], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for stream, global_ids in zip(
                    batch["matrix"], batch["terms"], strict=True
                ):
                    rows, local_ids, counts = (
                        pa.ipc.open_stream(stream.as_buffer()).read_next_batch().columns
                    )
                    indices = np.sort(global_ids.values.to_numpy())[
                        local_ids.values.to_numpy()
                    ]
                    metadata = pa.RecordBatch.from_struct_array(rows)
                    yield func(
                        CsrShard(
                            metadata,
                            local_ids.offsets.to_numpy(),
                            indices,
                            counts.values.to_numpy(),
                        )
                    )

        return self._shards.selectExpr(
            "matrix", "coalesce(terms, array()) AS terms"
        ).mapInArrow(map_partition, schema)

    def shards(self) -> DataFrame:
        """Return one row per ``CsrShard``, for export to a sparse-matrix library."""

        def to_row(shard: CsrShard) -> pa.RecordBatch:
            return pa.record_batch(
                [*map(_to_single_row_list, (shard.rows.to_struct_array(), *shard[1:]))],
                list(shard._fields),
            )

        csr_schema = StructType.fromDDL(
            "indptr array<int>, indices array<long>, data array<int>"
        )
        return self.map_shards(
            to_row,
            StructType(
                [*StructType().add("rows", ArrayType(self._row_schema)), *csr_schema]
            ),
        )

    def row_totals(self) -> DataFrame:
        """Return each document's metadata with its row sum, ``n_words``, and its nonzero count, ``n_distinct``."""

        def append_totals(shard: CsrShard) -> pa.RecordBatch:
            with_sums = shard.rows.append_column("n_words", pa.array(shard.row_sums()))
            return with_sums.append_column("n_distinct", pa.array(shard.nonzeros()))

        schema = StructType(
            [*self._row_schema, *StructType.fromDDL("n_words long, n_distinct long")]
        )
        return self.map_shards(append_totals, schema)
