"""Exact token counts that run the tokenizer once per distinct pre-token, not once per document.

No merge crosses a pre-token boundary, so a text's token count is the sum of its pre-tokens' counts.

The join of pre-token frequencies to their token counts is heavily skewed, so it is split: a bounded number of frequent
pre-tokens is broadcast and joined during the scan, and only the long tail is shuffled. Token ids are never stored.
"""

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from ledgerloom.llm.batches import (
    chunks,
    to_list_array,
    per_text,
    to_struct_array,
    segment_sums,
)
from ledgerloom.llm.columns import sanitize_text
from ledgerloom.llm.corpus import materialise_with_row_ids
from ledgerloom.llm.hashing import count_hashes_per_text
from ledgerloom.llm.pre_tokens import Vocabulary, load_vocabulary
from ledgerloom.sources.scratch import materialise

DEFAULT_MODEL = "piece_bpe_32k.model"
# Together these bound the broadcast side of the join to 64 MiB. They do not affect the counts.
MAX_FREQUENT_PRE_TOKENS = 1 << 18
MAX_FREQUENT_PRE_TOKEN_BYTES = 256

_CHUNK_BYTES = 1 << 21
_SCAN_SCHEMA = "n_bytes long, frequent_tokens long, rare array<struct<pre_token string, frequency long>>"


def _broadcast_frequent_pre_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> Broadcast:
    """Broadcast at most ``limit`` short pre-tokens that repeat most within batches, with token counts in ``pieces``."""

    def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches if len(batch)):
            counts = [
                vocabulary.pre_tokens(texts[rows])[0].value_counts()
                for rows in chunks(texts, size=_CHUNK_BYTES)
            ]
            groups = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
                "values", use_threads=False
            )
            totals = groups.aggregate([("counts", "sum")]).rename_columns(
                ["pre_token", "n"]
            )
            is_short = pc.less_equal(
                pc.binary_length(totals["pre_token"]), MAX_FREQUENT_PRE_TOKEN_BYTES
            )
            yield from totals.filter(
                pc.and_(is_short, pc.greater(totals["n"], 1))
            ).to_batches()

    repeated = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_repeated, "pre_token string, n long"
    )
    # A histogram of a few hundred frequency bins gives the cut-off without sorting the vocabulary.
    binned = materialise(
        repeated.groupBy("pre_token").agg(expr("int(8 * log2(sum(n))) AS class"))
    )
    histogram = sorted(binned.groupBy("class").count().collect(), reverse=True)
    top_bins = [
        row["class"]
        for row, total in zip(histogram, accumulate(row["count"] for row in histogram))
        if total <= limit
    ]
    frequent = binned.filter(col("class").isin(top_bins))
    token_counts = frequent.select(
        "pre_token", vocabulary.pieces("pre_token").alias("pieces")
    )
    return docs.sparkSession.sparkContext.broadcast(
        token_counts.toArrow().combine_chunks()
    )


def _scan(docs: DataFrame, vocabulary: Vocabulary, frequent: Broadcast) -> DataFrame:
    """Materialise one row per document: the token count of its frequent pre-tokens and the frequencies of the rest."""

    def join_frequent(texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = vocabulary.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts_by_code = frequent.value["pieces"].take(
            pc.index_in(encoded.dictionary, frequent.value["pre_token"])
        )
        token_counts = counts_by_code.fill_null(0).to_numpy().take(codes)
        unmatched = np.flatnonzero(token_counts == 0)
        text_ids, rare_codes, frequency = count_hashes_per_text(
            np.searchsorted(offsets, unmatched, "right") - 1, codes[unmatched]
        )
        return to_struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            frequent_tokens=segment_sums(token_counts, offsets),
            rare=to_list_array(
                to_struct_array(
                    pre_token=encoded.dictionary.take(rare_codes), frequency=frequency
                ),
                text_ids,
                len(texts),
            ),
        )

    scanned = docs.select(
        "doc_id", per_text(join_frequent, _SCAN_SCHEMA, size=_CHUNK_BYTES).alias("scan")
    )
    return materialise_with_row_ids(scanned.select("doc_id", "scan.*"))


def count_tokens(
    docs: DataFrame,
    model_path: str | Path | None = None,
    frequent: int = MAX_FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without BOS/EOS tokens, truncation or padding.

    The model is a SentencePiece model or a ``.json`` file of the ``tokenizers`` library, by default ``DEFAULT_MODEL``
    in the directory ``$TOKENIZER_DIR``. It is broadcast, so executors need no local copy. Special-token strings in a
    text follow the library's behaviour: ordinary text in SentencePiece, and one token in ``tokenizers``.

    Null and empty texts have zero bytes and tokens. Each row is counted independently, regardless of its id or length,
    so empty input yields no rows. Other columns are ignored.
    """
    vocabulary = load_vocabulary(
        docs.sparkSession,
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL),
    )
    scanned = _scan(
        docs, vocabulary, _broadcast_frequent_pre_tokens(docs, vocabulary, frequent)
    )
    rare = scanned.select("row_no", inline("rare"))
    token_counts = materialise(
        rare.select("pre_token")
        .distinct()
        .withColumn("pieces", vocabulary.pieces("pre_token"))
    )
    rare_totals = (
        rare.join(token_counts, "pre_token")
        .groupBy("row_no")
        .agg(expr("sum(frequency * pieces) AS rare_tokens"))
    )
    totals = scanned.join(rare_totals, "row_no", "left")
    return totals.selectExpr(
        "doc_id", "n_bytes", "frequent_tokens + zeroifnull(rare_tokens) AS n_tokens"
    )
