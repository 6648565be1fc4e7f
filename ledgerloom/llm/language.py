"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, lit

from ledgerloom.llm.batches import to_code_points, per_text, to_struct_array
from ledgerloom.llm.naive_bayes import BUCKET_BITS, NaiveBayes, fit_naive_bayes

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MIN_SCORE = 0.65

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRIDE = 1 << 15


def character_ngrams(
    texts: pa.Array, stride: int = _STRIDE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all lowercased 1- to 4-grams, ``stride`` characters at a time regardless of text length.

    ASCII digits and punctuation are treated as spaces.
    """
    lookahead = MAX_NGRAM_LENGTH - 1
    code_points, offsets = to_code_points(pc.utf8_lower(texts), padding=" " * lookahead)
    for start in range(0, len(code_points), stride):
        chunk = code_points[start : start + stride + lookahead]
        size = min(stride, len(code_points) - start)
        is_ascii_non_letter = (chunk < ord("a")) | ((chunk > ord("z")) & (chunk < 0x80))
        symbols = np.pad(
            np.where(is_ascii_non_letter, ord(" "), chunk),
            (0, lookahead),
            constant_values=ord(" "),
        )
        hashes = np.ones(size, np.uint32)
        buckets = np.empty((size, MAX_NGRAM_LENGTH), np.intp)
        for step in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + symbols[step : step + size]) * _HASH_MULTIPLIER
            buckets[:, step] = hashes >> (32 - BUCKET_BITS)
        yield buckets.ravel(), np.clip(offsets - start, 0, size) * MAX_NGRAM_LENGTH


def fit_language_model(docs: DataFrame) -> NaiveBayes:
    """Train on all rows that have both a ``text`` and a ``lang``. Rows are not deduplicated."""
    return fit_naive_bayes(docs, "lang", character_ngrams)


def predict_language(model: NaiveBayes, text: Column | str = "text") -> Column:
    """Return a struct of the most likely language, ``lang_pred``, and its probability, ``score``.

    Returns ``und`` and 0 if the text is null or has no letters, or if the model has no classes.
    Ties go to the language that sorts first.
    """
    labels = pa.array([*model.classes, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        posteriors = np.pad(model.classify(texts)[1], ((0, 0), (0, 1)))
        best_class = np.where(has_letter, posteriors.argmax(axis=1), len(model.classes))
        return to_struct_array(
            lang_pred=labels.take(best_class),
            score=posteriors[np.arange(len(texts)), best_class],
        )

    return per_text(predict, "lang_pred string, score double", text)


def identify_languages(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row using ``predict_language``. Does not shuffle."""
    return docs.select("doc_id", predict_language(model).alias("language")).select(
        "doc_id", "language.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: NaiveBayes,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all model classes) with a score of at least ``min_score``.

    Only the text is used, so null texts and texts without letters are dropped, and duplicate rows get the same result.
    """
    prediction = predict_language(model)
    allowed_languages = lit(
        list(model.classes if languages is None else languages)
    ).cast("array<string>")
    return docs.filter(
        array_contains(allowed_languages, prediction["lang_pred"])
        & (prediction["score"] >= min_score)
    )
