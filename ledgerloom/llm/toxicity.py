"""Toxicity scoring on deobfuscated text.

The model is a logistic regression on the words and word prefixes associated with labelled toxic texts, each scaled by
its log-count ratio as in Wang and Manning, "Baselines and Bigrams" (2012). Term weights are constrained to be
non-negative, so polite words do not cancel out an insult.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, inline, log, log2, md5

from ledgerloom.llm.batches import (
    to_list_array,
    per_text,
    iter_text_slices,
    to_struct_array,
)
from ledgerloom.llm.columns import sanitize_text
from ledgerloom.llm.corpus import sample_labelled_documents, materialise_with_row_ids
from ledgerloom.llm.deobfuscation import (
    CHUNK_BYTES,
    fit_spelling_model,
    is_letter,
    passages,
    deobfuscate_batch,
)
from ledgerloom.llm.hashing import count_hashes_per_text, hash_spans
from ledgerloom.sources.scratch import materialise

MAX_EXAMPLES = 20_000

_PREFIX_LENGTHS = (4, 5, 6, 7)
_TERM_BITS = 24
_L1, _L2 = 0.5, 1.0
_TOLERANCE = 1e-3
_FIRST_WORKING_SET = 256

# Maps weights to the loss, its gradient and the diagonal of its Hessian.
_Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def _extract_terms(
    texts: pa.Array, spelling: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deobfuscate texts and return the text index and hash of each word and prefix, plus the word count per text."""
    code_points, offsets = deobfuscate_batch(texts, spelling.value)
    starts, ends = (
        (np.flatnonzero(np.diff(is_letter(code_points))) + 1).reshape(-1, 2).T
    )
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    data = code_points.astype("<u2").tobytes()
    indices = [text_idx]
    hashes = [hash_spans(data, 2 * starts, 2 * ends)]
    for prefix_len in _PREFIX_LENGTHS:
        long_enough = np.flatnonzero(ends - starts >= prefix_len)
        indices.append(text_idx[long_enough])
        hashes.append(
            ~hash_spans(
                data, 2 * starts[long_enough], 2 * (starts[long_enough] + prefix_len)
            )
        )
    return (
        np.concatenate(indices),
        (np.concatenate(hashes) >> np.uint64(64 - _TERM_BITS)).view(np.int64),
        n_words,
    )


def _count_terms(
    texts: pa.Array, spelling: Broadcast, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and count of each term (limited to ``vocab`` if given), plus words per text."""
    chunks = []
    n_words = np.zeros(len(texts), np.int64)
    for part in iter_text_slices(texts, passages, CHUNK_BYTES):
        passage_idx, terms, word_counts = _extract_terms(part.texts, spelling)
        in_vocab = slice(None) if vocab is None else np.isin(terms, vocab, kind="table")
        chunks.append((part.rows[passage_idx[in_vocab]], terms[in_vocab]))
        np.add.at(n_words, part.rows, word_counts)
    text_idx, terms = map(np.concatenate, zip(*chunks, strict=True))
    order = np.argsort(text_idx, kind="stable")
    return *count_hashes_per_text(text_idx[order], terms[order]), n_words


@dataclass(frozen=True)
class _Design:
    """Sparse (COO) design matrix with one row per text. Columns are the selected terms, log length and intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        text_idx: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        n_words: np.ndarray,
        vocab: pa.Table,
    ) -> "_Design":
        term_idx = np.searchsorted(vocab["term"].to_numpy(), terms)
        all_rows = np.arange(len(n_words))
        term_values = np.log2(1 + counts) * vocab["ratio"].to_numpy()[term_idx]
        return cls(
            np.concatenate([text_idx, all_rows, all_rows]),
            np.concatenate(
                [term_idx, np.repeat([len(vocab), len(vocab) + 1], len(n_words))]
            ),
            np.concatenate(
                [term_values, np.log((n_words + 10) / 250), np.ones(len(n_words))]
            ),
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise(objective: _Objective, lower_bounds: np.ndarray) -> np.ndarray:
    """Run projected gradient descent to convergence, with Barzilai-Borwein steps scaled by the Hessian diagonal."""
    x, step = np.zeros(len(lower_bounds)), 1.0
    loss, grad, hess_diag = objective(x)
    while np.abs(np.maximum(x - grad / hess_diag, lower_bounds) - x).max() > _TOLERANCE:
        trial = np.maximum(x - step * grad / hess_diag, lower_bounds)
        trial_loss, trial_grad, trial_hess_diag = objective(trial)
        if trial_loss > loss + 1e-4 * grad @ (trial - x):
            step /= 2
            continue
        step = (trial - x) ** 2 @ trial_hess_diag / ((trial - x) @ (trial_grad - grad))
        x = trial
        loss = trial_loss
        grad = trial_grad
        hess_diag = trial_hess_diag
    return x


def _fit_weights(design: _Design, labels: np.ndarray, n_terms: int) -> np.ndarray:
    l1 = np.array([_L1] * n_terms + [0, 0])
    l2 = np.array([_L2] * (n_terms + 1) + [0.01])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logits = design.logits(weights)
        loss = (
            (np.logaddexp(0, logits) - labels * logits).sum()
            + l1 @ weights
            + l2 @ weights**2 / 2
        )
        probs = _sigmoid(logits)
        grad = np.bincount(
            design.columns, (probs - labels)[design.rows] * design.values, len(weights)
        )
        hess_diag = np.bincount(
            design.columns,
            (probs - probs**2)[design.rows] * design.values**2,
            len(weights),
        )
        return loss, grad + l1 + l2 * weights, hess_diag + l2

    return _minimise(objective, np.array([0] * n_terms + [-np.inf] * 2))


def _build_toxic_term_features(examples: DataFrame) -> DataFrame:
    """Return ``row_no``, ``term``, ``count`` and ``ratio`` for positive-ratio terms in at least two toxic examples."""
    prior = examples.selectExpr("(count_if(toxic = 1) + 1) / (count(*) + 2)").first()[0]
    n_toxic = count_if(col("toxic") == 1)
    n_clean = count_if(col("toxic") == 0)
    term_counts = examples.select("row_no", "toxic", inline("terms"))
    ratio = log((n_toxic / prior + 0.5) / (n_clean / (1 - prior) + 0.5))
    terms = (
        term_counts.groupBy("term")
        .agg(n_toxic.alias("support"), ratio.alias("ratio"))
        .filter("support > 1 AND ratio > 0")
    )
    return materialise(
        term_counts.join(materialise(terms), "term").select(
            "row_no", "term", "count", "ratio"
        )
    )


def _select_candidate_terms(
    features: DataFrame, predictions: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` terms with a negative gradient, ranked by the loss reduction of a Newton step."""
    term_value = log2(1 + col("count")) * col("ratio")
    grad = F.sum((col("likely") - col("toxic")) * term_value) + _L1
    hess_diag = F.sum(col("likely") * (1 - col("likely")) * term_value**2) + _L2
    by_term = features.join(broadcast(predictions), "row_no").groupBy("term")
    gains = by_term.agg(
        grad.alias("slope"), F.round(grad**2 / hess_diag, 6).alias("gain")
    ).filter("slope < 0")
    return gains.orderBy(desc("gain"), "term").limit(limit)


def _fit_with_working_set(
    features: DataFrame, examples: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return the selected terms and the weights that minimise the loss over all terms in ``features``.

    The L1 penalty leaves most weights at zero, so only a working set of terms is collected and fitted on the driver.
    The executors then compute the gradients of the remaining terms, and the best candidates are added to the set.
    This repeats until no remaining term would reduce the loss.
    """
    spark = features.sparkSession
    working_set = features.limit(0).toArrow()
    row_no, labels, n_words = (
        examples[name].to_numpy() for name in ("row_no", "toxic", "n_words")
    )
    while True:
        vocab = working_set.group_by(["term", "ratio"]).aggregate([]).sort_by("term")
        text_idx = np.searchsorted(row_no, working_set["row_no"].to_numpy())
        design = _Design.of(
            text_idx,
            working_set["term"].to_numpy(),
            working_set["count"].to_numpy(),
            n_words,
            vocab,
        )
        weights = _fit_weights(design, labels, len(vocab))
        predictions = pa.table(
            {
                "row_no": row_no,
                "toxic": labels,
                "likely": _sigmoid(design.logits(weights)),
            }
        )
        inactive = features.join(
            spark.createDataFrame(pa.table({"term": vocab["term"].to_numpy()})),
            "term",
            "left_anti",
        )
        candidates = _select_candidate_terms(
            inactive,
            spark.createDataFrame(predictions),
            max(len(vocab), _FIRST_WORKING_SET),
        )
        if not len(
            new_features := features.join(candidates, "term", "left_semi")
            .select(*features.columns)
            .toArrow()
        ):
            return vocab, weights
        working_set = pa.concat_tables([working_set, new_features])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    ``spelling`` is the character model used for deobfuscation, ``telling`` holds the selected terms and their
    log-count ratios, and ``weights`` has one coefficient per design matrix column.
    """

    spelling: Broadcast
    telling: pa.Table
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. Texts must be non-null."""
        design = _Design.of(
            *_count_terms(texts, self.spelling, self.telling["term"].to_numpy()),
            self.telling,
        )
        return pa.array(_sigmoid(design.logits(self.weights)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the spelling model on all texts and the classifier on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Labels with a null or no matching document are ignored, and
    examples are deduplicated. A text with conflicting labels counts once per class. If several texts share an id, the
    lexicographically smallest is used. With no examples, every score is 0.5.
    """
    spelling = fit_spelling_model(docs)

    def count_terms(texts: pa.Array) -> pa.Array:
        text_idx, terms, counts, n_words = _count_terms(texts, spelling)
        return to_struct_array(
            n_words=n_words,
            terms=to_list_array(
                to_struct_array(term=terms, count=counts), text_idx, len(texts)
            ),
        )

    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled = sample_labelled_documents(
        docs.select("doc_id", "text"), valid_labels, max_examples
    ).groupBy("doc_id", "toxic")
    term_counts = per_text(
        count_terms,
        "n_words long, terms array<struct<term long, count long>>",
        size=CHUNK_BYTES,
    )
    sample = labelled.agg(F.min("text").alias("text")).withColumns(
        {"digest": md5(sanitize_text()), "counted": term_counts}
    )
    materialised = materialise_with_row_ids(
        sample.select("toxic", "digest", "counted.*")
    )
    dedup_groups = (
        materialised.drop("terms").toArrow().group_by(["toxic", "digest", "n_words"])
    )
    examples = (
        dedup_groups.aggregate([("row_no", "min")])
        .rename_columns({"row_no_min": "row_no"})
        .sort_by("row_no")
    )
    example_ids = broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"row_no": examples["row_no"].to_numpy()})
        )
    )
    return ToxicityModel(
        spelling,
        *_fit_with_working_set(
            _build_toxic_term_features(materialised.join(example_ids, "row_no")),
            examples,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row, computed from its text alone without a shuffle.

    Null and empty texts are scored as texts with none of the selected terms. Ids may be null or duplicated, and other
    columns are ignored.
    """
    return docs.select(
        "doc_id", per_text(model.score, "double", size=CHUNK_BYTES).alias("score")
    )
