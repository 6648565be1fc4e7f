import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import naive_bayes, queries
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.language import (
    character_ngrams,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 3)
    ]
    return fit_language_model(
        with_clashing_columns(
            make_corpus(spark, [*examples, (20, None, "es"), (21, "hola", None)])
        )
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions_df = queries.languages(spark, data_dir)
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out = (
        predictions_df.where("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97
    assert held_out.score.between(0, 1).all()


def test_predictions_and_scores_match_reference_naive_bayes(spark):
    def hash_ngrams(text: str) -> list[int]:
        padded = re.sub(r"[\x00-`{-\x7f]", " ", f"   {text.lower()}      ")
        buckets = []
        for start in range(len(padded) - 3):
            state = 1
            for character in padded[start : start + 4]:
                state = (state + ord(character)) * 0x9E3779B1 % 2**32
                buckets.append(state >> (32 - naive_bayes.BUCKET_BITS))
        return buckets

    examples = [
        (seed, generate_text(seed, 40, lang), lang)
        for seed, lang in enumerate(["en", "en", "en", "de", "fr", "fr"])
    ]
    counts = {lang: Counter() for lang in sorted(SYLLABLES)}
    for _, text, lang in examples:
        counts[lang].update(hash_ngrams(text))
    seen_buckets = set().union(*counts.values())
    doc_counts = Counter(lang for *_, lang in examples)
    texts = [
        f"{generate_text(seed, 1, 'en')}, 7 {generate_text(seed, seed % 3, 'de').title()} 🎂 é"
        for seed in range(50, 80)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_buckets, scores = hash_ngrams(text), []
        for lang, lang_counts in counts.items():
            smoothed_total = lang_counts.total() + 0.1 * naive_bayes.MAX_BUCKETS
            log_likelihood = sum(
                np.log((lang_counts[bucket] + 0.1) / smoothed_total)
                for bucket in doc_buckets
                if bucket in seen_buckets
            )
            scores.append(
                (np.log(doc_counts[lang] / len(examples)) + log_likelihood)
                / len(doc_buckets) ** 0.5
            )
        max_probability = 1 / np.exp(np.array(scores) - max(scores)).sum()
        expected.append(
            (
                doc_id,
                list(counts)[np.argmax(scores)],
                pytest.approx(max_probability, abs=1e-4),
            )
        )
    fitted_model = fit_language_model(make_corpus(spark, examples))
    assert (
        values(identify_languages(make_corpus(spark, enumerate(texts)), fitted_model))
        == expected
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 3 🎂",
        *(generate_text(50, 6, lang).upper() for lang in ("en", "fr")),
    ]
    predictions = values(
        identify_languages(make_corpus(spark, enumerate(texts)), model)
    )
    assert [lang for _, lang, _ in predictions] == ["und", "und", "und", "en", "fr"]
    assert [round(score) for *_, score in predictions] == [0, 0, 0, 1, 1]
    assert model.classes == ("de", "en", "fr")


def test_scores_are_independent_of_partitioning(spark, model):
    docs = make_corpus(spark, enumerate(["é", "th", "a", "ü e"]))
    repartitioned_df = docs.repartitionByRange(4, "doc_id")
    assert values(identify_languages(docs.coalesce(1), model)) == values(
        identify_languages(repartitioned_df, model)
    )


@pytest.mark.parametrize("stride", [1, 2, 7, 100])
def test_preserves_ngrams_across_stride_boundaries(stride):
    texts = pa.array(
        ["", "É", generate_text(1, 40, "fr"), "", "a 1!", generate_text(2, 9)]
    )
    ((expected_buckets, expected_offsets),) = character_ngrams(texts)
    buckets, offsets = zip(*character_ngrams(texts, stride))
    assert np.array_equal(np.concatenate(buckets), expected_buckets) and np.array_equal(
        sum(offsets), expected_offsets
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs = with_clashing_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, (1, generate_text(60, 20, "de"), "en")])
    )
    known_languages_df = docs.where("(doc_id IN (904, 906)) IS NOT TRUE")
    filtered_df = filter_by_language(known_languages_df, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 1, 905, 907, 907, 907],
    )
    assert values(
        filter_by_language(docs, model, ["de"], min_score=0.99), "doc_id"
    ) == [1]
    assert identify_languages(docs, model).count() == docs.count()


def test_breaks_ties_alphabetically_by_language(spark):
    docs = make_corpus(spark, [(1, "same", "fr"), (2, "same", "de")])
    assert (
        values(identify_languages(docs, fit_language_model(docs)), "lang_pred", "score")
        == [("de", 0.5)] * 2
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(make_corpus(spark, []), model).isEmpty()
    untrained_model = fit_language_model(make_corpus(spark, []))
    assert values(
        identify_languages(make_corpus(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0)]


def test_hundreds_of_languages_fit_within_broadcast_limit(spark):
    def generate_language_sample(lang_index: int, seed: int) -> str:
        # Each synthetic language uses a distinct Unicode range.
        return generate_text(seed, 30).translate(
            {letter: 0x4E00 + 32 * lang_index + letter for letter in range(97, 123)}
        )

    fitted_model = fit_language_model(
        make_corpus(
            spark, [(n, generate_language_sample(n, n), f"l{n}") for n in range(300)]
        )
    )
    assert fitted_model.log_likelihoods.value.size <= naive_bayes.MAX_CELLS
    held_out_df = make_corpus(
        spark, [(n, generate_language_sample(n, 1000 + n)) for n in range(300)]
    )
    assert values(
        identify_languages(held_out_df, fitted_model), "doc_id", "lang_pred"
    ) == [(n, f"l{n}") for n in range(300)]


def test_rejects_model_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError, match="classes"):
        fit_language_model(
            make_corpus(
                spark, [(n, "text", str(n)) for n in range(naive_bayes.MAX_CLASSES + 1)]
            )
        )
