import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.pre_tokens import load_vocabulary
from ledgerloom.llm.tokens import DEFAULT_MODEL, MAX_FREQUENT_PRE_TOKENS, count_tokens
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    in_order,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def expected_token_counts(processor, rows):
    return in_order(
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "frequent", [0, 20, MAX_FREQUENT_PRE_TOKENS], ids=["all shuffled", "split", "usual"]
)
def test_counts_match_sentencepiece(spark, processor, frequent):
    rng = random.Random(2)
    pieces = [
        processor.id_to_piece(piece_id)
        for piece_id in rng.sample(range(len(processor)), 300)
    ]
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "▁",
        "<s>",
        "</s>",
        "\xa0",
        "ﬁ",
        "\U0010fffd",
        "the",
        ");",
    ]
    texts = [
        "".join(rng.choices(pieces + edge_cases * 20, k=rng.randrange(60)))
        for _ in range(400)
    ]
    rows = [*enumerate(texts + edge_cases), *EDGE_CASE_ROWS]
    counts_df = count_tokens(
        with_clashing_columns(make_corpus(spark, rows)), frequent=frequent
    )
    assert values(counts_df) == expected_token_counts(processor, rows)


def load_json_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def save_tokenizer(tokenizer: Tokenizer, directory: Path) -> str:
    tokenizer.save(path := str(directory / "tokenizer.json"))
    return path


def assert_token_counts_match(spark, tokenizer: Tokenizer, directory: Path) -> None:
    rng = random.Random(3)
    whitespace = [" "] * 8 + [
        "   ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
    ]
    fragments = ["the", "New", "York", "'s", "'", "12", "..."]
    fragments += ["à", "e\u0301", "\u0301", "ΟΣ", "İ", "語", "🎂", "\x00"]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    texts = [
        "".join(rng.choices(whitespace + fragments + added_tokens, k=rng.randrange(40)))
        for _ in range(2000)
    ]
    rows = [*enumerate(texts + whitespace), *EDGE_CASE_ROWS]
    counts_df = count_tokens(
        with_clashing_columns(make_corpus(spark, rows)),
        save_tokenizer(tokenizer, directory),
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = (
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )
    assert values(counts_df, "doc_id", "n_tokens") == in_order(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_json_tokenizer(spark, tmp_path, name):
    assert_token_counts_match(spark, load_json_tokenizer(name), tmp_path)


def test_supports_added_tokens_with_spaces_and_ignores_truncation_and_padding(
    spark, tmp_path
):
    tokenizer = load_json_tokenizer()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.add_tokens(
        [
            "New York",
            AddedToken("[turn]", rstrip=True),
            AddedToken("{mask}", lstrip=True),
        ]
    )
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=3)
    assert_token_counts_match(spark, tokenizer, tmp_path)


def test_json_tokenizer_input_is_pre_tokenized_into_words(spark, tmp_path):
    vocabulary = load_vocabulary(spark, save_tokenizer(load_json_tokenizer(), tmp_path))
    pre_tokens, offsets = vocabulary.pre_tokens(pa.array(["to be,  or", "", "not to"]))
    assert (pre_tokens.to_pylist(), offsets.tolist()) == (
        ["to", " be,", "  or", "not", " to"],
        [0, 3, 3, 5],
    )


@pytest.mark.parametrize(
    ("step", "value"),
    [
        ("pre_tokenizer", pre_tokenizers.ByteLevel(use_regex=False)),
        ("normalizer", normalizers.Prepend("▁")),
    ],
    ids=["merges across spaces", "marks the start"],
)
def test_rejects_tokenizer_with_non_additive_counts(spark, tmp_path, step, value):
    tokenizer = load_json_tokenizer()
    setattr(tokenizer, step, value)
    with pytest.raises(ValueError, match="split texts at spaces"):
        load_vocabulary(spark, save_tokenizer(tokenizer, tmp_path))


def test_query_matches_sentencepiece_on_sample_corpus(spark, data_dir, processor):
    expected = expected_token_counts(
        processor, values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert values(queries.token_counts(spark, data_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]


def test_handles_empty_input(spark):
    assert count_tokens(make_corpus(spark, [])).isEmpty()
