from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.sources.scratch import materialise, unique_scratch_path
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)

FOOTER = generate_text(500, 10)
QUESTION = generate_text(501, 12)
LANGUAGES = ["en"] * 30 + ["de"] * 5 + ["fr"] * 5


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [*((doc_id, 1, 0) for doc_id in range(len(LANGUAGES))), (None, None, None)]
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    table(
        spark, "item_id long, text string", [(1, QUESTION), (None, None)]
    ).write.parquet(f"{path}/benchmark.parquet")
    make_corpus(spark, []).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    rows = [
        (n, generate_text(n, 300, lang) + f"\n{FOOTER}" * (n < 5), lang)
        for n, lang in enumerate(LANGUAGES)
    ]
    rows += [
        (50, f"{generate_text(7, 300)} more", "en"),
        (51, f"{generate_text(51, 40)} {QUESTION}", None),
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] not in (904, 906)]
    docs = with_clashing_columns(make_corpus(spark, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialise(stage(spark, docs, folder)))
    language_filtered_df, line_deduped_df, deduped_df, decontaminated_df, mixture_df = (
        results
    )

    base_ids = list(range(len(LANGUAGES)))
    assert [result.dtypes for result in results] == [input_dtypes] * 4 + [
        [*input_dtypes, ("copy_no", "bigint")]
    ]
    assert (
        values(language_filtered_df, "doc_id")
        == values(line_deduped_df, "doc_id")
        == [None, *base_ids, 50, 51, 905, 907, 907, 907]
    )
    assert values(line_deduped_df.filter(col("text").contains(FOOTER)), "doc_id") == [4]
    assert line_deduped_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert values(deduped_df, "doc_id") == [None, *base_ids, 51, 905, 907, 907]
    assert values(decontaminated_df, "doc_id") == [None, *base_ids, 905, 907, 907]
    counts_by_lang = dict(values(mixture_df.groupBy("lang").count()))
    assert (
        counts_by_lang["de"] == counts_by_lang["fr"] == 20 and counts_by_lang["en"] < 30
    )


def test_runs_end_to_end_on_sample_corpus_with_edge_case_rows(
    spark, data_dir, tmp_path
):
    docs = read_table(spark, data_dir, "documents").unionByName(
        make_corpus(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read_table(spark, data_dir, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    scratch_dir = Path(urlparse(unique_scratch_path(spark, "probe")).path).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    output_df = corpus_pipeline.run(spark, str(tmp_path)).filter("copy_no = 1")
    assert set(scratch_dir.rglob("*.parquet")) - existing_files == {
        Path(urlparse(file).path) for file in output_df.inputFiles()
    }
    texts = values(output_df, "text")
    assert docs.count() / 3 < len(texts) == len(set(texts)) and all(texts)
    assert (
        find_contamination(output_df, read_table(spark, data_dir, "benchmark"))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_empty_corpus_returns_empty_mixture(spark, folder):
    mixture_df = corpus_pipeline.run(spark, folder)
    assert (mixture_df.columns, mixture_df.count()) == (
        ["doc_id", "text", "lang", "n_chars", "copy_no"],
        0,
    )
