"""Five-stage pipeline that builds a training mixture from a raw corpus, persisting the output of each stage.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All stages handle
nulls in any column, empty and very long texts, duplicate rows and empty input, and pass extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.language import fit_language_model, filter_by_language
from ledgerloom.llm.lines import drop_duplicate_lines
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.queries import fit_language_mixture
from ledgerloom.sources.scratch import own_scratch, unique_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the corpus's ``lang`` column.

    Texts that are null, ambiguous or have no letters are dropped. A document's own ``lang`` may be null; if all
    ``lang`` values are null, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last one, and recompute ``n_chars``.

    No rows are dropped, even if a text becomes empty. Duplicate rows count as one document, and null texts stay null.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target domain proportions. Texts with no words are dropped.

    Copies are numbered in ``copy_no``, overwriting any existing column of that name.
    """
    return fit_language_mixture(docs, read_table(spark, sf_dir, "labels")).sample(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet in the checkpoint directory.

    A stage's temporary tables are deleted when it finishes. Intermediate outputs are deleted when the run finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = unique_scratch_path(spark, "mixture")
    with own_scratch(spark) as intermediate_dir:
        paths = [
            *(f"{intermediate_dir}/{name}" for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            with own_scratch(spark):
                stage_df = stage(spark, docs, sf_dir)
                stage_df.write.parquet(path)
            docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs
