"""Predefined corpus queries: each takes a session and a directory of corpus tables, and returns one DataFrame.

They report digests instead of texts, so that two runs are cheap to compare. The classifiers hold a fold of the
documents out of training and flag it, so that their accuracy can be computed from the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerloom.llm.collocations import find_collocations
from ledgerloom.llm.columns import sanitize_text
from ledgerloom.llm.corpus import sample_labelled_documents, read_table
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.filter_audit import audit_filter_orders, compute_filter_flags
from ledgerloom.llm.fingerprints import compare_versions
from ledgerloom.llm.language import fit_language_model, identify_languages
from ledgerloom.llm.lines import build_line_dedup_report
from ledgerloom.llm.mixing import Mixture, fit_domain_model, fit_mixture
from ledgerloom.llm.near_duplicates import find_near_duplicate_clusters
from ledgerloom.llm.personal_data import find_personal_data, fit_tagger
from ledgerloom.llm.tokens import count_tokens
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.llm.urls import apply_url_rules, create_rule_table

CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
DOMAIN_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
MAX_DOMAIN_EXAMPLES = 20_000
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _joined_digest(texts: Column) -> Column:
    return sha2(array_join(texts, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that are covered by benchmark 10-grams, and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _joined_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed the model's context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's total lines and dropped duplicate lines, with a digest of the deduplicated text."""
    report = build_line_dedup_report(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def summarize_personal_data(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, and all its ``spans`` as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(docs, fit_tagger(labelled_docs)).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        _joined_digest(format_spans(pattern_matches)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def compute_edit_similarity(versions: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each ``text`` to its ``edited`` version and to the ``next`` document."""
    with_metadata = versions.withColumns(
        {
            "n_chars": length(sanitize_text()).cast("long"),
            "edited_sha256": sha2(sanitize_text("edited"), 256),
        }
    )
    passthrough_cols = ("doc_id", "n_chars", "edited_sha256")
    return compare_versions(
        with_metadata, ("edited", "next"), passthrough_cols
    ).selectExpr(
        *passthrough_cols,
        "fingerprint",
        "edited_fingerprint",
        "edited_difference.likeness AS near_edited",
        "next_difference.likeness AS near_next",
    )


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates for ``DOMAIN_TARGETS``, training the domain model on documents that ``labels`` marks as good."""
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    model = fit_domain_model(
        sample_labelled_documents(
            docs.select("doc_id", "text", "lang"), high_quality_ids, MAX_DOMAIN_EXAMPLES
        ),
        "lang",
    )
    return fit_mixture(docs, model, DOMAIN_TARGETS)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate in the mixture and the number of copies sampled."""
    return fit_language_mixture(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).report()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to allow or block each page. A page that matches no rule is allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two or three words that occur at least ten times.

    ``a`` counts the phrase, ``l`` and ``r`` the two sides of its weakest split, and ``n`` all words of the language.
    """
    ranked = find_collocations(read_table(spark, data_dir, "documents"))
    count_exprs = ("count AS a", "left_count AS l", "right_count AS r", "n_words AS n")
    return ranked.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five quality filters remove from each source, at every step of all 120 filter orders."""
    return audit_filter_orders(
        compute_filter_flags(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "labels"),
    )
