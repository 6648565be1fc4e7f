"""Match URLs against any number of allow and block rules, using an equi-join instead of testing every rule.

Each URL is expanded into candidate (host suffix, path prefix) pairs. Candidates are joined to rules on a prefix of
their SHA-256 digest, and the full digest confirms a match.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from ledgerloom.llm.columns import lower_ascii
from ledgerloom.operators.pinning import with_materialised_column
from ledgerloom.sources.scratch import materialise

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
# A shape is a (host label count, path length) pair. The rule shapes are embedded in the query plan as a literal.
MAX_SHAPES = 20_000

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def _hash_host_path(host: Column, path: Column) -> Column:
    # A URL's host and path cannot contain the separator, so the concatenation is unambiguous.
    return unhex(sha2(concat_ws("#", host, path), 256))


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Materialise one row per rule digest, with its ``shape`` and a ``ruling`` struct that sorts by precedence."""
    valid_rules = rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    hashed = valid_rules.select(
        _hash_host_path(host, path).alias("rule_digest"),
        array(_count_host_labels(host), length(path)).alias("shape"),
        struct(
            length(rule).alias("length"),
            "verdict",
            length(host).alias("host_length"),
            rule.alias("rule"),
        ),
    )
    return materialise(
        hashed.toDF("rule_digest", "shape", "ruling")
        .groupBy(1, 2)
        .agg(F.max("ruling").alias("ruling"))
    )


def _distinct_rule_shapes(hashed_rules: DataFrame) -> Column:
    """Return the distinct rule shapes. Candidates of any other shape cannot match, so they are never generated."""
    shapes = [
        row.shape
        for row in hashed_rules.select("shape").distinct().take(MAX_SHAPES + 1)
    ]
    if len(shapes) > MAX_SHAPES:
        raise ValueError(
            f"The rules have more than {MAX_SHAPES} combinations of host depth and path length."
        )
    return from_json(lit(str(shapes)), "array<array<int>>")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` (or null) and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is lower-cased; the path continues to the
    next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence; ties go to a block rule, then to the longer host. If no rule matches, the verdict
    is ``default``. Rules without a host or a known verdict are ignored, and a null path is treated as empty.

    Rows are deduplicated by id, host and path. Null ids are kept, and other columns are ignored.
    """
    hashed_rules = _hash_rules(rules)
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = with_materialised_column(
        pages.select("page_id", "url"),
        "parts",
        struct(host.alias("host"), path.alias("path")),
    )
    urls = urls.select(
        "page_id", lower_ascii(col("parts.host")).alias("host"), "parts.path"
    )
    urls = with_materialised_column(
        urls, "largest", array(_count_host_labels(col("host")), length("path"))
    )

    def fits_url(shape: Column) -> Column:
        return (shape[0] <= col("largest")[0]) & (shape[1] <= col("largest")[1])

    def hash_candidate(shape: Column) -> Column:
        return _hash_host_path(
            call_function("substring_index", "host", lit("."), -shape[0]),
            left("path", shape[1]),
        )

    candidates = urls.withColumn(
        "digest",
        explode_outer(
            transform(
                F.filter(_distinct_rule_shapes(hashed_rules), fits_url), hash_candidate
            )
        ),
    )
    same_prefix = substring("digest", 1, prefix_bytes) == substring(
        "rule_digest", 1, prefix_bytes
    )
    by_url = candidates.join(hashed_rules, same_prefix, "left").groupBy(
        "page_id", "host", "path"
    )
    best_matches = by_url.agg(
        expr("max(ruling) FILTER (WHERE digest = rule_digest) AS ruling")
    )
    verdict = coalesce("ruling.verdict", lit(default))
    return best_matches.select(
        "page_id", "host", "path", "ruling.rule", verdict.alias("verdict")
    )
