"""Find collocations: phrases whose parts mostly co-occur, such as names, terms and boilerplate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from ledgerloom.llm.phrase_counts import PhraseCounter, PhraseCounts
from ledgerloom.operators.skew import salted_join, hash_salt
from ledgerloom.sources.scratch import materialise

SCORE_SCALE = 1_000_000
DEFAULT_TOP_K = 2000
# Hash buckets per language in each round of top-k selection, so no single task has to sort a whole language.
_FREQUENCY_TIERS = (4096, 256, 16, 1)


def _split_phrase(cut: Column) -> Column:
    """Split ``phrase`` into left and right parts after the first ``cut`` words."""
    cut_from_end = cut - col("size")
    return array(
        *(
            call_function("substring_index", "phrase", lit(" "), count)
            for count in (cut, cut_from_end)
        )
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer candidate that accounts for at least ``percent`` of their occurrences.

    Checking one-word extensions is sufficient, because longer extensions are never more frequent.
    """
    subphrases = array(_split_phrase(col("size") - 1)[0], _split_phrase(lit(1))[1])
    extension_counts = candidates.filter("size > 2").select(
        "lang", explode(subphrases).alias("phrase"), "count"
    )
    max_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = 100 * col("longer") >= percent * col("count")
    return (
        candidates.join(max_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("longer")
    )


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the ``score``, ``cut``, ``left_count`` and ``right_count`` of each candidate's lowest-scoring split."""
    cuts = sequence(lit(1), col("size") - 1)
    parts = candidates.select(
        "*", posexplode(flatten(transform(cuts, _split_phrase))).alias("place", "part")
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "count AS part_count")
    grouped = salted_join(
        parts, part_counts, ["lang", "part"], hash_salt("phrase")
    ).groupBy(*candidates.columns)
    with_counts = grouped.agg(
        sort_array(collect_list(struct("place", "part_count")))["part_count"].alias(
            "parts"
        )
    )

    def score_split(cut: Column) -> Column:
        left = col("parts")[2 * cut - 2]
        right = col("parts")[2 * cut - 1]
        numerator = col("count").cast("decimal(19, 0)") * col("count") * SCORE_SCALE
        score = call_function("div", numerator, left.cast("decimal(19, 0)") * right)
        return struct(
            score.alias("score"),
            cut.alias("cut"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    scored = with_counts.withColumn("weakest", array_min(transform(cuts, score_split)))
    return scored.select("lang", "phrase", "count", "weakest.*")


def _select_top_k(scored: DataFrame, top_k: int) -> DataFrame:
    for num_buckets in _FREQUENCY_TIERS:
        window = Window.partitionBy("lang", pmod(F.hash("phrase"), lit(num_buckets)))
        rank = (
            row_number()
            .over(window.orderBy(desc("score"), desc("count"), "phrase"))
            .cast("long")
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= top_k)
    return scored


def rank_collocations(
    counts: PhraseCounts, top_k: int = DEFAULT_TOP_K, subsumption_percent: int = 50
) -> DataFrame:
    """Return the ``top_k`` collocations per ``lang`` among the counted phrases of two or more words.

    Each two-way split of a phrase has the exact score ``floor(SCORE_SCALE * count^2 / (left_count * right_count))``.
    The lowest-scoring split is used, with ties going to the first. A phrase is excluded if a longer frequent phrase
    containing it accounts for at least ``subsumption_percent`` of its occurrences. ``rank`` orders by score descending,
    count descending, then the phrase's bytes. ``n_words`` is the total word count for the language.
    """
    candidates = counts.phrases.withColumn("size", size(split("phrase", " "))).filter(
        "size > 1"
    )
    ranked = _select_top_k(
        _scored(
            materialise(_drop_subsumed_phrases(candidates, subsumption_percent)),
            counts.phrases,
        ),
        top_k,
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "cut",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )
    return ranked.join(counts.totals, "lang").select(*columns)


def find_collocations(
    docs: DataFrame,
    counter: PhraseCounter = PhraseCounter(),
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run ``rank_collocations`` on a corpus. See ``PhraseCounter.count`` for nulls, empty texts and duplicates."""
    return rank_collocations(counter.count(docs), top_k)
