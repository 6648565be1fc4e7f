"""Detect each statement's bank and extract its transactions from decoded files or page-level tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from ledgerloom.functions.lists import explode_with_position
from ledgerloom.functions.text import sql_string_literal
from ledgerloom.operators.bloom import bloom_semi_join
from ledgerloom.operators.layouts import (
    KNOWN_BANKS,
    SIGNATURES,
    UNKNOWN_BANK,
    Banks,
    RuledLayout,
)
from ledgerloom.operators.page_grid import (
    page_extraction_stats,
    ruled_line_groups,
    transaction_columns,
    with_word_line_groups,
)
from ledgerloom.operators.pinning import with_materialised_column
from ledgerloom.operators.skew import salted_join, hash_salt, with_row_number
from ledgerloom.schemas import PARSED_TRANSACTIONS
from ledgerloom.sources.decoding import numbered_words
from ledgerloom.sources.files import FILE_IDENTITY_COLUMNS
from ledgerloom.sources.scratch import checkpoint

PAGE_KEY = ("statement_id", "page_no")
STATEMENT_COLUMNS = ("statement_id", "account_id", "bank_name")
PRINTED_ORDER = ("page_no", "table_no", "row_no")
PAGES_PER_SLICE = 256


def detect_banks(
    page_text: DataFrame, signatures: Sequence[tuple[str, str]] = SIGNATURES
) -> DataFrame:
    """Return one row per statement with the ``bank_name`` of the first signature that matches its first two pages.

    Later pages are ignored because they contain only transactions, whose payees can mention other banks.
    """
    statements = page_text.groupBy("statement_id", "account_id").agg(
        expr(
            "array(max(if(page_no = 1, text, NULL)), max(if(page_no = 2, text, NULL))) AS texts"
        )
    )
    return _with_bank_name(statements, "texts", signatures).select(*STATEMENT_COLUMNS)


def _with_bank_name(
    statements: DataFrame, texts_col: str, signatures: Sequence[tuple[str, str]]
) -> DataFrame:
    search_text = expr(
        f"upper(coalesce(get({texts_col}, 0), '') || ' ' || coalesce(get({texts_col}, 1), ''))"
    )
    match_exprs = [
        f"if(contains(_text, {sql_string_literal(text.upper())}), {sql_string_literal(bank)}, NULL)"
        for bank, text in signatures
    ]
    bank_name = expr(
        f"coalesce({', '.join([*match_exprs, sql_string_literal(UNKNOWN_BANK)])})"
    )
    return with_materialised_column(
        statements.withColumn("_text", search_text), "bank_name", bank_name
    )


def _uses_word_layout(banks: Banks) -> Column:
    return ~col("bank_name").isin(list(banks.layouts_of(RuledLayout)))


def extract_from_documents(
    documents: DataFrame, banks: Banks = KNOWN_BANKS
) -> tuple[DataFrame, DataFrame]:
    """Parse decoded documents into two DataFrames: each file's ``failure`` or ``bank_name``, and the transactions.

    Each file is decoded and parsed within a single task, so its words are never shuffled or persisted. The file size
    limit also bounds the window partition used to number a statement's rows.
    """
    file_columns = (*FILE_IDENTITY_COLUMNS, "failure", "bank_name")
    pages = (
        _with_bank_name(documents, "pages.text", banks.signatures)
        .selectExpr(*file_columns, "posexplode_outer(pages) AS (page_index, page)")
        .withColumn(
            "words", when(_uses_word_layout(banks), numbered_words("page.words"))
        )
        .selectExpr(
            *file_columns, "page_index", "words", "flatten(page.tables) AS table_rows"
        )
    )
    # Outer explodes keep a placeholder row for every empty page and every file without pages.
    line_groups = posexplode_outer(
        coalesce(ruled_line_groups(col("table_rows"), banks), "runs")
    ).alias("run_index", "run")
    exploded = with_word_line_groups(pages, banks).select(
        *file_columns, "page_index", line_groups
    )
    parsed = checkpoint(exploded.select("*", *transaction_columns(banks)).drop("run"))

    files = parsed.filter(
        "coalesce(page_index, 0) = 0 AND coalesce(run_index, 0) = 0"
    ).selectExpr(
        *FILE_IDENTITY_COLUMNS,
        "failure",
        "if(failure IS NULL, bank_name, NULL) AS bank_name",
    )
    seq = (
        row_number()
        .over(Window.partitionBy("statement_id").orderBy("page_index", "run_index"))
        .cast("long")
    )
    return files, parsed.filter("run_index IS NOT NULL").withColumn("seq", seq).select(
        *PARSED_TRANSACTIONS.names
    )


def _with_banks(page_rows: DataFrame, statements: DataFrame) -> DataFrame:
    """Join page-level rows to ``statements`` to add the account and bank, dropping unmatched rows."""
    return salted_join(
        page_rows.drop("account_id"), statements, ["statement_id"], hash_salt("page_no")
    )


def group_words_by_page(
    statements: DataFrame,
    page_words: DataFrame,
    banks: Banks = KNOWN_BANKS,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Collect the words of each word-layout page into an array. This is the only time words are shuffled.

    By default, only pages with words are returned. Pages in ``pages`` (``PAGE_TEXT`` rows) are kept even if empty.
    """
    statements = checkpoint(statements.filter(_uses_word_layout(banks)))
    page_words = bloom_semi_join(page_words, statements, "statement_id")
    target_pages = _with_banks(
        (
            page_words.select(*PAGE_KEY).distinct()
            if pages is None
            else pages.select(*PAGE_KEY)
        ),
        statements,
    )
    words = page_words.groupBy(*PAGE_KEY).agg(
        expr("collect_list(struct(word_no, text, x0, top)) AS words")
    )
    # Force a sort-merge join: words compress so well that Spark would underestimate their size and broadcast them.
    joined = target_pages.join(words.hint("merge"), list(PAGE_KEY), "left")
    return joined.selectExpr(
        *STATEMENT_COLUMNS, "page_no", "coalesce(sort_array(words), array()) AS words"
    )


def _runs(
    statements: DataFrame,
    page_words: DataFrame | None,
    table_rows: DataFrame | None,
    banks: Banks,
) -> DataFrame:
    """Return one row per candidate transaction, with its statement, printed position and line group (``run``)."""
    branches = []
    if page_words is not None:
        pages = with_word_line_groups(
            group_words_by_page(statements, page_words, banks), banks
        )
        branches.append(
            explode_with_position(pages, "runs", "row_no", "run").withColumn(
                "table_no", lit(1)
            )
        )
    if table_rows is not None:
        line_group = explode(ruled_line_groups(array("cells"), banks))
        branches.append(
            _with_banks(table_rows, statements).withColumn("run", line_group)
        )
    return reduce(
        DataFrame.union,
        (df.selectExpr(*STATEMENT_COLUMNS, *PRINTED_ORDER, "run") for df in branches),
    )


def extract_from_pages(
    statements: DataFrame,
    page_words: DataFrame | None = None,
    table_rows: DataFrame | None = None,
    banks: Banks = KNOWN_BANKS,
) -> DataFrame:
    """Extract ``PARSED_TRANSACTIONS`` for ``statements`` (from ``detect_banks``) using each bank's layout.

    Omit ``page_words`` or ``table_rows`` if no statement needs it. Statement length is unbounded here, so
    ``seq`` is computed over page-range buckets.
    """
    line_groups = _runs(statements, page_words, table_rows, banks)
    parsed = checkpoint(
        line_groups.select("*", *transaction_columns(banks)).drop("run")
    )
    page_bucket = expr(f"page_no div {PAGES_PER_SLICE}")
    numbered = with_row_number(
        parsed, ["statement_id"], [page_bucket], PRINTED_ORDER, "seq"
    )
    return numbered.select(*PARSED_TRANSACTIONS.names)


def empty_statements(
    page_text: DataFrame,
    page_words: DataFrame,
    table_rows: DataFrame,
    banks: Banks = KNOWN_BANKS,
) -> DataFrame:
    """Find statements with no transactions, labelled ``no_words`` (scanned image) or ``no_rows`` (misparsed layout)."""
    statements = checkpoint(detect_banks(page_text, banks.signatures))
    non_empty_ids = (
        _runs(statements, page_words, table_rows, banks)
        .select("statement_id")
        .distinct()
    )
    page_counts = page_text.groupBy("statement_id").agg(count("*").alias("page_count"))
    word_counts = page_words.groupBy("statement_id").agg(count("*").alias("word_count"))
    return (
        statements.join(page_counts, "statement_id")
        .join(word_counts, "statement_id", "left")
        .join(non_empty_ids, "statement_id", "left_anti")
        .selectExpr(
            "statement_id",
            "bank_name",
            "page_count",
            "coalesce(word_count, 0) AS word_count",
            "if(word_count IS NULL, 'no_words', 'no_rows') AS reason",
        )
    )


def page_layout_audit(
    page_text: DataFrame, page_words: DataFrame, banks: Banks = KNOWN_BANKS
) -> DataFrame:
    """Report the table detection method and extraction statistics for each word-layout page."""
    statements = detect_banks(page_text, banks.signatures)
    return page_extraction_stats(
        group_words_by_page(statements, page_words, banks, pages=page_text), banks
    )
