"""Parse a page's positioned words or table rows into lines of text cells, then into transactions.

Each page is one row holding its ``bank_name`` and its ``words`` in extraction order; the physical page size keeps
that array small. Pages are independent, so nothing here shuffles and a long statement is processed in parallel. All
layouts share one query plan, with their differences expressed as CASE expressions on the bank.

Word and ruled layouts both produce *line groups* (the ``runs`` column): a dated line and its undated continuation
lines, which together form one transaction.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
    translate,
    when,
)

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.lists import explode_with_position
from ledgerloom.functions.money import parse_amount, strip_amount_suffix
from ledgerloom.functions.text import sql_string_literal, strip
from ledgerloom.operators.layouts import (
    FIELDS,
    Banks,
    TableAnchor,
    RuledLayout,
    WordLayout,
)
from ledgerloom.operators.pinning import with_materialised_column
from ledgerloom.schemas import MONEY

AMOUNTS = ("debit", "credit", "balance")

# Top margin above the first row of a headerless table, in points.
FIRST_ROW_MARGIN = 5

_LINE_GROUPS_TYPE = f"array<array<struct<{''.join(f'{field}_text: string, ' for field in FIELDS)}txn_date: date>>>"


def _layout_case_sql(banks: Banks, build_sql: Callable[[WordLayout], object]) -> str:
    """Build a SQL expression that selects ``build_sql(layout)`` by the row's ``bank_name``."""
    default = build_sql(banks.default_layout)
    branches = [
        f"WHEN {sql_string_literal(bank)} THEN {build_sql(layout)}"
        for bank, layout in banks.layouts_of(WordLayout).items()
        if build_sql(layout) != default
    ]
    return (
        f"CASE bank_name {' '.join(branches)} ELSE {default} END"
        if branches
        else f"({default})"
    )


def _with_line_groups(
    pages: DataFrame, array_col: str, start_condition: str
) -> DataFrame:
    """Add ``runs`` by splitting ``array_col`` before each index ``i`` that satisfies ``start_condition``.

    Elements before the first match are dropped.
    """
    boundaries_df = with_materialised_column(
        pages,
        "cuts",
        expr(f"filter(transform({array_col}, (item, i) -> i), i -> {start_condition})"),
    )
    group_sql = f"slice({array_col}, cut + 1, coalesce(get(cuts, k + 1), size({array_col})) - cut)"
    return boundaries_df.withColumn(
        "runs", expr(f"transform(cuts, (cut, k) -> {group_sql})")
    )


def _anchor_tops(
    banks: Banks, get_anchor: Callable[[WordLayout], TableAnchor | None]
) -> Column:
    """Return the ``top`` coordinates of the words that match a table anchor, in extraction order."""

    def build_candidates_sql(layout: WordLayout) -> str:
        anchor = get_anchor(layout)
        if anchor is None:
            return "slice(words, 1, 0)"
        bounds = {
            "word.x0 >=": anchor.from_x,
            "word.x0 <": anchor.left_of,
            "word.top >": anchor.below,
        }
        predicates = [
            f"{comparison} {bound}"
            for comparison, bound in bounds.items()
            if bound is not None
        ]
        if anchor.pattern is not None:
            predicates.append(f"word.text RLIKE {sql_string_literal(anchor.pattern)}")
        return f"filter(words, word -> {' AND '.join(predicates) or 'true'})"

    def needs_date(layout: WordLayout) -> bool:
        anchor = get_anchor(layout)
        return anchor is not None and anchor.pattern is None

    skip_date_check = expr(f"NOT {_layout_case_sql(banks, needs_date)}")
    candidates = expr(_layout_case_sql(banks, build_candidates_sql))
    return F.filter(
        candidates, lambda word: skip_date_check | parse_date(word.text).isNotNull()
    ).top


def _table_body_sql(layout: WordLayout) -> str:
    """Build SQL for the words below ``table_top``, sorted in the order used to match stop markers.

    ``level`` is a word's vertical position, quantised to grid lines or, without a line height, to tenths of a point.
    Sorting a line's ``cell`` structs puts them in reading order.
    """
    if layout.line_height:
        order = f"rint(word.top / {layout.line_height}D) AS level, word.x0 AS across"
        cell_order = "0D AS down"
    else:
        order = "rint(word.top * 10) AS level, 0D AS across"
        cell_order = "word.top AS down"
    band_branches = " ".join(
        f"WHEN word.x0 < {right} AND word.x0 >= {left} THEN {FIELDS.index(field)}"
        for field, (left, right) in layout.bands.items()
    )
    cell = f"struct({cell_order}, word.x0, word.word_no AS word_no, CASE {band_branches} END AS field_no, word.text AS text)"
    body_words = "filter(words, word -> word.top > table_top)"
    return f"sort_array(transform({body_words}, word -> struct({order}, word.word_no, {cell} AS cell)))"


def _with_lines(pages: DataFrame, banks: Banks) -> DataFrame:
    """Add ``start_rule`` (how the table was detected) and ``lines`` (each an array of positioned words)."""
    header_top = get(_anchor_tops(banks, lambda layout: layout.header), 0)
    first_row_top = (
        array_min(_anchor_tops(banks, lambda layout: layout.first_row))
        - FIRST_ROW_MARGIN
    )
    header_df = pages.withColumn("header_top", header_top)
    table_top_df = with_materialised_column(
        header_df, "table_top", coalesce("header_top", first_row_top)
    )
    body_df = with_materialised_column(
        table_top_df, "body", expr(_layout_case_sql(banks, _table_body_sql))
    )
    max_gap = _layout_case_sql(banks, lambda layout: round(layout.line_gap * 10))
    return _with_line_groups(
        body_df, "body", f"i = 0 OR body[i].level - body[i - 1].level > {max_gap}"
    ).selectExpr(
        *pages.columns,
        "nvl2(header_top, 'header', nvl2(table_top, 'fallback', 'none')) AS start_rule",
        "transform(runs, run -> sort_array(run.cell)) AS lines",
        "transform(runs, run -> upper(array_join(run.cell.text, ''))) AS run_on_texts",
    )


def _with_cells(pages: DataFrame, banks: Banks) -> DataFrame:
    """Extend ``_with_lines`` with a ``grid`` of text cells and ``above_footer``, the line count before the footer."""

    def has_stop_marker(layout: WordLayout) -> str:
        return (
            " OR ".join(
                f"contains(text, {sql_string_literal(marker)})"
                for marker in layout.stop_markers
            )
            or "false"
        )

    words_by_field = {
        field: f"filter(line, word -> word.field_no = {index}).text"
        for index, field in enumerate(FIELDS)
    }
    cells = ", ".join(
        f"array_join({words}, ' ') AS {field}_text"
        for field, words in words_by_field.items()
    )
    stop_flags = (
        f"transform(run_on_texts, text -> {_layout_case_sql(banks, has_stop_marker)})"
    )
    return _with_lines(pages, banks).selectExpr(
        "*",
        f"transform(lines, line -> struct({cells}, {words_by_field['date']} AS date_words)) AS grid",
        f"int(array_position(array_append({stop_flags}, true), true)) - 1 AS above_footer",
    )


def with_word_line_groups(pages: DataFrame, banks: Banks) -> DataFrame:
    """Add ``runs``, the line groups built from the words above each page's footer."""
    has_bracketed_dates = expr(
        _layout_case_sql(banks, lambda layout: layout.bracketed_dates)
    )

    def with_txn_date(line: Column) -> Column:
        unbracketed = transform(line.date_words, lambda word: btrim(word, lit("()")))
        texts = when(has_bracketed_dates, unbracketed).otherwise(array(line.date_text))
        txn_date = get(array_compact(transform(texts, parse_date)), 0)
        return line.dropFields("date_words").withField("txn_date", txn_date)

    body_lines_df = with_materialised_column(
        _with_cells(pages, banks),
        "kept",
        transform(expr("slice(grid, 1, above_footer)"), with_txn_date),
    )
    return _with_line_groups(body_lines_df, "kept", "kept[i].txn_date IS NOT NULL")


def _rows_to_line_groups(rows: Column, layout: RuledLayout) -> Column:
    def is_candidate_row(cells: Column) -> Column:
        header_predicates = [
            get(cells, 0).contains(word) for word in layout.header_words
        ] or [lit(False)]
        return (array_size(cells) >= layout.min_cells) & ~reduce(
            and_, header_predicates
        ).eqNullSafe(True)

    def to_line_group(cells: Column) -> Column:
        text = dict.fromkeys(FIELDS, lit(""))
        text |= {
            field: coalesce(get(cells, position - 1), lit(""))
            for field, position in layout.cells.items()
        }
        text["narration"] = strip(translate(text["narration"], "\n", " "))
        text["ref"] = strip(text["ref"])
        text["balance"] = strip_amount_suffix(text["balance"])
        line = (text[field].alias(f"{field}_text") for field in FIELDS)
        return array(struct(*line, parse_date(text["date"]).alias("txn_date")))

    return F.filter(
        transform(F.filter(rows, is_candidate_row), to_line_group),
        lambda group: group[0].txn_date.isNotNull(),
    )


def ruled_line_groups(rows: Column, banks: Banks) -> Column:
    """Convert each dated, non-header table row with enough cells into a single-line group.

    The result is null if the bank does not use a ruled layout.
    """
    bank_branches = (
        when(col("bank_name") == bank, _rows_to_line_groups(rows, layout))
        for bank, layout in banks.layouts_of(RuledLayout).items()
    )
    return coalesce(*bank_branches, lit(None).cast(_LINE_GROUPS_TYPE))


def _field_texts(banks: Banks, field: str) -> Column:
    """Return a field's first cell in ``run``, plus non-empty continuation cells if the layout allows them."""
    first = f"array(run[0].{field}_text)"
    continued = f"filter(run.{field}_text, (text, i) -> i = 0 OR text != '')"
    return expr(
        _layout_case_sql(
            banks, lambda layout: continued if field in layout.continued else first
        )
    )


def _first_nonzero_amount(texts: Column) -> Column:
    """Return the first non-zero amount, or 0 if there is none."""
    zero = lit(0).cast(MONEY)
    amounts = transform(array_remove(texts, ""), parse_amount)
    return coalesce(get(array_remove(amounts, zero), 0), zero)


def transaction_columns(banks: Banks) -> list[Column]:
    """Build transaction columns from the dated line of ``run`` and any continuation cells the layout allows."""
    txn_date = expr("run[0].txn_date")
    narration, ref, value_date = (
        array_join(_field_texts(banks, name), " ")
        for name in ("narration", "ref", "value_date")
    )
    has_dashed_refs = expr(_layout_case_sql(banks, lambda layout: layout.dashed_refs))
    return [
        txn_date.alias("txn_date"),
        narration.alias("narration"),
        when(has_dashed_refs, strip(translate(ref, "-", "")))
        .otherwise(ref)
        .alias("ref_no"),
        coalesce(parse_date(value_date), txn_date).alias("value_date"),
        *(
            _first_nonzero_amount(_field_texts(banks, field)).alias(field)
            for field in AMOUNTS
        ),
    ]


def word_placement(pages: DataFrame, banks: Banks) -> DataFrame:
    """Return one row per table word with its line and field; the field is null outside all column bands."""
    words = explode_with_position(
        _with_lines(pages, banks), "lines", "line_no", "line"
    ).selectExpr("*", "inline(line)")
    field = f"get(array{FIELDS}, field_no) AS field"
    return words.selectExpr(
        "statement_id", "page_no", "word_no", "bank_name", "text", "line_no", field
    )


def line_cells(pages: DataFrame, banks: Banks) -> DataFrame:
    """Return one row per table line, including the footer, with its unparsed cells."""
    lines = explode_with_position(_with_cells(pages, banks), "grid", "line_no", "line")
    cells = (f"line.{field}_text" for field in FIELDS)
    return lines.selectExpr(
        "statement_id",
        "page_no",
        "line_no",
        *cells,
        "line_no > above_footer AS in_footer",
    )


def page_extraction_stats(pages: DataFrame, banks: Banks) -> DataFrame:
    """Return one row per page with its table detection rule and its word, line and transaction counts."""
    return with_word_line_groups(pages, banks).selectExpr(
        "statement_id",
        "page_no",
        "bank_name",
        "start_rule",
        "bigint(size(words)) AS word_count",
        "bigint(size(flatten(lines))) AS body_words",
        "bigint(size(lines)) AS line_count",
        "above_footer < size(lines) AS reached_footer",
        "bigint(size(runs)) AS transactions",
    )
