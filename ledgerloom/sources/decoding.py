"""Decode file bytes into pages of text, positioned words and table cells.

A decoder maps a column of file contents to a ``DECODED_PAGES`` column, returning null for files that cannot be
decoded. A corrupt file therefore affects only its own row and does not fail the job.
"""

import io
import json
from collections.abc import Callable
from importlib.util import find_spec

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    expr,
    forall,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    size,
    substr,
    substring_index,
    try_validate_utf8,
    when,
)

from ledgerloom.functions.lists import explode_with_position
from ledgerloom.functions.text import let
from ledgerloom.schemas import DECODED_PAGES
from ledgerloom.sources.files import (
    FILE_IDENTITY_COLUMNS,
    MAX_FILE_BYTES,
    reject_reason,
)

Decoder = Callable[[Column], Column]

_ENVELOPE_SCHEMA = f"bodies array<struct<pages: {DECODED_PAGES.simpleString()}>>, closed boolean, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def json_decoder(content: Column) -> Column:
    """Decode files that contain a ``%PDF-`` header line followed by their pages as one UTF-8 JSON object."""
    first_line_bytes = octet_length(substring_index(content.cast("string"), "\n", 1))
    return _parse_json_pages(
        try_validate_utf8(substr(content, first_line_bytes + 2).cast("string"))
    )


def python_decoder(decode: Callable[[bytes], list[dict]]) -> Decoder:
    """Build a decoder from a function that takes one file's bytes and returns its pages or raises an exception."""

    def decode_to_json(content: bytes | None) -> str | None:
        try:
            return None if content is None else json.dumps({"pages": decode(content)})
        except (ImportError, MemoryError):
            raise  # These indicate an executor problem, not a corrupt file.
        except Exception:
            return None

    def decode_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decode_to_json(content.as_py()) for content in contents], pa.string()
        )

    return lambda content: _parse_json_pages(arrow_udf(decode_files, "string")(content))


def pdf_decoder() -> Decoder:
    """Return a decoder for real text-based PDFs. Requires the optional ``pdfplumber`` package on every executor."""
    if find_spec("pdfplumber") is None:
        raise ModuleNotFoundError(
            "Decoding real PDFs needs pdfplumber: install ledgerloom[pdf]."
        )
    return python_decoder(read_pdf_pages)


def read_pdf_pages(content: bytes) -> list[dict]:
    """Extract the pages of a text-based PDF as records matching the ``DECODED_PAGES`` schema."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as document:
        return [
            {
                "text": page.extract_text(),
                "words": [
                    {key: word[key] for key in ("text", "x0", "top")}
                    for word in page.extract_words()
                ],
                "tables": page.extract_tables(),
            }
            for page in document.pages
        ]


def _parse_json_pages(body: Column) -> Column:
    # from_json ignores anything after the first object. Wrapping the body in an envelope makes trailing data an error.
    envelope = from_json(
        concat(lit('{"bodies":['), body, lit('],"closed":true}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )

    def is_valid_page(page: Column) -> Column:
        has_valid_words = forall(
            page.words,
            lambda word: word.text.isNotNull() & (word.x0 + word.top).isNotNull(),
        )
        return has_valid_words & forall(page.tables, lambda table: table.isNotNull())

    def validate_pages(parsed: Column) -> Column:
        pages = get(parsed.bodies, 0).pages
        is_single_object = (
            parsed.damage.isNull() & parsed.closed & (size(parsed.bodies) == 1)
        )
        return when(is_single_object & forall(pages, is_valid_page), pages)

    return let(envelope, validate_pages)


def decode_statements(
    files: DataFrame, decoder: Decoder = json_decoder, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Return one row per file with its decoded ``pages`` or a ``failure`` (a reject reason or ``undecodable``)."""
    validated_df = files.withColumn("reject_reason", reject_reason(max_bytes))
    decoded_df = validated_df.withColumn(
        "pages", decoder(expr("if(reject_reason IS NULL, content, NULL)"))
    )
    failure_expr = (
        "coalesce(reject_reason, if(pages IS NULL, 'undecodable', NULL)) AS failure"
    )
    return decoded_df.selectExpr(*FILE_IDENTITY_COLUMNS, failure_expr, "pages")


def numbered_words(words_col: str) -> Column:
    """Add a 1-based ``word_no`` to each element of a page's word array."""
    fields = "i + 1 AS word_no, word.text AS text, word.x0 AS x0, word.top AS top"
    return expr(f"transform({words_col}, (word, i) -> struct({fields}))")


def _explode_pages(documents: DataFrame, field: str) -> DataFrame:
    pages_df = documents.selectExpr(
        "statement_id", "account_id", f"pages.{field} AS pages"
    )
    return explode_with_position(pages_df, "pages", "page_no", field)


def page_text(documents: DataFrame) -> DataFrame:
    """Build the ``PAGE_TEXT`` table from decoded documents."""
    return _explode_pages(documents, "text")


def page_words(documents: DataFrame) -> DataFrame:
    """Build the ``PAGE_WORDS`` table from decoded documents."""
    return (
        _explode_pages(documents, "words")
        .select("*", inline(numbered_words("words")))
        .drop("words")
    )


def table_rows(documents: DataFrame) -> DataFrame:
    """Build the ``TABLE_ROWS`` table from decoded documents."""
    tables_df = explode_with_position(
        _explode_pages(documents, "tables"), "tables", "table_no", "rows"
    )
    return explode_with_position(tables_df, "rows", "row_no", "cells")


def page_inventory(documents: DataFrame) -> DataFrame:
    """Return each decoded page's text, word count and table row count, plus a page 0 row per undecodable file."""
    accepted_df = documents.filter("size(pages) > 0 OR failure = 'undecodable'")
    return accepted_df.select(
        "statement_id", posexplode_outer("pages").alias("index", "page")
    ).selectExpr(
        "statement_id",
        "coalesce(index + 1, 0) AS page_no",
        "page.text",
        "bigint(coalesce(array_size(page.words), 0)) AS word_count",
        "bigint(coalesce(array_size(flatten(page.tables)), 0)) AS table_row_count",
        "index IS NULL AS failed",
    )
