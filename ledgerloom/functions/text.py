"""String column expressions, plus two general helpers for building expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    expr,
    get,
    initcap,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Characters reserved in chat Markdown.
MARKDOWN_SPECIAL_PATTERN = r"[_*\[\]()~`>#+\-=|{}.!]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, which may reference it repeatedly or conditionally."""
    return get(transform(array(value), lambda x: body(x)), 0)


def sql_string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded to prevent SQL injection."""
    return f"string(X'{value.encode().hex()}')"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def to_title_case(upper_text: Column, word_characters: str) -> Column:
    """Convert uppercase text to title case by lowercasing all but the first character of each word.

    ``word_characters`` is the body of a regex character class. ``initcap`` treats only spaces as word boundaries, so
    it is used only for the common case of ASCII words separated by spaces.
    """

    def capitalize_words(text: Column) -> Column:
        tokens = regexp_extract_all(text, lit(f"(?s)[{word_characters}]+|."), 0)
        words = transform(
            tokens, lambda word: concat(left(word, lit(1)), lower(substr(word, lit(2))))
        )
        has_special_chars = text.rlike(rf"[^ {word_characters}]|\P{{ASCII}}")
        return when(has_special_chars, array_join(words, "")).otherwise(initcap(text))

    return let(upper_text, capitalize_words)


def escape_markdown(value: Column) -> Column:
    """Cast a value to string and backslash-escape Markdown special characters."""
    return regexp_replace(value.cast("string"), MARKDOWN_SPECIAL_PATTERN, r"\\$0")


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns joined with ``|``, treating nulls as empty strings."""
    parts = ", ".join(f"coalesce(string(`{column}`), '')" for column in columns)
    return expr(f"md5(concat_ws('|', {parts}))")
