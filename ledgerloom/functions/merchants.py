"""Merchant name extraction from transaction narrations.

Reports and the warehouse intentionally normalise names differently. Reports need a short display label. The
warehouse needs a stable dimension key, so its names are neither trimmed nor truncated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import left, lit, regexp_replace, trim, upper, when

from ledgerloom.functions.text import let, to_title_case, strip

# Matches the delimited reference number between the transfer type and the payee. It yields the same payee as the
# naive [-/ :]+\S+[-/ :]+ in linear time, whereas the naive pattern backtracks in cubic time on a long run of dashes.
_REFERENCE_NUMBER_PATTERN = r"(?:[-/ :]++\S+(?:[-/:]| [-/ :]*+)|[-/ :] *+[-/:][-/ :]++)"

# Payee patterns for UPI, card and bank-transfer narrations, in priority order.
REPORT_PATTERNS = (
    r"^UPI-([A-Za-z0-9 &']+?)(?:-[A-Za-z0-9@]{4,}|-\d|$)",
    r"POS\s+([A-Za-z][A-Za-z0-9 &']+)",
    rf"(?:NEFT|IMPS|RTGS){_REFERENCE_NUMBER_PATTERN}([A-Za-z][A-Za-z0-9 ]+)",
)
WAREHOUSE_PATTERNS = (
    r"^UPI-([A-Z0-9 &']+?)-",
    r"^POS\s+([A-Z][A-Z0-9 &']+)",
    rf"^(?:NEFT|IMPS|RTGS){_REFERENCE_NUMBER_PATTERN}([A-Z][A-Z0-9 ]+)",
)
MAX_REPORT_NAME_LENGTH = 40


def extract_report_merchant(narration: Column | str) -> Column:
    """Return the title-cased payee, falling back to the trimmed narration. Either is truncated to 40 characters."""
    text = strip(narration)

    def format_label(payee: Column) -> Column:
        return when(payee == "", text).otherwise(
            to_title_case(upper(trim(payee)), r"\p{L}")
        )

    # The non-greedy prefix makes each pattern search the whole narration before the next one is tried.
    combined_pattern = "|".join(
        pattern if pattern.startswith("^") else f".*?{pattern}"
        for pattern in REPORT_PATTERNS
    )
    payee_or_empty = regexp_replace(
        text, rf"(?isU)\A(?:{combined_pattern})?.*", "$1$2$3"
    )
    return left(let(payee_or_empty, format_label), lit(MAX_REPORT_NAME_LENGTH))


def extract_warehouse_merchant(narration: Column | str) -> Column:
    """Extract the payee from the start of the narration, falling back to the full narration, and title-case it."""
    name = regexp_replace(
        upper(narration), rf"(?s)\A(?:{'|'.join(WAREHOUSE_PATTERNS)}).*", "$1$2$3"
    )
    return to_title_case(name, r"\p{L}\p{N}'")
