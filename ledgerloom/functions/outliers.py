"""Exact z-score thresholds for detecting amounts more than z standard deviations above the mean.

Values often fall exactly on the threshold: given four equal debits and a larger one, the larger is exactly two
standard deviations above the mean. With floating point, whether it is flagged would depend on row order. Instead,
Spark sums integer moments in paise, which merge exactly across partitions and micro-batches, and each group's moments
are converted to a cutoff in whole paise. That last step exceeds Spark's 38-digit decimal precision, so it runs in
Python, on aggregated rows only.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import isqrt, sqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType, LongType

from ledgerloom.schemas import MONEY_TOTAL

DEFAULT_Z_THRESHOLD = 2.0

# Each amount is split as high * LIMB_BASE + low, and its square is summed in three parts to avoid overflow.
LIMB_BASE = 10**9
MOMENT_COLUMNS = ("debit_count", "paise", "high_high", "high_low", "low_low")
AMOUNT_UPPER_BOUND = 10**18


def to_paise(amount_col: str) -> Column:
    """Convert a rupee amount to integer paise."""
    return expr(f"bigint(`{amount_col}` * 100)")


def moment_terms(amount_col: str) -> dict[str, Column]:
    """Return a row's contribution to each of the ``MOMENT_COLUMNS``. Only positive amounts contribute."""
    paise = f"bigint(greatest(`{amount_col}`, 0) * 100)"
    high = f"({paise} div {LIMB_BASE})"
    low = f"({paise} % {LIMB_BASE})"
    sum_terms = [paise, f"{high} * {high}", f"{high} * {low}", f"{low} * {low}"]
    terms = [
        f"if(`{amount_col}` > 0, 1L, 0L)",
        *(f"cast({term} AS decimal(28, 0))" for term in sum_terms),
    ]
    return {name: expr(term) for name, term in zip(MOMENT_COLUMNS, terms)}


def z_to_fraction(z: float) -> Fraction:
    """Convert ``z`` to an exact fraction via its decimal string: 2.1 becomes 21/10, not the nearest double."""
    if not z >= 0:
        raise ValueError(f"z must be zero or more, not {z}")
    return Fraction(str(z))


def pack_moments() -> Column:
    """Serialize the aggregated ``MOMENT_COLUMNS`` as one string, the cheapest way to pass such large numbers to Python."""
    return expr(f"concat_ws(' ', {', '.join(MOMENT_COLUMNS)})")


def unpack_moments(packed: str) -> tuple[int, int, int]:
    """Parse a ``pack_moments`` string into the count, sum and sum of squares."""
    count, paise, high_high, high_low, low_low = map(int, packed.split())
    return count, paise, (high_high * LIMB_BASE + 2 * high_low) * LIMB_BASE + low_low


def exact_cutoff(count: int, paise: int, sum_squares: int, z: Fraction) -> int:
    """Return the mean plus ``z`` population standard deviations, rounded down to whole paise."""
    if count == 0:
        return 0
    margin = isqrt(z.numerator**2 * (count * sum_squares - paise * paise))
    return min(
        (paise * z.denominator + margin) // (count * z.denominator), AMOUNT_UPPER_BOUND
    )


def _stddev_rupees(count: int, paise: int, sum_squares: int) -> float:
    return sqrt(count * sum_squares - paise * paise) / (100 * max(count, 1))


def _compute_from_moments(
    stat_func: Callable[[int, int, int], float], data_type: DataType
) -> Column:
    """Compute a statistic from each row's aggregated ``MOMENT_COLUMNS``.

    Rows of the same group share their moments, so each distinct value is evaluated only once per batch.
    """

    def compute_batch(packed: pa.Array) -> pa.Array:
        encoded = packed.dictionary_encode()
        stats = [
            stat_func(*unpack_moments(text))
            for text in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(stats, to_arrow_type(data_type)).take(encoded.indices)

    return arrow_udf(compute_batch, data_type)(pack_moments())


def cutoff_paise(z: float) -> Column:
    """Compute ``exact_cutoff`` from a row's aggregated ``MOMENT_COLUMNS``."""
    return _compute_from_moments(partial(exact_cutoff, z=z_to_fraction(z)), LongType())


def baseline_columns(z: float) -> dict[str, Column]:
    """Return display statistics from a row's aggregated ``MOMENT_COLUMNS``. All are 0 if there are no debits."""
    mean = expr("double(paise) / (100 * greatest(debit_count, 1))")
    std = _compute_from_moments(_stddev_rupees, DoubleType())
    return {
        "debit_count": col("debit_count"),
        "debit_total": expr("cast(paise AS decimal(30, 0)) * 0.01").cast(MONEY_TOTAL),
        "mean_debit": mean,
        "std_debit": std,
        "threshold": mean + std * float(z),
    }
