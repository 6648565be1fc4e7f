"""Document fingerprints as invertible Bloom lookup tables (IBLTs), using only DataFrame functions.

Each distinct paragraph has a 64-bit digest, which is added to one cell in each of a sketch's three subtables. A cell
stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels all shared
paragraphs. A pure cell (one with a single digest) can be decoded, and removing its digest can make other cells pure;
see Eppstein et al., "What's the Difference?" (2011). If this peeling stalls, it is retried with a wider sketch.

Sketches are stored as sorted lists of non-empty cells, so the cost scales with paragraph count rather than width.
All operations are row-level expressions, so no shuffle is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.functions.text import let

# A fingerprint has 3 x 16 cells, which is usually enough to recover 30 differing paragraphs.
NUM_SUBTABLES = 3
SUBTABLE_WIDTH = 16
PARAGRAPH_DELIMITER = "\n"
_RETRY_WIDTHS = [SUBTABLE_WIDTH * 4**attempt for attempt in range(1, 13)]
_CELL_FIELDS = {"cell": "int", "count": "int", "digests": "long", "checks": "int"}


def paragraph_digests(
    text: Column | str, boundary: str = PARAGRAPH_DELIMITER
) -> Column:
    """Return the ``xxhash64`` of each distinct non-empty paragraph, splitting on the regex ``boundary``."""
    paragraphs = array_remove(split(coalesce(text, lit("")), boundary), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def _build_cell(*values: Column) -> Column:
    return struct(
        *(
            value.cast(dtype).alias(name)
            for value, (name, dtype) in zip(values, _CELL_FIELDS.items(), strict=True)
        )
    )


def _checksum(digest: Column) -> Column:
    return F.hash(digest).bitwiseAND(0x7FFFFFFF)


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates for inserting each digest ``count`` times."""

    def build_subtable_updates(subtable: int) -> Column:
        def build_update(digest: Column) -> Column:
            cell_idx = subtable * width + pmod(xxhash64(digest, lit(subtable)), width)
            return _build_cell(cell_idx, lit(count), digest, _checksum(digest))

        return transform(digests, build_update)

    return concat(*map(build_subtable_updates, range(NUM_SUBTABLES)))


def _sum_by_cell(updates: Column) -> Column:
    """Aggregate updates by cell index by sorting them and merging each run, then drop empty cells."""

    def merge(acc: Column, update: Column) -> Column:
        xor_sums = (
            acc[name].bitwiseXOR(update[name]) for name in ("digests", "checks")
        )
        return _build_cell(acc["cell"], acc["count"] + update["count"], *xor_sums)

    def merge_runs(sorted_updates: Column) -> Column:
        def merge_run(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(sorted_updates, start + 2, stop - start - 1),
                sorted_updates[start],
                merge,
            )

        indices = sequence(lit(0), size(sorted_updates))
        run_offsets = F.filter(
            indices,
            lambda i: ~get(sorted_updates, i)["cell"].eqNullSafe(
                get(sorted_updates, i - 1)["cell"]
            ),
        )
        return let(
            run_offsets,
            lambda offsets: transform(
                F.slice(offsets, 2, size(offsets)),
                lambda stop, i: merge_run(offsets[i], stop),
            ),
        )

    return F.filter(
        let(sort_array(updates), merge_runs),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_cell_updates(digests, 1, width))


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = transform(
        new,
        lambda cell: _build_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _sum_by_cell(concat(old, negated))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a sketch difference into ``removed`` and ``added`` digests, any undecoded ``cells``, and the ``width``."""

    def build_state(
        cells: Column, removed: Column, added: Column, stuck: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "stuck": stuck,
            "width": width,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return array_distinct(pure_cells["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            removed, added = digests[0], digests[1]
            cells = _sum_by_cell(
                concat(
                    state["cells"],
                    _cell_updates(removed, -1, width),
                    _cell_updates(added, 1, width),
                )
            )
            stuck = size(removed) + size(added) == 0
            return build_state(
                cells,
                concat(state["removed"], removed),
                concat(state["added"], added),
                stuck,
            )

        pure_digests = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return when(state["stuck"], state).otherwise(let(pure_digests, remove_digests))

    # F.aggregate cannot exit early and copies its state on every iteration, so run steps in skippable batches that double in size.
    def peel_batch(state: Column, exponent: Column) -> Column:
        steps = array_repeat(exponent, F.pow(2, exponent).cast("int"))
        return when(state["stuck"], state).otherwise(aggregate(steps, state, peel_once))

    def peel_all(cells: Column) -> Column:
        # Every step that makes progress permanently empties a cell, so one step per cell is always enough.
        exponents = sequence(lit(2), ceil(log2(greatest(size(cells), lit(4)))))
        empty_digests = array().cast("array<long>")
        return aggregate(
            exponents,
            build_state(cells, empty_digests, empty_digests, lit(False)),
            peel_batch,
        )

    return let(difference, peel_all)


def _summarize_diff(old_sketch: Column, peel_result: Column) -> Column:
    def build_summary(result: Column) -> Column:
        is_complete = size(result["cells"]) == 0
        n_paragraphs = (
            aggregate(old_sketch["count"], lit(0), lambda acc, count: acc + count)
            / NUM_SUBTABLES
        )
        jaccard = let(
            n_paragraphs,
            lambda n: try_divide(
                n - size(result["removed"]), n + size(result["added"])
            ),
        )
        return struct(
            is_complete.alias("complete"),
            sort_array(result["removed"]).alias("removed"),
            sort_array(result["added"]).alias("added"),
            when(is_complete, coalesce(jaccard, lit(1.0))).alias("likeness"),
            (result["width"] * NUM_SUBTABLES).alias("n_cells"),
        )

    return let(peel_result, build_summary)


def _serialize_sketch(sketch: Column) -> Column:
    return array_join(
        transform(
            sketch,
            lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
        ),
        " ",
    )


def _deserialize_sketch(fingerprint: Column | str) -> Column:
    cells = transform(
        array_remove(split(fingerprint, " "), ""), lambda cell: split(cell, ":")
    )
    return transform(
        cells,
        lambda fields: _build_cell(
            *(conv(fields[i], 16, -10) for i in range(len(_CELL_FIELDS)))
        ),
    )


def fingerprint(
    text: Column | str = "text", boundary: str = PARAGRAPH_DELIMITER
) -> Column:
    """Return a text's sketch serialized as a string of at most 48 cells. Null or empty text returns an empty string.

    Texts with the same set of paragraphs have the same fingerprint, regardless of order or duplicates. Fingerprints
    are only comparable if they were built with the same ``boundary``.
    """
    return _serialize_sketch(
        let(
            paragraph_digests(text, boundary),
            lambda digests: _build_sketch(digests, lit(SUBTABLE_WIDTH)),
        )
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints without needing the original texts.

    Returns a struct of ``complete``, the sorted digests of the ``removed`` and ``added`` paragraphs, ``likeness``
    (the Jaccard similarity of the paragraph sets, 1 if both are empty) and the ``n_cells`` used. If the diff is too
    large, ``complete`` is false, the lists are partial and ``likeness`` is null; ``compare_versions`` has no such limit.
    """
    return let(
        _deserialize_sketch(old),
        lambda cells: _summarize_diff(
            cells,
            _peel(
                _subtract_sketches(cells, _deserialize_sketch(new)), lit(SUBTABLE_WIDTH)
            ),
        ),
    )


def _diff_with_retries(old: Column, new: Column) -> Column:
    """Decode the difference of two sketched texts, retrying at four times the width until decoding completes."""

    def retry(result: Column, width: Column) -> Column:
        # Sketches are linear, so inserting the old digests and deleting the new ones subtracts them in a single sort.
        wider_diff = _sum_by_cell(
            concat(
                _cell_updates(old["digests"], 1, width),
                _cell_updates(new["digests"], -1, width),
            )
        )
        return when(size(result["cells"]) == 0, result).otherwise(
            _peel(wider_diff, width)
        )

    first_attempt = _peel(
        _subtract_sketches(old["sketch"], new["sketch"]), lit(SUBTABLE_WIDTH)
    )
    return _summarize_diff(
        old["sketch"], aggregate(lit(_RETRY_WIDTHS), first_attempt, retry)
    )


def compare_versions(
    versions: DataFrame,
    version_cols: Sequence[str],
    keep: Sequence[str] = ("doc_id",),
    boundary: str = PARAGRAPH_DELIMITER,
) -> DataFrame:
    """Compare each row's ``text`` with its other versions in ``version_cols``.

    Returns the ``keep`` columns and the text's ``fingerprint``, plus ``<name>_fingerprint`` and ``<name>_difference``
    for each other version. The difference has the same schema as in ``compare_fingerprints`` and is always complete.

    Paragraphs are split on the regex ``boundary`` and matched exactly, so any edit to a single-paragraph text gives
    zero similarity. For such texts, pass a pattern that also matches sentence boundaries.

    Null text is treated as empty. Rows are independent, so ids may be null or duplicated. Other columns are ignored,
    and an output column replaces any ``keep`` column with the same name.
    """

    def attach_sketch(digests: Column) -> Column:
        return struct(
            digests.alias("digests"),
            _build_sketch(digests, lit(SUBTABLE_WIDTH)).alias("sketch"),
        )

    output_cols = [
        "fingerprint",
        *(
            f"{name}_{suffix}"
            for name in version_cols
            for suffix in ("fingerprint", "difference")
        ),
    ]
    keep = [name for name in keep if name.lower() not in map(str.lower, output_cols)]
    sketches = transform(
        array("text", *version_cols),
        lambda text: let(paragraph_digests(text, boundary), attach_sketch),
    )
    # The explode prevents Catalyst from inlining the sketch expression into every lambda that references it.
    sketches_df = versions.select(
        struct(*keep).alias("kept"), explode(array(sketches)).alias("versions")
    )
    old = col("versions")[0]
    output_exprs = [_serialize_sketch(old["sketch"]).alias("fingerprint")]
    for i, name in enumerate(version_cols, 1):
        new = col("versions")[i]
        output_exprs.append(
            _serialize_sketch(new["sketch"]).alias(f"{name}_fingerprint")
        )
        output_exprs.append(_diff_with_retries(old, new).alias(f"{name}_difference"))
    return sketches_df.select("kept", *output_exprs).select("kept.*", *output_cols)
