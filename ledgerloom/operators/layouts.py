"""Statement layout definitions for each bank. Coordinates are in points from the top-left corner of the page."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

UNKNOWN_BANK = "UNKNOWN"
FIELDS = ("date", "narration", "ref", "value_date", "debit", "credit", "balance")


@dataclass(frozen=True)
class TableAnchor:
    """A word that marks the start of a page's table. Matches the ``pattern`` regex, or any date if it is unset."""

    pattern: str | None = None
    from_x: float | None = None
    left_of: float | None = None
    below: float | None = None


@dataclass(frozen=True)
class WordLayout:
    """Layout of a borderless table, which is reconstructed from word coordinates.

    Attributes:
        bands: For each field, the half-open x range that contains the left edges of its words.
        header: Anchor in the header row. The table starts below the first match in extraction order.
        first_row: Fallback anchor for pages without a header. The table starts just above the topmost match.
        line_height: Row height of the grid that lines are snapped to. Words are read from left to right.
        line_gap: Maximum vertical gap between words on the same line, used when there is no grid.
        stop_markers: Text that identifies the first line of a page's footer, in uppercase without spaces.
        continued: Fields that an undated continuation line adds to the preceding transaction.
        bracketed_dates: Whether the date band contains several dates, some in brackets. The first one is used.
        dashed_refs: Whether dashes in the ref band are placeholders.
    """

    bands: Mapping[str, tuple[float, float]]
    header: TableAnchor
    first_row: TableAnchor | None = None
    line_height: float | None = None
    line_gap: float = 0
    stop_markers: tuple[str, ...] = ()
    continued: tuple[str, ...] = ()
    bracketed_dates: bool = False
    dashed_refs: bool = False

    def __post_init__(self):
        if "date" not in self.bands or not {*self.bands, *self.continued} <= set(
            FIELDS
        ):
            raise ValueError(
                f"A layout needs a date band, and can only name the fields {FIELDS}"
            )
        if self.line_height and self.line_gap:
            raise ValueError("A layout has a line_height or a line_gap, not both")


@dataclass(frozen=True)
class RuledLayout:
    """Layout of a ruled table, whose cells are already extracted by the decoder.

    Attributes:
        cells: 1-based cell index of the date and, where present, the narration, ref, debit, credit and balance.
        min_cells: Minimum number of cells in a transaction row.
        header_words: A row is treated as a header if its first cell contains all of these words.
    """

    cells: Mapping[str, int]
    min_cells: int
    header_words: tuple[str, ...]


@dataclass(frozen=True)
class Banks:
    """Registry of the banks whose statements can be detected and parsed.

    Attributes:
        signatures: (bank, identifying text) pairs in priority order. The first match determines the bank.
        layouts: The layout of each bank.
        default_layout: Fallback for unknown banks and banks without a registered layout.
    """

    signatures: Sequence[tuple[str, str]]
    layouts: Mapping[str, WordLayout | RuledLayout]
    default_layout: WordLayout

    def with_bank(
        self, name: str, signatures: Sequence[str], layout: WordLayout | RuledLayout
    ) -> "Banks":
        """Return a copy of the registry with an additional bank, whose signatures take priority."""
        all_signatures = [
            *((name, signature) for signature in signatures),
            *self.signatures,
        ]
        return replace(
            self, signatures=all_signatures, layouts={**self.layouts, name: layout}
        )

    def layouts_of(self, layout_type: type) -> dict:
        """Return the layouts of the given type, keyed by bank."""
        return {
            bank: layout
            for bank, layout in self.layouts.items()
            if isinstance(layout, layout_type)
        }


# Match bank names first, then fall back to column headers and artefacts that remain when the name is redacted.
SIGNATURES = (
    ("HDFC", "HDFC"),
    ("CUB", "CITY UNION BANK"),
    ("IOB", "INDIAN OVERSEAS BANK"),
    ("PNB", "PUNJAB NATIONAL BANK"),
    ("SBI", "STATE BANK OF INDIA"),
    ("IOB", "DEBIT(RS)"),
    ("IOB", "CREDIT(RS)"),
    ("IOB", "DATE(VALUE"),
    ("PNB", "DR AMOUNT"),
    ("PNB", "CR AMOUNT"),
    ("PNB", "TXN NO."),
    ("SBI", "(CID:9)"),
    ("SBI", "ACCOUNT STATEMENT FROM"),
    ("CUB", "CITY UNION"),
)

# Column positions, line spacing and footer markers for the five supported banks.
HDFC = WordLayout(
    bands={
        "date": (28, 60),
        "narration": (60, 280),
        "ref": (280, 360),
        "value_date": (360, 405),
        "debit": (405, 490),
        "credit": (490, 560),
        "balance": (560, 700),
    },
    header=TableAnchor(r"\A(Date|Narration)\z"),
    first_row=TableAnchor(left_of=50, below=215),
    line_height=8.6,
    stop_markers=(
        "STATEMENTSUMMARY",
        "DRCOUNT",
        "CRCOUNT",
        "CLOSINGBAL",
        "GENERATEDON",
    ),
    continued=("narration", "debit", "credit", "balance"),
)
CUB = WordLayout(
    bands={
        "date": (25, 103),
        "narration": (103, 265),
        "ref": (265, 390),
        "debit": (390, 470),
        "credit": (470, 525),
        "balance": (525, 700),
    },
    header=TableAnchor(r"\ADate\z", left_of=50),
    first_row=TableAnchor(from_x=25, left_of=103, below=50),
    line_gap=12,
    dashed_refs=True,
)
IOB = WordLayout(
    bands={
        "date": (44, 112),
        "narration": (112, 278),
        "ref": (278, 343),
        "debit": (408, 462),
        "credit": (462, 510),
        "balance": (510, 700),
    },
    header=TableAnchor("Date", left_of=60, below=200),
    line_gap=10,
    stop_markers=("AVAILABLEBALANCE", "COMPUTERGENERATEDSTATEMENT", "DOESNOTREQUIRE"),
    bracketed_dates=True,
)
PNB = RuledLayout(
    cells={"ref": 1, "date": 2, "narration": 3, "debit": 6, "credit": 7, "balance": 8},
    min_cells=7,
    header_words=("Txn", "No"),
)
SBI = WordLayout(
    bands={
        "date": (30, 95),
        "value_date": (95, 143),
        "narration": (143, 275),
        "ref": (275, 379),
        "debit": (379, 448),
        "credit": (448, 509),
        "balance": (509, 700),
    },
    header=TableAnchor(r"\ATxn\z", left_of=60),
    first_row=TableAnchor(r"\A[0-9]{1,2}\z", left_of=95, below=30),
    line_gap=11,
    stop_markers=("OPENINGBALANCE", "CLOSINGBALANCE", "TOTALDEBIT", "TOTALCREDIT"),
    continued=("narration", "balance"),
)

KNOWN_BANKS = Banks(
    SIGNATURES,
    {"HDFC": HDFC, "CUB": CUB, "IOB": IOB, "PNB": PNB, "SBI": SBI},
    default_layout=HDFC,
)
