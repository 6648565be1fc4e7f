"""Chat templates defined as grammars, with a renderer and a deterministic parser that share the same markers.

    text := begin turn*
    turn := open(role) field close(role) | header_open field header_close field header_end

A field ends at the next control string, which must start the marker the grammar expects at that position. Within a
field, a backslash immediately after the first character of any control string is removed. For example, ``<\\/s>``
decodes to ``</s>`` but contains no control string for a tokenizer to match. All other backslashes are preserved.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple


class Turn(NamedTuple):
    """A single conversation message and its speaker's role."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the code point offsets of its text (``start``, ``end``) and of the next turn (``following``)."""

    turn: Turn
    start: int
    end: int
    following: int


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by the tokenizer's control strings (``controls``) and the markers built from them.

    ``roles`` maps roles to their opening and closing markers. Any other role is written between the first two
    ``header`` markers, and the third closes its turn. Every marker must start with a control string.
    """

    controls: tuple[str, ...]
    begin: str
    header: tuple[str, str, str]
    roles: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash."
            )
        markers = [
            *self.header,
            *(marker for pair in self.roles.values() for marker in pair),
        ]
        if not all(marker.startswith(self.controls) for marker in markers):
            raise ValueError("Every marker must start with a control string.")
        openings = sorted(
            [self.header[0], *(opening for opening, _ in self.roles.values())]
        )
        if any(
            current.startswith(previous)
            for previous, current in zip(openings, openings[1:])
        ):
            raise ValueError(
                "No opening marker may start with another one, or turns could be read in two ways."
            )

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def _lead(self) -> str:
        return (
            f"[{re.escape(''.join(sorted({control[0] for control in self.controls})))}]"
        )

    @cached_property
    def _escapes(self) -> tuple[re.Pattern, ...]:
        """Escape patterns by level: minimal escaping first, then every character that can start a control string."""
        return re.compile(
            rf"(?={self._control.pattern}){self._lead}|{self._lead}(?=\\)"
        ), re.compile(self._lead)

    def unescape(self, escaped: str) -> str:
        """Remove the escape backslashes from a field."""
        return (
            re.sub(rf"(?<={self._lead})\\", "", escaped) if "\\" in escaped else escaped
        )

    def _write(self, turn: Turn, level: int) -> str:
        role, text = (
            (self._escapes[level - 1].sub(r"\g<0>\\", value) for value in turn)
            if level
            else turn
        )
        if turn.role in self.roles:
            opening, closing = self.roles[turn.role]
            return f"{opening}{text}{closing}"
        return f"{self.header[0]}{role}{self.header[1]}{text}{self.header[2]}"

    def _field_end(self, text: str, start: int, marker: str) -> int | None:
        match = self._control.search(text, start)
        return (
            match.start() if match and text.startswith(marker, match.start()) else None
        )

    def _parse_turn(self, text: str, pos: int) -> ParsedTurn | None:
        for role, (opening, closing) in self.roles.items():
            if text.startswith(opening, pos):
                start = pos + len(opening)
                break
        else:
            opening, separator, closing = self.header
            role_end = (
                self._field_end(text, pos + len(opening), separator)
                if text.startswith(opening, pos)
                else None
            )
            if role_end is None:
                return None
            role = self.unescape(text[pos + len(opening) : role_end])
            start = role_end + len(separator)
        if (end := self._field_end(text, start, closing)) is None:
            return None
        return ParsedTurn(
            Turn(role, self.unescape(text[start:end])), start, end, end + len(closing)
        )

    def parse(self, text: str) -> list[ParsedTurn] | None:
        """Parse text into turns in a single left-to-right pass, or return None if it does not match the grammar."""
        turns, pos = [], len(self.begin)
        while pos < len(text) and (parsed := self._parse_turn(text, pos)):
            turns.append(parsed)
            pos = parsed.following
        return turns if pos == len(text) and text.startswith(self.begin) else None

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Render turns losslessly and return the text, the parsed turns and the number of escaped turns.

        Turns are first rendered unescaped. Any turn that fails to round-trip is retried at the next escape level until
        all succeed. After a conflict, parsing resumes at the next turn's known offset, so one pass finds all conflicts.
        """
        escape_levels = [0] * len(turns)
        for _ in range(len(self._escapes) + 1):
            parts = [self.begin, *map(self._write, turns, escape_levels)]
            text, ends = "".join(parts), list(accumulate(map(len, parts)))
            parsed = [self._parse_turn(text, start) for start in ends[:-1]]
            conflicts = [
                actual is None or (actual.turn, actual.following) != expected
                for actual, expected in zip(
                    parsed, zip(turns, ends[1:], strict=True), strict=True
                )
            ]
            if not any(conflicts):
                return text, parsed, sum(map(bool, escape_levels))
            escape_levels = [
                level + conflict
                for level, conflict in zip(escape_levels, conflicts, strict=True)
            ]
        raise ValueError("The template's own markers cannot be read back.")


INSTRUCTION_TEMPLATE = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ANSWER]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
    begin="<s>",
    header=("[ROLE]", "[/ROLE] ", "[/TURN]"),
    roles={
        "system": ("<<SYS>>\n", "<</SYS>>\n"),
        "user": ("[INST] ", "[/INST]"),
        "assistant": ("[ANSWER] ", "</s>"),
    },
)
HEADER_TEMPLATE = ChatTemplate(
    controls=(
        "<|begin_of_text|>",
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
    ),
    begin="<|begin_of_text|>",
    header=("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
)
