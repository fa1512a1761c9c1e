"""Format and parse conversations with a chat template.

    conversation = [begin] turn*
    turn         = opener text closer  |  [role_opener name] text_opener text closer

Backslashes are only special directly before a marker: each pair is one literal backslash, and an unpaired one
escapes the marker. All other backslashes, such as those in code or formulas, are left unchanged.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

# Opening and closing markers for each role.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Fallback markers for all other roles: role opener, text opener and closer.
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")


class Turn(NamedTuple):
    role: str | None
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the start and end offsets of its escaped text, in code points."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        other_markers: tuple[str, str, str] = OTHER_MARKERS,
        begin: str = "<s>",
    ):
        self.markers = dict(markers)
        self.other_markers = other_markers
        self.begin = begin
        all_markers = [
            begin,
            *other_markers,
            *(marker for pair in markers.values() for marker in pair),
        ]
        has_overlap = any(
            (left != right and left in right)
            or any(right.startswith(left[i:]) for i in range(1, len(left)))
            for left, right in product(all_markers, repeat=2)
        )
        if (
            has_overlap
            or len(set(all_markers)) < len(all_markers)
            or any("\\" in marker for marker in all_markers)
        ):
            raise ValueError(
                "markers must differ, must not overlap and must hold no backslash"
            )
        marker_pattern = "|".join(map(re.escape, all_markers))
        self._control = re.compile(rf"(?<!\\)(\\*+)({marker_pattern}|\Z)")
        self._roles = {
            opener: (role, closer) for role, (opener, closer) in markers.items()
        }

    def escape(self, text: str) -> str:
        return self._control.sub(
            lambda match: match[1] * 2 + ("\\" + match[2] if match[2] else ""), text
        )

    def unescape(self, text: str) -> str:
        return self._control.sub(
            lambda match: match[1][: len(match[1]) // 2] + match[2], text
        )

    def parse(self, formatted: str) -> list[ParsedTurn] | None:
        """Parse formatted text into turns, or return None if it does not match the grammar."""
        role_opener, text_opener, other_closer = self.other_markers
        turns, parts, role, expected = [], [], None, None
        start = pos = len(self.begin) if formatted.startswith(self.begin) else 0
        for match in self._control.finditer(formatted, start):
            num_pairs, is_escaped = divmod(len(match[1]), 2)
            parts += formatted[pos : match.start()], "\\" * num_pairs
            marker, pos = match[2], match.end()
            if is_escaped:
                parts.append(marker or "\\")
                continue
            text, parts = "".join(parts), []
            if expected is None:
                if text or marker not in (*self._roles, role_opener, text_opener):
                    return None if text or marker else turns
                role, expected = self._roles.get(
                    marker,
                    (None, text_opener if marker == role_opener else other_closer),
                )
            elif marker != expected:
                return None
            elif marker == text_opener:
                role, expected = text, other_closer
            else:
                turns.append(ParsedTurn(Turn(role, text), start, match.start(2)))
                expected = None
            start = pos
        return None

    def format(
        self, turns: Sequence[Turn], add_bos: bool = True
    ) -> tuple[str, list[ParsedTurn]]:
        """Render a conversation and verify that it parses back exactly, escaping turns that fail the round trip."""
        rendered = [self._render(turn) for turn in turns]
        for _ in range(2):
            formatted = self.begin * add_bos + "".join(rendered)
            parsed = self.parse(formatted)
            if _turns_match(parsed, turns):
                return formatted, parsed
            rendered = [
                (
                    text
                    if _turns_match(self.parse(text), [turn])
                    else self._render(turn, escaped=True)
                )
                for turn, text in zip(turns, rendered)
            ]
        raise ValueError("the template cannot represent this conversation")

    def _render(self, turn: Turn, escaped: bool = False) -> str:
        maybe_escape = self.escape if escaped else str
        if turn.role in self.markers:
            opener, closer = self.markers[turn.role]
            return opener + maybe_escape(turn.text) + closer
        role_opener, text_opener, closer = self.other_markers
        role_prefix = "" if turn.role is None else role_opener + maybe_escape(turn.role)
        return role_prefix + text_opener + maybe_escape(turn.text) + closer


def _turns_match(parsed: list[ParsedTurn] | None, turns: Sequence[Turn]) -> bool:
    return parsed is not None and [parsed_turn.turn for parsed_turn in parsed] == list(
        turns
    )
