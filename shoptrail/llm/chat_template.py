"""Chat template for rendering conversations as text and parsing them back.

    <<SYS>>system text<</SYS>>[INST]user text[/INST]<s>assistant text</s>[TURN role]any other role's text[/TURN]

Control strings in message text are escaped by replacing their first character with a numeric character reference.
If the text already contains such a reference, its ampersand is escaped the same way. This prevents message text from
injecting a turn and makes escaping reversible.
"""

import re
from urllib.parse import quote, unquote

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# "<|" is the special token prefix in common tokenizers.
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    "[TURN ",
    "[/TURN]",
    "<|",
)

_CHAR_REFERENCE_PATTERN = "&#(38|60|91);"
_ESCAPE_PATTERN = re.compile(
    f"(?={'|'.join(map(re.escape, CONTROL_STRINGS))}|{_CHAR_REFERENCE_PATTERN})."
)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
_OPENING_MARKER_PATTERN = re.compile(
    "|".join([*map(re.escape, _ROLE_BY_MARKER), r"\[TURN ([^\]]*)\]"])
)


def escape(text: str) -> str:
    if "<" in text or "[" in text or "&" in text:
        return _ESCAPE_PATTERN.sub(lambda match: f"&#{ord(match[0])};", text)
    return text


def unescape(text: str) -> str:
    return (
        re.sub(_CHAR_REFERENCE_PATTERN, lambda match: chr(int(match[1])), text)
        if "&" in text
        else text
    )


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening marker, escaped text and closing marker for a turn."""
    opening_marker, closing_marker = _get_role_markers(role)
    return opening_marker, escape(text), closing_marker


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into ``(role, text)`` pairs."""
    turns, start = [], 0
    while start < len(conversation):
        opening_match = _OPENING_MARKER_PATTERN.match(conversation, start)
        if not opening_match:
            raise ValueError(f"no turn begins at character {start}")
        role = _ROLE_BY_MARKER.get(opening_match[0]) or unquote(opening_match[1])
        closing_marker = _get_role_markers(role)[1]
        end = conversation.index(closing_marker, opening_match.end())
        turns.append((role, unescape(conversation[opening_match.end() : end])))
        start = end + len(closing_marker)
    return turns


def _get_role_markers(role: str) -> tuple[str, str]:
    return ROLE_MARKERS.get(role) or (f"[TURN {quote(role)}]", "[/TURN]")
