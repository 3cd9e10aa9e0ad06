"""Default ChatML template, with reversible escaping of special tokens in roles and texts."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import quote, unquote

# A turn is a (role, text) pair. A template is any function that renders a sequence of turns as a string.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_OPENING = re.compile(r"<(\\*+\|)")
_ESCAPED_OPENING = re.compile(r"<\\(\\*+\|)")


def escape(text: str) -> str:
    """Escape the special token prefix `<|` by inserting a backslash after `<`, even if it is already escaped."""
    return _OPENING.sub(r"<\\\1", text) if "|" in text else text


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPED_OPENING.sub(r"<\1", text) if "|" in text else text


def render_chatml(turns: Sequence[Turn]) -> str:
    """Render each turn as a role line followed by its text, wrapped in the ChatML start and end tokens."""
    return "".join(
        [
            f"{TURN_START}{_escape_role(role)}\n{escape(text)}{TURN_END}"
            for role, text in turns
        ]
    )


def parse_chatml(chatml: str) -> list[Turn]:
    """Parse the output of `render_chatml` back into turns."""
    *blocks, remainder = chatml.split(TURN_END)
    if remainder or not all(
        block.startswith(TURN_START) and "\n" in block for block in blocks
    ):
        raise ValueError("the text is no sequence of ChatML turns")
    split_blocks = (block.removeprefix(TURN_START).partition("\n") for block in blocks)
    return [(unquote(role), unescape(text)) for role, _, text in split_blocks]


def _escape_role(role: str) -> str:
    return role if role.isalpha() else quote(role)
