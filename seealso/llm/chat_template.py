r"""Chat template that formats each turn as ``<|im_start|>role\ntext<|im_end|>\n``.

Every special token starts with ``<|``. In roles and texts, that sequence is escaped as ``<\|``
and backslashes are doubled, so content cannot be mistaken for a marker and round-trips losslessly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape_text(text: Column) -> Column:
    backslashes_escaped = F.replace(text, F.lit("\\"), F.lit(r"\\"))
    return F.replace(backslashes_escaped, F.lit("<|"), F.lit(r"<\|"))


def escape_role(role: Column) -> Column:
    """Escape a role, including its newlines, since a newline terminates the role."""
    return F.replace(escape_text(role), F.lit("\n"), F.lit(r"\n"))


def unescape(escaped: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], escaped
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def load_chat_tokenizer(tokenizer_path: str) -> Tokenizer:
    """Load a tokenizer with the turn markers as special tokens, appending them if missing."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return tokenizer
