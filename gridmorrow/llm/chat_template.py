"""Chat template and tokenization. Each turn is formatted as ``<turn>role<text>content</turn>``.

Control strings inside a role or text are escaped with a backslash after the ``<``, and backslashes
are doubled. Content therefore cannot open or close a turn, and escaping is lossless.
"""

import base64
import re
from pathlib import Path

import numpy as np
import tiktoken

OPEN, TEXT, CLOSE = CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ESCAPE_PATTERN = re.compile(r"\\|<(?=turn>|text>|/turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){TEXT}(.*?){CLOSE}", re.DOTALL)
# BPE merging is quadratic in the length of an unbroken run, so long texts are encoded in chunks.
# Chunks end before a space where possible.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{1,8192}", re.DOTALL)


def escape(text: str) -> str:
    """Escape control strings and backslashes in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(escaped: str) -> str:
    """Reverse ``escape``. Also works on a concatenation of escaped texts."""
    return _UNESCAPE_PATTERN.sub(r"\1", escaped)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def load_encoding(
    ranks_path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a ``.tiktoken`` vocabulary (default: single bytes) and add the control strings as special tokens."""
    if ranks_path:
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    else:
        ranks = {bytes([byte]): byte for byte in range(256)}
    special_tokens = {
        string: rank
        for rank, string in enumerate(CONTROL_STRINGS, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=split_pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_turn(
    encoding: tiktoken.Encoding, role: str, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a turn's tokens and a mask that selects its text, excluding the role and control tokens."""

    def encode_content(raw: str) -> list[int]:
        return [
            token
            for chunk in _CHUNK_PATTERN.findall(escape(raw))
            for token in encoding.encode_ordinary(chunk)
        ]

    open_token, separator_token, close_token = map(
        encoding.encode_single_token, CONTROL_STRINGS
    )
    header = [open_token, *encode_content(role), separator_token]
    tokens = np.array([*header, *encode_content(text), close_token], np.int32)
    is_text = np.zeros(len(tokens), bool)
    is_text[len(header) : -1] = True
    return tokens, is_text
