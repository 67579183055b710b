r"""Chat template and tokenizer for conversations.

    <turn>user
    How do I end a turn?</turn>
    <turn>assistant
    With <\/turn>.</turn>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<`` of
any turn marker; a newline in a role becomes ``\n``. Markers therefore never appear in content, and
the escaping is lossless. Markers are also special tokens with ids outside the base vocabulary, so
encoding ordinary text can never produce them.
"""

import base64
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import tiktoken

OPEN, CLOSE = "<turn>", "</turn>\n"

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTROL_PATTERN = re.compile(r"\\|<(?=/?turn>)")
_ESCAPED_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(rf"{OPEN}([^\n]*)\n(.*?){CLOSE}", re.DOTALL)
# BPE merging is quadratic in word length, so very long runs are encoded in chunks.
_MAX_RUN_LENGTH = 2_000
_LONG_RUN_PATTERN = re.compile(
    rf"((?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}})"
)


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def read_vocabulary(path: str | Path) -> dict[bytes, int]:
    """Read a tiktoken BPE rank file. The file only needs to be available on the driver."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _split_long_runs(text: str) -> Iterable[str]:
    if len(text) <= _MAX_RUN_LENGTH:
        return [text]
    chunks = []
    for index, part in enumerate(_LONG_RUN_PATTERN.split(text)):
        chunk_size = _MAX_RUN_LENGTH if index % 2 else len(text)
        chunks += [
            part[start : start + chunk_size]
            for start in range(0, len(part), chunk_size)
        ]
    return chunks


class ChatTokenizer:
    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self._open = max(vocabulary.values()) + 1
        self._close = self._open + 1
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={OPEN: self._open, CLOSE: self._close},
        )

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in _split_long_runs(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]

    def encode_turn(self, role: str, text: str) -> tuple[list[int], slice]:
        """Return the token ids of a turn and the slice that covers its text."""
        header = [self._open, *self._encode(escape(role).replace("\n", r"\n") + "\n")]
        return [*header, *self._encode(escape(text)), self._close], slice(
            len(header), -1
        )

    def decode(self, tokens: Sequence[int]) -> str:
        return self._encoding.decode(tokens, errors="strict")
