"""Parse a message into original and quoted text by quote nesting level."""

import re
import unicodedata
from itertools import groupby

import xxhash

# Matches every text that contains a quote. Behaves the same in Spark and Python.
QUOTE_HINT_PATTERN = r"(?im)^[ \t]*>|\[quote"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
_QUOTE_TAG = re.compile(r"\[(/?)quote(?:[= ][^\]\n]{0,200})?\]", re.IGNORECASE)
_CODE_FENCE = re.compile(r" {0,3}(?:```|~~~)[^`]*$")
_SENTENCE_END = re.compile(r"(?<=[.!?。！？])\s+")
_WORD = re.compile(r"\w+")

# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"(?:.{0,200}\b(?:wrote|writes|a écrit|escribió)|.{0,200}\bschrieb\b.{0,200})\s?:\s*$"
)


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, line) pairs with quote markers removed. Level 0 is unquoted text.

    Both ``>`` and ``[quote]`` are recognised, except in fenced code blocks. An attribution line
    such as "Ann wrote:" just before a deeper quote belongs to neither level and is dropped.
    """
    lines: list[tuple[int, str]] = []
    tag_depth, in_code_block = 0, False
    for line in text.replace("\r\n", "\n").split("\n"):
        is_fence = bool(_CODE_FENCE.match(line))
        if in_code_block or is_fence:
            in_code_block ^= is_fence
            lines.append((tag_depth, line))
            continue
        prefix = match[0] if (match := _QUOTE_MARKS.match(line)) else ""
        parts = _QUOTE_TAG.split(line[len(prefix) :])
        for segment, slash in zip(parts[::2], [*parts[1::2], None]):
            if segment.strip() or len(parts) == 1:
                _add_line(lines, tag_depth + prefix.count(">"), segment)
            if slash is not None:
                tag_depth = max(tag_depth - 1, 0) if slash else tag_depth + 1
    return lines


def _add_line(lines: list[tuple[int, str]], level: int, line: str) -> None:
    if lines and level > lines[-1][0]:
        last_index = len(lines) - 1
        if last_index and not lines[last_index][1].strip():
            last_index -= 1
        if lines[last_index][0] < level and _ATTRIBUTION.match(lines[last_index][1]):
            del lines[last_index:]
    lines.append((level, line))


def extract_unquoted_text(lines: list[tuple[int, str]]) -> str:
    """Return the unquoted text, with a blank line between blocks that a quote separated."""
    blocks = [
        "\n".join(line for _, line in block).strip("\n")
        for level, block in groupby(lines, key=lambda pair: pair[0])
        if level == 0
    ]
    return "\n\n".join(block for block in blocks if block.strip()).strip()


def extract_passages(lines: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    """Return the distinct (level, hash, length) tuples of all lines and sentences.

    Line hashes match truncated quotes, and sentence hashes match rewrapped ones. Case,
    punctuation, whitespace and Unicode variants are ignored.
    """
    fingerprints = set()
    for level, block in groupby(lines, key=lambda pair: pair[0]):
        normalised = [
            unicodedata.normalize("NFKC", line).casefold() for _, line in block
        ]
        for passage in {*normalised, *_SENTENCE_END.split(" ".join(normalised))}:
            if words := " ".join(_WORD.findall(passage)):
                # Offset the hash into the signed 64-bit range.
                fingerprints.add(
                    (level, xxhash.xxh3_64_intdigest(words) - 2**63, len(words))
                )
    return sorted(fingerprints)
