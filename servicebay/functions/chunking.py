"""Recursive, markdown-aware text chunking with bounded overlap.

Sizes are in code points. With ``0 <= overlap < size``:

1. *Split.* A piece no longer than ``size`` is an atom. A longer piece is
   cut before every occurrence of the first separator it contains, and the
   parts are split again with the later separators. Single characters are
   the last resort, so atoms always concatenate back to the text.
2. *Pack.* Atoms are added while the chunk fits in ``size``. When the next
   one does not fit, the chunk is emitted, and leading atoms are dropped
   until what remains is at most ``overlap`` long and the next atom fits;
   the remainder is carried into the next chunk.
3. Chunks are trimmed of ASCII whitespace; a chunk is dropped when it is
   empty or when the atoms it adds beyond the carried overlap are all
   whitespace.
"""

from __future__ import annotations

# Separators for markdown text, tried in order: headings of level 1 to 6,
# a code fence, a horizontal rule, a blank line, a line break, a space.
MARKDOWN_SEPARATORS = (
    "\n# ",
    "\n## ",
    "\n### ",
    "\n#### ",
    "\n##### ",
    "\n###### ",
    "\n```",
    "\n---",
    "\n\n",
    "\n",
    " ",
)
# Separators for plain text.
PLAIN_SEPARATORS = ("\n\n", "\n", " ")
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"
DEFAULT_SIZE = 1500
DEFAULT_OVERLAP = 200


def separators_for(fmt: str) -> tuple[str, ...]:
    if fmt == "markdown":
        return MARKDOWN_SEPARATORS
    if fmt in ("plain", "none", "text"):
        return PLAIN_SEPARATORS
    raise ValueError(f"unknown text format {fmt!r}")


def _cut_before(piece: str, sep: str) -> list[str]:
    parts = []
    start = 0
    at = piece.find(sep, 1)
    while at >= 0:
        parts.append(piece[start:at])
        start = at
        at = piece.find(sep, at + 1)
    parts.append(piece[start:])
    return [p for p in parts if p]


def atoms(text: str, size: int, seps: tuple[str, ...]) -> list[str]:
    """The atoms of ``text``: pieces of at most ``size`` that concatenate back to it."""
    out: list[str] = []
    stack: list[tuple[str, int]] = [(text, 0)]
    while stack:
        piece, level = stack.pop()
        if len(piece) <= size:
            out.append(piece)
            continue
        while level < len(seps) and seps[level] not in piece[1:]:
            level += 1
        if level == len(seps):
            out.extend(piece)
            continue
        parts = _cut_before(piece, seps[level])
        stack.extend((p, level + 1) for p in reversed(parts))
    return out


def split_text(
    text: str | None, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP, fmt: str = "markdown"
) -> list[str]:
    """Chunks of ``text`` in order; none for NULL or blank text."""
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    if text is None or not text.strip(ASCII_WHITESPACE):
        return []
    pieces = atoms(text, size, separators_for(fmt))
    chunks: list[str] = []
    current: list[str] = []
    length = 0
    carried = 0  # how many leading atoms of `current` came from the previous chunk

    def emit() -> None:
        fresh = current[carried:]
        if any(a.strip(ASCII_WHITESPACE) for a in fresh):
            chunk = "".join(current).strip(ASCII_WHITESPACE)
            if chunk:
                chunks.append(chunk)

    for atom in pieces:
        if current and length + len(atom) > size:
            emit()
            while current and (length > overlap or length + len(atom) > size):
                length -= len(current.pop(0))
            carried = len(current)
        current.append(atom)
        length += len(atom)
    if current:
        emit()
    return chunks
