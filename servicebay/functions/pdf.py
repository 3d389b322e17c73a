"""Layout text of simple text-layer PDF files.

A small per-file helper run inside Spark tasks by the extraction job. It
reads PDFs whose pages draw text with single-byte (Windows-1252) fonts in
plain or Flate-compressed content streams:

* pages are visited in page-tree order, text in drawing order;
* every text-showing operation (``Tj``, ``TJ``, ``'``, ``"``) is one line;
* a line drawn in a font larger than the page's most common size starts
  with ``# `` (ties between sizes resolve to the smaller one);
* lines are joined by ``\\n`` and pages by a blank line; a page without text
  contributes an empty string.

Anything that is not a complete, well-formed file of that kind (no header,
no end marker, an unreadable object or stream) raises :class:`PdfError`.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

_OBJ_HEADER = re.compile(rb"(\d+)\s+(\d+)\s+obj\b")
_REF = rb"(\d+)\s+\d+\s+R"
_WS = b" \t\r\n\x0c\x00"
_REGULAR = rb"[^ \t\r\n\x0c\x00()<>\[\]{}/%]"
# What most of a content stream consists of: a number or operator, a string without escapes or inner parentheses, a name.
_SIMPLE_TOKEN = re.compile(rb"[ \t\r\n\x0c\x00]*(?:(" + _REGULAR + rb"+)|\(([^()\\]*)\)|/(" + _REGULAR + rb"*))")
_BLANKS = re.compile(rb"[ \t\r\n\x0c\x00]+")
_PLAIN_RUN = re.compile(rb"[^()\\]*")


class PdfError(ValueError):
    """The bytes are not a readable PDF of the supported kind."""


# Windows-1252 differs from Latin-1 only in 0x80-0x9F; five of those bytes are
# undefined and keep their own code point.
_CP1252 = {
    b: bytes([b]).decode("cp1252")
    for b in range(0x80, 0xA0)
    if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)
}


def _decode_bytes(raw: bytes) -> str:
    if raw.isascii():
        return raw.decode("ascii")
    return raw.decode("latin-1").translate(_CP1252)


def _objects(data: bytes) -> dict[int, tuple[bytes, bytes | None]]:
    """Object number -> (dictionary or value text, raw stream bytes or None)."""
    objs: dict[int, tuple[bytes, bytes | None]] = {}
    pos = 0
    while True:
        m = _OBJ_HEADER.search(data, pos)
        if not m:
            return objs
        start = m.end()
        end_obj = data.find(b"endobj", start)
        if end_obj < 0:
            raise PdfError(f"object {m.group(1).decode()} is not terminated")
        stream_at = data.find(b"stream", start)
        if 0 <= stream_at < end_obj:
            head = data[start:stream_at]
            body = stream_at + len(b"stream")
            if data[body : body + 2] == b"\r\n":
                body += 2
            elif data[body : body + 1] in (b"\n", b"\r"):
                body += 1
            length = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R)?", head)
            if length and not length.group(2):
                stop = body + int(length.group(1))
            else:
                stop = data.find(b"endstream", body)
            if stop < 0 or data.find(b"endstream", stop) < 0:
                raise PdfError("stream is not terminated")
            objs[int(m.group(1))] = (head, data[body:stop])
            end_obj = data.find(b"endobj", stop)
            if end_obj < 0:
                raise PdfError("stream object is not terminated")
        else:
            objs[int(m.group(1))] = (data[start:end_obj], None)
        pos = end_obj + len(b"endobj")


def _ref(text: bytes, key: bytes) -> int | None:
    m = re.search(re.escape(key) + rb"\s+" + _REF, text)
    return int(m.group(1)) if m else None


def _stream(objs, num: int) -> bytes:
    if num not in objs or objs[num][1] is None:
        raise PdfError(f"content stream {num} is missing")
    head, raw = objs[num]
    if b"/FlateDecode" in head:
        d = zlib.decompressobj()
        try:
            out = d.decompress(raw)
        except zlib.error as e:
            raise PdfError(f"corrupt compressed stream {num}: {e}") from None
        if not d.eof:
            raise PdfError(f"compressed stream {num} is truncated")
        return out
    if b"/Filter" in head:
        raise PdfError(f"unsupported stream filter in object {num}")
    return raw


def _pages(objs, num: int, seen: set[int]) -> list[int]:
    if num in seen or num not in objs:
        raise PdfError(f"page tree node {num} is missing or cyclic")
    seen.add(num)
    text = objs[num][0]
    if re.search(rb"/Type\s*/Pages\b", text):
        kids = re.search(rb"/Kids\s*\[([^\]]*)\]", text)
        if not kids:
            raise PdfError("page tree node without /Kids")
        out: list[int] = []
        for k in re.findall(_REF, kids.group(1)):
            out += _pages(objs, int(k), seen)
        return out
    if re.search(rb"/Type\s*/Page\b", text):
        return [num]
    raise PdfError(f"object {num} is not a page tree node")


def _page_contents(objs, page: int) -> list[int]:
    text = objs[page][0]
    arr = re.search(rb"/Contents\s*\[([^\]]*)\]", text)
    if arr:
        return [int(k) for k in re.findall(_REF, arr.group(1))]
    one = _ref(text, b"/Contents")
    return [one] if one is not None else []


def _literal(s: bytes, i: int) -> tuple[bytes, int]:
    """Parse a ``(...)`` string starting after the opening parenthesis."""
    out = bytearray()
    depth = 1
    n = len(s)
    while i < n:
        run = _PLAIN_RUN.match(s, i)
        out += run.group()
        i = run.end()
        if i == n:
            break
        c = s[i]
        if c == 0x5C:  # backslash
            i += 1
            if i >= n:
                break
            e = s[i]
            simple = {0x6E: 10, 0x72: 13, 0x74: 9, 0x62: 8, 0x66: 12}
            if e in simple:
                out.append(simple[e])
                i += 1
            elif 0x30 <= e <= 0x37:
                j = i
                while j < n and j < i + 3 and 0x30 <= s[j] <= 0x37:
                    j += 1
                out.append(int(s[i:j], 8) & 0xFF)
                i = j
            elif e in (0x0D, 0x0A):
                i += 2 if s[i : i + 2] == b"\r\n" else 1
            else:
                out.append(e)
                i += 1
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return bytes(out), i + 1
        out.append(c)
        i += 1
    raise PdfError("unterminated string in content stream")


def _tokens(s: bytes):
    """Yield ('str', bytes) | ('num', float) | ('name', bytes) | ('[',) | (']',) | ('op', bytes)."""
    i, n = 0, len(s)
    while i < n:
        simple = _SIMPLE_TOKEN.match(s, i)
        if simple:
            i = simple.end()
            value = simple[simple.lastindex]
            if simple.lastindex == 1:
                try:
                    yield ("num", float(value))
                except ValueError:
                    yield ("op", value)
            else:
                yield ("str" if simple.lastindex == 2 else "name", value)
            continue
        c = s[i : i + 1]
        blanks = _BLANKS.match(s, i)
        if blanks:
            i = blanks.end()
        elif c == b"%":
            while i < n and s[i : i + 1] not in (b"\r", b"\n"):
                i += 1
        elif c == b"(":
            val, i = _literal(s, i + 1)
            yield ("str", val)
        elif c == b"<" and s[i : i + 2] != b"<<":
            j = s.find(b">", i)
            if j < 0:
                raise PdfError("unterminated hex string")
            hexd = re.sub(rb"\s", b"", s[i + 1 : j])
            if len(hexd) % 2:
                hexd += b"0"
            try:
                yield ("str", bytes.fromhex(hexd.decode("ascii")))
            except ValueError:
                raise PdfError("bad hex string") from None
            i = j + 1
        elif c in (b"[", b"]"):
            yield (c.decode(),)
            i += 1
        elif s[i : i + 2] in (b"<<", b">>"):
            i += 2
        else:  # a delimiter without meaning here
            yield ("op", c)
            i += 1


def _page_lines(content: bytes) -> list[tuple[float, str]]:
    lines: list[tuple[float, str]] = []
    size = 0.0
    stack: list = []
    array: list | None = None
    for tok in _tokens(content):
        kind = tok[0]
        if kind == "[":
            array = []
        elif kind == "]":
            stack.append(("arr", array or []))
            array = None
        elif array is not None:
            array.append(tok)
        elif kind != "op":
            stack.append(tok)
        else:
            op = tok[1]
            if op == b"Tf" and stack and stack[-1][0] == "num":
                size = stack[-1][1]
            elif op in (b"Tj", b"'", b'"') and stack and stack[-1][0] == "str":
                lines.append((size, _decode_bytes(stack[-1][1])))
            elif op == b"TJ" and stack and stack[-1][0] == "arr":
                parts = b"".join(t[1] for t in stack[-1][1] if t[0] == "str")
                lines.append((size, _decode_bytes(parts)))
            stack = []
    return lines


def layout_text(data: bytes) -> str:
    """The layout text of a PDF file; raises :class:`PdfError` if it cannot be read."""
    if not data.startswith(b"%PDF-"):
        raise PdfError("not a PDF file (no %PDF- header)")
    if not data.rstrip(_WS).endswith(b"%%EOF"):
        raise PdfError("truncated PDF file (no %%EOF end marker)")
    if b"startxref" not in data[-2048:]:
        raise PdfError("PDF file without startxref")
    trailer_at = data.rfind(b"trailer")
    if trailer_at < 0:
        raise PdfError("PDF file without trailer")
    objs = _objects(data)
    root = _ref(data[trailer_at:], b"/Root")
    if root is None or root not in objs:
        raise PdfError("PDF catalog is missing")
    pages_root = _ref(objs[root][0], b"/Pages")
    if pages_root is None:
        raise PdfError("PDF catalog without /Pages")
    texts = []
    for page in _pages(objs, pages_root, set()):
        lines: list[tuple[float, str]] = []
        for c in _page_contents(objs, page):
            lines += _page_lines(_stream(objs, c))
        if not lines:
            texts.append("")
            continue
        counts = Counter(s for s, _ in lines)
        top = max(counts.values())
        body = min(s for s, k in counts.items() if k == top)
        texts.append("\n".join(("# " + t) if s > body else t for s, t in lines))
    return "\n\n".join(texts)
