"""Secret scan that also reads what is encoded inside a text.

Credentials hide in percent-encoded URLs, Unicode escapes, base64 and compressed
data, often in several layers.  A worklist unwraps each layer, scans it, and adds
the layers found in it, until nothing new appears; a layer already seen at the
same place is not unwrapped again, so cycles end.  Every finding is mapped back to the span of the
original text that holds it.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import codecs
import itertools
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
# Kind, pattern, the group that must be long enough, and its least length.
RULES = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8})+")
# Base64, also wrapped over lines, which may be indented or quoted.
_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=\r?\n[ \t>]*[A-Za-z0-9+/_-]{16}))"
    r"(?:\r?\n[ \t>]*[A-Za-z0-9+/_-]++)*+={0,2}"
)
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_LEAST_BASE64 = 16
_TEXT = re.compile(
    rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})++"
)
_FINDINGS = "array<struct<kind:string,start:int,end:int,depth:int>>"


class Finding(NamedTuple):
    """A secret's kind, its span in the original text (end exclusive) and how many layers hid it."""

    kind: str
    start: int
    end: int
    depth: int


class _Layer(NamedTuple):
    """A text and where its parts lie in the original.

    Part ``i`` starts at ``starts[i]`` and came from ``origins[i]``, a span of the
    original.  ``plain[i]`` says that its characters map one to one.
    """

    text: str
    depth: int
    starts: list[int]
    origins: list[tuple[int, int]]
    plain: list[bool]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds characters ``start`` to ``end``."""
        first = bisect.bisect_right(self.starts, start) - 1
        last = bisect.bisect_right(self.starts, max(start, end - 1)) - 1
        a, b = self.origins[first][0], self.origins[last][1]
        if self.plain[first]:
            a += start - self.starts[first]
        if self.plain[last]:
            b = self.origins[last][0] + end - self.starts[last]
        return a, b


def scan(text: str) -> list[Finding]:
    """All secrets of a text, by start and kind; the shallowest layer that shows a span reports it."""
    found: dict[tuple[str, int, int], Finding] = {}
    seen = {(text, 0, len(text))}
    work = deque([_Layer(text, 0, [0], [(0, len(text))], [True])])
    while work:
        layer = work.popleft()
        for kind, start, end in _matches(layer.text):
            span = (kind, *layer.origin(start, end))
            found.setdefault(span, Finding(*span, layer.depth))
        for inner in _unwrapped(layer):
            known = (inner.text, inner.origins[0][0], inner.origins[-1][1])
            if known not in seen:
                seen.add(known)
                work.append(inner)
    return sorted(found.values(), key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern, group, least in RULES:
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match.start(), match.end()


def _unwrapped(layer: _Layer) -> Iterator[_Layer]:
    if "%" in layer.text:
        yield from _replaced(layer, _PERCENT, lambda s: _readable(binascii.unhexlify(s.replace("%", ""))))
    if "\\" in layer.text:
        yield from _replaced(layer, _ESCAPE, _unescaped)
    for match in _BASE64.finditer(layer.text):
        yield from _from_base64(layer, *match.span())


def _replaced(layer: _Layer, pattern: re.Pattern, decode) -> Iterator[_Layer]:
    """The layer's whole text with every encoded run decoded, as secrets can straddle a run's ends."""
    parts, starts, origins, plain = [], [], [], []
    at = size = 0

    def keep(end: int) -> None:
        """Copy the text up to ``end``, part by part where the layer itself has several origins."""
        nonlocal at, size
        while at < end:
            i = bisect.bisect_right(layer.starts, at) - 1
            stop = min(end, layer.starts[i + 1] if i + 1 < len(layer.starts) else end)
            add(layer.text[at:stop], layer.origin(at, stop), layer.plain[i])
            at = stop

    def add(text: str, origin: tuple[int, int], is_plain: bool) -> None:
        nonlocal size
        if text:
            parts.append(text), starts.append(size), origins.append(origin), plain.append(is_plain)
            size += len(text)

    changed = False
    for match in pattern.finditer(layer.text):
        text = decode(match[0])
        if text is not None:
            keep(match.start())
            add(text, layer.origin(*match.span()), False)
            at, changed = match.end(), True
    if changed and parts:
        keep(len(layer.text))
        yield _Layer("".join(parts), layer.depth + 1, starts, origins, plain)


def _readable(data: bytes) -> str | None:
    """The bytes as text, if they are text."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if all(c.isprintable() or c in "\t\n\r" for c in text) else None


def _unescaped(escapes: str) -> str | None:
    try:
        text = escapes.encode("ascii").decode("unicode_escape")
        return text.encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


def _from_base64(layer: _Layer, start: int, end: int) -> Iterator[_Layer]:
    """The texts in a stretch of base64 characters, unpacked if they are gzip or zlib data.

    What looks like base64 may begin or end with other things: parts of a path, names, words on lines of
    their own.  So a text may begin and end at every slash, hyphen, underscore and line break.
    """
    lines = [line.span() for line in _BASE64_LINE.finditer(layer.text, start, end)]
    body = "".join(layer.text[a:b] for a, b in lines)
    heads = list(itertools.accumulate((b - a for a, b in lines[:-1]), initial=0))
    marks = [i for i, c in enumerate(body) if c in "/_-"]
    begins = sorted({*heads, *(i + 1 for i in marks)})
    stops = sorted({*heads[1:], *marks, len(body)})
    body = body.replace("-", "+").replace("_", "/")

    def origin(first: int, last: int) -> tuple[int, int]:
        """The original span of characters ``first`` to ``last`` of the joined lines, with the padding after them."""
        i, j = bisect.bisect_right(heads, first) - 1, bisect.bisect_left(heads, last) - 1
        stop = end if last == len(body) else lines[j][0] + last - heads[j]
        return layer.origin(lines[i][0] + first - heads[i], stop)

    for shift in range(4):
        own = [i for i in begins if i % 4 == shift and i + _LEAST_BASE64 <= len(body)]
        if not own:
            continue
        coded = body[shift : len(body) - ((len(body) - shift) % 4 == 1)]
        data = base64.b64decode(coded + "=" * (-len(coded) % 4))

        def size(stop: int) -> int:
            """How many bytes the characters up to ``stop`` hold in full."""
            return (stop - shift) * 3 // 4

        done = 0
        for first in own:
            at = size(first)
            if at < done:
                continue
            if _is_packed(data[at : at + 2]):
                unpacked, used = _unpacked(data[at:])
                text = _readable(unpacked) if used else None
                if text:
                    last = stops[min(bisect.bisect_left(stops, at + used, key=size), len(stops) - 1)]
                    yield _Layer(text, layer.depth + 1, [0], [origin(first, last)], [False])
                    done = at + used
                    continue
            run = _TEXT.match(data, at)
            last = stops[bisect.bisect_right(stops, run.end(), key=size) - 1] if run else 0
            if last - first >= _LEAST_BASE64:
                done = size(last)
                cuts = [first, *heads[bisect.bisect_right(heads, first) : bisect.bisect_left(heads, last)], last]
                origins = [origin(a, b) for a, b in itertools.pairwise(cuts)]
                yield _by_line(data, [size(cut) for cut in cuts], origins, layer.depth + 1)


def _by_line(data: bytes, cuts: list[int], origins: list[tuple[int, int]], depth: int) -> _Layer:
    """The text between the first and last cut, its parts mapped to the lines that they came from."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [decoder.decode(data[a:b]) for a, b in itertools.pairwise(cuts)]
    starts = itertools.accumulate((len(part) for part in parts), initial=0)
    filled = [(start, origin) for part, start, origin in zip(parts, starts, origins) if part]
    return _Layer("".join(parts), depth, [f[0] for f in filled], [f[1] for f in filled], [False] * len(filled))


def _is_packed(data: bytes) -> bool:
    """Whether bytes begin like gzip or zlib data; some texts do, too."""
    return data[:2] == b"\x1f\x8b" or len(data) > 1 and data[0] & 15 == 8 and int.from_bytes(data[:2], "big") % 31 == 0


def _unpacked(data: bytes) -> tuple[bytes, int]:
    """The bytes without any of their compressed layers, and how many bytes the outermost layer took (0: none)."""
    used, seen = 0, set()
    while data not in seen:
        seen.add(data)
        members, rest = [], data
        while _is_packed(rest):
            unpacker = zlib.decompressobj(wbits=47)
            try:
                member = unpacker.decompress(rest)
            except zlib.error:
                break
            if not unpacker.eof:
                break
            members.append(member)
            rest = unpacker.unused_data
        if members:
            used = used or len(data) - len(rest)
            data = b"".join(members)
    return data, used


def _scan_all(texts: pa.Array) -> pa.Array:
    return pa.array(
        [[f._asdict() for f in scan(text.as_py() or "")] for text in texts],
        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])),
    )


def find_secrets(text: Column) -> Column:
    """The secrets of a text as (kind, start, end, depth); positions count code points.

    Depth 0 are those that stand in the text itself.  Null and empty texts have none.
    """
    return F.arrow_udf(_scan_all, _FINDINGS)(text)


def redact(text: str, spans: Iterable[tuple[int, int]], mark: str = "[secret]") -> str:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _redact_all(texts: pa.Array, findings: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), findings.to_pylist())
    return pa.array([t and redact(t, [(f["start"], f["end"]) for f in found or []]) for t, found in rows], pa.string())


def redact_secrets(text: Column, findings: Column) -> Column:
    """The text without its secrets; null stays null."""
    return F.when(F.size(findings) > 0, F.arrow_udf(_redact_all, "string")(text, findings)).otherwise(text)
