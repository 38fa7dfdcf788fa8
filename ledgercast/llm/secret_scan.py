"""Secrets in texts, also inside encoded and compressed parts.

The text is the first layer. Each layer is scanned for secrets and for parts
that decode: percent escapes, Unicode escapes and base64, whose bytes may be
compressed. What decodes becomes a layer of its own, until nothing new appears; a
digest of each layer stops cycles. Large layers are decompressed and scanned in
overlapping parts, so none is left out and memory stays bounded. A secret of an
inner layer is reported at the place of the encoded part in the text itself.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Kinds in the order in which equal starts are listed. Letters of the assigned names may be in either case.
PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_VALUE = 6  # characters of an assigned value

# Words with escapes; a word is decoded as a whole.
PERCENT = re.compile(r"(?<!\S)(?=\S*%[0-9A-Fa-f]{2})\S+")
ESCAPES = re.compile(r"(?<!\S)(?=\S*(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&\#[0-9x]))\S+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&\#x([0-9A-Fa-f]{1,6});|&\#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Base64 over several lines, whose ends may be written as escapes; the last line has nothing but closing marks behind it.
LINE_END = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+")
WRAPPED = re.compile(
    r"(?:(?<=\\n)|(?<![A-Za-z0-9+/_-])(?!(?<=\\)n))[A-Za-z0-9+/_-]{16,}+"
    rf"(?:{LINE_END.pattern}[A-Za-z0-9+/_-]++(?![\x20\t]*\w))+={{0,2}}"
)
# How base64 starts if its bytes are compressed by gzip, zlib, bzip2 or xz.
COMPRESSED = re.compile(r"H4sI|e(?:A[E-H]|F[4-7]|J[w-z]|N[o-r])|Qlpo|[/_]Td6WFoA")
MARK = re.compile(r"[/_-]")

# A compressed layer is read in parts of so many bytes; the next part begins with the end of the one before.
PART_BYTES = 16 << 20
OVERLAP = 1 << 20
XZ_MEMORY = 256 << 20


def _scan(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank of the kind, kind, end) of the secrets in one layer."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text):
            if kind != "assign" or len(m[1]) >= MIN_VALUE:
                found.append((m.start(), rank, kind, m.end()))
    return found


def _character(m: re.Match) -> str:
    code = int(m[4]) if m[4] else int(m[1] or m[2] or m[3], 16)
    return chr(code) if code < 0x110000 else m[0]


def _reader(head: bytes):
    """A decompressor for data with one of the known heads."""
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and len(head) > 1 and int.from_bytes(head[:2], "big") % 31 == 0:
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor(memlimit=XZ_MEMORY) if head[:6] == b"\xfd7zXZ\0" else None


def _decompressed(data: bytes) -> Iterator[bytes]:
    """What all compressed streams in a row hold, piece by piece, up to the first error."""
    while reader := _reader(data[:6]):
        try:
            while not reader.eof:
                piece = reader.decompress(data, PART_BYTES)
                data = getattr(reader, "unconsumed_tail", b"")  # other decompressors keep the rest themselves
                if piece:
                    yield piece
                elif not reader.eof:
                    return
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            return
        data = reader.unused_data


def _expanded(data: bytes) -> Iterator[bytes]:
    """``data`` without its compression in overlapping parts, or as it is if it has none."""
    part, new = b"", 0
    whole = True
    for piece in _decompressed(data):
        part, new, whole = part + piece, new + len(piece), False
        if new >= PART_BYTES:
            yield part
            part, new = part[-OVERLAP:], 0
    if whole:
        yield data
    elif new:
        yield part


def _inner(text: str):
    """(start, end, decoded text) of the parts of a layer that decode."""
    if "%" in text:
        for m in PERCENT.finditer(text):
            yield m.start(), m.end(), unquote_to_bytes(m[0])
    if "\\" in text or "&#" in text:
        for m in ESCAPES.finditer(text):
            pairs = ESCAPE.sub(_character, m[0]).encode("utf-16-le", "surrogatepass")  # two escapes may make one character
            yield m.start(), m.end(), pairs.decode("utf-16-le", "replace").encode()
    joined = 0  # end of the last lines of one width, which are not read one by one
    blocks = WRAPPED.finditer(text)
    block = next(blocks, None)
    for m in BASE64.finditer(text):
        while block and block.start() < m.end():
            lines = LINE_END.split(block[0].rstrip("="))
            for at, data in _decoded(lines):
                yield block.start(), block.end(), data
            if {len(line) for line in lines[:-1]} == {len(lines[0])} and len(lines[-1]) <= len(lines[0]):
                joined = block.end()
            block = next(blocks, None)
        if m.start() >= joined:
            for at, data in _decoded([m[0].rstrip("=")]):
                yield m.start() + at, m.end(), data


def _decoded(lines: list[str]):
    """(start, bytes) of joined lines of base64 and of the pieces behind their marks and line ends.

    Pieces whose starts are a multiple of four characters apart decode to the
    same bytes, so the first of them is enough unless a later one is compressed.
    """
    run = "".join(lines)
    starts = {*accumulate(map(len, lines[:-1]), initial=0), *(m.end() for m in MARK.finditer(run))}
    done = set()
    for at in sorted(starts):
        if at and len(run) - at < 16 or at % 4 in done and not COMPRESSED.match(run, at):
            continue
        done.add(at % 4)
        part = run[at : len(run) - ((len(run) - at) % 4 == 1)].replace("-", "+").replace("_", "/")
        for decoded in _expanded(base64.b64decode(part + "=" * (-len(part) % 4))):
            yield at, decoded


def _values(text: str) -> Counter:
    """How often a layer shows each secret, as (rank, kind, value)."""
    return Counter((rank, kind, text[start:end]) for start, rank, kind, end in _scan(text))


def scan(text: str | None) -> tuple[list[tuple[int, int, str, int]], list[tuple[int, int, str, int]]]:
    """Secrets in the text itself, and those that only decoding shows; both sorted, in code points, ends exclusive."""
    text = text or ""
    base = sorted(_scan(text))
    hidden = set()
    seen = {blake2b(text.encode(), digest_size=16).digest()}
    work = [(text, None, _inner(text))]  # one layer inside the other; only these are in memory
    while work:
        layer, place, parts = work[-1]
        start, end, data = next(parts, (0, 0, None))
        if data is None:
            work.pop()
            continue
        origin = place or (start, end)
        if (key := blake2b(data + repr(origin).encode(), digest_size=16).digest()) in seen:
            continue
        seen.add(key)
        decoded = data.decode(errors="replace")  # bytes that are no text don't hide the text beside them
        if found := _values(decoded):  # what the encoded part shows as it stands is not hidden; a further copy is
            hidden.update((origin[0], rank, kind, origin[1]) for rank, kind, _ in found - _values(layer[start:end]))
        work.append((decoded, origin, _inner(decoded)))
    return base, sorted(hidden.difference(base))


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("rank", IntegerType()), StructField("kind", StringType()), StructField("end", IntegerType())]))


@pandas_udf(StructType([StructField("base", SPANS), StructField("hidden", SPANS)]))
def _secrets(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([scan(text) for text in texts], columns=["base", "hidden"], dtype=object)


def secrets(text: Column) -> Column:
    """Struct of ``base`` and ``hidden`` spans (start, rank, kind, end); a null text has none."""
    return _secrets(text)
