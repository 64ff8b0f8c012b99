"""Secret scans: known credential forms, and random strings that tokenize badly.

A byte-pair vocabulary covers words, names and code in few tokens. Keys and passwords made at
random fall apart into short ones, so a low number of characters per token exposes them where no
pattern knows their form. Digests, identifiers and numbers are just as random but no secrets, and
are left out of this test. Dots and @ separate strings, as in signed tokens and host names. A slash
may belong to a key or separate the parts of a path, so both readings are tried.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokenizers import rank_encoding, tokenizer_file

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Strings long enough to be a key, judged by their characters per token.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
PATH_PART = re.compile(r"[^/]{20,}")
#: Beside a dot or @, two slashes in front or a plain word or number between slashes show a path.
PATH_WORD = re.compile(r"^//|(?:^|/)(?:[a-z]{2,}|[0-9]{2,})(?:/|$)")
JOINED = re.compile(r"@|\.\w")
MAX_CHARS_PER_TOKEN = 2.2
#: In letters drawn at random every second one changes case, in joined words far fewer do.
CASE_CHANGE = re.compile(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])")
#: Characters of a candidate that are encoded at once; longer ones are judged part by part.
PART = 4096
#: Random by nature but public: digests and other hex, UUIDs, numbers with separators.
KNOWN = re.compile(
    r"(?:0[xX])?[0-9A-Fa-f]+"
    r"|(?:sha(?:1|256|384|512)|md5)[-=_][A-Za-z0-9+/=_-]+"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9+/_=-]+"
)

Span = tuple[int, int, int]


def is_random(candidate: str, vocabulary: str) -> bool:
    """Whether a string mixes letters with digits, or small with capital ones, and has few characters per token."""
    if KNOWN.fullmatch(candidate) or not re.search(r"[A-Za-z]", candidate):
        return False
    if not re.search(r"\d", candidate) and len(CASE_CHANGE.findall(candidate)) * 3 < len(candidate):
        return False
    encoding = rank_encoding(vocabulary)
    tokens = sum(len(encoding.encode_ordinary(candidate[i : i + PART])) for i in range(0, len(candidate), PART))
    return len(candidate) < MAX_CHARS_PER_TOKEN * tokens


class Covered:
    """The characters that known forms take, as separate stretches in order."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for start, _, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start), self.ends.append(end)

    def overlap(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def _readings(text: str, m: re.Match[str]) -> Iterator[list[tuple[int, int]]]:
    """What a candidate may consist of: one string, or else the long parts of a path."""
    start, end = m.span()
    joined = text[max(start - 1, 0) : start] in (".", "@") or JOINED.match(text, end)
    if "/" not in m[0] or not joined or not PATH_WORD.search(m[0]):
        yield [(start, end)]
    if "/" in m[0] and not KNOWN.fullmatch(m[0]):
        yield [(start + p.start(), start + p.end()) for p in PATH_PART.finditer(m[0])]


def secret_spans(text: str, vocabulary: str) -> list[Span]:
    """``(start, kind, end)`` of every secret in order; ``kind`` indexes ``KINDS``.

    Random strings are reported only where no known form overlaps them.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = Covered(found)
    for m in CANDIDATE.finditer(text):
        for spans in _readings(text, m):
            new = [(s, 3, e) for s, e in spans if not taken.overlap(s, e) and is_random(text[s:e], vocabulary)]
            if new:
                found += new
                break
    return sorted(found)


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row: all secrets as structs of start, end and kind.

    Positions are code points and ends are exclusive. Null and empty texts have no spans. Repeated
    rows are scanned one by one.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for b in batches:
            spans = [
                [{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in secret_spans(t.as_py() or "", path)]
                for t in b.column(1)
            ]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def masked(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; nothing else changes."""
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")

    @F.pandas_udf("string")
    def mask(texts):
        def one(text: str | None) -> str | None:
            out, end = [], 0
            for start, _, stop in secret_spans(text or "", path):
                if start >= end:
                    out += [text[end:start], mark]
                end = max(end, stop)
            return text if not end else "".join([*out, text[end:]])

        return texts.map(one, na_action="ignore")

    return docs.withColumn(text_col, mask(F.col(text_col)))
