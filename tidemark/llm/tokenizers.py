"""Loading of tokenizer files, and encoding inside tasks that handles each distinct word once.

Files are opened by path in each Python worker, so they must exist on every machine; the folder
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Splits a text into the pieces that byte-pair merges never cross.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(path: str, plain: bool = False) -> Tokenizer:
    """The tokenizer of a file. With ``plain``, special strings inside texts are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks(path), special_tokens={})


#: White space that isn't a single blank or line break between two words.
UNEVEN = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
DOUBLE = ("  ", " \n", "\n ", "\n\n")
#: A blank that stands alone between two words.
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: Stands where a text is cut, and in front of its first word.
CUT, FIRST = "\x01", "\x02"
#: Characters that are cut and numbered at once.
PART = 1 << 22
#: Words longer than this are not remembered.
LONGEST = 64


def _cut(text: str) -> str:
    """Cuts before each lone blank, which is dropped, and before each lone line break, which is kept."""
    if any(d in text for d in DOUBLE) or UNEVEN.search(text):
        return FIRST + LONE_BLANK.sub(CUT, text)
    return FIRST + text.replace(" ", CUT).replace("\n", CUT + "\n")


class WordTable:
    """Gives every text as the values of its words, joined by ``join``, working each distinct word out once.

    Byte-pair tokenizers never merge across a blank or line break between words, so a text's
    tokens are those of its first word and of each later word with what stands before it.
    ``work_out`` gets such strings and returns a value for each. At most ``entries`` words are
    remembered.
    """

    def __init__(
        self,
        work_out: Callable[[list[str]], list[Any]],
        entries: int = 1_000_000,
        join: Callable[[Iterable[Any]], Any] = b"".join,
        part: int = PART,
    ):
        self.work_out, self.entries, self.join, self.part = work_out, entries, join, part
        self.known: dict[str, Any] = {}

    def values(self, texts: Iterable[str | None]) -> Iterator[Any]:
        """The joined values of each text, in order."""
        part, size = [], 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= self.part:
                yield from self._part(part)
                part, size = [], 0
        if part:
            yield from self._part(part)

    def _part(self, texts: list[str]) -> Iterator[Any]:
        odd = {k for k, t in enumerate(texts) if CUT in t or FIRST in t}
        cut = pa.array(["" if k in odd else _cut(t) for k, t in enumerate(texts)], pa.large_string())
        words = pc.split_pattern(cut, CUT)
        numbered = words.values.dictionary_encode()
        distinct, known = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        new = [w for w in distinct if w not in known]
        if len(known) + len(new) > self.entries:
            known.clear()
            new = distinct
        found = self.work_out([w[1:] if w[:1] == FIRST else w if w[:1] == "\n" else f" {w}" for w in new])
        known.update(zip(new, found, strict=True))
        value = list(map(known.__getitem__, distinct)).__getitem__
        for w in new:
            if len(w) > LONGEST:
                del known[w]
        number, offsets = numbered.indices.to_numpy(), words.offsets.to_pylist()
        for k, text in enumerate(texts):
            if k in odd:
                yield self.join(self.work_out([text]))
            else:
                yield self.join(map(value, number[offsets[k] : offsets[k + 1]].tolist()))


#: Letters with perhaps one mark behind them; merges never cross from letters to marks.
LETTERS = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


@cache
def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies spell bytes: visible ones as themselves, the rest from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


class LibraryEncoder:
    """The library's token ids of short strings as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = library_tokenizer(path, plain)
        self.tokenize = self.tokenizer.model.tokenize
        form = self.tokenizer.normalizer.normalize_str(" A") if self.tokenizer.normalizer else " A"
        ((spelled, _),) = self.tokenizer.pre_tokenizer.pre_tokenize_str(form)
        self.lower, self.blank = spelled[-1] == "a", spelled[:-1]
        self.bytes = {b: c for b, c in byte_letters().items() if b > 0x7F}
        self.marks = {mark: self.encode(mark) for mark in ".,;:!?\n"} | {"": b""}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def spelled(self, texts: list[str]) -> list[str]:
        """Words as the vocabulary spells them: letters need no clean-up but case and blank."""
        lines = "\n".join(texts)
        if self.lower:
            lines = lines.lower()
        if not lines.isascii():
            words = lines.split("\n")
            odd = [k for k, w in enumerate(words) if not w.isascii()]
            bytewise = "\n".join([words[k] for k in odd]).encode().decode("latin-1").translate(self.bytes)
            for k, w in zip(odd, bytewise.split("\n"), strict=True):
                words[k] = w
            lines = "\n".join(words)
        return lines.replace(" ", self.blank).split("\n")

    def __call__(self, texts: list[str]) -> list[bytes]:
        found = list(map(LETTERS.fullmatch, texts))
        parts = [m.groups() for m in found if m]
        words = iter(self.spelled([p[1] for p in parts]) if parts else ())
        # The library's merges alone: splitting would find nothing in a run of letters.
        tokenize, marks = self.tokenize, self.marks
        letters = [array("I", [t.id for t in tokenize(w)]).tobytes() for w in words]
        known = iter([marks[a] + w + marks[b] if a or b else w for (a, _, b), w in zip(parts, letters, strict=True)])
        return [next(known) if m else self.encode(t) for m, t in zip(found, texts, strict=True)]


@cache
def merge_ranks(path: str) -> dict[bytes, int] | None:
    """Ids by the bytes of their tokens, if the file merges bytes in the order of ids and does nothing else to a text."""
    with open(path, encoding="utf-8") as lines:
        file = json.load(lines)
    model, split = file["model"], file["pre_tokenizer"] or {}
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if file["normalizer"] or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or usual.items() - split.items():
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    byte_of = {chr(c): b for b, c in byte_letters().items()}
    special = {t["content"] for t in file["added_tokens"]}
    return {bytes(byte_of.get(c, ord(c)) for c in t): k for t, k in model["vocab"].items() if t not in special}


class RankedText:
    """The library's token ids of whole texts, for files that ``merge_ranks`` knows.

    The distinct words of many texts are encoded as one string, whose ids are then dealt to every
    place where the words stand. Texts with uneven white space are encoded on their own, and those
    that hold a special token by the library itself.
    """

    def __init__(self, path: str, part: int = 4 * PART):
        known = merge_ranks(path)
        self.encode = tiktoken.Encoding("merges", pat_str=PRE_TOKENS, mergeable_ranks=known, special_tokens={}).encode_ordinary
        self.sizes = np.zeros(max(known.values()) + 1, np.int64)
        self.sizes[list(known.values())] = list(map(len, known))
        self.library, self.part = library_tokenizer(path), part
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]

    def values(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, in order."""
        own, size = [], 0
        for text in texts:
            own.append(text or "")
            size += len(own[-1])
            if size >= self.part:
                yield from self._part(own)
                own, size = [], 0
        if own:
            yield from self._part(own)

    def _alone(self, text: str) -> bytes | None:
        """The ids of a text that can't be cut at its blanks."""
        if any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if not text or text != text.strip() or CUT in text or any(d in text for d in DOUBLE) or UNEVEN.search(text):
            return array("I", self.encode(text)).tobytes()
        return None

    def _part(self, texts: list[str]) -> Iterator[bytes]:
        alone = list(map(self._alone, texts))
        # Every word keeps the blank or line break before it. Texts get a line break in front, whose id is left out.
        cut = ["\n" + t.replace(" ", f"{CUT} ").replace("\n", f"{CUT}\n") for t, ids in zip(texts, alone, strict=True) if ids is None]
        words = pc.split_pattern(pa.array(cut, pa.large_string()), CUT)
        numbered = words.values.dictionary_encode()
        joined = "".join(numbered.dictionary.to_pylist())
        ids = np.array(self.encode(joined), "<u4")
        ends = np.cumsum(pc.binary_length(numbered.dictionary).to_numpy())
        upto = np.concatenate([[0], np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1])
        number = numbered.indices.to_numpy()
        start, counts = upto[number], np.diff(upto)[number]
        upto = np.concatenate([[0], np.cumsum(counts)])
        dealt = ids[np.repeat(start - upto[:-1], counts) + np.arange(upto[-1])]
        places = iter(upto[words.offsets.to_numpy()].tolist())
        at = next(places, 0)
        for known in alone:
            if known is None:
                end = next(places)
                known, at = dealt[at + 1 : end].tobytes(), end
            yield known


@cache
def text_encoder(path: str) -> WordTable | RankedText:
    """Encoder of whole texts with the library's ids, shared by the tasks of one Python worker."""
    return WordTable(LibraryEncoder(path), part=4 * PART) if merge_ranks(path) is None else RankedText(path)
