"""Column expressions used by the jobs. All run inside the JVM; none is a Python UDF."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def increment(c: str | Column) -> Column:
    """The value plus one, as bigint; null stays null."""
    return _col(c).cast("bigint") + F.lit(1)


def prefix_value(c: str | Column, prefix: str = "vx=>") -> Column:
    """The text with a fixed prefix."""
    return F.concat(F.lit(prefix), _col(c))


def format_message(template: str, *cols: str | Column) -> Column:
    """A printf-style message, e.g. ``format_message('timer fired at %d', 'ts')``."""
    return F.format_string(template, *[_col(c) for c in cols])


def upper_case(c: str | Column) -> Column:
    """Full Unicode upper-casing (e.g. 'ß' to 'SS'), independent of any locale."""
    return F.upper(_col(c))


def partition_date(ts: str | Column, pattern: str = "yyyyMMdd") -> Column:
    """A timestamp as a day string, for partition values that stay strings."""
    return F.date_format(_col(ts), pattern)


def timestamp_shift(ts: str | Column, interval: str) -> Column:
    """``ts`` moved by an interval literal such as ``'5 MINUTES'`` or ``'-1 HOUR'``."""
    return _col(ts) + F.expr(f"INTERVAL {interval}")


def parse_timestamp(text: str | Column) -> Column:
    """An ISO local date-time such as '2021-08-21T13:00:00' as a zone-free timestamp."""
    return F.to_timestamp_ntz(_col(text))


def choose(seed_col: str | Column, choices: Sequence[str], seed: int = 0) -> Column:
    """A seeded pick from a list of values, stable for a given input value."""
    idx = F.pmod(F.xxhash64(_col(seed_col), F.lit(seed)), F.lit(len(choices))) + 1
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx.cast("int"))


def uniform_int(seed_col: str | Column, low: int, high: int, seed: int = 0) -> Column:
    """A seeded integer in [low, high], stable for a given input value."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(_col(seed_col), F.lit(seed)), F.lit(span)) + F.lit(low)).cast("int")


def seeded_letters(seed_col: str | Column, length: int, seed: int = 0) -> Column:
    """A seeded string of ``length`` lower-case ASCII letters."""
    letters = [
        F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (F.pmod(F.xxhash64(_col(seed_col), F.lit(seed), F.lit(i)), F.lit(26)) + 1).cast("int"), 1)
        for i in range(length)
    ]
    return F.concat(*letters)


# ------------------------------------------------------------ delimited integer lists


def _unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and the ASCII digit of its value.

    Built from the Unicode database rather than listed: decimal digits come in runs
    of ten, zero to nine, in each script.
    """
    chars, values = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            chars.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(chars), "".join(values)


_DIGITS, _DIGIT_VALUES = _unicode_digits()


def _digit_class() -> str:
    """A regex character class of the same digits, as ranges."""
    parts, start, prev = [], None, None
    for ch in _DIGITS:
        cp = ord(ch)
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    parts.append((start, prev))
    return "[" + "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in parts) + "]"


_DIGIT_RANGES = _digit_class()[1:-1]
_BLANKS = r"[\x00-\x20]"


def delimited_body(text: str | Column) -> Column:
    """The list with empty trailing tokens dropped and every token trimmed.

    Trailing empty tokens are dropped first, so a token of blanks is not empty and
    stays (as an empty, invalid token). Trimming removes characters up to U+0020
    around every comma and at both ends, in one pass over the line.
    """
    body = F.regexp_replace(_strip_trailing(text), _BLANKS + "*," + _BLANKS + "*", ",")
    return F.regexp_replace(body, "^" + _BLANKS + "+|" + _BLANKS + "+$", "")


def _strip_trailing(text: str | Column) -> Column:
    return F.regexp_replace(_col(text), r",+\z", "")


def delimited_sum(text: str | Column) -> tuple[Column, Column]:
    """(total, valid) for a comma-separated integer list.

    A token is an optional sign and decimal digits of any script, counted by their
    digit value, within the 32-bit range. ``valid`` is false for null or empty text
    and for any invalid token; ``total`` is the bigint sum, without wrapping; a list
    of commas only sums to 0. The shape is checked with one regex per line and the
    values are read in one pass over the tokens.
    """
    no_tokens = _strip_trailing(text) == ""
    body = delimited_body(text)
    # Flat checks, no repeated groups: long lines must not recurse in the regex engine.
    bad_char = body.rlike("[^+\\-," + _DIGIT_RANGES + "]")
    empty_token = body.rlike("(^|,)(,|$)")
    misplaced_sign = body.rlike("[^,][+-]") | body.rlike("[+-](,|$)")
    shape_ok = no_tokens | ~(bad_char | empty_token | misplaced_sign)
    ascii_body = F.when(body.rlike(r"[^\x00-\x7f]"), F.translate(body, _DIGITS, _DIGIT_VALUES)).otherwise(body)
    values = F.when(no_tokens, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(ascii_body, ",", -1), lambda t: t.try_cast("bigint"))
    )
    in_range = F.forall(values, lambda v: v.between(INT_MIN, INT_MAX))
    valid = _col(text).isNotNull() & (_col(text) != "") & shape_ok & F.coalesce(in_range, F.lit(False))
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return total, valid
