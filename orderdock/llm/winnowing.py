"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

Every ``gram`` consecutive tokens are hashed, and of every ``window`` consecutive hashes the least
is selected, the rightmost if several tie. Two texts that share ``gram + window - 1`` tokens in a
row are thus sure to share a selected hash, and its positions say where. Shorter matches than a gram
never count. All of it happens within the row: nothing is exploded or shuffled.

A *mark* is one selected gram in a bigint: its 32-bit hash, and below that its position with the
bits inverted. The least mark of a window is therefore the least hash and, among equal ones, the
last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITION_BITS = 31
_LAST_POSITION = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class Winnowing:
    """``unit`` is ``"word"``, or ``"character"`` for scripts that are written without spaces."""

    gram: int = 5
    window: int = 4
    unit: str = "word"

    def __post_init__(self):
        if self.gram < 1 or self.window < 1 or self.unit not in ("word", "character"):
            raise ValueError(
                "need a positive gram and window, and a unit of word or character"
            )

    def marks(self, text: Column) -> Column:
        """The text's fingerprint: its marks, by position. Case and white space are ignored.

        A text shorter than a gram is one gram, and fewer grams than a window are one window. A
        null, empty or blank text has no marks.
        """
        hashes = F.transform(self._tokens(text), lambda token: F.xxhash64(token))
        grams = _bind_once(hashes, self._rolling_hashes)
        minima = _bind_once(
            F.transform(grams, _encode_fingerprint), self._window_minima
        )
        return F.array_distinct(minima)

    def _tokens(self, text: Column) -> Column:
        lowered = F.lower(F.coalesce(text, F.lit("")))
        if self.unit == "character":
            return F.regexp_extract_all(lowered, F.lit(r"\S"), 0)
        return F.array_remove(F.split(lowered, r"\s+"), "")

    def _rolling_hashes(self, tokens: Column) -> Column:
        """The cyclic polynomial of each gram: its token hashes, each rotated by its distance from
        the gram's end, XORed.

        SQL can't carry a value along an array, so the hash is rolled over all positions at once:
        the hashes of two adjacent grams give that of their concatenation.
        """

        def extend(left: Column, length: int, right: Column, added: int) -> Column:
            return F.zip_with(
                left,
                _slice_from(right, length),
                lambda a, b: _rotate_left(a, added).bitwiseXOR(F.coalesce(b, F.lit(0))),
            )

        hashes, length = tokens, 1
        for bit in f"{self.gram:b}"[1:]:
            hashes = _bind_once(hashes, lambda half: extend(half, length, half, length))
            length *= 2
            if bit == "1":
                hashes, length = extend(hashes, length, tokens, 1), length + 1
        return F.slice(hashes, 1, _places(tokens, self.gram))

    def _window_minima(self, marks: Column) -> Column:
        minima, covered = marks, 1
        while covered < self.window:
            step = min(covered, self.window - covered)
            minima = _bind_once(
                minima,
                lambda part: F.zip_with(
                    part, _slice_from(part, step), lambda a, b: F.least(a, b)
                ),
            )
            covered += step
        return F.slice(minima, 1, _places(marks, self.window))


def mark_hash(mark: Column) -> Column:
    return F.shiftright(mark, _POSITION_BITS)


def fingerprint_position(mark: Column) -> Column:
    """The number of tokens before the gram."""
    return F.bitwise_not(mark).bitwiseAND(_LAST_POSITION)


def format_fingerprints(marks: Column) -> Column:
    """A fingerprint as ``position:HASH`` entries with spaces between."""
    entries = F.transform(
        marks,
        lambda mark: F.concat(
            fingerprint_position(mark), F.lit(":"), F.hex(mark_hash(mark))
        ),
    )
    return F.array_join(entries, " ")


def hash_set(marks: Column) -> Column:
    return F.array_distinct(F.transform(marks, mark_hash))


def jaccard_similarity(left_hashes: Column, right_hashes: Column) -> Column:
    """The Jaccard similarity of two ``hash_set`` columns; 1 if both are empty."""

    def ratio(shared: Column) -> Column:
        either = F.size(left_hashes) + F.size(right_hashes) - shared
        return F.coalesce(F.try_divide(shared, either), F.lit(1.0))

    return _bind_once(F.size(F.array_intersect(left_hashes, right_hashes)), ratio)


def matches(left: Column, right: Column) -> Column:
    """For each hash that two fingerprints share, a ``left`` and a ``right`` position of it."""

    def tagged(marks: Column, side: int) -> Column:
        return F.transform(
            marks,
            lambda mark: F.struct(
                mark_hash(mark).alias("hash"),
                F.lit(side).alias("side"),
                mark.alias("mark"),
            ),
        )

    def pair(a: Column, b: Column) -> Column:
        places = fingerprint_position(a["mark"]).alias("left"), fingerprint_position(
            b["mark"]
        ).alias("right")
        return F.when(
            (a["hash"] == b["hash"]) & (a["side"] < b["side"]), F.struct(*places)
        )

    merged = F.sort_array(F.concat(tagged(left, 0), tagged(right, 1)))
    pairs = _bind_once(
        merged, lambda both: F.zip_with(both, _slice_from(both, 1), pair)
    )
    return F.sort_array(F.array_compact(pairs))


def _encode_fingerprint(gram_hash: Column, position: Column) -> Column:
    upper = F.shiftleft(F.shiftrightunsigned(gram_hash, 32), _POSITION_BITS)
    return upper.bitwiseOR(position.bitwiseXOR(_LAST_POSITION))


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )


def _slice_from(values: Column, skipped: int) -> Column:
    return F.slice(values, skipped + 1, F.size(values))


def _places(values: Column, length: int) -> Column:
    """Where a run of that length can start; a shorter array is one run."""
    return F.greatest(F.size(values) - length + 1, F.lit(1))


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]
