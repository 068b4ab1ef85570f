"""Convert texts to templates by replacing numbers, names and units with typed placeholders (slots).

A token is a run of letters, a run of digits, or one character of a script written without spaces. Case,
punctuation and whitespace are dropped. Whether a token is a slot never depends on its position in
a sentence, so a passage has the same template wherever it appears.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from loanhouse.llm.arrays import hash_spans, hash_windows, mix, lengths_to_offsets

LITERAL, NAME, NUMBER, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()
# Units of length, mass, volume, time and money: names with regular plurals, then other forms and abbreviations.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram
    ounce pound ton tonne liter litre gallon cup second minute hour day week month year cent dollar euro
    peso degree
""".split()
UNIT_FORMS = "inch inches foot feet percent mm cm km ft mi mg kg lb lbs oz ml mph kph sec min hr hrs".split()
# Common words that are never treated as names, even when capitalised at the start of a sentence.
FUNCTION_WORDS = """
    a an the this that these those each every all some there if when while after before then and but or
    so in on at of for from to with by how what which who why where is are was were do does did it they
""".split()

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
# The separator must be longer than one character so that slots are never merged across texts.
_GAP = " " * 4


@dataclass(frozen=True)
class TokenView:
    """A batch of tokenized texts: hashed token ``values``, token ``types`` and text boundary ``offsets``."""

    verbatim: bool
    values: np.ndarray
    types: np.ndarray
    offsets: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the token values with each slot replaced by the placeholder for its type."""
        return np.where(self.types == LITERAL, self.values, self.types)

    def windows(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` symbols. Verbatim and template views share no hashes."""
        return hash_windows(self.symbols(), width) ^ np.uint64(self.verbatim)

    def telling(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Filter ``starts`` to windows that lie within one text and are at least half literal tokens."""
        in_bounds = (
            starts + width
            <= self.offsets[np.searchsorted(self.offsets, starts, "right")]
        )
        is_literal = self.types[starts[:, None] + np.arange(width)] == LITERAL
        return starts[in_bounds & (2 * is_literal.sum(axis=1) >= width)]

    def slots(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-window offsets and the flattened slot positions they index into."""
        positions = starts[:, None] + np.arange(width)
        is_slot = self.types[positions] != LITERAL
        return lengths_to_offsets(is_slot.sum(axis=1)), positions[is_slot]


def build_token_views(texts: Sequence[str]) -> tuple[TokenView, TokenView]:
    """Return a verbatim view of ``texts``, for case-insensitive exact matching, and a template view.

    A capitalised word that is not in the word lists above is a name. Adjacent names or numbers separated
    by one character, such as "Mary Ann" or "1,250.75", are merged into one slot.
    """
    values, starts, lengths, first_code_units, offsets = _tokenize(texts)
    classes, _, is_upper = _character_tables()
    types = is_upper[first_code_units] * np.uint8(NAME)
    types[classes[first_code_units] == _DIGIT] = NUMBER
    known_hashes, known_types, prefilter = _known_word_tables()
    candidates = np.flatnonzero(prefilter[values.astype(np.uint16)])
    indices = np.minimum(
        np.searchsorted(known_hashes, values[candidates]), len(known_hashes) - 1
    )
    is_known = known_hashes[indices] == values[candidates]
    types[candidates[is_known]] = known_types[indices[is_known]]

    is_continuation = np.zeros(len(values), bool)
    mergeable = (types[1:] == types[:-1]) & (
        (types[1:] == NAME) | (types[1:] == NUMBER)
    )
    is_continuation[1:] = mergeable & (starts[1:] - starts[:-1] - lengths[:-1] == 1)
    heads = np.flatnonzero(~is_continuation)
    tails = np.flatnonzero(is_continuation)
    merged = values[heads]
    slot_indices = np.searchsorted(heads, tails) - 1
    np.add.at(
        merged,
        slot_indices,
        mix(values[tails] + (tails - heads[slot_indices]).view(np.uint64)),
    )
    template = TokenView(False, merged, types[heads], np.searchsorted(heads, offsets))
    return TokenView(True, values, np.zeros_like(types), offsets), template


def _tokenize(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return each token's hash, start, length and first code unit in UTF-16, plus text boundary offsets."""
    classes, lower_case, _ = _character_tables()
    encoded = [text.encode("utf-16-le") for text in texts]
    code_units = np.frombuffer(
        _GAP.encode("utf-16-le").join([b"", *encoded, b""]), "<u2"
    )
    char_classes = classes.take(code_units)
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _IDEOGRAPH)
        )
        + 1
    )
    tokens = np.flatnonzero(char_classes[boundaries] != _OTHER)
    starts = boundaries[tokens]
    lengths = boundaries[tokens + 1] - boundaries[tokens]
    values = hash_spans(
        lower_case.take(code_units).view(np.uint8), 2 * starts, 2 * lengths
    )
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) // 2 + len(_GAP) for text in encoded])
    )
    return values, starts, lengths, code_units[starts], offsets


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables of each UTF-16 code unit's class, lowercase form and uppercase flag."""

    def classify(character: str) -> int:
        if character.isdecimal():
            return _DIGIT
        if unicodedata.category(character)[0] not in "LM":
            return _OTHER
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER

    characters = list(map(chr, range(1 << 16)))
    return (
        np.array(list(map(classify, characters)), np.uint8),
        np.array([ord(character.lower()[0]) for character in characters], np.uint16),
        np.array([character.isupper() for character in characters]),
    )


@cache
def _known_word_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of the known words, their types, and a prefilter on the low 16 hash bits."""
    units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]
    types = dict.fromkeys(FUNCTION_WORDS, LITERAL) | dict.fromkeys(NUMBER_WORDS, NUMBER)
    types |= dict.fromkeys(units, UNIT)
    hashes = _tokenize(list(types))[0]
    order = np.argsort(hashes)
    prefilter = np.isin(np.arange(1 << 16), hashes.astype(np.uint16))
    return hashes[order], np.array(list(types.values()), np.uint8)[order], prefilter
