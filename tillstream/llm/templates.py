"""Normalise texts into templates with typed placeholders for numbers, names, units and pronouns.

Case, whitespace and punctuation are dropped. "Mia runs 5 km" and "Tom Lee runs twelve miles" both
become ``NAME runs NUMBER UNIT``, and each retains the hashes of its original slot values.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillstream.llm.arrays import (
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)
KIND_BITS = 3

# English words by slot kind. Words listed under WORD are never treated as names.
_LEXICON = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen half""",
    UNIT: """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch
        inches ft foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms oz ounce
        ounces lb lbs pound pounds ton tons ml l liter liters litre litres cup cups gallon gallons
        sec second seconds min minute minutes h hour hours day days week weeks month months year
        years degree degrees percent cent cents dollar dollars euro euros usd eur""",
    PRONOUN: "he she they him her them his hers their himself herself themselves",
    WORD: """a an the this that these those i we you it there if then when while after before how
        what which who whom whose why where each every all some is are was were do does did in on at
        of for from to with and but or so let find given suppose calculate compute solve""",
}

# Tokenizer character classes. Each sign or ideograph is a separate word.
_GAP, _DIGIT, _LETTER, _SIGN, _IDEOGRAPH = range(5)
# Table lookups are clipped here: in practice, code points from this one up are all ideographs.
_MAX_TABLE_CODE_POINT = 0x20000


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts.

    ``shapes`` holds the match keys, and ``values`` the content hashes, with the token kind in the
    lowest bits. Each token has a half-open character span and word span within its text.
    """

    shapes: np.ndarray
    values: np.ndarray
    text_numbers: np.ndarray
    start_chars: np.ndarray
    end_chars: np.ndarray
    start_words: np.ndarray
    end_words: np.ndarray

    @property
    def kinds(self) -> np.ndarray:
        """The slot kind of each token."""
        return (self.values & (2**KIND_BITS - 1)).astype(np.uint8)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-token window and a mask of windows within one text."""
        hashes = hash_windows(self.shapes, width)
        return (
            hashes,
            self.text_numbers[: len(hashes)] == self.text_numbers[width - 1 :],
        )


def literal_tokens(texts: list[str]) -> Tokens:
    """Tokenize texts into case-folded words, without substituting placeholders."""
    hashes, starts, ends, classes, is_capitalised = _scan("\n".join(texts))
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    word_offsets = np.searchsorted(starts, text_starts)
    text_indices = segment_ids(np.diff(word_offsets))

    kinds = np.where(is_capitalised, NAME, WORD).astype(np.uint8)
    lexicon_hashes, lexicon_kinds = _hashed_lexicon()
    lexicon_indices = np.searchsorted(lexicon_hashes, hashes)
    matches = np.flatnonzero(
        lexicon_hashes.take(lexicon_indices, mode="clip") == hashes
    )
    kinds[matches] = lexicon_kinds[lexicon_indices[matches]]
    kinds[classes == _DIGIT] = NUMBER
    # A word such as "second" or "foot" is a unit only right after a number.
    follows_number = np.zeros(len(kinds), bool)
    follows_number[1:] = (kinds[:-1] == NUMBER) & (
        text_indices[:-1] == text_indices[1:]
    )
    kinds[(kinds == UNIT) & ~follows_number] = WORD
    kinds[classes == _SIGN] = UNIT

    positions = np.arange(len(hashes)) - word_offsets[text_indices]
    shift = text_starts[text_indices]
    values = hashes << KIND_BITS | kinds
    return Tokens(
        hashes,
        values,
        text_indices,
        starts - shift,
        ends - shift,
        positions,
        positions + 1,
    )


def template_tokens(words: Tokens) -> Tokens:
    """Replace slot words with placeholders, merging adjacent ones of a kind, as in a full name."""
    kinds = words.kinds
    is_token_start = np.ones(len(kinds), bool)
    is_token_start[1:] = (
        (kinds[1:] == WORD)
        | (kinds[1:] != kinds[:-1])
        | (words.start_words[1:] == 0)
        | (words.start_chars[1:] > words.end_chars[:-1] + 1)
    )
    first = np.flatnonzero(is_token_start)
    lengths = np.diff(first, append=len(kinds))
    last, kinds = first + lengths - 1, kinds[first]
    return Tokens(
        np.where(kinds == WORD, words.shapes[first], kinds),
        segment_sums(words.shapes, lengths) << KIND_BITS | kinds,
        words.text_numbers[first],
        words.start_chars[first],
        words.end_chars[last],
        words.start_words[first],
        words.end_words[last],
    )


def _scan(text: str) -> tuple[np.ndarray, ...]:
    """Return each word's hash, start, end, character class and capitalisation flag."""
    class_table, is_upper, fold_deltas = _character_tables()
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    classes = class_table.take(codes, mode="clip")
    between_digits = 1 + np.flatnonzero(
        (classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)
    )
    classes[between_digits[np.isin(codes[between_digits], [ord("."), ord(",")])]] = (
        _DIGIT
    )

    is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] >= _SIGN)
    starts = np.flatnonzero(is_boundary & (classes[1:] != _GAP))
    ends = np.flatnonzero(is_boundary & (classes[:-1] != _GAP))
    folded = codes[1:].astype("<u2") + fold_deltas.take(codes[1:], mode="clip")
    hashes = hash_spans(folded.tobytes(), 2 * starts, 2 * (ends - starts))
    is_capitalised = is_upper.take(codes[starts + 1], mode="clip")
    return hashes, starts, ends, classes[starts + 1], is_capitalised


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables: class, uppercase flag and NFKC case-folding delta."""
    rows = []
    for code in range(_MAX_TABLE_CODE_POINT + 1):
        character = chr(code)
        folded = unicodedata.normalize("NFKC", character).casefold()
        folded = folded if len(folded) == 1 else character
        rows.append(
            (
                _classify_character(folded),
                character.isupper(),
                (ord(folded) - code) % 2**16,
            )
        )
    classes, is_upper, fold_deltas = zip(*rows)
    return np.array(classes, np.uint8), np.array(is_upper), np.array(fold_deltas, "<u2")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in "%°":
        return _SIGN
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


@cache
def _hashed_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their kinds."""
    kinds = {
        word_hash: kind
        for kind, words in _LEXICON.items()
        for word_hash in _scan(words)[0]
    }
    hashes = sorted(kinds)
    return np.array(hashes), np.array(
        [kinds[word_hash] for word_hash in hashes], np.uint8
    )
