"""Normalized, letters-only text keys and keyword rules for matching labels and titles."""

import re
import string
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Angstrom sign is the highest code point whose canonical decomposition contains an ASCII letter.
_MAX_ACCENTED_CODE_POINT = ord("\N{ANGSTROM SIGN}")

# Spark has no built-in Unicode normalization, so decomposition is implemented as a translation table.
_BASE_LETTERS = {
    character: base.lower()
    for character in map(chr, range(_MAX_ACCENTED_CODE_POINT + 1))
    if (base := unicodedata.normalize("NFD", character)[0]) in string.ascii_letters
    and character != base.lower()
}
KEY_LETTERS = _BASE_LETTERS | {"đ": "d", "Đ": "d"}


def text_key(text: Column | str, *, fold_d: bool = True) -> Column:
    """Normalize text to unaccented, lowercase ASCII letters: 'Vốn đầu tư 2025' becomes 'vondautu'.

    'đ' is a distinct letter rather than an accented 'd'. It is mapped to 'd' unless ``fold_d`` is
    false, in which case it is removed along with digits and punctuation.
    """
    return F.regexp_replace(_fold_accents(text, fold_d), "[^a-z]+", "")


def has_key(text: Column | str) -> Column:
    """Check whether the text key is non-empty. Skips normalization if the text contains an ASCII letter."""
    return F.rlike(text, F.lit("[A-Za-z]")) | (text_key(text) != "")


def key_equals(text: Column | str, key: str) -> Column:
    """Check whether the text normalizes to ``key``. Short-circuits on any ASCII letter that is not in ``key``."""
    other_letters = "".join(sorted(set(string.ascii_letters) - set(key + key.upper())))
    return ~F.rlike(text, F.lit(f"[{other_letters}]")) & (text_key(text) == key)


def word_keys(text: Column | str) -> Column:
    """Return an array containing the text key of each word."""
    return F.regexp_extract_all(
        F.regexp_replace(_fold_accents(text, True), r"\p{M}+", ""), F.lit("[a-z]+"), 0
    )


def _fold_accents(text: Column | str, fold_d: bool) -> Column:
    char_map = KEY_LETTERS if fold_d else _BASE_LETTERS
    return F.translate(text, "".join(char_map), "".join(char_map.values()))


@dataclass(frozen=True)
class KeywordRule:
    """A keyword-based text predicate. All specified conditions must match."""

    equals: str | None = None
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """The rule as a single regex, so a filter evaluates an expensive text key only once."""
        parts = [f"(?=.*{re.escape(word)})" for word in self.all_of]
        parts += [f"(?!.*{re.escape(word)})" for word in self.none_of]
        if self.any_of:
            parts.append(f"(?=.*(?:{'|'.join(map(re.escape, self.any_of))}))")
        if self.equals is not None:
            parts.append(f"{re.escape(self.equals)}(?!.)")
        return f"^(?s:{''.join(parts)})"

    def matches(self, text: Column | str, *, ignore_case: bool = False) -> Column:
        """Check whether the text matches the rule. Returns null for null input."""
        return F.rlike(
            text, F.lit(f"(?i){self.pattern}" if ignore_case else self.pattern)
        )


def contains_all(*words: str) -> KeywordRule:
    """Build a rule that matches text containing all of the given words, in any order."""
    return KeywordRule(all_of=words)


def take_until(texts: Column, marker: str | None) -> Column:
    """Return the array elements before the first one containing ``marker``, or the whole array if none does."""
    if marker is None:
        return texts
    marker_pos = F.array_position(
        F.transform(texts, lambda text: text.contains(marker)), True
    )
    return F.when(
        marker_pos > 0, F.slice(texts, 1, (marker_pos - 1).cast("int"))
    ).otherwise(texts)
