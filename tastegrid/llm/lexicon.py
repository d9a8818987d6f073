"""A weighted lexicon, matched by an Aho-Corasick automaton against text normalised to remove obfuscation."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁһԛԝӏгпΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχωϲηıɡø",
    "ABEKMHOPCTYXSIJabekmhopctyxsijdhqwlrnABEZHIKMNOPTYXaeikvoptuxwcnigo",
)
# Digits and symbols substituted for letters. A 1 may mean i or l, so both letters are normalised to i.
LEETSPEAK_MAP = str.maketrans("01345789@$!", "oieastbgasi")
SYMBOLS_IN_WORD = re.compile(
    r"[@$!](?:(?<=\w!)(?=\w)|(?<=\w[@$])[@$]?+(?![@$])|(?<![@$].)(?<!!)[@$]?(?=[^\W\d]))"
)
DIGITS_IN_WORD = re.compile(r"[0-9](?:(?<=[^\s0-9].)[0-9]*+|(?<![0-9].)[0-9]*+(?=\S))")
# An entry with this suffix is a stem and matches any word that starts with it.
STEM_WILDCARD = "*"


class _NormalisationTable(dict):
    """Maps each code point to its normalised form, computed and cached on first lookup."""

    def __missing__(self, code: int) -> str:
        decomposed = (
            unicodedata.normalize("NFKD", chr(code).translate(HOMOGLYPHS))
            .translate(HOMOGLYPHS)
            .casefold()
        )
        visible = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        normalised = "".join(char if char.isalnum() else " " for char in visible)
        self[code] = normalised.translate(HOMOGLYPHS).replace("l", "i")
        return self[code]


NORMALISATION_TABLE = _NormalisationTable()


def normalise_words(text: str) -> list[str]:
    """Split text into words, normalising case, homoglyphs and leetspeak and removing accents and invisible characters."""

    def decode_leet(match: re.Match) -> str:
        return match[0].translate(LEETSPEAK_MAP)

    return DIGITS_IN_WORD.sub(
        decode_leet,
        SYMBOLS_IN_WORD.sub(decode_leet, text).translate(NORMALISATION_TABLE),
    ).split()


def fold_entry(entry: str) -> str:
    """Normalise a word, stem or phrase for use as a lexicon entry, preserving any stem wildcard."""
    normalised = " ".join(normalise_words(entry))
    return (
        normalised + STEM_WILDCARD
        if normalised and entry.endswith(STEM_WILDCARD)
        else normalised
    )


class Lexicon:
    """Weights of normalised words, stems and phrases, with an allowlist of normalised phrases that suppress matches."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.exceptions = frozenset(exceptions) - {""}
        self.weights = {
            entry: weight
            for entry, weight in weights.items()
            if entry and entry not in self.exceptions
        }
        self._automaton = ahocorasick.Automaton()
        for entry in (*self.weights, *self.exceptions):
            pattern = f" {entry} ".removesuffix(f"{STEM_WILDCARD} ")
            self._automaton.add_word(pattern, (len(pattern), entry))
        self._automaton.make_automaton()

    def __reduce__(self):
        return type(self), (self.weights, self.exceptions)

    def hits(self, words: list[str]) -> list[str]:
        """Return the entries found in the normalised ``words``, in order, skipping any inside a longer match."""
        if not self.weights:
            return []
        matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = sorted((end - length, -end, entry) for end, (length, entry) in matches)
        hits, max_end = [], 0
        for _, neg_end, entry in spans:
            if -neg_end > max_end:
                max_end = -neg_end
                if entry in self.weights:
                    hits.append(entry)
        return hits
