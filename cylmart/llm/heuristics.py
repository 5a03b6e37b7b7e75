"""Language-agnostic text quality heuristics. The rules are noisy and overlap."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cylmart.llm.arrays import from_binary, owners, sum_rows
from cylmart.llm.words import WHITE_SPACE, Words

GOOD, ABSTAIN, BAD = 1, 0, -1
# Character classes, assigned per byte. Every non-ASCII character counts as a caseless letter.
LETTER, CAPITAL, DIGIT, STOP, EXCLAMATION, PUNCTUATION, SYMBOL, SPACE = KINDS = range(8)
_CHARACTERS = {
    LETTER: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".?",
    EXCLAMATION: "!",
    PUNCTUATION: ",;:'\"()-",
    SPACE: WHITE_SPACE.decode(),
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in _CHARACTERS.items()
                if chr(code) in chars
            ),
            SYMBOL,
        )
        for code in range(256)
    ],
    np.uint8,
)


class TextProfile:
    """Quality metrics for a batch of texts. Each metric is a per-text ratio from 0 to 1."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.words = Words.split(texts, WHITE_SPACE, lower_case=False)
        content = np.frombuffer(self.words.content, np.uint8)
        self.first_kinds = _CHAR_CLASS_BY_BYTE.take(content.take(self.words.starts))
        self.last_kinds = _CHAR_CLASS_BY_BYTE.take(content.take(self.words.ends - 1))
        self.repeats_previous = self.words.hashes == np.roll(self.words.hashes, 1)
        self.repeats_previous[self.words.bounds[:-1][self.words.counts > 0]] = False

    def _character_counts(self) -> np.ndarray:
        content, offsets = from_binary(self._texts)
        counts = np.array(
            [
                np.bincount(text, minlength=256)
                for text in np.split(content, offsets[1:-1])
            ]
        )
        counts[:, 0x80:0xC0] = 0
        return np.array(
            [
                counts[:, _CHAR_CLASS_BY_BYTE == char_class].sum(axis=1)
                for char_class in KINDS
            ]
        )

    def _repetition(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given one hash per word, return each text's duplicate count and the count of its most frequent hash."""
        keys = np.sort(owners(self.words.bounds) << 40 | (hashes >> 24).view(np.int64))
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        offsets = np.searchsorted(run_starts, self.words.bounds)
        counts = np.diff(run_starts, append=len(keys))
        max_counts = np.maximum.reduceat(np.append(counts, 0), offsets[:-1]) * (
            self.words.counts > 0
        )
        return self.words.counts - np.diff(offsets), max_counts

    def _phrase_hashes(self) -> np.ndarray:
        """Hash the trigram starting at each word. The last two words of a text keep their unigram hashes."""
        hashes = self.words.hashes.copy()
        trigram_starts = self.words.run_starts(3)
        hashes[trigram_starts] = self.words.run_hashes(3)[trigram_starts]
        return hashes

    @cached_property
    def measures(self) -> dict[str, np.ndarray]:
        char_counts = self._character_counts()
        num_letters = char_counts[LETTER] + char_counts[CAPITAL]
        num_non_space = np.maximum(char_counts.sum(axis=0) - char_counts[SPACE], 1)
        first_class = self.first_kinds
        last_class = self.last_kinds
        num_words = np.maximum(self.words.counts, 1)
        repeat_counts, top_word_counts = self._repetition(self.words.hashes)
        flags = {
            "plain_words": (first_class == LETTER)
            & (
                (last_class == LETTER)
                | (last_class == STOP)
                | (last_class == PUNCTUATION)
            ),
            "capitalized_words": first_class == CAPITAL,
            "words_without_letters": (first_class > CAPITAL) & (last_class > CAPITAL),
            "words_with_symbols": (first_class == SYMBOL) | (last_class == SYMBOL),
            "exclamations": last_class == EXCLAMATION,
            "sentence_ends": (last_class == STOP) & ~self.repeats_previous,
            "stutter": self.repeats_previous,
        }
        return {
            "letters": num_letters / num_non_space,
            "symbols": char_counts[SYMBOL] / num_non_space,
            "digits": char_counts[DIGIT] / num_non_space,
            "capitals": char_counts[CAPITAL] / np.maximum(num_letters, 1),
            "repeated_words": repeat_counts / num_words,
            "commonest_word": top_word_counts / num_words,
            "repeated_phrases": self._repetition(self._phrase_hashes())[0] / num_words,
            **{
                name: sum_rows(flag, self.words.bounds) / num_words
                for name, flag in flags.items()
            },
        }


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes on texts with at least `min_words` words and all metrics within `limits`, or else abstains."""

    name: str
    vote: int
    limits: dict[str, tuple[float, float]]
    min_words: int = 1

    def __call__(self, profile: TextProfile) -> np.ndarray:
        applies = profile.words.counts >= self.min_words
        for metric, (lower, upper) in self.limits.items():
            applies &= (profile.measures[metric] >= lower) & (
                profile.measures[metric] <= upper
            )
        return np.where(applies, self.vote, ABSTAIN).astype(np.int8)


LABELLING_FUNCTIONS = (
    LabellingFunction("few letters", BAD, {"letters": (0, 0.7)}, min_words=3),
    LabellingFunction("no letters", BAD, {"letters": (0, 0.2)}),
    LabellingFunction("many symbols", BAD, {"symbols": (0.1, 1)}),
    LabellingFunction("many digits", BAD, {"digits": (0.4, 1)}, min_words=3),
    LabellingFunction("symbols on words", BAD, {"words_with_symbols": (0.25, 1)}),
    LabellingFunction(
        "words without letters", BAD, {"words_without_letters": (0.3, 1)}, min_words=5
    ),
    LabellingFunction("shouting", BAD, {"capitals": (0.6, 1)}, min_words=3),
    LabellingFunction("exclaiming", BAD, {"exclamations": (0.3, 1)}, min_words=3),
    LabellingFunction("title case", BAD, {"capitalized_words": (0.7, 1)}, min_words=10),
    LabellingFunction(
        "no sentences", BAD, {"sentence_ends": (0, 0.003)}, min_words=150
    ),
    LabellingFunction("stuttering", BAD, {"stutter": (0.3, 1)}, min_words=5),
    LabellingFunction(
        "one word dominates", BAD, {"commonest_word": (0.3, 1)}, min_words=15
    ),
    LabellingFunction(
        "few different words", BAD, {"repeated_words": (0.8, 1)}, min_words=5
    ),
    LabellingFunction(
        "repeated phrases", BAD, {"repeated_phrases": (0.6, 1)}, min_words=5
    ),
    LabellingFunction(
        "plain words", GOOD, {"plain_words": (0.6, 1), "stutter": (0, 0.2)}
    ),
    LabellingFunction(
        "sentences",
        GOOD,
        {
            "sentence_ends": (0.02, 1),
            "stutter": (0, 0.2),
            "words_with_symbols": (0, 0.1),
        },
    ),
    LabellingFunction(
        "varied wording",
        GOOD,
        {
            "repeated_phrases": (0, 0.2),
            "commonest_word": (0, 0.25),
            "letters": (0.85, 1),
        },
    ),
)
