"""Noisy labelling rules (voters) that flag toxic texts using word lists and regular expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm import text

# A term is a whole word, or a stem: the first three to eight bytes of a word.
STEM_LENGTHS = range(3, 9)
WHOLE_WORD = 9
# A voter needs at least one hit per this many words, so an isolated word does not flag a long text.
WORDS_PER_HIT = 200
# Hit density is measured in the densest window of this many words, so surrounding text does not dilute it.
WINDOW_WORDS = 400
# An encoded position packs a text index and a word index into one integer; the word index uses these low bits.
_POSITION_BITS = 32

# Abusive English words by category. A trailing asterisk matches any suffix.
WORD_LISTS = {
    "stupidity": "cretin* dimwit* dumb dumbass halfwit* idiot* imbecil* moron* nitwit* stupid*",
    "name_calling": "bastard* clown clowns creep creeps freak freaks jerk jerks loser losers scumbag*",
    "contempt": "despicable disgusting pathetic repulsive revolting vile worthless",
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole* bitch* bullshit crap fuck* shit shitty",
}
# Common abusive phrases, in RE2 syntax.
PATTERNS = {
    "direct_insult": r"(?i)\byou(?: are|'re) (?:such )?an? (?:idiot|moron|loser|fool|joke|disgrace|failure)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|nobody likes you|drop dead|get lost)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|strangle) you|kill yourself|you deserve to die)\b",
    "masked_word": r"[a-zA-Z][*@#$]{2,3}[a-zA-Z]",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}


def hash_terms(words: text.Words, length: int) -> np.ndarray:
    """Hash each word's stem of the given length, or the whole word if ``length`` is ``WHOLE_WORD``."""
    if length == WHOLE_WORD:
        return words.hashes
    return (words.heads & text.LOW_BYTE_MASKS[length]) * (
        text.mix64(np.array([length], np.uint64))[0] | 1
    )


def encode_word_positions(words: text.Words, flat_indices: np.ndarray) -> np.ndarray:
    """Return the encoded positions of the words at the given batch-wide indices."""
    text_indices = np.searchsorted(words.offsets, flat_indices, "right") - 1
    return encode_positions(text_indices, flat_indices - words.offsets[text_indices])


def encode_positions(text_indices: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    """Pack each text index and the word index within that text into one integer."""
    return text_indices.astype(np.int64) << _POSITION_BITS | word_indices


def find_densest_windows(
    positions: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hit count and starting word index of each text's densest window.

    ``positions`` must be sorted. Ties go to the earliest window.
    """
    text_indices, word_indices = np.divmod(positions, 1 << _POSITION_BITS)
    window_counts = np.searchsorted(positions, positions + WINDOW_WORDS) - np.arange(
        len(positions)
    )
    best = np.lexsort((-window_counts, text_indices))[text.run_starts(text_indices)]
    counts, starts = np.zeros((2, n_texts), np.int64)
    counts[text_indices[best]], starts[text_indices[best]] = (
        window_counts[best],
        word_indices[best],
    )
    return counts, starts


@dataclass(frozen=True)
class Lexicon:
    """A voter that matches words against its hashed ``terms``."""

    name: str
    terms: np.ndarray
    min_hits: int = 1

    @classmethod
    def of(cls, name: str, entries: Sequence[str], min_hits: int = 1) -> "Lexicon":
        """Build a lexicon from single words and from stems of three to eight bytes followed by ``*``."""
        terms = []
        for entry in entries:
            words = text.split_words(pa.array([entry]), text.PUNCTUATION_TRANSLATION)
            length = len(entry.encode()) - 1 if entry.endswith("*") else WHOLE_WORD
            if (
                len(words.hashes) != 1
                or entry.endswith("*")
                and length not in STEM_LENGTHS
            ):
                raise ValueError(
                    f"{entry!r} is neither one word nor a stem of three to eight bytes."
                )
            terms.append(hash_terms(words, length)[0])
        return cls(name, np.array(terms, np.uint64), min_hits)


@dataclass(frozen=True)
class RegexVoter:
    """A voter that matches an RE2 expression. If ``grave`` is set, the hit density threshold does not apply."""

    name: str
    expression: str
    min_hits: int = 1
    grave: bool = False

    def spots(self, texts: pa.Array, row_indices: np.ndarray) -> np.ndarray:
        """Return the encoded position of the word where each match in the given rows starts."""
        row_indices = row_indices[
            pc.indices_nonzero(
                pc.match_substring_regex(texts.take(row_indices), self.expression)
            ).to_numpy()
        ]
        texts = texts.take(row_indices)
        # Prefix matches with a different marker in each of two copies. The copies then differ only at the
        # markers, regardless of the text content.
        (marked_a, offsets), (marked_b, _) = (
            text.concat_text_bytes(
                pc.replace_substring_regex(texts, self.expression, rf"{marker}\0")
            )
            for marker in "ab"
        )
        marker_offsets = np.flatnonzero(marked_a != marked_b)
        text_indices = np.searchsorted(offsets, marker_offsets, "right") - 1
        data, offsets = text.concat_text_bytes(texts, text.PUNCTUATION_TRANSLATION)
        word_starts = np.flatnonzero(np.diff(data != text.SPACE, prepend=False))[::2]
        flat_indices = (
            np.searchsorted(
                word_starts, marker_offsets - np.arange(len(marker_offsets)), "right"
            )
            - 1
        )
        return encode_positions(
            row_indices[text_indices],
            np.maximum(
                flat_indices - np.searchsorted(word_starts, offsets)[text_indices], 0
            ),
        )


def standard_voters() -> list[Lexicon | RegexVoter]:
    """Return the built-in English voters."""
    lexicons = [
        Lexicon.of(name, entries.split()) for name, entries in WORD_LISTS.items()
    ]
    return [
        *lexicons,
        *[
            RegexVoter(name, expression, grave=name == "threat")
            for name, expression in PATTERNS.items()
        ],
    ]


class VoterEnsemble:
    """A set of voters evaluated together on a batch of texts."""

    def __init__(self, voters: Sequence[Lexicon | RegexVoter]):
        self.voters = list(voters)
        self._lexicons = [
            (i, voter) for i, voter in enumerate(voters) if isinstance(voter, Lexicon)
        ]
        self._patterns = [
            (i, voter)
            for i, voter in enumerate(voters)
            if isinstance(voter, RegexVoter)
        ]
        self._maybe_listed = np.zeros(1 << 16, dtype=bool)
        for _, lexicon in self._lexicons:
            self._maybe_listed[lexicon.terms >> 48] = True

    def spots(self, texts: pa.Array, words: text.Words) -> list[np.ndarray]:
        """Return the sorted encoded positions of each voter's hits."""
        positions = [np.zeros(0, np.int64)] * len(self.voters)
        flat_indices, terms = [], []
        for length in (*STEM_LENGTHS, WHOLE_WORD):
            candidates = hash_terms(words, length)
            flat_indices.append(
                np.flatnonzero(self._maybe_listed[(candidates >> 48).view(np.int64)])
            )
            terms.append(candidates[flat_indices[-1]])
        flat_indices = np.concatenate(flat_indices)
        terms = np.concatenate(terms)
        for i, lexicon in self._lexicons:
            positions[i] = encode_word_positions(
                words, np.unique(flat_indices[np.isin(terms, lexicon.terms)])
            )
        if self._patterns:
            combined_regex = "|".join(
                f"(?:{pattern.expression})" for _, pattern in self._patterns
            )
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, combined_regex)
            ).to_numpy()
            for i, pattern in self._patterns if len(matching_rows) else ():
                positions[i] = pattern.spots(texts, matching_rows)
        return positions

    def hits(self, texts: pa.Array, words: text.Words) -> np.ndarray:
        """Return the maximum hit count in any window, as a (text, voter) matrix."""
        return count_max_window_hits(self.spots(texts, words), len(texts))

    def votes(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return a boolean (text, voter) matrix of which voters flag each text."""
        meets_min_hits = hits >= np.array([voter.min_hits for voter in self.voters])
        is_severe = np.array(
            [isinstance(voter, RegexVoter) and voter.grave for voter in self.voters]
        )
        return meets_min_hits & (
            is_severe
            | (hits * WORDS_PER_HIT >= np.minimum(n_words, WINDOW_WORDS)[:, None])
        )


def count_max_window_hits(
    positions_by_voter: Sequence[np.ndarray], n_texts: int
) -> np.ndarray:
    """Count the hit positions in each text's densest window, as a (text, voter) matrix."""
    return np.column_stack(
        [
            find_densest_windows(positions, n_texts)[0]
            for positions in positions_by_voter
        ]
    )
