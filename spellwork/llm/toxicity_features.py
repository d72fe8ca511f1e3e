"""Dense features for the toxicity model, vectorised over a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spellwork.llm.arrays import (
    Words,
    replace_with_spaces,
    lengths_to_segment_ids,
    segment_reduce,
    strings_from_utf8,
    utf8_bytes,
)

# Built-in English word lists. Terms from other languages and communities are learned from labels.
WORD_LISTS = {
    "insult": """braindead buffoon clown coward creep cretin degenerate dimwit disgusting dumb dumbass filthy fool
        freak garbage halfwit idiot idiotic imbecile jerk loser lowlife moron moronic nitwit pathetic scum scumbag
        stupid trash ugly useless vermin vile worthless""",
    "profanity": """arse arsehole ass asshole bastard bitch bollocks bullshit crap damn dickhead fuck fucked fucker
        fucking goddamn piss prick shit shitty stfu wanker wtf""",
    "threat": "choke exterminate kill lynch murder punch slaughter stab strangle torture",
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself yourselves you're youre u ur du dich dir dein deine euch tu toi vous votre
    tú usted ustedes vosotros eres"""

# A learned term is a whole word or a fixed-length prefix. Prefixes also match word forms not seen in training.
STEM_LENGTHS = (None, 4, 6)

_PROXIMITY_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 50
_STRONG_TERM_THRESHOLD = 0.6
_DISGUISES = "013457@$!"
_MEANINGS = "oieastasi"
_FILLERS = ".-_*"
_SEPARATORS = "".join(
    sorted(set(string.punctuation) - set(_DISGUISES + _FILLERS + "'"))
)
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(_DISGUISES.encode(), _MEANINGS.encode()), np.uint8
)


@dataclass(frozen=True)
class Lexicon:
    """Learned terms (stems end in ``*``), each with a lower bound on the toxic rate of texts that contain it."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, terms: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1).to_numpy()
        )
        return np.append(self.strengths, 0)[indices]


@dataclass(frozen=True)
class Tokens:
    """A batch's dictionary-encoded words: ``codes`` index the distinct spellings and their normalized forms."""

    codes: np.ndarray
    counts: np.ndarray
    spellings: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(replace_with_spaces(texts, _SEPARATORS))
        encoded = words.values.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            codes, words.counts, encoded.dictionary, *_deobfuscate(encoded.dictionary)
        )

    def terms(self, stem_length: int | None) -> pa.Array:
        """Return the normalized word or stem for each spelling."""
        if stem_length is None:
            return self.plain
        return pc.utf8_replace_slice(
            self.plain, stem_length, np.iinfo(np.int32).max, "*"
        )

    def among(self, words: list[str]) -> np.ndarray:
        """Return a mask of the spellings whose normalized form is in ``words``."""
        return pc.is_in(self.plain, pa.array(words, self.plain.type)).to_numpy(
            zero_copy_only=False
        )


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute named features for a batch of non-null texts. All features are 0 for empty text."""
    tokens = Tokens.of(texts)
    doc_indices = lengths_to_segment_ids(tokens.counts)
    n_words = np.maximum(tokens.counts, 1)

    def find_positions(spelling_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(spelling_mask[tokens.codes])

    def sum_per_doc(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices[positions], weights, len(texts))

    def max_per_doc(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        return segment_reduce(np.maximum, values, sum_per_doc(positions))

    def count_nearby(
        positions: np.ndarray, targets: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the ``targets`` within ``radius`` words of each position in the same text."""
        positions, targets = (
            indices + doc_indices[indices] * radius for indices in (positions, targets)
        )
        return np.searchsorted(
            targets, positions + radius, side="right"
        ) - np.searchsorted(targets, positions - radius)

    features = {"log_words": np.log1p(tokens.counts)}
    is_abusive = np.zeros(len(tokens.plain), bool)
    for name, words in WORD_LISTS.items():
        is_listed = tokens.among(
            [word + suffix for word in words.split() for suffix in ("", "s")]
        )
        features[f"{name}_density"] = sum_per_doc(find_positions(is_listed)) / n_words
        is_abusive |= is_listed
    word_strengths, *stem_strengths = (
        lexicon.strength_of(tokens.terms(length)) for length in STEM_LENGTHS
    )
    for name, strengths in {
        "word": word_strengths,
        "stem": np.maximum.reduce(stem_strengths),
    }.items():
        positions = find_positions(strengths > 0)
        features[f"learnt_{name}_density"] = (
            sum_per_doc(positions, strengths[tokens.codes[positions]]) / n_words
        )
        features[f"strongest_{name}"] = max_per_doc(
            positions, strengths[tokens.codes[positions]]
        )
        is_abusive |= strengths >= _STRONG_TERM_THRESHOLD

    abuse_positions = find_positions(is_abusive)
    second_person_positions = find_positions(tokens.among(SECOND_PERSON.split()))
    is_targeted = (
        count_nearby(abuse_positions, second_person_positions, _PROXIMITY_WINDOW_WORDS)
        > 0
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.spellings), pc.greater(pc.utf8_length(tokens.plain), 1)
    )
    data, n_bytes = utf8_bytes(texts)

    def char_rate(characters: str) -> np.ndarray:
        return segment_reduce(
            np.add, _char_mask(data, characters), n_bytes, np.int32
        ) / np.maximum(n_bytes, 1)

    return features | {
        "abuse_count": sum_per_doc(abuse_positions),
        "abuse_density": sum_per_doc(abuse_positions) / n_words,
        "abuse_burst": max_per_doc(
            abuse_positions,
            count_nearby(abuse_positions, abuse_positions, _BURST_WINDOW_WORDS),
        ),
        "second_person_density": sum_per_doc(second_person_positions) / n_words,
        "second_person_proximity": sum_per_doc(abuse_positions, is_targeted)
        / np.maximum(sum_per_doc(abuse_positions), 1),
        "capitals_rate": sum_per_doc(
            find_positions(is_all_caps.to_numpy(zero_copy_only=False))
        )
        / n_words,
        "exclamation_rate": char_rate("!?"),
        "punctuation_rate": char_rate(string.punctuation),
        "obfuscation_rate": sum_per_doc(find_positions(tokens.is_disguised)) / n_words,
    }


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _deobfuscate(spellings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize "1d10t", "i.d.i.o.t" and "IDIOOOT!" to "idiot", and flag changes beyond lowercasing and trimming."""
    data, lengths = utf8_bytes(
        pc.utf8_trim(pc.utf8_lower(spellings), _FILLERS + "!'¡¿«»“”‘’…")
    )
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    in_word = np.repeat(segment_reduce(np.logical_or, is_letter, lengths), lengths)
    normalized = np.where(in_word, _DEOBFUSCATION_TABLE[data], data)
    is_repeat = np.zeros(len(data) + 2, bool)
    is_repeat[2:-1] = (
        (normalized[1:] == normalized[:-1])
        & (normalized[1:] < 0x80)
        & (np.diff(lengths_to_segment_ids(lengths)) == 0)
    )
    is_dropped = in_word & (
        _char_mask(data, _FILLERS) | is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:])
    )
    words = strings_from_utf8(
        normalized[~is_dropped],
        lengths - segment_reduce(np.add, is_dropped, lengths, np.int64),
    )
    return words, segment_reduce(
        np.logical_or, is_dropped | (normalized != data), lengths
    )
