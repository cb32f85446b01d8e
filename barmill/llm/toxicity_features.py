"""Dense features for toxicity classification, vectorized over batches of full texts."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.batches import build_binary_column, flatten_binary_column

# Built-in list of common English insults, independent of the training labels.
INSULTS = """asshole bastard bitch cretin cunt dickhead disgusting dumbass fuck fucker fucking idiot
    idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit slut stupid whore
    worthless""".split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    """you your yours yourself youre u ur du dich dir dein deine euch tu toi ton vous
    votre tú usted ustedes vosotros""".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = range(3, 8)
PROXIMITY_WORDS = 4
PASSAGE_WORDS = 60
TEXT_BYTES_AT_ONCE = 3 << 20

_SEPARATORS = b',;:?()[]{}<>"/\\|='
_SEPARATOR_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_STRIP_CHARS = ".!'`-_*#~…“”„‘’«»¿¡"
_OBFUSCATION_PATTERN = "|".join(
    [r"\PL", *(letter * 3 for letter in string.ascii_lowercase)]
)
_NO_LETTER = re.compile(r"[\W\d_]+")
_STRETCHED = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Learned terms: `words` and `stems` that predict toxicity, and all candidate words (`suspects`)."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    suspects: tuple[str, ...] = ()


class TokenizedBatch:
    """A batch of texts split into words: word i is `plain[which[i]]` and belongs to text `row[i]`."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary_column(texts)
        space_delimited = np.frombuffer(
            data.tobytes().translate(_SEPARATOR_TABLE), np.uint8
        )
        word_lists = pc.utf8_split_whitespace(
            build_binary_column(space_delimited, offsets).cast(pa.string())
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.written = pc.utf8_trim(encoded.dictionary, _STRIP_CHARS)
        word_ids = encoded.indices.to_numpy()
        is_non_empty = (pc.binary_length(self.written).to_numpy() > 0)[word_ids]
        self.which = word_ids[is_non_empty]
        self.row = word_lists.value_parent_indices().to_numpy()[is_non_empty]

        lower = pc.utf8_lower(self.written)
        matches_obfuscation = pc.match_substring_regex(lower, _OBFUSCATION_PATTERN)
        self.disguised = pc.and_(matches_obfuscation, pc.utf8_is_lower(lower))
        deobfuscated = map(_deobfuscate, lower.filter(self.disguised).to_pylist())
        self.plain = pc.replace_with_mask(
            lower, self.disguised, pa.array(deobfuscated, lower.type)
        )

    def places(self, vocabulary_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of all occurrences of the words selected by `vocabulary_mask`."""
        return np.flatnonzero(np.asarray(vocabulary_mask, bool)[self.which])


def features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute every feature for each text. All features are 0 for an empty text."""
    words = TokenizedBatch(texts)
    data, offsets = flatten_binary_column(texts)
    n_words = np.bincount(words.row, minlength=len(texts))

    def is_in(terms: pa.Array, value_set: Sequence[str]) -> np.ndarray:
        return np.asarray(pc.is_in(terms, pa.array(value_set, pa.string())), bool)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.row[positions], minlength=len(texts))

    def compute_density(positions: np.ndarray) -> np.ndarray:
        return count_per_text(positions) / np.maximum(n_words, 1)

    def compute_char_rate(charset: str) -> np.ndarray:
        lookup_table = bytes(chr(code) in charset for code in range(256))
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    def count_nearby(
        positions: np.ndarray, targets: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        # Leave a gap of PASSAGE_WORDS between texts so that windows never span two of them.
        positions, targets = (
            indices + words.row[indices] * PASSAGE_WORDS
            for indices in (positions, targets)
        )
        return targets.searchsorted(positions + after, "right") - targets.searchsorted(
            positions - before
        )

    stems = (pc.utf8_slice_codeunits(words.plain, 0, length) for length in STEM_LENGTHS)
    masks = {
        "insult": is_in(words.plain, INSULTS),
        "word": is_in(words.plain, lexicon.words),
        "stem": np.logical_or.reduce(
            [is_in(prefixes, lexicon.stems) for prefixes in stems]
        ),
    }
    masks["abuse"] = np.logical_or.reduce(list(masks.values()))
    masks["suspect"] = is_in(words.plain, lexicon.suspects)
    hits = {name: words.places(mask) for name, mask in masks.items()}
    abuse_hits = hits["abuse"]
    second_person_hits = words.places(is_in(words.plain, SECOND_PERSON_WORDS))
    targeted_abuse_hits = abuse_hits[
        count_nearby(abuse_hits, second_person_hits, PROXIMITY_WORDS, PROXIMITY_WORDS)
        > 0
    ]
    peak_counts = np.zeros(len(texts))
    np.maximum.at(
        peak_counts,
        words.row[abuse_hits],
        count_nearby(abuse_hits, abuse_hits, 0, PASSAGE_WORDS - 1),
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.written), pc.greater(pc.utf8_length(words.written), 1)
    )
    return {
        **{
            f"{name}_count": count_per_text(positions)
            for name, positions in hits.items()
        },
        **{
            f"{name}_density": compute_density(positions)
            for name, positions in hits.items()
        },
        "peak_density": peak_counts / PASSAGE_WORDS,
        "second_person_density": compute_density(second_person_hits),
        "abuse_near_second_person": count_per_text(targeted_abuse_hits),
        "capital_rate": compute_char_rate(string.ascii_uppercase),
        "shouting_rate": compute_density(words.places(is_all_caps)),
        "punctuation_rate": compute_char_rate(string.punctuation),
        "exclamation_rate": compute_char_rate("!?"),
        "obfuscation_rate": compute_density(words.places(words.disguised)),
        "obfuscated_abuse": count_per_text(
            words.places(masks["abuse"] & np.asarray(words.disguised, bool))
        ),
    }


def _deobfuscate(word: str) -> str:
    return _STRETCHED.sub(r"\1", _NO_LETTER.sub("", word.translate(LEETSPEAK_TABLE)))
