"""Dense feature extraction for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenuremart.llm import arrays
from tenuremart.llm.toxic_terms import (
    MASK_CHARS,
    Lexicon,
    normalize_words,
    tokenize_words,
)

# Common English insults. These always get full weight, even if absent from the training data.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid worthless"
).split()

# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur tu toi ton vous votre du dich dir dein deine euch tú tus usted"
).split()

FEATURE_NAMES = (
    "words",
    "lexicon_weight",
    "lexicon_density",
    "strong_term_density",
    "heaviest_term",
    "densest_passage",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_letter_rate",
    "shouted_word_rate",
    "exclamation_rate",
    "symbol_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_density",
)

STRONG_TERM_WEIGHT = 0.7
PASSAGE_WORDS = 50


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per full text, in `FEATURE_NAMES` order. Empty texts are all zeros."""
    features = _word_features(texts, lexicon) | _character_features(texts)
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def _word_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    words = tokenize_words(texts)
    text_indices = words.owners()
    word_counts = np.diff(words.offsets)
    trimmed = pc.ascii_trim(words.vocabulary, MASK_CHARS)
    normalized = normalize_words(words.vocabulary)
    is_insult = np.asarray(pc.is_in(normalized, pa.array(INSULTS)))
    is_pronoun = np.asarray(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)))
    is_all_caps = np.asarray(pc.utf8_is_upper(trimmed)) & (
        np.asarray(pc.utf8_length(trimmed)) > 2
    )
    is_obfuscated = pc.and_not(
        pc.not_equal(pc.utf8_lower(trimmed), normalized), pc.utf8_is_numeric(trimmed)
    )
    weights = np.maximum(lexicon.best_terms(normalized)[1], is_insult)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((values > 0)[words.entries])
        totals = np.bincount(
            text_indices[positions], values[words.entries[positions]], len(texts)
        )
        return totals / np.maximum(word_counts, 1)

    hits = np.flatnonzero((weights > 0)[words.entries])
    hit_weights = weights[words.entries[hits]]

    def max_per_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_indices[hits], values)
        return result

    # Offset each text by a large gap so passage windows and pronoun distances never span texts.
    text_gap = 1 << 32
    hit_positions = hits + text_gap * text_indices[hits]
    pronouns = np.flatnonzero(is_pronoun[words.entries])
    pronouns = np.concatenate(
        (
            [-text_gap],
            pronouns + text_gap * text_indices[pronouns],
            [text_gap * len(texts)],
        )
    )
    next_idx = np.searchsorted(pronouns, hit_positions)
    distances = np.minimum(
        pronouns[next_idx] - hit_positions, hit_positions - pronouns[next_idx - 1]
    )
    proximity = (distances < text_gap // 2) / (1 + distances)
    scaled_cumsum = arrays.sizes_to_offsets(np.rint(1000 * hit_weights))
    passage_sums = (
        scaled_cumsum[np.searchsorted(hit_positions, hit_positions + PASSAGE_WORDS)]
        - scaled_cumsum[:-1]
    )
    return {
        "words": word_counts,
        "lexicon_weight": np.bincount(text_indices[hits], hit_weights, len(texts)),
        "lexicon_density": mean_per_text(weights),
        "strong_term_density": mean_per_text(weights >= STRONG_TERM_WEIGHT),
        "heaviest_term": max_per_text(hit_weights),
        "densest_passage": max_per_text(passage_sums / 1000),
        "insult_density": mean_per_text(is_insult),
        "second_person_density": mean_per_text(is_pronoun),
        "second_person_proximity": max_per_text(hit_weights * proximity),
        "shouted_word_rate": mean_per_text(is_all_caps),
        "obfuscation_rate": mean_per_text(np.asarray(is_obfuscated)),
        "obfuscated_lexicon_density": mean_per_text(
            weights * np.asarray(is_obfuscated)
        ),
    }


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)

    def rate_per_text(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        return counts / np.maximum(np.diff(offsets), 1)

    return {
        "capital_letter_rate": rate_per_text(data - ord("A") < 26),
        "exclamation_rate": rate_per_text(
            np.logical_or.reduce([data == char for char in b"!?"])
        ),
        "symbol_rate": rate_per_text(
            np.logical_or.reduce([data == char for char in b"#$%&*@"])
        ),
    }
