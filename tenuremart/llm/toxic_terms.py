"""Learn a lexicon of abusive words and stems from labelled texts in any language."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.runtime import Store
from tenuremart.llm.words import Words, alphanumeric, split_words

# Symbols used inside words to evade filters, and the leetspeak-to-letter translation table.
MASK_CHARS = "@$*"
LEET_LOOKUP = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)

STEM_LENGTHS = range(3, 10)

# Per-text term counts are scaled down to this many words for longer texts, then capped.
WORDS_PER_OCCURRENCE = 200
MAX_OCCURRENCES = 4

MIN_TOXIC_TEXTS = 2
VOTES_PER_TEXT = 3


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted from 0 to 1. A term is a word prefix, or a full word with a trailing space."""

    terms: pa.Array
    weights: np.ndarray

    def best_terms(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and weight of each word's highest-weighted matching term.

        Ties go to the longest term. Words with no match get index -1 and weight 0.
        """
        term_ids = (
            pc.index_in(extract_terms(words), self.terms).fill_null(-1).to_numpy()
        )
        term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, -1)[::-1]
        weights = np.append(self.weights, 0)[term_ids]
        return term_ids[weights.argmax(axis=0), np.arange(len(words))], weights.max(
            axis=0
        )


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters, digits and `MASK_CHARS`, without normalising them."""

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce(
            [alphanumeric(data), *(data == ord(char) for char in MASK_CHARS)]
        )

    return split_words(texts, is_word_byte)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase and deobfuscate words, e.g. "1D1OT" and "idiooot" both become "idiot"."""
    data, offsets = arrays.flatten_bytes(
        pc.utf8_lower(pc.ascii_trim(words, MASK_CHARS))
    )
    data = LEET_LOOKUP[data]
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (data[1:] == data[:-1]) & (data[1:] < 0x80)
    is_repeat[offsets] = False
    drop_indices = np.flatnonzero(
        is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    )
    offsets = offsets - np.searchsorted(drop_indices, offsets)
    return arrays.to_binary_array(np.delete(data, drop_indices), offsets).view(
        pa.large_string()
    )


def extract_terms(words: pa.Array) -> pa.Array:
    """Return the stems of all words, grouped by stem length, followed by the full-word terms."""
    full_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    return pa.concat_arrays(
        [*(pc.utf8_slice_codeunits(full_words, 0, n) for n in STEM_LENGTHS), full_words]
    )


def learn_lexicons(examples: DataFrame, num_folds: int, store: Store) -> list[Lexicon]:
    """Learn one lexicon per held-out `fold` of the examples (`text`, `toxic`), then one on all data.

    A term's weight is the Wilson lower bound on the toxic fraction of its occurrences. That alone
    would admit every rare word in a heavily duplicated toxic text, so each toxic text votes for
    its top few terms by weight, and terms with too few votes are dropped as redundant. Every term
    above the weight threshold is a candidate, and every candidate with enough votes is kept.
    """
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return arrays.partial_sum_by_key(
            map(_count_terms, arrays.iter_text_blocks(batches)), "term", "fold"
        )

    def out_of_fold_weight(fold: int) -> Column:
        toxic_count, total_count = (
            F.sum(F.when(F.col("fold") != fold, F.col(n))) for n in ("toxic", "uses")
        )
        return F.when(
            toxic_count >= MIN_TOXIC_TEXTS,
            _wilson_lower_bound(toxic_count, total_count),
        )

    counts = examples.mapInArrow(
        count_partition_terms, "term string, fold long, uses double, toxic double"
    )
    fold_weights = F.array(*map(out_of_fold_weight, range(num_folds + 1)))
    weights = counts.groupBy("term").agg(fold_weights.alias("all"))
    weights = weights.select("term", F.posexplode("all").alias("fold", "weight"))
    weights = store(weights.filter(F.col("weight") > base_rate + (1 - base_rate) / 5))
    ranked_terms = weights.toArrow().sort_by(
        [("weight", "descending"), ("term", "ascending")]
    )
    fold_tables = [
        ranked_terms.filter(pc.field("fold") == fold) for fold in range(num_folds + 1)
    ]
    candidates = [
        Lexicon(t["term"].combine_chunks(), t["weight"].to_numpy()) for t in fold_tables
    ]

    def emit_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            yield from _cast_term_votes(block, candidates)

    votes = examples.filter("toxic = 1").mapInArrow(emit_votes, "fold long, term long")
    votes = (
        votes.groupBy("fold", "term")
        .count()
        .filter(F.col("count") >= MIN_TOXIC_TEXTS)
        .toArrow()
    )
    lexicons = []
    for fold, lexicon in enumerate(candidates):
        selected_ids = np.sort(
            votes.filter(pc.field("fold") == fold)["term"].to_numpy()
        )
        lexicons.append(
            Lexicon(lexicon.terms.take(selected_ids), lexicon.weights[selected_ids])
        )
    return lexicons


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    margin = z * F.sqrt(successes * (trials - successes) / trials + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count occurrences per term and fold, both overall and in toxic texts."""
    words = tokenize_words(block["text"])
    terms = extract_terms(normalize_words(words.vocabulary)).dictionary_encode()
    word_term_ids = terms.indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)[
        :, words.entries
    ]
    pair_keys = np.sort(
        word_term_ids.astype(np.int64) * len(block) + words.owners(), axis=None
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(pair_keys))
    term_ids, text_indices = np.divmod(pair_keys[run_starts], len(block))
    scale = WORDS_PER_OCCURRENCE / np.maximum(
        np.diff(words.offsets), WORDS_PER_OCCURRENCE
    )
    occurrences = np.minimum(
        np.diff(run_starts, append=len(pair_keys)) * scale[text_indices],
        MAX_OCCURRENCES,
    )
    # Round up to multiples of 1/1024 so floating-point sums are exact and order-independent.
    occurrences = np.ceil(1024 * occurrences) / 1024
    fold, toxic = block["fold"].to_numpy(), block["toxic"].to_numpy()
    group_keys = term_ids * (fold.max() + 1) + fold[text_indices]
    occurrences, toxic = (
        np.bincount(group_keys, n).astype(float)
        for n in (occurrences, occurrences * toxic[text_indices])
    )
    term_ids, fold = np.divmod(
        nonzero_keys := np.flatnonzero(occurrences), fold.max() + 1
    )
    counts = {
        "fold": fold,
        "uses": occurrences[nonzero_keys],
        "toxic": toxic[nonzero_keys],
    }
    return pa.record_batch({"term": terms.dictionary.take(term_ids)} | counts)


def _cast_term_votes(
    block: pa.RecordBatch, candidates: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's votes for every lexicon except the one that holds out its fold.

    Candidate terms must be sorted by descending weight.
    """
    words = tokenize_words(block["text"])
    normalized = normalize_words(words.vocabulary)
    text_indices = words.owners()
    for fold, lexicon in enumerate(candidates):
        term_ids = lexicon.best_terms(normalized)[0][words.entries]
        is_eligible = (term_ids >= 0) & (block["fold"].to_numpy()[text_indices] != fold)
        voter_ids, term_ids = np.divmod(
            np.unique(text_indices[is_eligible] << 32 | term_ids[is_eligible]), 1 << 32
        )
        term_ids = term_ids[
            np.arange(len(voter_ids)) - np.searchsorted(voter_ids, voter_ids)
            < VOTES_PER_TEXT
        ]
        yield pa.record_batch({"fold": np.full(len(term_ids), fold), "term": term_ids})
