"""Language identification from byte n-grams, with support for multilingual documents."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.frames import text_or_empty, expand_struct
from tenuremart.llm.language_mixture import infer_mixtures
from tenuremart.llm.runtime import prepare_workers
from tenuremart.llm.words import alphanumeric

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, lang_score double, languages array<struct<lang: string, share: double>>"

NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 17
SPAN_BYTES = 32
SPANS_PER_BATCH = 1024
SPACE = ord(" ")

# Interpolation weight of the mean over all languages, so an unseen n-gram cannot rule one out.
SMOOTHING = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by n-gram hash bucket and language. Bucket 0 represents padding."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array, penalty: float) -> pa.Array:
        """Return a `PREDICTION_SCHEMA` struct for each text."""
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        confidence = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(rows_with_letters):
            span_data, span_counts = _split_into_spans(texts.take(rows_with_letters))
            mixtures, confidence[rows_with_letters] = infer_mixtures(
                self._scores(span_data), span_counts, penalty
            )
            shares[rows_with_letters, :-1] = mixtures.T
        rows, lang_indices = np.nonzero(shares)
        order = np.lexsort((-shares[rows, lang_indices], rows))
        lang_shares = arrays.to_struct_array(
            lang=labels.take(lang_indices[order]),
            share=shares[rows, lang_indices][order],
        )
        top_lang = np.where(
            shares.any(axis=1), shares.argmax(axis=1), len(self.languages)
        )
        return arrays.to_struct_array(
            lang_pred=labels.take(top_lang),
            lang_score=np.minimum(shares.max(axis=1) * confidence, 1),
            languages=arrays.to_list_array(
                lang_shares, arrays.sizes_to_offsets((shares > 0).sum(axis=1))
            ),
        )

    def _scores(self, span_data: np.ndarray) -> np.ndarray:
        """Return log-likelihoods by language and span. Each byte is in `sum(NGRAM_ORDERS)` n-grams."""
        totals = [
            self.log_probabilities.take(buckets, axis=0).sum(axis=0)
            for buckets in _ngram_buckets(span_data)
        ]
        return np.concatenate(totals).T.astype(np.float64, order="C") / sum(
            NGRAM_ORDERS
        )


def train_language_model(
    labeled_docs: DataFrame, max_languages: int = 200
) -> LanguageModel:
    """Train a model on the n-gram counts of `text` per `lang`, ignoring rows where either is null.

    Counts are pre-aggregated within each task. The model takes about 0.5 MB per language. Exceeding
    `max_languages` raises an error, which bounds the data that is collected and later broadcast.
    """
    prepare_workers(labeled_docs.sparkSession)
    labeled_docs = labeled_docs.filter(F.col("lang").isNotNull())
    if labeled_docs.select("lang").distinct().count() > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for block in arrays.iter_text_blocks(batches):
            for lang in block["lang"].unique().to_pylist():
                span_data, _ = _split_into_spans(
                    block["text"].filter(pc.equal(block["lang"], lang))
                )
                for buckets in _ngram_buckets(span_data):
                    np.add.at(counts[lang], buckets.ravel(), 1)
        for lang, totals in counts.items():
            nonzero_buckets = np.flatnonzero(totals[1:]) + 1
            columns = [
                pa.repeat(lang, len(nonzero_buckets)),
                nonzero_buckets,
                totals[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    texts = labeled_docs.select("lang", text_or_empty().alias("text"))
    counts = texts.mapInArrow(count_ngrams, "lang string, bucket long, n long")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    frequencies[counts["bucket"].to_numpy(), lang_indices] = counts["n"].to_numpy()
    frequencies /= frequencies.sum(axis=0, dtype=np.float64)
    background = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    smoothed = np.where(
        background > 0, (1 - SMOOTHING) * frequencies + SMOOTHING * background, 1
    )
    return LanguageModel(tuple(languages), np.log(smoothed))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add the `languages` of each full text with their shares, descending (see `infer_mixtures`).

    `lang_pred` is the top language, and `lang_score` is its share times its confidence. Ties are
    broken alphabetically. Texts that are null or have no letters are `UNDETERMINED` with a score
    of 0, as are all texts when the model is empty. Only `text` is read, so ids may be null or
    duplicated.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return arrays.map_text_blocks(
            lambda block: broadcast_model.value.predict(block, penalty), texts
        )

    return expand_struct(docs, predict(text_or_empty()))


def _split_into_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased, space-separated words of all texts as bytes, and spans per text.

    Each text is padded to a whole number of spans, with enough spaces that no n-gram crosses
    into the next text.
    """
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_letter = alphanumeric(data) & (data - ord("0") >= 10)
    follows_letter = np.concatenate(([False], is_letter))
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    lengths = np.diff(offsets)
    span_counts = -(-(lengths + max(NGRAM_ORDERS)) // SPAN_BYTES)
    run_lengths = np.column_stack(
        [np.ones_like(span_counts), lengths, span_counts * SPAN_BYTES - lengths - 1]
    )
    is_text = np.repeat(
        np.tile([False, True, False], len(span_counts)), run_lengths.ravel()
    )
    span_data = np.full(len(is_text), SPACE, np.uint8)
    span_data[is_text] = np.maximum(data * is_letter, SPACE)[keep_mask]
    return span_data, span_counts


def _ngram_buckets(span_data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash buckets by n-gram and span for each batch of spans. Padding maps to bucket 0."""
    padded = np.append(span_data, np.full(3, SPACE, np.uint8))
    four_grams = np.ndarray(len(span_data), "<u4", padded, strides=1).reshape(
        -1, SPAN_BYTES
    )
    masks = np.array([256**order - 1 for order in NGRAM_ORDERS], np.uint32)[
        :, None, None
    ]
    for start in range(0, len(four_grams), SPANS_PER_BATCH):
        ngrams = np.ascontiguousarray(four_grams[start : start + SPANS_PER_BATCH].T)
        buckets = (ngrams & masks) * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
        buckets *= ngrams & 0xFFFF != SPACE * 0x101
        yield buckets.reshape(-1, ngrams.shape[1])
