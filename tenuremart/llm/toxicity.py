"""Score documents for toxicity with calibrated gradient-boosted trees."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.boosting import BoostedTrees, Isotonic
from tenuremart.llm.frames import text_or_empty
from tenuremart.llm.runtime import prepare_workers, scratch_tables
from tenuremart.llm.toxic_features import FEATURE_NAMES, build_feature_matrix
from tenuremart.llm.toxic_terms import Lexicon, learn_lexicons

# Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees over `FEATURE_NAMES`, and a calibrator for their margins."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.calibration(
                self.trees.margins(build_feature_matrix(texts, self.lexicon))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_folds: int = 4,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are sampled by hash. This bounds the size of the broadcast
    labels and of the feature table used to fit the trees; the texts stay distributed. Features
    come from out-of-fold lexicons and the calibration is fitted on out-of-fold margins, so both
    reflect behaviour on unseen text.

    Label rows containing a null are ignored, and an id with multiple labels is toxic if any of
    them is. For duplicate ids, the lexicographically smallest text is used. If there are no toxic
    examples, every score is 0.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(_sample_labels(labels, max_examples)), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    # Assign folds by text hash so duplicate texts cannot leak across folds.
    examples = examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(num_folds)))
    with scratch_tables(docs.sparkSession) as store:
        examples = store(examples)
        lexicons = learn_lexicons(examples, num_folds, store)
        table = (
            _compute_out_of_fold_features(examples, lexicons)
            .toArrow()
            .sort_by("doc_id")
        )

    features = arrays.lists_to_matrix(
        table["features"].combine_chunks(), len(FEATURE_NAMES), np.float32
    )
    targets = table["toxic"].to_numpy()
    margins = np.zeros(len(table))
    for fold in range(num_folds):
        held_out = table["fold"].to_numpy() == fold
        margins[held_out] = BoostedTrees.fit(
            features[~held_out], targets[~held_out]
        ).margins(features[held_out])
    return ToxicityModel(
        lexicons[-1],
        BoostedTrees.fit(features, targets),
        Isotonic.fit(margins, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability that the full text would be labelled toxic.

    Null text is scored as empty text, whose features are all zero. Only `text` is read, so
    identical texts get identical scores and document ids may be null or duplicated.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return arrays.map_text_blocks(model.score, texts)

    return docs.withColumn("toxicity", score(text_or_empty()))


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return one label for each of the `sample_size` ids with the smallest hashes."""
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Hashes are uniform, so pre-filter to a safe multiple of the sample before the single-task limit.
    fraction = (2 * sample_size + 100) / max(labels.count(), 1)
    id_hash = F.xxhash64("doc_id")
    return (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def _compute_out_of_fold_features(
    examples: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            for fold in block["fold"].unique().to_pylist():
                fold_batch = block.filter(pc.equal(block["fold"], fold))
                features = arrays.matrix_to_lists(
                    build_feature_matrix(fold_batch["text"], lexicons[fold])
                )
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )

    schema = f"{examples.drop('text').schema.toDDL()}, features array<float>"
    return examples.mapInArrow(extract_features, schema)
