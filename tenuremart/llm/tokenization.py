"""SentencePiece encoding and decoding of documents, in Arrow batches and without a shuffle."""

import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.frames import text_or_empty
from tenuremart.llm.piece_codec import PieceCodec
from tenuremart.llm.runtime import prepare_workers

DEFAULT_MODEL = "piece_bpe_32k.model"


def default_model_path() -> Path:
    """Return the path to `DEFAULT_MODEL` under the `TOKENIZER_DIR` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL


def encode_texts(
    docs: DataFrame,
    model_path: str | Path,
    with_ends: bool = True,
    check_stride: int = 64,
) -> DataFrame:
    """Add a `token_ids` column matching the sentencepiece library's encoding of each full text.

    The model file is read on the driver and shipped to the executors. See `PieceCodec` for the
    supported models and for `check_stride`; a stride of 1 verifies every text against the library,
    at several times the cost. Null text is treated as empty, and empty text yields only the BOS
    and EOS ids. Rows are encoded independently, so document ids may be null or duplicated.
    """
    prepare_workers(docs.sparkSession)
    model_bytes = Path(model_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_cached_codec(model_bytes, check_stride)
        return arrays.map_text_blocks(
            lambda block: codec.encode(block, with_ends), texts
        )

    # Mark the UDF nondeterministic so the optimiser does not re-run it for each downstream use.
    return docs.withColumn("token_ids", encode.asNondeterministic()(text_or_empty()))


def decode_ids(
    df: DataFrame, model_path: str | Path, check_stride: int = 64
) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null array decodes to an empty string.

    The round trip is lossless, except that U+2581 is decoded as a space.
    """
    prepare_workers(df.sparkSession)
    model_bytes = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _get_cached_codec(model_bytes, check_stride).decode(token_ids)

    return df.withColumn("decoded", decode("token_ids"))


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes, check_stride: int) -> PieceCodec:
    """Return the worker's cached codec, so its merged segments are reused across tasks."""
    return PieceCodec(model, check_stride)
