"""Encode documents to SentencePiece token ids and decode them, in one pass without a shuffle."""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce

from sparkmart.llm.documents import column, to_utf8_bytes
from sparkmart.llm.pieces import encoder_of
from sparkmart.llm.workers import make_batch_udf


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer that exactly matches the sentencepiece library for BPE models with byte fallback.

    The model file is only needed on the driver. A null or empty text encodes to just the BOS and
    EOS ids, where enabled. Invalid UTF-8 is decoded as U+FFFD. Rows are encoded independently, so
    duplicates are preserved.
    """

    model_path: str
    add_start: bool = False
    add_end: bool = True
    id_col: str = "doc_id"
    text_col: str = "text"

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return the document id and token `ids` for each row."""
        model = self._model(docs.sparkSession)
        encode_udf = make_batch_udf(
            docs.sparkSession, partial(self._encode, model), "array<int>"
        )
        return docs.select(
            column(self.id_col), encode_udf(to_utf8_bytes(self.text_col)).alias("ids")
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return the document id and `decoded` text for each row, skipping nulls in `ids`."""
        model = self._model(encoded.sparkSession)
        decode_udf = make_batch_udf(
            encoded.sparkSession, partial(_decode, model), "string"
        )
        ids = coalesce(array_compact("ids"), array())
        return encoded.select(column(self.id_col), decode_udf(ids).alias("decoded"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the document id, token `ids` and `decoded` text for each row in a single pass."""
        round_trip_udf = make_batch_udf(
            docs.sparkSession,
            partial(self._round_trip, self._model(docs.sparkSession)),
            "struct<ids: array<int>, decoded: string>",
        )
        result = round_trip_udf(to_utf8_bytes(self.text_col)).alias("result")
        return docs.select(column(self.id_col), result).select(
            column(self.id_col), "result.*"
        )

    def _model(self, spark: SparkSession) -> Broadcast:
        """Validate and broadcast the model file, whose size is independent of the corpus."""
        model = Path(self.model_path).read_bytes()
        encoder_of(model).check_model()
        return spark.sparkContext.broadcast(model)

    def _encode(self, model: Broadcast, texts: list[bytes]) -> list[np.ndarray]:
        encoder = encoder_of(model.value)
        bos_ids = np.array([encoder.library.bos_id()] * self.add_start, np.int32)
        eos_ids = np.array([encoder.library.eos_id()] * self.add_end, np.int32)
        encoded = encoder.encode([text.decode(errors="replace") for text in texts])
        return [np.concatenate([bos_ids, ids, eos_ids]) for ids in encoded]

    def _round_trip(
        self, model: Broadcast, texts: list[bytes]
    ) -> list[tuple[np.ndarray, str]]:
        id_lists = self._encode(model, texts)
        return list(zip(id_lists, _decode(model, id_lists), strict=True))


def _decode(model: Broadcast, id_lists: list[list[int] | np.ndarray]) -> list[str]:
    return list(map(encoder_of(model.value).library.decode_ids, id_lists))
