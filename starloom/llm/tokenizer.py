"""SentencePiece encoding and decoding, with token offsets into the original text.

Labels, loss masks and PII spans refer to the original text, but tokens come from normalised text in which characters
have been replaced, merged or dropped. Normalisation is therefore done here, by longest-prefix matching against the
model's compiled character map, recording the source offset of every byte. The sentencepiece library only tokenizes
the normalised words; the tokens are then mapped back to the original text through that alignment.
"""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from starloom.llm.batches import block_udf
from starloom.llm.corpus import to_valid_utf8
from starloom.llm.kernels.pieces import PieceCodec

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is tokenized once per block, so use larger blocks than usual.
_BLOCK_BYTES = 2**22

_PIECES_SCHEMA = "ids:array<int>,offsets:array<int>"


class PieceTokenizer:
    """SentencePiece column functions for the model at ``path``, by default :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

    The model is read on the driver and broadcast; its size depends only on the vocabulary. All functions are row-wise
    and need no shuffle, so duplicate rows, ids, extra columns and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        model_bytes = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL
        ).read_bytes()
        self._codec = spark.sparkContext.broadcast(
            cloudpickle.dumps(PieceCodec(model_bytes))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of SentencePiece ``ids`` (no BOS or EOS) and ``offsets``, which has one extra entry.

        Token ``i`` covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. When a character is encoded as
        byte-fallback tokens, the last one gets its span. Null or empty text yields no ids; long text is not truncated.
        """
        return self._column_function(PieceCodec.encode, f"struct<{_PIECES_SCHEMA}>")(
            to_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text, matching SentencePiece. A null or empty array yields an empty string."""
        return self._column_function(PieceCodec.decode, "string")(
            coalesce(ids, array())
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return the :meth:`encode` struct plus the ``decoded`` text, computed in a single Python UDF."""
        return self._column_function(
            PieceCodec.round_trip, f"struct<{_PIECES_SCHEMA},decoded:string>"
        )(to_valid_utf8(text))

    def _column_function(
        self, method: Callable, return_type: str
    ) -> Callable[[Column], Column]:
        codec = self._codec
        return block_udf(
            lambda: partial(method, cloudpickle.loads(codec.value)),
            return_type,
            _BLOCK_BYTES,
        )
