"""Encode documents as SentencePiece token ids and decode them. Neither operation requires a shuffle."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.llm.batches import map_text_chunks
from swimshed.llm.frames import with_struct_fields
from swimshed.llm.transducer import Transducer

# Each distinct word is tokenized once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 3 << 20


def load_tokenizer(
    name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> Transducer:
    """Compile a model file from `model_dir` (default: $TOKENIZER_DIR). Executors do not need a copy of the file."""
    return Transducer(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name))


def encode_documents(docs: DataFrame, tokenizer: Transducer) -> DataFrame:
    """Tokenize `text`, adding `ids`, their count `n_tokens`, and `round_trip` (whether they decode to the input).

    No BOS or EOS token is added, and text is never truncated. Null or empty text has no ids and counts as a successful
    round trip. SentencePiece represents a space as "▁", so text containing that character does not round-trip.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        round_trip = pc.equal(tokenizer.decode(ids), texts.fill_null(""))
        columns = ids, pc.list_value_length(ids).cast(pa.int64()), round_trip
        return pa.StructArray.from_arrays(columns, ["ids", "n_tokens", "round_trip"])

    return with_struct_fields(
        docs,
        map_text_chunks(
            encode, "ids array<int>, n_tokens long, round_trip boolean", _CHUNK_BYTES
        ),
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: Transducer) -> DataFrame:
    """Decode `ids` into a `text` column. A null list becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded_docs.withColumn("text", F.arrow_udf(decode, "string")("ids"))
