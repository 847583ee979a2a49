"""SentencePiece encoding and decoding with the `tokenizers` library, checked against the reference implementation."""

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.batches import limit_arrow_batch_size
from blotter.llm.piece_model import (
    BatchEncoder,
    PieceType,
    PieceModel,
    load_sentencepiece_encoder,
)

THREADS = 2

# Limit the batch size because `tokenizers` allocates about 1 KB per encoded unit, however short.
UNITS_PER_CALL = 4096


def encode_documents(
    docs: DataFrame, model: PieceModel, threads: int = THREADS
) -> DataFrame:
    """Add the token `ids` of each full `text`, plus two validation columns.

    `parity` is true if the `sentencepiece` library produces the same ids, and `round_trip` if they decode to the text.
    Each task encodes its batches using `threads` threads. No BOS or EOS id is added.

    An empty text has no ids, and a null text gives null in all three columns. Rows are encoded independently, so
    document ids, duplicate rows and other columns pass through; only columns with these three names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = model.rebuild().to_str()
    model_bytes = model.content
    by_word = model.keeps_words_apart
    piece_bytes = model.spellings()
    n_added_spaces = int(model.adds_leading_space)

    @F.arrow_udf("ids array<int>, parity boolean, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_fn = functools.partial(
            _encode_units, tokenizer=_load_tokenizer(tokenizer_json, threads)
        )
        encoder = BatchEncoder(
            encode_fn, load_sentencepiece_encoder(model_bytes), by_word=by_word
        )
        for batch in batches:
            texts = batch.fill_null("")
            ids, reference_ids = encoder.encode(texts)
            parity = pa.array(
                [
                    actual.values.equals(expected.values)
                    for actual, expected in zip(ids, reference_ids)
                ]
            )
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, piece_bytes.take(ids.values)), b""
            )
            round_trip = pc.equal(
                pc.binary_replace_slice(decoded, 0, n_added_spaces, b""),
                texts.cast(pa.binary()),
            )
            yield pa.StructArray.from_arrays(
                [ids, parity, round_trip], output_cols, mask=batch.is_null()
            )

    output_cols = ["ids", "parity", "round_trip"]
    encoded = docs.withColumn(
        "ids", encode(F.make_valid_utf8(F.col("text").cast("string")))
    )
    return encoded.withColumns({name: F.col("ids")[name] for name in output_cols})


def decode_documents(
    encoded: DataFrame,
    model: PieceModel,
    output_col: str = "decoded",
    threads: int = THREADS,
) -> DataFrame:
    """Decode `ids` to text, adding or replacing `output_col`.

    A null array decodes to null. Control ids, null elements and out-of-vocabulary ids are skipped. SentencePiece
    cannot distinguish its U+2581 marker from a space, so that character decodes to a space.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    tokenizer_json = model.rebuild().to_str()
    # Out-of-range ids are clipped to the False sentinel at either end.
    is_text = np.array(
        [False, *(piece.kind != PieceType.CONTROL for piece in model.pieces), False]
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_json, threads)
        for batch in batches:
            rows = (row.values.fill_null(-1).to_numpy() for row in batch.fill_null([]))
            texts = tokenizer.decode_batch(
                [ids[is_text.take(ids + 1, mode="clip")].tolist() for ids in rows]
            )
            yield pa.array(
                texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False)
            )

    return encoded.withColumn(output_col, decode(F.col("ids").cast("array<int>")))


def _encode_units(units: list[str], tokenizer: Tokenizer) -> list[list[int]]:
    return [
        enc.ids
        for batch in itertools.batched(units, UNITS_PER_CALL)
        for enc in tokenizer.encode_batch_fast(batch)
    ]


def _load_tokenizer(tokenizer_json: str, threads: int) -> Tokenizer:
    # `tokenizers` sizes its thread pool from the environment on first use, and defaults to all cores on the host.
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    return Tokenizer.from_str(tokenizer_json)
