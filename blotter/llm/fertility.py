"""Document quality filters based on tokeniser fertility.

Public vocabularies are trained on natural text, so they encode it in few, varied tokens. Garbled text, noise and
encoding errors produce many short or byte-fallback tokens, spam has few distinct tokens, and menus are heavy in
markup tokens. Normal values depend on the language or at least the script, so each has its own thresholds.
Documents are evaluated independently.
"""

import base64
import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import count_character_classes, limit_arrow_batch_size
from blotter.llm.expressions import text_or_empty
from blotter.llm.piece_model import (
    BatchEncoder,
    PieceType,
    Piece,
    PieceModel,
    load_sentencepiece_encoder,
    vocabulary_path,
)
from blotter.llm.text_counts import COUNTS_SCHEMA, text_counts
from blotter.operators.staging import with_column_evaluated_once

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenisation pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN overflows the regex stack on very long whitespace runs, so text is encoded in slices of this length.
SLICE_CHARS = 200_000

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

# The entropy of prose grows with length up to about this many tokens, then plateaus.
FULL_ENTROPY_TOKENS = 256

# Extra tokens allowed beyond the threshold, so that a single phone number, for example, does not fail a short text.
SPARE_TOKENS = 10

# Matches separators, decorative symbols and repeated ! or ?, but not normal sentence punctuation.
MARKUP = re.compile(r"[#*$%&|<>=~^_\\•·]|[!?]{2}")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for acceptable text. Evenness is token entropy divided by the maximum for the text's length."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_evenness: float
    max_markup_share: float = 0.10


# Scripts are keyed by the first word of their letters' Unicode names. Scripts with lower vocabulary coverage need
# more tokens and more byte fallback, even for normal text.
SCRIPT_THRESHOLDS = {
    "LATIN": QualityThresholds(1.3, 8.0, 0.20, 0.70),
    "CYRILLIC": QualityThresholds(1.2, 8.0, 0.20, 0.65),
    **dict.fromkeys(
        ["GREEK", "ARABIC", "HEBREW"], QualityThresholds(0.7, 6.0, 0.35, 0.55)
    ),
    **dict.fromkeys(
        ["CJK", "HIRAGANA", "KATAKANA", "HANGUL"],
        QualityThresholds(0.45, 4.0, 0.65, 0.55),
    ),
    "OTHER": QualityThresholds(0.3, 6.0, 1.0, 0.35),
}

# Languages with good vocabulary coverage get stricter thresholds when written in their usual script.
LANGUAGE_THRESHOLDS = {
    (language, "LATIN"): QualityThresholds(2.0, 8.0, 0.10, 0.70)
    for language in ("en", "de", "fr", "es", "it", "pt")
}

FERTILITY_SCHEMA = """script string, n_tokens bigint, chars_per_token double, fallback_share double,
    markup_share double, token_entropy double"""


def assess_quality(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    script_bands: Mapping[str, QualityThresholds] = SCRIPT_THRESHOLDS,
    language_bands: Mapping[tuple[str, str], QualityThresholds] = LANGUAGE_THRESHOLDS,
    name: str = "quality",
) -> DataFrame:
    """Add or replace the struct column `name`, holding counts, fertility metrics, rejection `reasons` and `kept`.

    `base_failed` flags texts with fewer than 10 words or over 20% of their words in repeated passages. Fertility
    comes from the vocabulary that produces more tokens, and entropy (in bits) is the higher of the two. The
    byte-fallback and markup shares are computed on SentencePiece tokens. Thresholds are looked up by (`lang`,
    script), falling back to the script alone, including when `lang` is null, unknown or missing.

    Null text is treated as empty and is rejected. Rows are evaluated independently, so ids, duplicate rows and
    other columns pass through unchanged.
    """
    limit_arrow_batch_size(docs.sparkSession)
    script_bands = {**SCRIPT_THRESHOLDS, **script_bands}
    metrics_udf = _make_metrics_udf(tokenizer_dir, list(script_bands))
    docs_with_metrics = with_column_evaluated_once(
        docs, name, metrics_udf(text_or_empty())
    )
    metrics = F.col(name)

    lang = (
        F.col("lang").cast("string")
        if "lang" in map(str.lower, docs.columns)
        else F.lit(None)
    )
    cases = [
        *(
            ((lang == code) & (metrics["script"] == script), band)
            for (code, script), band in language_bands.items()
        ),
        *((metrics["script"] == script, band) for script, band in script_bands.items()),
    ]
    limits = {
        field: F.coalesce(
            *(F.when(condition, asdict(band)[field]) for condition, band in cases)
        )
        for field in QualityThresholds.__annotations__
    }
    # Averages are noisy for short texts, so widen the thresholds by their standard error.
    n_tokens = F.greatest(metrics["n_tokens"], F.lit(1))
    tol = 1 / F.sqrt(n_tokens)
    max_entropy = F.log2(F.least(n_tokens, F.lit(FULL_ENTROPY_TOKENS)))
    rules = {
        "too_short": metrics["n_words"] < MIN_WORDS,
        "repetitive": 100 * metrics["n_repeat_words"]
        > MAX_REPEAT_PERCENT * metrics["n_words"],
        "short_tokens": metrics["chars_per_token"]
        < limits["min_chars_per_token"] * (1 - tol - SPARE_TOKENS / n_tokens),
        "long_tokens": metrics["chars_per_token"]
        > limits["max_chars_per_token"] * (1 + tol),
        "raw_bytes": metrics["fallback_share"] > limits["max_fallback_share"] + tol / 2,
        "markup": metrics["markup_share"] > limits["max_markup_share"] + tol / 2,
        "low_entropy": metrics["token_entropy"] < limits["min_evenness"] * max_entropy,
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, reason) for reason, failed in rules.items()))
    )
    quality = metrics.withField(
        "base_failed", rules["too_short"] | rules["repetitive"]
    ).withField("reasons", reasons)
    return docs_with_metrics.withColumn(
        name, quality.withField("kept", F.size(reasons) == 0)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality` with the given `options`, with all columns unchanged."""
    temp_col = "quality" + "_" * max(map(len, docs.columns))
    return (
        assess_quality(docs, name=temp_col, **options)
        .filter(F.col(temp_col)["kept"])
        .drop(temp_col)
    )


def _make_metrics_udf(tokenizer_dir: str | None, scripts: list[str]):
    """Build an Arrow UDF that computes counts and fertility metrics for a text column."""
    model = PieceModel.parse(vocabulary_path(PIECE_MODEL, tokenizer_dir).read_bytes())
    model_bytes = model.content
    by_word = model.keeps_words_apart
    script_lookup = _build_script_lookup(scripts)
    rank_lines = vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir).read_bytes()
    # Line breaks and tabs also use byte fallback, but do not indicate low quality.
    whitespace = {f"<0x{byte:02X}>" for byte in b"\t\n\r"}
    is_fallback = np.array(
        [
            piece.kind == PieceType.BYTE and piece.text not in whitespace
            for piece in model.pieces
        ]
    )
    is_markup = np.array([_is_markup(piece) for piece in model.pieces])

    @F.arrow_udf(f"{COUNTS_SCHEMA}, {FERTILITY_SCHEMA}")
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_lines.splitlines())
        }
        bpe_encoder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        piece_encoder = BatchEncoder(
            load_sentencepiece_encoder(model_bytes), by_word=by_word
        )
        for texts in batches:
            piece_ids = [
                ids.values.to_numpy() for ids in piece_encoder.encode(texts)[0]
            ]
            metrics = [
                _compute_fertility(text, ids, bpe_encoder)
                for text, ids in zip(texts.to_pylist(), piece_ids)
            ]
            n_tokens, chars_per_token, entropy = zip(*metrics)
            script_counts = count_character_classes(texts, script_lookup)[
                :, : len(scripts)
            ]
            columns = text_counts(texts) | {
                "script": pa.array(scripts).take(script_counts.argmax(axis=1)),
                "n_tokens": n_tokens,
                "chars_per_token": chars_per_token,
                "fallback_share": [
                    is_fallback[ids].sum() / max(len(ids), 1) for ids in piece_ids
                ],
                "markup_share": [
                    is_markup[ids].sum() / max(len(ids), 1) for ids in piece_ids
                ],
                "token_entropy": entropy,
            }
            yield pa.record_batch(columns).to_struct_array()

    return compute_metrics


def _is_markup(piece: Piece) -> bool:
    return not any(map(str.isalnum, piece.text)) and bool(MARKUP.search(piece.text))


def _compute_fertility(
    text: str, piece_ids: np.ndarray, bpe_encoder: tiktoken.Encoding
) -> tuple[int, float, float]:
    slices = (
        text[start : start + SLICE_CHARS]
        for start in range(0, len(text) + 1, SLICE_CHARS)
    )
    bpe_ids = np.concatenate(
        [bpe_encoder.encode_to_numpy(text_slice) for text_slice in slices]
    )
    n_tokens = max(len(piece_ids), len(bpe_ids))
    return (
        n_tokens,
        len(text) / max(n_tokens, 1),
        max(_entropy(piece_ids), _entropy(bpe_ids)),
    )


def _entropy(ids: np.ndarray) -> float:
    probabilities = np.unique(ids, return_counts=True)[1] / max(len(ids), 1)
    return abs(float(probabilities @ np.log2(probabilities)))


def _build_script_lookup(scripts: list[str]) -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its index in `scripts`, or `len(scripts)` for non-letters."""
    script_indices = {script: i for i, script in enumerate(scripts)}

    def get_script_index(character: str) -> int:
        script = unicodedata.name(character, "").partition(" ")[0]
        return (
            script_indices.get(script, script_indices["OTHER"])
            if character.isalpha()
            else len(scripts)
        )

    return np.array(
        [get_script_index(chr(code)) for code in range(1 << 16)], dtype=np.uint8
    )
