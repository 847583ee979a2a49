"""Queries that run each corpus operator on a directory of tables. Long texts are reported as SHA-256 digests."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.chat import (
    format_conversations,
    turn_part_index,
    extract_loss_text,
    parse_turns,
)
from blotter.llm.decontamination import find_contamination
from blotter.llm.examples import is_held_out
from blotter.llm.expressions import text_or_empty, split_words
from blotter.llm.fertility import PIECE_MODEL, assess_quality
from blotter.llm.license_templates import BASE_PHRASES, TEMPLATES
from blotter.llm.licenses import scan_licenses
from blotter.llm.near_dedup import near_duplicate_groups
from blotter.llm.piece_model import PieceModel, vocabulary_path
from blotter.llm.pseudonyms import pseudonymize
from blotter.llm.quality_classifier import fit_quality
from blotter.llm.sketches import SimilarityConfig
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.tables import read_corpus_table
from blotter.llm.tokenization import encode_documents
from blotter.llm.toxicity import fit_toxicity
from blotter.operators.bounded import materialize_lookup

logger = logging.getLogger(__name__)

SECRET_SETTING = "spark.blotter.pseudonym.secret"
DEMO_SECRET = "a public secret, for trials only"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with benchmark items, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, excluding held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predictions(
        fit_toxicity(docs, _read_training_labels(spark, data_dir)).score(docs),
        threshold,
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality from its text and `n_chars` metadata, excluding held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir), metadata=["n_chars"]
    )
    return _predictions(model.score(docs), threshold)


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token IDs, with checks for parity with `sentencepiece` and round-trip decoding."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), load_piece_model(tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "parity",
        "round_trip",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Remove all duplicated passages and report each document's removed word count and a digest of the remainder."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words
    )
    return deduplicated.withColumn("kept", split_words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by format-preserving pseudonyms."""
    docs = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words, min_percent))


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's text statistics, tokenizer fertility, quality filter result and rejection reasons."""
    assessed = assess_quality(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    fertility_cols = (
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "markup_share",
        "token_entropy",
    )
    reasons = F.array_join("reasons", ",").alias("reasons")
    return assessed.select("doc_id", "quality.*").select(
        "doc_id", *base_cols, *fertility_cols, reasons
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, detected licenses and highest match coverage (`score`)."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return the formatted text with its loss spans."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format the conversations, then parse the output to summarize each conversation's turns and loss text.

    Digests cover whole conversations, so multipart conversations are reassembled before hashing.
    """
    parts = format_conversations(turns).withColumn(
        "turns", parse_turns(F.col("formatted"))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part_summary = F.struct(
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").alias("n_chars"),
    )
    parts = parts.select("conv_id", part_summary.alias("part"))
    multipart_ids = materialize_lookup(
        turns.filter(turn_part_index() != 0)
        .select(F.col("conv_id").alias("long_id"))
        .distinct()
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part_df = parts.join(multipart_ids, join_condition, "anti").select(
        "conv_id", F.array("part").alias("parts")
    )
    multipart_df = (
        parts.join(multipart_ids, join_condition, "semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")))
    )
    loss_text = F.array_join("parts.loss", "")
    return single_part_df.union(multipart_df).select(
        "conv_id",
        _total("parts.n_turns").alias("n_turns"),
        F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        _total("parts.n_chars").alias("formatted_chars"),
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.parse(vocabulary_path(PIECE_MODEL, tokenizer_dir).read_bytes())


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Read the secret from the session config, falling back to a public demo secret that offers no protection."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_SETTING
        )
    return secret or DEMO_SECRET


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _total(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + x)
