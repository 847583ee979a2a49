"""Convert raw documents to token ids: `python corpus_pipeline.py TABLE_FOLDER OUT_FOLDER`.

Each stage processes the full output of the previous one. Results are written to Parquet and read back, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns, including
extra ones, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.fertility import drop_low_quality
from blotter.llm.near_dedup import drop_near_duplicates
from blotter.llm.pseudonyms import pseudonymize_text
from blotter.llm.queries import load_piece_model, get_pseudonym_secret
from blotter.llm.tables import read_corpus_table
from blotter.llm.tokenization import encode_documents
from blotter.session import build_session
from blotter.sources.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules, including null and empty ones. Use the script if the language is null."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts linked by 80% five-word shingle similarity and keep one row per cluster, with the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or the entire item if it is shorter."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and adjust `n_chars` by the change in text length. Nulls are preserved."""
    length = F.coalesce(F.length("text"), F.lit(0))
    pseudonymized = pseudonymize_text(
        docs.withColumn("n_chars", F.col("n_chars") - length),
        get_pseudonym_secret(spark),
    )
    return pseudonymized.withColumn(
        "n_chars", (F.col("n_chars") + length).cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece `ids`, `n_tokens`, and the `parity` and `round_trip` checks.

    All columns except `doc_id` are null when the text is null.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), load_piece_model())
    return encoded.select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "parity",
        "round_trip",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, saving outputs by stage name in `out_dir` or the shared directory."""
    workspace = Workspace.open(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = workspace.write_table(name, transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="the folder in which each stage's table is saved"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.out_dir).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
