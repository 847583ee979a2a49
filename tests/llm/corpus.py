"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import SCHEMAS
from blotter.operators.bounded import create_local_dataframe

VOCABULARY = """the a of and to in on at by with from over under near after before river garden window market teacher
village morning letter bridge winter harbour kitchen mountain library doctor station forest island painter neighbour
walks opens carries finds builds follows watches remembers answers crosses visits paints reads sells mends greets
quiet green early heavy narrow bright old friendly empty distant warm small careful busy patient wooden""".split()

# Column names the operators use for intermediate and output columns.
CLASHING_NAMES = """id doc_key text_key words start end position shingle window label score quality ids parity digest
root group component_id kept count gathered context template matches part turns features metadata n_words""".split()


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` random words in `text` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition `documents` DataFrame, with sequential ids from 0 unless `ids` is given."""
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create nine edge-case rows.

    They cover null, empty, blank and very long texts, a null id, a duplicate row, a duplicate id and extra columns.
    """
    texts = [
        None,
        "",
        " \n\t",
        generate_text(1, 150_000),
        generate_text(2, 60),
        generate_text(3, 60),
        generate_text(3, 60),
        generate_text(4, 60),
        generate_text(5, 60),
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, None, 5, 5, 7, 7])
    columns_with_nulls = {
        name: F.when(F.col("doc_id") != 5, F.col(name))
        for name in ("lang", "source", "n_chars")
    }
    return with_clashing_columns(docs.withColumns(columns_with_nulls))


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by `doc_id`, with null ids first."""
    return (
        df.select("doc_id", F.col(column).alias("value"))
        .orderBy("doc_id")
        .toArrow()["value"]
        .to_pylist()
    )


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
