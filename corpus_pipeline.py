"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output. All but the last return the documents table schema; extra
columns are dropped. Empty inputs are supported, and texts are never truncated. Rows with a null id
cannot be reported on, so all stages but the first drop them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.llm.decontamination import drop_contaminated
from gridheat.llm.jaccard import drop_near_duplicates
from gridheat.llm.language_id import filter_by_language_score, train_prototypes
from gridheat.llm.queries import token_report
from gridheat.llm.secret_scan import redact_secrets
from gridheat.llm.tables import read_table
from gridheat.sources.folders import create_unique_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus languages.

    Prototypes are trained on all labelled rows to cover rare languages. If there are none, every text containing
    a letter is kept. The filter uses only the text, so duplicates and nulls in other columns pass through unchanged.
    """
    prototypes = train_prototypes(docs)
    if not prototypes.languages:
        return docs.select(COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs.select(COLUMNS), prototypes)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Texts with no words are treated as singleton groups.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item. Keep null texts."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. Null texts stay null."""
    return redact_secrets(docs.select(COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check the decode round trip. Null texts produce no tokens."""
    return token_report(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, saving each stage's output as Parquet in the shared folder."""
    output_dir = create_unique_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
