"""Predefined queries. Each applies one corpus operator to a table in a data directory and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridheat.llm.decontamination import find_contamination
from gridheat.llm.jaccard import similarity_groups
from gridheat.llm.language_id import identify_language, train_prototypes
from gridheat.llm.language_model import score_texts, train_model
from gridheat.llm.licenses import scan_licenses
from gridheat.llm.main_text import extract_main_text
from gridheat.llm.nearest import build_index, nearest_neighbours
from gridheat.llm.pieces import load_vocabulary
from gridheat.llm.repeats import remove_repeats
from gridheat.llm.secret_scan import GENERIC_RULES, RULES, find_secrets
from gridheat.llm.spans import null_to_empty_array
from gridheat.llm.tables import read_table
from gridheat.llm.tokenization import encode_texts


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding menus, ads, comments and markup."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the generic rule matches."""
    docs_df = read_table(spark, data_dir, "documents")
    rule_position = F.array_position(
        F.lit([rule.kind for rule in RULES]), F.col("kind")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rule_position.alias("rule"), "kind", "end"))
    )
    secrets_df = (
        find_secrets(docs_df).groupBy("doc_id").agg(sorted_spans.alias("found"))
    )
    report_df = docs_df.select("doc_id").join(secrets_df, "doc_id", "left")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_spans = F.filter("found", lambda span: span["rule"] <= len(GENERIC_RULES))
    return report_df.select("doc_id", null_to_empty_array("found")).select(
        "doc_id",
        *(count_matches(rule.kind) for rule in GENERIC_RULES),
        F.sha2(format_spans(generic_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose `vec_id` is a multiple of 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % 50 == 0), build_index(embeddings_df), k=5
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, spans and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _format_distinct_names(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions by name or declares in a license notice."""
    mentioned = F.col("mentions.label")
    declared = F.filter("notices", lambda notice: notice["best"])["label"]
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        _format_distinct_names(mentioned).alias("base_labels"),
        _format_distinct_names(F.concat(mentioned, declared)).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document duplicate an earlier passage, with a digest of the deduplicated text."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus and with an exact unigram baseline."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    model = train_model(docs_df.filter(~is_held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest to measure accuracy."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        docs_df, train_prototypes(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return token_report(read_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def token_report(docs_df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return each document's `ids`, `n_tokens` and `round_trip` (whether the ids decode back to the original text)."""
    encoded_df = encode_texts(docs_df, load_vocabulary(model_file))
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _format_distinct_names(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")
