"""Find and redact credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean query over trigrams. Intersecting their posting lists yields a few
candidate documents, and the pattern runs only on those. Rules without required trigrams run on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridheat.functions.text import ascii_lower
from gridheat.llm.spans import slices_outside_spans, merge_spans
from gridheat.llm.staging import broadcast_or_salted_join, checkpoint_result
from gridheat.llm.tables import select_documents, sanitized_text, wrap_rows_in_struct
from gridheat.llm.trigram_queries import build_trigram_query
from gridheat.sources.tables import create_local_df


@dataclass(frozen=True)
class Rule:
    """A detection rule reporting leftmost non-overlapping matches whose `group` has at least `min_length` characters.

    The pattern must have the same semantics in Java, which runs it, and in Python, which derives its trigrams.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build posting lists for the byte trigrams of ASCII-lowercased text, as (`trigram`, `block`, `bits`) rows.

    A block covers 64 consecutive ids and `bits` is their bitmap, so common trigrams do not become hot keys. The
    index is lazy: persist it for repeated scans, or filter it by trigram so that Spark builds only those lists.
    """
    lowercase_bytes = ascii_lower("text").cast("binary")
    texts = select_documents(docs).filter(F.octet_length("text") >= 3)
    return (
        texts.select(
            _doc_block_id().alias("block"),
            _doc_bit_mask().alias("bit"),
            lowercase_bytes.alias("data"),
        )
        .select(
            "block",
            "bit",
            "data",
            F.explode(F.sequence(F.lit(1), F.length("data") - 2)).alias("at"),
        )
        .groupBy(F.substring("data", "at", 3).alias("trigram"), "block")
        .agg(F.bit_or("bit").alias("bits"))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: `doc_id`, `kind`, and the `start` and `end` of the full match in code points.

    `index` is an optional precomputed `build_trigram_index` result for the same documents. Texts are scanned in
    full. Null or empty texts and rows with a null id produce no matches. Duplicate rows are reported once, and
    matches from different rules are all reported even when they coincide.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    candidates = checkpoint_result(
        candidate_bits(build_trigram_index(docs) if index is None else index, queries)
    )
    texts = broadcast_or_salted_join(
        select_documents(docs).withColumn("block", _doc_block_id()),
        candidates,
        ["block"],
    )

    def match_rule(rule_idx: int) -> Column:
        is_bit_set = (
            F.try_element_at("bits_by_rule", F.lit(rule_idx)).bitwiseAND(
                _doc_bit_mask()
            )
            != 0
        )
        is_candidate = (
            F.coalesce(is_bit_set, F.lit(False)) if queries[rule_idx] else F.lit(True)
        )
        return F.when(
            is_candidate & F.col("text").rlike(rules[rule_idx].pattern),
            _match_lengths(rules[rule_idx]),
        )

    rule_matches = texts.select(
        "doc_id", F.inline(F.array(*map(match_rule, range(len(rules)))))
    )
    return _compute_match_offsets(
        rule_matches.filter(F.col("kind").isNotNull()).distinct()
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each merged span of `find_secrets` matches in `text` with `mark`. Rows with a null id are dropped."""
    spans = checkpoint_result(merge_spans(find_secrets(docs, rules)))
    docs_with_spans = broadcast_or_salted_join(
        wrap_rows_in_struct(docs), spans, ["doc_id"]
    )
    retained_slices = slices_outside_spans(
        F.split(sanitized_text("row.text"), ""), F.col("spans")
    )
    redacted = F.array_join(
        F.transform(retained_slices, lambda characters: F.array_join(characters, "")),
        mark,
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted)
    return docs_with_spans.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def candidate_bits(index: DataFrame, queries: Sequence[list[list[str]]]) -> DataFrame:
    """Return `bits_by_rule` per `block`, mapping each trigram query's index to a bitmap of matching documents."""
    terms = [
        (trigram.encode(), rule_idx, clause_idx, len(clause))
        for rule_idx, query in enumerate(queries)
        for clause_idx, clause in enumerate(query)
        for trigram in clause
    ]
    # Safe to broadcast: the terms depend only on the rules, with at most 64 clauses per rule.
    terms_df = F.broadcast(
        create_local_df(
            index.sparkSession,
            terms,
            "trigram binary, rule int, clause int, n_terms int",
        )
    )
    return (
        index.filter(
            F.col("trigram")
            .cast("string")
            .isin(sorted({term[0].decode() for term in terms}))
        )
        .join(terms_df, "trigram")
        .groupBy("block", "rule", "clause", "n_terms")
        .agg(F.bit_and("bits").alias("bits"), F.count("*").alias("n_found"))
        .filter("n_found = n_terms AND bits != 0")
        .groupBy("block", "rule")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "bits"))).alias(
                "bits_by_rule"
            )
        )
    )


def _doc_block_id() -> Column:
    return F.shiftright("doc_id", 6)


def _doc_bit_mask() -> Column:
    return F.expr("shiftleft(1L, CAST(doc_id & 63 AS INT))")


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of a rule's matches and their preceding gaps, and whether each match meets `min_length`."""

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group), F.length
        )

    return F.struct(
        F.lit(rule.kind).alias("kind"),
        F.transform(F.split("text", rule.pattern), F.length).alias("gap"),
        group_lengths(0).alias("length"),
        F.transform(
            group_lengths(rule.group), lambda length: length >= rule.min_length
        ).alias("counts"),
    )


def _compute_match_offsets(rule_matches: DataFrame) -> DataFrame:
    """Compute offsets from a running total of gap and match lengths, as Spark's regex extraction returns none."""
    scan_id = F.xxhash64("gap", "length", "counts").alias("scan")
    matches = rule_matches.select(
        "doc_id", "kind", scan_id, F.posexplode(F.arrays_zip("gap", "length", "counts"))
    )
    window_spec = Window.partitionBy("doc_id", "kind", "scan").orderBy("pos")
    end = F.sum(F.col("col.gap") + F.col("col.length")).over(window_spec)
    return (
        matches.withColumn("end", end)
        .filter("col.counts")
        .select(
            "doc_id", "kind", (F.col("end") - F.col("col.length")).alias("start"), "end"
        )
    )
