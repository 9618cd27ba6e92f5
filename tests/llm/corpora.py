"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from gridheat.sources.tables import create_local_df

# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = "start end spans size label count row block chunk task shard bucket key word ids score n_words _salt".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "!!!", "x", "é ü 日本語 😀", "nul\0byte"]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, vocab_size: int = 5000
) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), vocab_size
        ).split()
    return " ".join(words)


def make_corpus(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign random IDs, including negative and very large ones, to the given texts and `EDGE_CASE_TEXTS`."""
    rng = random.Random(seed)
    ids = [
        -(2**62),
        2**62,
        *rng.sample(
            range(-50, 50 * len(texts) + 50), len(texts) + len(EDGE_CASE_TEXTS) - 2
        ),
    ]
    rng.shuffle(ids)
    return dict(zip(ids, [*texts, *EDGE_CASE_TEXTS], strict=True))


def make_docs_df(spark, texts: dict[int, str | None]):
    return create_local_df(spark, texts.items(), "doc_id bigint, text string")


def make_edge_case_df(spark, texts: dict[int, str | None]):
    """Build a documents DataFrame with a duplicate first row, a null-ID copy of it, and conflicting column names."""
    first_row = next(iter(texts.items()))
    df = create_local_df(
        spark,
        [*texts.items(), first_row, (None, first_row[1])],
        "doc_id bigint, text string",
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other"))
    ).repartition(3)


def with_first_row_duplicated(expected: dict[int, tuple]) -> list[tuple]:
    """Return the sorted expected rows, duplicating the first document's row to match `make_edge_case_df`."""
    rows = [(doc_id, *values) for doc_id, values in expected.items()]
    return sorted([*rows, rows[0]])


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
