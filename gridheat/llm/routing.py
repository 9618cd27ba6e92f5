"""Scatter-gather lookup of every document's n-grams in a table too large to broadcast.

Documents are hash-partitioned into chunks. Each chunk requests each distinct key once, which avoids hot keys no
matter how many documents share them. Responses preserve request order, so they do not need to include the keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.llm.arrays import build_list_array
from gridheat.llm.staging import group_round_robin

RESPONSE_SCHEMA = "chunk int, bucket int, answers array<tinyint>"


def scatter_gather(
    docs: DataFrame,
    n_chunks: int,
    ask: Callable[[pa.RecordBatch], pa.RecordBatch],
    question_schema: str,
    answer: Callable[[DataFrame], DataFrame],
    conclude: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Build each chunk's packed requests with `ask`, then combine its documents and responses with `conclude`.

    Requests must be sorted by bucket and must not depend on document order. `answer` maps the requests from all
    chunks to response rows (see `build_responses`).
    """
    chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)).cast("int")
    chunks = group_round_robin(
        docs.select("doc_id", "text", chunk_id.alias("chunk")), n_chunks, "chunk"
    )

    def build_requests(texts: pa.Table) -> pa.Table:
        requests = ask(_to_record_batch(texts))
        return pa.table(requests).append_column(
            "chunk", pa.repeat(texts["chunk"][0], len(requests))
        )

    def apply_responses(texts: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        values = (
            chunk_responses.sort_by("bucket")["answers"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        return pa.table(conclude(_to_record_batch(texts), values))

    responses = answer(
        chunks.applyInArrow(build_requests, f"{question_schema}, chunk int")
    )
    return chunks.cogroup(group_round_robin(responses, n_chunks, "chunk")).applyInArrow(
        apply_responses, schema
    )


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build response rows with one int8 value per request, keyed by the requesting chunk and bucket."""
    value_lists = build_list_array(
        requests["n_records"].to_numpy(), values.astype(np.int8)
    )
    return requests.select(["chunk", "bucket"]).append_column("answers", value_lists)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())
