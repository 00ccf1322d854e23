"""Sequence packing that orders documents along a Hilbert curve to keep similar ones together.

Each document's token counts are reduced to a few dimensions with a hash-based signed random
projection. The vector is normalized and quantized to a grid cell, and the Hilbert curve orders the
cells so that consecutive ones are adjacent. Documents are concatenated in that order and split
every ``length`` tokens.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import (
    to_binary_array,
    coalesce_batches,
    split_batches,
    splitmix64_finalize,
)
from courtcast.llm.frames import settle, select_texts, with_prefix_sum
from courtcast.llm.tokens import Encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"
DIMENSIONS = 6
GRID_BITS = 10
# Bytes of text to encode per batch. Each distinct word is looked up only once per batch.
ENCODE_BYTES = 14 << 20

_TOKENIZED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint"
)


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack each ``text`` in full into sequences of ``length`` tokens; only the last may be shorter.

    Each document is encoded as its token ids followed by ``end_id``. The tokenizer defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR`` and is broadcast, so executors do not need the file.

    Returns one row per document piece in a sequence: ``doc_id``, ``start`` in the document,
    ``length``, ``ids`` as little-endian uint32 values, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and the document's ``curve_key``. Ties on the key are broken by ``doc_id``.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with null ids are
    packed too, since a data mixture may repeat documents on purpose. Long texts span as many
    sequences as needed, other columns are ignored, and empty input returns no rows.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")
    encoder = Encoder(definition)
    if length < 1 or not 0 <= end_id < encoder.n_ids:
        raise ValueError(
            f"cannot pack sequences of {length} tokens with the end id {end_id}"
        )
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    tokenized = select_texts(docs).mapInArrow(
        partial(_tokenize, shared, end_id), _TOKENIZED_SCHEMA
    )
    tokenized = settle(tokenized.withColumn("row", F.monotonically_increasing_id()))

    # Range-sort only keys and counts. Token ids are shuffled once, unsorted, to join the positions.
    sort_cols = ["curve_key", "doc_id", "doc_tokens", "row"]
    positions = with_prefix_sum(
        tokenized.select(*sort_cols), "position", F.col("doc_tokens"), sort_cols
    )
    positioned = tokenized.join(
        positions.select("row", "position").hint("shuffle_hash"), "row"
    )
    return positioned.mapInArrow(partial(_cut, length, encoder.id_type), _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each cell using Skilling's algorithm (2004).

    ``cells`` has one row per dimension, with coordinates below ``2 ** bits``.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = axis >> level & 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the key.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _build_projection(vocab_size: int) -> np.ndarray:
    """Build the signed projection matrix. Higher ids are rarer merges and get larger weights."""
    ids = np.arange(1, vocab_size + 1, dtype=np.uint64)
    sign_bits = (
        splitmix64_finalize(ids) >> np.arange(DIMENSIONS, dtype=np.uint64)[:, None] & 1
    )
    return (np.where(sign_bits, 1, -1) * np.sqrt(ids)).astype(np.int32)


def _get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast to reuse its word cache across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize(
    shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in coalesce_batches(split_batches(batches), ENCODE_BYTES):
        if encoder is None:
            encoder = _get_worker_encoder(shared)
            projection = _build_projection(encoder.n_ids)
        ids, offsets = encoder.encode(batch["text"], end_id)
        indices = ids.astype(np.intp)
        vectors = np.stack(
            [np.add.reduceat(axis[indices], offsets[:-1]) for axis in projection]
        )
        directions = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1)
        cells = np.rint((directions + 1) / 2 * (2**GRID_BITS - 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(cells, GRID_BITS),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _cut(
    length: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        position = batch["position"].to_numpy()
        n_tokens = batch["doc_tokens"].to_numpy()
        n_pieces = (position + n_tokens - 1) // length - position // length + 1
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        sequence_ids = (
            position[doc_idx] // length
            + np.arange(len(doc_idx))
            - np.searchsorted(doc_idx, doc_idx)
        )
        begin = np.maximum(position[doc_idx], sequence_ids * length)
        end = np.minimum(
            position[doc_idx] + n_tokens[doc_idx], (sequence_ids + 1) * length
        )
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": begin - position[doc_idx],
                "length": end - begin,
                "ids": to_binary_array(ids, np.append(0, np.cumsum(end - begin))),
                "doc_tokens": n_tokens[doc_idx],
                "sequence_id": sequence_ids,
                "offset": begin % length,
                "curve_key": batch["curve_key"].take(doc_idx),
            }
        )
