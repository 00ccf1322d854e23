import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtcast.llm import packing, queries, tokens
from courtcast.llm.tokens import Encoder
from tests.llm.corpus import random_text, make_partitioned_df, random_words
from tests.support import read_rows, collect_rows

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "J\u030c",
    *"'İΣßÉ\xa0\x1c",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_STRINGS, *"ab1.!<  \n"]) | st.text(max_size=3)
).map("".join)


def tokenizer_file(name=packing.DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_check_contiguous(pieces, sequence_length):
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous."""
    pieces = sorted(collect_rows(pieces), key=lambda p: (p["sequence_id"], p["offset"]))
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    return pieces


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_wordwise_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.is_wordwise
    ids, offsets = encoder.encode(pa.array(texts), 1)
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_with_eos(tokenizer, text) for text in texts]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_packing_round_trips_edge_case_rows(spark, many_partitions, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [
        None,
        "",
        " \n",
        " ".join(EDGE_CASE_STRINGS),
        random_text(0, 8_000),
        *[random_text(1, 30)] * 40,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    packed_df = packing.pack_documents(
        make_partitioned_df(spark, rows), 64, tokenizer_file=tokenizer_file(name)
    )
    pieces = sort_and_check_contiguous(packed_df, 64)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(actual[piece["doc_id"]]) % piece["doc_tokens"]
        actual[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += encode_with_eos(tokenizer, text)
    assert actual == expected
    sequences = collect_rows(
        packing.assemble_sequences(packed_df).orderBy("sequence_id")
    )
    assert b"".join(row["ids"] for row in sequences) == b"".join(
        p["ids"] for p in pieces
    )


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(0)
    topics = [random_words(rng, 25) for _ in range(8)]
    rows = [(i, " ".join(rng.choices(topics[i % 8], k=300))) for i in range(240)]
    ordered_ids = [
        p["doc_id"]
        for p in sort_and_check_contiguous(
            packing.pack_documents(make_partitioned_df(spark, rows)), 2048
        )
    ]
    assert (
        np.mean([a % 8 == b % 8 for a, b in pairwise(dict.fromkeys(ordered_ids))])
        > 0.75
    )


def test_checksums_match_tokenizer_on_sample_documents(spark, data_dir, tokenizer):
    tokens_by_doc = {
        r["doc_id"]: encode_with_eos(tokenizer, r["text"])
        for r in read_rows(data_dir, "documents")
    }
    pieces = sort_and_check_contiguous(queries.packed_pieces(spark, data_dir), 2048)
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(expected_tokens, "<u4").tobytes()
        )


def test_handles_empty_input(spark):
    assert packing.pack_documents(make_partitioned_df(spark, [])).count() == 0


def test_lru_cache_retains_recently_used_words_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "RECENT_BYTES", 400)
    cache_misses = []
    cache = tokens.LruWordCache(lambda word: cache_misses.append(word) or word.encode())
    for step in [*range(50), 0]:
        words = [f"rare{step}", "early" if step < 25 else "late", "", f"rare{step}"]
        assert cache(pa.array(words)).to_pylist() == [word.encode() for word in words]
    assert [cache_misses.count(word) for word in ("", "late", "rare0")] == [1, 1, 2]


def test_worker_reuses_encoder_across_tasks(tokenizer, encoder, monkeypatch):
    constructor_calls = []
    monkeypatch.setattr(
        packing,
        "Encoder",
        lambda definition: constructor_calls.append(definition) or encoder,
    )
    fake_broadcast = SimpleNamespace(value={"definition": ""})
    for text in ("first task", "second task"):
        batch = pa.record_batch({"doc_id": [1], "text": [text]})
        [result] = packing._tokenize(fake_broadcast, 1, [batch, batch])
        assert (
            result["doc_tokens"].to_pylist()
            == [len(encode_with_eos(tokenizer, text))] * 2
        )
    assert len(constructor_calls) == 1
