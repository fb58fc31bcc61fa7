"""Tokenization and the token store, tested against the ``tokenizers`` library and with exact round trips."""

import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cutsmith.llm import queries
from cutsmith.llm.perfect_hash import PerfectHash
from cutsmith.llm.token_store import TokenStore, write_token_store
from cutsmith.llm.tokens import Encoder, vocabulary_file
from tests.llm.support import documents, make_prose, read_column_pairs
from tests.support import collect_sorted_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'aZé7Σ漢😀\x00\x1c\x85\xa0́ 　",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
    "a" * 20,
]


def reference_token_ids(vocab_name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(vocab_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, vocabulary_file(name))
    tokenizer = Tokenizer.from_file(vocabulary_file(name))

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    text = "One, two.\nThree"
    assert encode_texts(Encoder(spark, str(tmp_path / "prefixed.json")), [text]) == [
        [*tokenizer.encode(text).ids, 0]
    ]


def test_multi_word_added_token_is_not_split(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_BPE))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "added.json"))
    text = "She left New York."
    assert encode_texts(Encoder(spark, str(tmp_path / "added.json")), [text]) == [
        [*tokenizer.encode(text).ids, 0]
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * np.uint64(3)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert 8 * len(serialized) <= 4 * n_keys + 1024


def test_stored_tokens_match_reference_tokenizer(spark, data_dir):
    doc_ids, texts = zip(*sorted(read_column_pairs(data_dir)))
    token_ids = reference_token_ids(BYTE_BPE, texts)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, data_dir)) == list(expected)


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_shards_and_index_partitions(
    spark, tmp_path, end_id, id_type
):
    rows = [
        (-(2**63), "first"),
        (-1, None),
        (0, ""),
        (5, make_prose(60_000, 1)),
        (6, "twice"),
        (2**63 - 1, "é 😀"),
    ]
    docs_df = documents(
        spark, *reversed(rows), (6, "twice"), (6, "less"), (None, "lost")
    )
    store_dir = str(tmp_path / "a b%20")
    encoder = Encoder(spark, vocabulary_file(BYTE_BPE), end_id)
    write_token_store(docs_df, encoder, store_dir, shard_tokens=3, keys_per_part=1)
    store = TokenStore.open(spark, store_dir)
    expected = [
        [*ids[:-1], end_id]
        for ids in reference_token_ids(BYTE_BPE, dict(rows).values())
    ]

    shards = sorted(
        Path(store_dir, "shards").iterdir(), key=lambda path: int(path.stem)
    )
    payloads = [np.fromfile(path, id_type) for path in shards]
    assert len(shards) > 1 and np.concatenate(payloads).tolist() == list(
        chain(*expected)
    )
    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == expected
    assert all(store.get(doc_id) is None for doc_id in range(7, 300))
    fetched = collect_sorted_rows(
        store.read(documents(spark, (6, ""), (6, ""), (7, ""), (None, "")))
    )
    assert fetched == [
        (
            6,
            sum(map(len, expected[:4])),
            len(expected[4]),
            np.array(expected[4], "<u4").tobytes(),
        )
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, encoder, store_dir)


def test_incomplete_store_fails_to_open_and_empty_store_returns_no_results(
    spark, folder
):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, folder)
    store = write_token_store(
        documents(spark), Encoder(spark, vocabulary_file(BYTE_BPE)), folder
    )
    assert store.get(0) is None and store.read(documents(spark, "any")).collect() == []
