"""Test byte-level BPE and token files for parity with the public tokenizer libraries and lossless round trips."""

from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from celltally.llm import token_files
from celltally.llm.byte_pairs import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_byte_pairs,
    encode_byte_pairs,
    read_ranks,
)
from celltally.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from celltally.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from celltally.llm.token_files import read_token_files, write_token_files
from celltally.llm.vocabulary import vocabulary_file
from tests.helpers import session_settings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    requires_vocabularies,
)

pytestmark = requires_vocabularies


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_file(BYTE_RANKS_FILE))


def generate_edge_case_texts():
    generator = TextGenerator(6)
    random_texts = [
        "".join(generator.choices("ab'sld.,1 \n\t\x1f\x85\xa0 　é́字🙂^", k=60))
        for _ in range(300)
    ]
    long_words = [
        "a" * 5001,
        " " * 700 + "x",
        "=" * 999,
        "".join(generator.words(900)),
        "漢字" * 400,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        *(generator.prose(40, lang) for lang in ("aa", "bb", "cc")),
    ]


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    texts = generate_edge_case_texts()
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = collect_by_doc_id(
        decode_byte_pairs(encode_byte_pairs(documents(spark, texts), ranks), ranks),
        "ids",
        "decoded",
    )
    assert actual == [
        (reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", min_size=6, max_size=60),
)
@settings(deadline=None, database=None)
def test_join_matches_full_encoding_for_any_split_and_ranks(merges, text):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    expected = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary(text)
    encoder, data = TreeEncoder(ranks), text.encode()
    for split_index in range(1, len(data)):
        assert (
            list(
                encoder.join(
                    encoder.encode(data[:split_index]),
                    encoder.encode(data[split_index:]),
                )
            )
            == expected
        )


def test_decoding_rejects_unknown_token_id(spark, ranks):
    with pytest.raises(Exception, match="out of bounds"):
        decode_byte_pairs(spark.sql("SELECT array(1, 99999) AS ids"), ranks).collect()


ID_STREAMS = {
    "none": [],
    "one": [7],
    "constant": [3] * 9000,
    "extremes": [0, 2**32 - 1, 2**31] * 50,
    "all different": range(IDS_PER_BLOCK + 1),
    "skewed": np.random.default_rng(0).zipf(1.3, 2 * IDS_PER_BLOCK + 17) % 50_000,
}


@pytest.mark.parametrize("name", ID_STREAMS)
def test_blocks_round_trip_and_decode_independently(name):
    ids = np.array(ID_STREAMS[name], np.uint32)
    blocks = encode_blocks(ids)
    assert np.array_equal(decode_blocks(blocks), ids)
    assert np.array_equal(
        decode_blocks(blocks[1:2]), ids[IDS_PER_BLOCK : 2 * IDS_PER_BLOCK]
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_blocks(np.resize(ids, IDS_PER_BLOCK))[0]) / IDS_PER_BLOCK

    rng = np.random.default_rng(1)
    distinct_pair_ids = [
        symbol for a in range(8) for b in range(8, 16) for symbol in (a, b)
    ]
    assert 4 < bits_per_id(rng.integers(16, size=IDS_PER_BLOCK)) < 4.2
    assert bits_per_id(np.minimum(rng.geometric(0.5, IDS_PER_BLOCK), 16)) < 2.2
    assert bits_per_id(np.arange(16)) < 0.4
    assert bits_per_id(distinct_pair_ids) < 0.8


def test_decoding_detects_corrupt_block():
    # Flip one bit to simulate corruption.
    block = bytearray(encode_blocks(np.arange(500) % 37)[0])
    block[-9] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_blocks([bytes(block)])


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_files_match_reference_ids_in_document_order(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "FRAME_IDS", 1500)
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(vocabulary_file(name).removeprefix("file:"))
    docs_df = documents(spark, texts).repartition(3, "text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        frames_df = write_token_files(docs_df, str(tmp_path), vocabulary_file(name), 2)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    actual = collect_by_doc_id(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "ids"
    )
    assert actual == list(
        zip(accumulate(map(len, expected), initial=0), map(len, expected), expected)
    )
    assert frames_df.count() > len(list(tmp_path.glob("*.tokens"))) > 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary_file(name), 2)
