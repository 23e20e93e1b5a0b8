"""Test token alignment against a byte-level reference built from the libraries' full-text tokenization."""

import hashlib
import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from celltally.llm.byte_pairs import read_ranks
from celltally.llm.memo import BatchCache
from celltally.llm.queries import ALIGNED_TOKENIZER_FILES, tokenizer_alignments
from celltally.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from celltally.llm.vocabulary import vocabulary_file
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    requires_vocabularies,
)

pytestmark = requires_vocabularies

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'aé漢🙂1",
    " ",
    "  ",
    "'s",
    "the",
    "<s>",
    "<0x41>",
    ";\r",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        " ",
        "  ",
        "a ",
        " a",
        "a" + " " * 40 + "b",
        "lost▁mark",
        "x" * 5000,
        "</s> <unk>",
    ),
    *(
        "".join(TextGenerator(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
        for seed in range(400)
    ),
    *(
        TextGenerator(seed % 5).prose(4, lang)
        for seed in range(8)
        for lang in ("aa", "bb", "cc")
    ),
]


@pytest.fixture(scope="module")
def files():
    return [
        vocabulary_file(name).removeprefix("file:") for name in ALIGNED_TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def pair(spark, files):
    return TokenizerPair.read(*files)


def compute_expected_alignments(texts, files):
    """Return each text's `METRIC_COLUMNS` values and groups, and the document count for each token ID pair."""
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True
    bytes_a = {
        rank: token
        for token, rank in read_ranks(vocabulary_file("byte_bpe_50k.tiktoken")).items()
    }
    pieces = map(tokenizer_b.id_to_piece, range(tokenizer_b.vocab_size()))
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    alignments = []
    for text in texts:
        tokens_a = [
            (token_id, bytes_a[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ]
        tokens_b = [
            (token_id, bytes_b[token_id]) for token_id in tokenizer_b.encode(text or "")
        ]
        groups, links = plain.align_token_lists(text, tokens_a, tokens_b)
        alignments.append(
            ((len(tokens_a), len(tokens_b)) if links else (0, 0), groups, links)
        )
    doc_counts = Counter(link for _, _, links in alignments for link in set(links))
    max_counts = {
        id_a: count for (id_a, _), count in reversed(doc_counts.most_common())
    }
    rows = []
    for token_counts, groups, links in alignments:
        n_best = sum(doc_counts[link] == max_counts[link[0]] for link in links)
        rows.append(
            (
                *token_counts,
                len(groups),
                len(links),
                n_best,
                sum(map(doc_counts.get, links)),
                ";".join(groups),
            )
        )
    return rows, doc_counts


@pytest.mark.parametrize(("hot_pairs", "id_bytes"), [(1, 2), (300, 4), (1 << 21, 2)])
def test_alignment_matches_reference_for_any_broadcast_size(
    spark, files, pair, hot_pairs, id_bytes
):
    pair, (expected_rows, expected_counts) = replace(
        pair, id_bytes=id_bytes
    ), compute_expected_alignments(TEXTS, files)
    aligned_df = align_tokens(documents(spark, TEXTS), pair)
    link_counts_df = count_links(aligned_df, pair)
    assert {
        (row.id_a, row.id_b): row.documents for row in link_counts_df.collect()
    } == expected_counts
    assert (
        collect_by_doc_id(
            score_links(aligned_df, link_counts_df, pair, hot_pairs),
            *METRIC_COLUMNS,
            "groups",
        )
        == expected_rows
    )
    assert (
        expected_rows[TEXTS.index("lost▁mark")]
        == expected_rows[TEXTS.index(None)]
        == (0, 0, 0, 0, 0, 0, "")
    )


def test_tokenizer_with_normalizer_encodes_full_texts(spark, files, tmp_path):
    lowercase_config = json.loads(Path(files[0]).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_config))
    files, texts = [str(tmp_path / "lowering.json"), files[1]], [
        "all in lower  case ",
        "Not so",
    ]
    actual = collect_by_doc_id(
        align_tokens(documents(spark, texts), TokenizerPair.read(*files)), "groups"
    )
    assert (
        actual == [row[-1] for row in compute_expected_alignments(texts, files)[0]]
        and actual[0]
        and not actual[1]
    )


def test_metrics_are_zero_when_no_document_has_tokens(spark, pair):
    aligned_df = align_tokens(documents(spark, [None, "", "▁"]), pair)
    assert (
        collect_by_doc_id(
            score_links(aligned_df, count_links(aligned_df, pair), pair),
            *METRIC_COLUMNS,
        )
        == [(0,) * 6] * 3
    )


def test_batch_cache_computes_each_key_once_until_full():
    computed_keys = []

    def double_keys(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array([2 * key for key in keys.to_pylist()], pa.int64())

    cache = BatchCache(double_keys, capacity=3 * 16)
    for keys in ([1, 2, 1], [], [2, 3, 4, 4], [4, 3, 1]):
        assert cache(pa.array(keys, pa.int64())).to_pylist() == [
            2 * key for key in keys
        ]
    assert computed_keys == [1, 2, 3, 4, 4]


def test_sample_corpus_metrics_and_digests_match_reference(spark, data_root, files):
    texts = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows, _ = compute_expected_alignments(texts, files)
    expected = [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in rows
    ]
    assert (
        collect_by_doc_id(
            tokenizer_alignments(spark, str(data_root / "sf0.001")),
            *METRIC_COLUMNS,
            "groups_sha256",
        )
        == expected
    )
