"""Test speculative BPE encoding against the tokenizers library and a naive merge loop."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluiceway.llm import queries
from sluiceway.llm.arrays import to_flat_bytes
from sluiceway.llm.bpe import Codec, decode, encode
from sluiceway.llm.merges import MergeTable
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_TEXTS = [
    "It's THEY'RE 'sam ''s 12.50€",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ẞ é ́ Å ǅ",
    "a\x1cb\x85c\xa0d e​f\x00g\x7f",
    " ".join(f"{chr(code)} a{chr(code)}1" for code in range(0x250)),
    "aaaaaaa " + "ab" * 300 + "!" * 333,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Codec(path), Tokenizer.from_file(path)


def round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=30, deadline=None, database=None)
@given(st.lists(st.text(), max_size=30))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    for batch in (texts, texts + EDGE_CASE_TEXTS):
        ids = tokenizer.encode(pa.array(batch, pa.string()))
        actual = zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())
        assert list(actual) == [round_trip(reference, text) for text in batch]


def test_decode_matches_reference_for_unknown_ids_and_invalid_utf8(both):
    tokenizer, reference = both
    id_lists = [[600, 10**6, 127, 700], [], [160, 160]]
    assert tokenizer.decode(pa.array(id_lists)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]
    assert tokenizer.decode(pa.array([None, [None, -1]])).to_pylist() == ["", ""]


@pytest.mark.parametrize("seed", range(10))
def test_merge_table_encoding_and_pair_compatibility_match_naive_bpe(seed):
    rng = random.Random(seed)
    vocab = {byte: bytes([byte]) for byte in range(256)}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices([97, 98, *range(256, len(vocab))], k=2)
        if (merged_bytes := vocab[left] + vocab[right]) not in vocab.values():
            merges.append((left, right, len(vocab)))
            vocab[len(vocab)] = merged_bytes
    merged_ids = {(left, right): merged_id for left, right, merged_id in merges}

    def naive_encode(word):
        tokens = list(word)
        while candidates := [
            (merged_ids[pair], i)
            for i, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merged_ids
        ]:
            merged_id, i = min(candidates)
            tokens[i : i + 2] = [merged_id]
        return tokens

    table = MergeTable(vocab, merges, marks_word_ends=False)
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 90))) for _ in range(100)]
    tokens, offsets = table.encode(*to_flat_bytes(pa.array(words)))
    assert [list(ids) for ids in np.split(tokens, offsets[1:-1])] == list(
        map(naive_encode, words)
    )

    reachable = [
        token
        for token in (97, 98, *merged_ids.values())
        if naive_encode(vocab[token]) == [token]
    ]
    pairs = np.array(list(itertools.product(reachable, reachable)))
    is_compatible = table.compatible(*pairs.T, np.full(len(pairs), table.never))
    assert list(is_compatible) == [
        naive_encode(vocab[a] + vocab[b]) == [a, b] for a, b in pairs
    ]


def test_rejects_unsupported_tokenizer_config(both, tmp_path):
    config = json.loads(both[1].to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Codec(tmp_path / "other.json")


def test_encodes_and_decodes_edge_case_rows(spark, both):
    tokenizer, reference = both
    rows = [
        *make_edge_case_rows("Hello, world"),
        (1, generate_text(20_000, 1).replace(" ", "") + generate_text(20_000, 2)),
    ]
    encoded_df = encode(make_documents_df(spark, rows), tokenizer, round_trip=True)
    expected = [(doc_id, *round_trip(reference, text)) for doc_id, text in rows]
    assert to_multiset(encoded_df) == to_multiset(expected)
    assert to_multiset(decode(encoded_df, tokenizer)) == to_multiset(
        row[::2] for row in expected
    )
    assert encode(make_documents_df(spark, []), tokenizer).isEmpty()


def test_token_report_digests_match_reference_tokenizer(spark, small_snapshot):
    reference = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    expected = []
    for row in queries.read_table(spark, small_snapshot, "documents").collect():
        ids, decoded = round_trip(reference, row.text)
        texts = " ".join(map(str, ids)), decoded
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(queries.token_report(spark, small_snapshot)) == to_multiset(
        expected
    )
