"""Encode texts to token ids and decode them using a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from sluiceway.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    rebatch_by_size,
    to_flat_bytes,
    counts_to_offsets,
    split_words,
)
from sluiceway.llm.frames import select_texts
from sluiceway.llm.merges import WORD_END, MergeTable

# Larger than the default batch size, because each distinct word is encoded only once per batch.
_ENCODE_BATCH_BYTES = 4 << 20
# This byte never occurs in valid UTF-8, so it distinguishes added tokens from ordinary words.
_ADDED_TOKEN_MARKER = b"\xff"

# Config that identifies tokenizers which lowercase the text and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZER_CONFIGS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Already-normalised Latin characters whose category and case are stable across Unicode versions.
_PLAIN_TEXT_PATTERN = re.compile("[!-~¡-įı-ſ]*")


class Codec:
    """BPE tokenizer loaded from ``tokenizer.json``. Output matches the ``tokenizers`` library.

    Outside the plain-text fast path, normalisation and pre-tokenization are delegated to that
    library so that its Unicode tables apply. BPE merges are applied here. The file's truncation,
    padding and post-processing settings are ignored.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        hf_tokenizer = Tokenizer.from_str(config_json)
        self.normalizer = hf_tokenizer.normalizer
        self.splitter = hf_tokenizer.pre_tokenizer
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = config["pre_tokenizer"].get("pretokenizers")
        self.drops_spaces = (normalizers, pre_tokenizers) == (
            _WORD_NORMALIZER_CONFIGS,
            _WORD_PRE_TOKENIZERS,
        )
        self.word_pattern = regex.compile(_WORD_PATTERN)
        self.byte_of = _build_byte_decoder()

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self.table = self._merge_table(config["model"], added_tokens)

        self.restores_bytes = config["decoder"] is not None
        to_bytes = self._raw if self.restores_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self.names = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def _raw(self, token: str) -> bytes:
        return token.translate(self.byte_of).encode("latin-1")

    def _merge_table(self, model: dict, added_tokens: dict[str, int]) -> MergeTable:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        token_symbols = {
            vocab[chr(code_point) + ending]: [byte + WORD_END * bool(ending)]
            for code_point, byte in self.byte_of.items()
            for ending in {"", suffix}
            if chr(code_point) + ending in vocab
        }
        for left, right, merged in merges:
            token_symbols[merged] = token_symbols.get(left, []) + token_symbols.get(
                right, []
            )
        for token, token_id in added_tokens.items():
            *head, last = _ADDED_TOKEN_MARKER + token.encode()
            token_symbols[token_id] = [*head, last + WORD_END * bool(suffix)]
        return MergeTable(token_symbols, merges, bool(suffix))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        Each distinct fragment is pre-tokenized once, and each distinct word is encoded once.
        """
        if self.drops_spaces:
            fragments = split_words(texts)
        else:
            fragments = TokenizedTexts(
                np.arange(len(texts)), np.arange(len(texts) + 1), texts
            )
        distinct_fragments = fragments.vocabulary.to_numpy(zero_copy_only=False)
        fragment_words = pa.array(
            map(self._words, distinct_fragments), pa.list_(pa.binary())
        )
        words = fragment_words.flatten().dictionary_encode()
        ids = to_list_array(*self.table.encode(*to_flat_bytes(words.dictionary)))
        ids = _concat_lists(ids.take(words.indices), fragment_words.offsets.to_numpy())
        return _concat_lists(ids.take(fragments.codes), fragments.offsets)

    def _words(self, fragment: str) -> list[str] | list[bytes]:
        parts = self.added_pattern.split(fragment)
        if (
            self.drops_spaces
            and len(parts) == 1
            and _PLAIN_TEXT_PATTERN.fullmatch(fragment)
        ):
            return self.word_pattern.findall(fragment.lower())
        words = []
        for position, part in enumerate(parts):
            if position % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                words += [
                    self._raw(word)
                    for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return words

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids.

        If the tokenizer has no decoder, the token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.names)))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        if not self.restores_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(docs: DataFrame, tokenizer: Codec, round_trip: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus ``decoded`` text if ``round_trip``.

    Special tokens are not added, but any that appear literally in a text map to their own id. Rows
    are encoded independently and without truncation, so null or duplicate ``doc_id`` values and
    duplicate rows pass through. Null text is treated as empty and produces no tokens. Other columns
    are ignored, and empty input returns no rows.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", limit=_ENCODE_BATCH_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": tokenizer.encode(batch["text"]),
            }
            if round_trip:
                columns["decoded"] = tokenizer.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer: Codec) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` text, treating null ``ids`` as empty."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", tokenizer.decode(batch["ids"])
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded string")


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _build_byte_decoder() -> dict[int, int]:
    """Map the code points used in byte-level tokens to the bytes they represent.

    Printable bytes other than space represent themselves; the rest use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    whitespace_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "dropout, subword prefixes or ignored merges": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "tokens that are not bytes": '"ByteLevel"'
        not in json.dumps(config["pre_tokenizer"]),
        "its decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens that depend on white space or normalisation": any(
            any(map(token.get, whitespace_options))
            or re.search(r"\s", token["content"])
            or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"This vocabulary is not supported because of {' and '.join(reasons)}"
        )
