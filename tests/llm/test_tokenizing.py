"""Tests for tokenization, using synthetic text of edge-case letters, marks and whitespace."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cellweave.llm.queries import get_word_tokenizer_path
from cellweave.llm.tokenizing import TextEncoder

BASIC_FRAGMENTS = [*"abeTHéßΣ語", " ", " ", ". ", "!! ", "\n"]
# Includes letters that normalize to multiple pre-tokens and whitespace that yields no token IDs.
EDGE_CASE_FRAGMENTS = [*"İक़́  \x007'-😀", "'s", "<|endoftext|>", "</w>"]


@pytest.fixture
def definition(tokenizer_dir):
    return Path(get_word_tokenizer_path(tokenizer_dir)).read_text(encoding="utf-8")


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_batched_word_encoding_matches_full_text_encoding(definition):
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(0)
    fragment_pools = [
        BASIC_FRAGMENTS,
        BASIC_FRAGMENTS * 30 + EDGE_CASE_FRAGMENTS,
        BASIC_FRAGMENTS + EDGE_CASE_FRAGMENTS,
        EDGE_CASE_FRAGMENTS,
    ]
    batches = [
        ["".join(rng.choices(fragments, k=300)) for _ in range(100)]
        for fragments in fragment_pools
    ]
    for texts in [[""], ["İa"], *batches, batches[0]]:
        expected_encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode_texts(encoder, texts) == [
            encoding.ids for encoding in expected_encodings
        ]


def test_invalid_utf8_is_decoded_as_replacement_characters(definition):
    encoder = TextEncoder(definition)
    assert encode_texts(encoder, [b"one tw\xffo \xc3"]) == encode_texts(
        encoder, ["one tw�o �"]
    )
