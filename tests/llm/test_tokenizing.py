import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from limnotrend.llm import tokenizing
from limnotrend.llm.ragged import split_words
from limnotrend.llm.tokenizing import WordTokenCache, vocabulary_path
from tests.llm.support import generate_text

PARTS = [
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "Bc",
    "7",
    "é",
    "́",
    " ",
    " ",
    "\x1c",
    "Σ",
    "漢",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*PARTS, "<|endoftext|>"]) | st.text(max_size=2)).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, WordTokenCache(tokenizer)


def assert_same_ids(tokenizer, cache, texts):
    token_ids, offsets = cache.encode(pa.array([text.encode() for text in texts]))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_word_cache_matches_full_text_tokenization(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_full_cache_evicts_words_and_stays_correct(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 50)
    tokenizer, cache = encoders
    for seed in range(8):
        assert_same_ids(tokenizer, cache, [generate_text(seed, 100)])
        assert 50 < len(cache._words) <= 150


def test_context_dependent_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        tokenizer, WordTokenCache(tokenizer), ["One, two.\nThree", "", "four."]
    )


@given(texts=TEXTS)
def test_split_words_matches_python_bytes_split(texts):
    encoded = [text.encode() for text in texts]
    words, word_indices, word_counts = split_words(pa.array([b"skipped", *encoded])[1:])
    assert words.take(word_indices).to_pylist() == [
        word for text in encoded for word in text.lower().split()
    ]
    assert word_counts.tolist() == [len(text.split()) for text in encoded]


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")
