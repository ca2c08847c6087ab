import re
import sys

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventlens.llm.arrays import text_batches, rebatch_by_group
from eventlens.llm.vocabulary import byte_alphabet
from eventlens.llm.words import (
    pretokenize_bpe,
    count_words,
    split_lowercase_words,
    collapse_whitespace,
)

PIECES = [
    *"'strevmld AZ19.\t\n\r\v\f\x1c\x85\xa0\u2003é日²🙂\u0301",
    "'ll",
    "'re",
    "  ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=5
)


def pretokenize_with_library(tokenizer, text: str) -> list[bytes]:
    codepoint_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_alphabet())
    }
    pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(text)
    return [
        pretoken.translate(codepoint_to_byte).encode("latin-1")
        for pretoken, _ in pretokens
    ]


@settings(max_examples=500)
@given(texts=TEXTS)
@example(texts=["it'", "s a ", "b", "", " ", "'l", "l"])
def test_pretokenize_bpe_matches_reference_tokenizer(library, texts):
    words = pretokenize_bpe(pa.array(["skipped", *texts])[1:], [])
    assert words.to_pylist() == [
        pretokenize_with_library(library, text) for text in texts
    ]


def test_character_classes_match_reference_across_assigned_unicode_planes(library):
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"a{chr(codepoint)}1" for codepoint in codepoints)
    assert pretokenize_bpe(
        pa.array([text]), []
    ).values.tolist() == pretokenize_with_library(library, text)


@settings(max_examples=300)
@given(texts=TEXTS)
def test_count_words_and_collapse_whitespace_match_regex(texts):
    array, texts = pa.array([*texts, None], pa.string()), [*texts, ""]
    assert count_words(array).tolist() == [
        len(re.findall("[^ \t-\r]+", text)) for text in texts
    ]
    collapsed = [re.sub("[ \t-\r]+", " ", text).encode() for text in texts]
    assert collapse_whitespace(array).to_pylist() == collapsed


def test_lowercase_words_do_not_cross_text_boundaries():
    words = split_lowercase_words(pa.array(["Ünd-SO 2x", "weiter…", "", "—"]))
    assert words.to_pylist() == [["ünd", "so", "2x"], ["weiter"], [], []]


def test_batches_split_at_text_boundaries():
    batch = pa.record_batch({"text": ["aa", "b", "c" * 9, None, "d"]})
    assert [len(chunk) for chunk in text_batches([batch, batch[:0]], n_bytes=4)] == [
        3,
        2,
    ]


def test_groups_are_not_split_across_batches():
    batch_keys = ([1, 2], [], [2], [2, 3])
    batches = [pa.record_batch({"key": pa.array(keys, "int64")}) for keys in batch_keys]
    assert [batch["key"].tolist() for batch in rebatch_by_group(batches, "key")] == [
        [1],
        [2] * 3,
        [3],
    ]
