import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import bpe
from eventlens.llm.transducer import Transducer
from eventlens.llm.vocabulary import Vocabulary, tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, table

WORDS = st.text("abc", min_size=1, max_size=4).map(str.encode)
LEXICONS = st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3), max_size=12)


@settings(max_examples=200)
@given(lexicon=LEXICONS, others=st.lists(WORDS))
def test_transducer_accepts_exactly_its_lexicon(lexicon, others):
    words = [*lexicon, *others]
    is_known, ids = Transducer.compile(lexicon).look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_saved_transducer_is_memory_mapped_and_shares_suffixes(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"sort": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    uri = (tmp_path / "lexicon").as_uri()
    Transducer.compile(lexicon).save(uri)

    allocated_before = pa.total_allocated_bytes()
    transducer = Transducer.open(uri)
    assert pa.total_allocated_bytes() <= allocated_before
    # One arc per stem or suffix letter, one for the end of a word, and one for the empty word.
    assert len(transducer.arcs) == 12 + 5 + 2
    assert transducer.look_up(pa.array([b"sorted", b"sort"]))[1].to_pylist() == [[3, 9]]


@settings(max_examples=200)
@given(text=st.one_of(st.text(max_size=80), st.text("aaab0=\n é", max_size=200)))
def test_out_of_lexicon_encoding_matches_reference(vocabulary, library, text):
    ids = bpe.encode_texts(pa.array([text]), vocabulary, Transducer.compile({}))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]


def test_merge_matches_reference_near_and_above_length_threshold(vocabulary, library):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("etaoinshr", k=length)) for length in (47, 48, 49, 30_000)
    ]
    assert vocabulary.merge(pa.array(words, pa.binary())).to_pylist() == [
        library.encode(word, add_special_tokens=False).ids for word in words
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_encoding_matches_reference_and_round_trips(
    spark, tmp_path, vocabulary, library, rows
):
    docs = documents(spark, rows)
    lexicon = bpe.compile_lexicon(docs, vocabulary, str(tmp_path), n_words=50)
    decoded = bpe.decode(bpe.encode(docs, vocabulary, lexicon), vocabulary)
    expected = [
        (
            doc_id,
            tuple(library.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for doc_id, text in rows
    ]
    assert to_multiset(decoded, "doc_id", "ids", "text") == {
        row: expected.count(row) for row in expected
    }


def test_lexicon_contains_most_frequent_words(spark, tmp_path, vocabulary):
    docs = documents(
        spark, [(1, " red" * 5 + " blue" * 2), (2, " green" * 3 + " blue" * 2)]
    )
    lexicon = Transducer.open(
        bpe.compile_lexicon(docs, vocabulary, str(tmp_path), n_words=2)
    )
    is_known, _ = lexicon.look_up(pa.array([b" red", b" blue", b" green"]))
    assert is_known.tolist() == [True, True, False]


def test_decoding_invalid_ids_matches_reference(spark, vocabulary, library):
    # Deliberately corrupted: a truncated multi-byte character and an out-of-vocabulary id.
    ids = [*library.encode("a🙂").ids[:-1], 99_999, 50_256]
    encoded = table(spark, "doc_id int, ids array<int>", [(1, ids), (2, None)])
    decoded = bpe.decode(encoded, vocabulary)
    expected = library.decode(ids, skip_special_tokens=False)
    assert set(to_multiset(decoded, "doc_id", "text")) == {(1, expected), (2, "")}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="isn't a byte-level BPE"):
        Vocabulary(tokenizer_path("word_bpe_49k.json"))
