"""Byte-level BPE tokenization: transducer lookup for frequent words, BPE merges for the rest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import concat_lists, spans, text_batches
from eventlens.llm.storage import folder_uri
from eventlens.llm.tables import (
    doc_id,
    map_wide_rows,
    materialize,
    broadcast_model,
    valid_text,
)
from eventlens.llm.transducer import Transducer
from eventlens.llm.vocabulary import (
    MAX_COMMON_WORD_LENGTH,
    Vocabulary,
    pack_ids,
    unpack_ids,
)
from eventlens.llm.words import pretokenize_bpe

_BYTES_PER_SLICE = 1 << 21
_IDS_PER_SLICE = 1 << 20


def count_bpe_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each pretokenized ``word`` in ``text``, as bytes, with its corpus frequency ``n``."""
    special_tokens = list(vocabulary.special)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            counts = pretokenize_bpe(
                batch["text"], special_tokens
            ).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    partial_counts = map_wide_rows(
        docs.select(valid_text()), count_words, "word binary, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, n_words: int = 1 << 17
) -> str:
    """Save a transducer of the special tokens and the most frequent words, and return its URI.

    The lexicon is only a cache. For a given vocabulary, it yields the same token ids on any corpus.
    """
    is_cacheable = (F.col("n") > 1) & (F.length("word") <= MAX_COMMON_WORD_LENGTH)
    counts = materialize(
        count_bpe_words(docs, vocabulary).filter(is_cacheable), "word-counts"
    )

    # Prefilter by log2 frequency bin so that the top-k sort collects few rows from each task.
    freq_bin = F.floor(F.log2("n"))
    cumulative_count = 0
    for bin_id, bin_count in sorted(
        counts.groupBy(freq_bin).count().collect(), reverse=True
    ):
        cumulative_count += bin_count
        if cumulative_count >= n_words:
            counts = counts.filter(freq_bin >= bin_id)
            break
    top_words = (
        counts.orderBy(F.desc("n"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .combine_chunks()
    )

    lexicon = dict(zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist()))
    lexicon |= {token: [token_id] for token, token_id in vocabulary.special.items()}
    uri = f"{folder_uri(docs.sparkSession, folder)}/lexicon.arrow"
    Transducer.compile(lexicon).save(uri)
    return uri


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_uri: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text`` and return its ``doc_id`` and token ``ids``.

    The ids match the ``tokenizers`` library without added special tokens. They are returned as an
    array, or as little-endian 32-bit integers if ``packed``. Null or empty text yields no ids. A
    special token that appears literally in the text maps to its id. Duplicate rows and null
    document ids are preserved, text is never truncated, and empty input gives an empty result.

    ``with_decoded`` also adds the output of ``decode``, avoiding a second worker per task.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Transducer.open(lexicon_uri)
        for batch in text_batches(batches, _BYTES_PER_SLICE):
            ids = encode_texts(batch["text"], broadcast_vocab.value, lexicon)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pack_ids(ids) if packed else ids,
            }
            if with_decoded:
                columns["text"] = decode_ids(ids, broadcast_vocab.value)
            yield pa.record_batch(columns)

    schema = f"doc_id bigint, ids {'binary' if packed else 'array<int>'}"
    schema += ", text string" if with_decoded else ""
    return map_wide_rows(docs.select(doc_id(), valid_text()), encode_batches, schema)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Encode a batch of texts as token ids. Each distinct word is looked up or merged once."""
    words = pretokenize_bpe(texts, list(vocabulary.special))
    dict_array = words.values.dictionary_encode()
    is_known, known_ids = lexicon.look_up(dict_array.dictionary)
    ids = pa.concat_arrays(
        [known_ids, vocabulary.merge(dict_array.dictionary.filter(~is_known))]
    )
    positions = (
        np.where(is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known))
        - 1
    )
    return concat_lists(
        ids.take(positions[dict_array.indices.to_numpy()]), words.offsets.to_numpy()
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``doc_id``, ``ids`` and decoded ``text`` of each row. Ids may be packed.

    Special tokens are included in the text, unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Null ``ids`` decode to an empty string.
    """
    broadcast_vocab = broadcast_model(encoded.sparkSession, vocabulary)
    rows = encoded.select(doc_id(), "ids")
    ids_type = rows.dtypes[1][1]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = unpack_ids(batch["ids"]) if ids_type == "binary" else batch["ids"]
            for span in spans(ids.offsets.to_numpy(), _IDS_PER_SLICE):
                yield batch[span].append_column(
                    "text", decode_ids(ids[span], broadcast_vocab.value)
                )

    return map_wide_rows(
        rows, decode_batches, f"doc_id bigint, ids {ids_type}, text string"
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists to strings."""
    byte_strings = vocabulary.spell(ids).to_pylist()
    return pa.array(
        [data.decode(errors="replace") for data in byte_strings], pa.string()
    )
