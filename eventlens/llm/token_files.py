"""Write and read a corpus as compressed files of token ids in document order.

``<folder>/ids`` holds the block files. ``<folder>/blocks`` is a Parquet index with each block's
address and the global offset (``start``) of its first token. A block contains whole documents and
can be decoded independently. Its little-endian layout is:

- the magic bytes ``TKB2``, the vocabulary size, the size of the document table, and the CRC-32 of
  the ids as 32-bit integers;
- the document table, an Arrow record batch of ``doc_id`` and ``n_tokens``;
- the range-coded ids;
- the CRC-32 of all preceding bytes.
"""

import codecs
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import range_coder
from eventlens.llm.arrays import (
    build_list_array,
    concat_lists,
    lengths_to_offsets,
    text_batches,
)
from eventlens.llm.storage import (
    ADDRESS_DDL,
    ADDRESS_TYPE,
    RecordAppender,
    RangeReader,
    folder_uri,
)
from eventlens.llm.tables import (
    doc_id,
    map_wide_rows,
    materialize,
    broadcast_model,
    valid_text,
    with_exclusive_prefix_sum,
)
from eventlens.llm.vocabulary import (
    MAX_COMMON_WORD_LENGTH,
    Vocabulary,
    byte_alphabet,
    pack_ids,
    unpack_ids,
)
from eventlens.llm.words import pretokenize_bpe
from eventlens.session import get_shuffle_partitions

_MAGIC = b"TKB2"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int32()})

_WORD_CACHE_SIZE = 1 << 19


class WordTokenizer:
    """Wraps a ``tokenizers`` model with a per-worker cache of each word's token ids."""

    def __init__(self, path: str):
        vocab = Vocabulary(path)
        self.vocabulary_size = len(vocab.tokens)
        self._special = list(vocab.special)
        self._alphabet = byte_alphabet()
        self._model = Tokenizer.from_file(path).model
        self._known = {
            token: struct.pack("<i", id_) for token, id_ in vocab.special.items()
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pretokenize_bpe(texts, self._special)
        encoded = words.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [self._known.get(word) or self._ask(word) for word in distinct], "binary"
        )
        return concat_lists(
            unpack_ids(packed.take(encoded.indices)), words.offsets.to_numpy()
        )

    def _ask(self, word: bytes) -> bytes:
        tokens = self._model.tokenize(
            codecs.charmap_decode(word, "strict", self._alphabet)[0]
        )
        packed = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if len(self._known) < _WORD_CACHE_SIZE and len(word) <= MAX_COMMON_WORD_LENGTH:
            self._known[word] = packed
        return packed


def pack_block(doc_ids: pa.Array, ids: pa.ListArray, vocabulary_size: int) -> bytes:
    flat_ids = ids.flatten().to_numpy()
    table = pa.record_batch(
        [doc_ids, ids.value_lengths()], schema=_DOCUMENT_SCHEMA
    ).serialize()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, vocabulary_size, len(table), _checksum(flat_ids)
    )
    body = b"".join([header, table, range_coder.encode(flat_ids, vocabulary_size)])
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Array, pa.ListArray]:
    """Decode a block into document ids and token ids. Raise ``ValueError`` if it is corrupt."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or struct.pack("<I", zlib.crc32(body)) != checksum:
        raise ValueError("a block of token ids is damaged")
    _, vocabulary_size, table_size, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    table_end = _HEADER_BYTES + table_size
    table = pa.ipc.read_record_batch(body[_HEADER_BYTES:table_end], _DOCUMENT_SCHEMA)
    offsets = lengths_to_offsets(table["n_tokens"].to_numpy())
    flat_ids = range_coder.decode(body[table_end:], int(offsets[-1]), vocabulary_size)
    if _checksum(flat_ids) != ids_checksum:
        raise ValueError("a block decodes to other ids than were written")
    return table["doc_id"], build_list_array(flat_ids, offsets)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 20,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort last, and rows with
    duplicate ids are all written, ordered by text hash. A block ends with the document that brings
    it to ``block_ids`` tokens, however long that document is. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    uri = folder_uri(spark, folder)
    tokenizer = WordTokenizer(tokenizer_file)
    vocabulary_size = max(tokenizer.vocabulary_size, end_id + 1)
    tokenizer_bc = broadcast_model(spark, tokenizer)

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = tokenizer_bc.value.encode(batch["text"])
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        ids = build_list_array(terminated_ids, offsets + np.arange(len(offsets)))
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _rebatch_into_blocks(map(tokenize, text_batches(batches)), block_ids)
        with closing(RecordAppender(f"{uri}/ids", ".ids")) as writer:
            for position, block in enumerate(
                blocks, TaskContext.get().partitionId() << 32
            ):
                address = writer.append(
                    pack_block(block["doc_id"], block["ids"], vocabulary_size)
                )
                entry = [
                    [position],
                    pa.array([address], ADDRESS_TYPE),
                    [len(block["ids"].values)],
                ]
                yield pa.record_batch(entry, ["position", "address", "n_ids"])

    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    schema = f"position bigint, address {ADDRESS_DDL}, n_ids bigint"
    index_df = materialize(
        map_wide_rows(sorted_df.select("doc_id", valid_text()), write_blocks, schema),
        "blocks",
    )
    index_df = with_exclusive_prefix_sum(
        index_df, [F.col("position")], F.col("n_ids"), "start"
    )
    index_df.select("start", "n_ids", "address").write.parquet(f"{folder}/blocks")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and ``ids``.

    The ids are returned as an array or, if ``packed``, as binary little-endian 32-bit integers.
    """
    uri = folder_uri(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RangeReader(f"{uri}/ids")) as reader:
            for block in chain.from_iterable(batch.to_pylist() for batch in batches):
                doc_ids, ids = unpack_block(reader.read(**block["address"]))
                starts = block["start"] + ids.offsets.to_numpy()[:-1].astype(np.int64)
                ids = pack_ids(ids) if packed else ids
                yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})

    index_df = spark.read.parquet(f"{folder}/blocks")
    partitioned_df = index_df.repartitionByRange(
        get_shuffle_partitions(index_df), "start"
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return map_wide_rows(
        partitioned_df.sortWithinPartitions("start"), read_blocks, schema
    )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining = [], block_ids
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(np.searchsorted(end_offsets, remaining) + 1, len(batch))
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - end_offsets[n_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], block_ids
    if buffer:
        yield pa.concat_batches(buffer)
