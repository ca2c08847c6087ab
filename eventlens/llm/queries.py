"""Queries that run each corpus operator with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    mixing,
    quality,
    simhash,
    toxicity,
    warc,
)
from eventlens.llm.alignment import align_tokenizers
from eventlens.llm.lattice import LatticeHash
from eventlens.llm.license_templates import common_templates
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.selection import repeat_rows
from eventlens.llm.tables import read_table
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.url_filter import Rule, classify_urls
from eventlens.llm.vocabulary import Vocabulary, tokenizer_path
from eventlens.llm.word_alignment import WordAligner
from eventlens.operators.skew import salted_join
from eventlens.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files, then read back and checksum each document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path(TOKENIZER), end_id=0)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, returning checksums of the token ids and decoded text."""
    return encode_bpe_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page's URL path ends in the id of the document extracted from it. The page counts as bad if
    that document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract("url", r"://[^?#]*/([0-9]+)(\.html|/)?([?#]|\z)", 1)
    page_docs = pages.select(
        "page_id", "url", url_doc_id.try_cast("bigint").alias("doc_id")
    )
    is_bad = F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias(
        "is_bad"
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    return classify_urls(
        pages, salted_join(page_docs, labels, ["doc_id"], "page_id"), URL_RULES
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.near_duplicates(
        vectors, LatticeHash(min_cosine=0.98), within="label"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, with a maximum Hamming distance of 4."""
    members = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return members.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = build_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return repeat_rows(plan, "n_rows").select(
        "row_key.doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the terms and labelled neighbours that explain it."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.scores(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_in_fold(2, n_folds=4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", " ").alias("terms"),
        F.to_json("neighbours").alias("neighbours"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicates, and read back their metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(warc.read_index(spark, archive_dir), archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among those that differ only in whitespace."""
    docs = read_table(spark, data_dir, "documents")
    members = exact_dedup.find_exact_duplicates(
        docs, new_scratch_path(spark, "hash-index")
    )
    return members.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, comma-separated, with match locations."""
    detections = scan_licenses(
        read_table(spark, data_dir, "documents"), common_templates(spark)
    )
    return detections.select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.to_json("matches").alias("matches"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out 20% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _is_in_fold(0, n_folds=5)
    return quality.scores(
        docs, quality.train(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens."""
    aligner = WordAligner(tokenizer_path(TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    return align_tokenizers(read_table(spark, data_dir, "documents"), aligner).documents


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~_is_in_fold(2, n_folds=4)))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a training mix that targets 150% of the corpus word count.

    Source weights cycle through 3, 1, 2, and each document appears at most twice.
    """
    sizes = mixing.document_sizes(docs)
    weights = mixing.cyclic_weights(sizes, (3, 1, 2))
    return mixing.plan_mix(
        sizes, mixing.source_targets(sizes, weights, share=1.5, max_copies=2)
    )


def encode_bpe_with_checksums(docs: DataFrame) -> DataFrame:
    """Return each row's packed ``ids``, token count, and SHA-256 of the ids and decoded text."""
    vocabulary = Vocabulary(tokenizer_path(TOKENIZER))
    lexicon = bpe.compile_lexicon(
        docs, vocabulary, new_scratch_path(docs.sparkSession, "lexicon")
    )
    return bpe.encode(docs, vocabulary, lexicon, packed=True, with_decoded=True).select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _n_tokens() -> Column:
    return (F.length("ids") / 4).cast("bigint").alias("n_tokens")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(fold))
