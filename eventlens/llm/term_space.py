"""TF-IDF vectors over the full vocabulary of labelled examples, with predictive stems upweighted.

Every word is a term, but the few words that make a long text toxic would barely affect its cosine
similarity. A prefix that correlates with the label (Yang and Pedersen, 1997) is therefore used as
a stem in place of its inflections, and its weight grows with the evidence. An extra catch-all term
matches every word. Without it, a text with one incidental match would have the same direction as a
text with many. Ordinary (non-stem) terms are scaled so that their combined norm is a fixed fraction
of the catch-all term.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    SparseRows,
    merge_counts,
    columns_to_numpy,
    hash_strings,
    tallied,
    text_batches,
)
from eventlens.llm.storage import folder_uri, read_batches
from eventlens.llm.tables import map_wide_rows, materialize, valid_text
from eventlens.llm.words import split_lowercase_words, pieces
from eventlens.session import new_scratch_path

# Ordinary words are weighted by IDF raised to this power, so a text's rare words dominate. This
# also lets a search defer the long posting lists of common words.
IDF_POWER = 4
ORDINARY_SHARE = 0.3

_STEM_LETTERS = range(4, 9)
_WORD_END = "$"

# Stem selection thresholds: minimum log-likelihood ratio and frequency in positive examples.
_MIN_EVIDENCE = 10.0
_MIN_POSITIVE_SHARE = 0.75
_MIN_POSITIVE_TEXTS = 2


@dataclass(frozen=True)
class Stems:
    """Word prefixes, or whole words ending in ``$``, with log-likelihood ratios in ``evidence``."""

    forms: pa.Array
    evidence: np.ndarray

    def terms_of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """For each chunk, yield every word's row index, its index into the terms, and the terms.

        A word maps to its longest matching stem, or to itself if none matches.
        """
        prefixes = pc.utf8_slice_codeunits(self.forms, 0, _STEM_LETTERS[0])
        for rows, word_ids, words in _dictionary_encode_words(texts):
            full_words = pc.binary_join_element_wise(words, "", _WORD_END)
            may_match = pc.is_in(
                pc.utf8_slice_codeunits(full_words, 0, _STEM_LETTERS[0]), prefixes
            )
            terms = full_words.filter(may_match)
            for form in _candidate_stems(words.filter(may_match)):
                terms = pc.if_else(pc.is_in(form, self.forms), form, terms)
            yield rows, word_ids, pc.replace_with_mask(full_words, may_match, terms)


@dataclass(frozen=True)
class TermSpace:
    """The examples' vocabulary, as a (``key``, ``weight``) table tasks read from ``folder``."""

    stems: Stems
    folder: str

    @property
    def n_terms(self) -> int:
        """The number of terms, including the catch-all term, which comes last."""
        return len(self.table[0]) + 1

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the term frequencies of each text."""
        keys = self.table[0]
        catch_all_id = self.n_terms - 1
        partial_counts = []
        for rows, word_ids, terms in self.stems.terms_of(texts) if len(keys) else ():
            chunk_keys, inverse = np.unique(hash_strings(terms), return_inverse=True)
            positions = np.searchsorted(keys[:-1], chunk_keys)
            term_ids = np.where(keys[positions] == chunk_keys, positions, -1)[inverse][
                word_ids
            ]
            partial_counts.append(tallied((rows << 32 | term_ids)[term_ids >= 0]))
            partial_counts.append(tallied(rows << 32 | catch_all_id))
        row_term_keys, counts = merge_counts(partial_counts)
        offsets = np.searchsorted(row_term_keys, np.arange(len(texts) + 1) << 32)
        return SparseRows(offsets, row_term_keys & 0xFFFFFFFF, counts)

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized vectors of sublinear TF, ``1 + log(count)``, times term weight."""
        (offsets, term_ids, counts), weights = self.counts(texts), self.table[1]
        values, row_bounds = 1 + np.log(counts), np.unique(offsets)

        def row_norms(mask: np.ndarray | bool) -> np.ndarray:
            squared_norms = np.add.reduceat(mask * values**2, row_bounds[:-1])
            return np.repeat(np.sqrt(squared_norms), np.diff(row_bounds))

        is_catch_all = term_ids == self.n_terms - 1
        is_ordinary = ~is_catch_all & ~np.isin(
            term_ids, np.fromiter(self.stem_names, int)
        )
        values[~is_catch_all] *= weights[term_ids[~is_catch_all]]
        values[is_ordinary] /= row_norms(is_ordinary)[is_ordinary]
        values[is_ordinary] *= ORDINARY_SHARE * row_norms(is_catch_all)[is_ordinary]
        values /= row_norms(True)
        return SparseRows(offsets, term_ids, values)

    @cached_property
    def stem_names(self) -> dict[int, str]:
        """A mapping from term id to stem."""
        term_ids = np.searchsorted(self.table[0], hash_strings(self.stems.forms))
        return dict(zip(term_ids.tolist(), self.stems.forms.to_pylist()))

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys and their weights. A term's id is its index in these arrays."""
        columns = ["key", "weight"]
        return merge_counts(
            columns_to_numpy(batch, *columns)
            for batch in read_batches(self.folder, columns)
        )


def fit_term_space(examples: DataFrame, docs: DataFrame) -> TermSpace:
    """Weight every term in ``examples`` by its inverse document frequency across ``docs``."""
    stems = select_predictive_stems(examples)

    def extract_term_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                tallied(hash_strings(terms))
                for *_, terms in stems.terms_of(batch["text"])
            ]
            yield pa.record_batch({"key": merge_counts(counts)[0]})

    keys_df = map_wide_rows(
        examples.select("text"), extract_term_keys, "key bigint"
    ).distinct()
    unweighted = _save_term_space(stems, keys_df.withColumn("weight", F.lit(1.0)))
    n_docs = docs.count()

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_keys, _ = unweighted.table
        scale = np.zeros(len(all_keys))
        scale[[*unweighted.stem_names]] = np.sqrt(
            stems.evidence / (stems.evidence + _MIN_EVIDENCE)
        )
        for batch in batches:
            term_ids, doc_freqs = columns_to_numpy(batch, "term_no", "n")
            idf = 1 + np.log((1 + n_docs) / (1 + doc_freqs))
            weights = np.where(
                scale[term_ids] > 0, idf * scale[term_ids], idf**IDF_POWER
            )
            yield pa.record_batch({"key": all_keys[term_ids], "weight": weights})

    freq_df = _document_frequencies(unweighted, docs)
    return _save_term_space(
        stems, freq_df.mapInArrow(compute_weights, "key bigint, weight double")
    )


def select_predictive_stems(examples: DataFrame) -> Stems:
    """Select stems that predict a positive ``label``, unless a shorter prefix scores as high.

    A stem is counted once per distinct matching word in a text. Multiple inflections therefore add
    evidence, while repeats of a single word, which mostly reflect the text's topic, do not.
    """
    n = F.col("n")
    n_positive = F.col("n_positive")
    is_total = F.col("form") == ""
    eligible = (n_positive >= _MIN_POSITIVE_SHARE * n) & (
        F.col("n_texts") >= _MIN_POSITIVE_TEXTS
    )
    counts_df = materialize(
        _count_candidate_stems(examples).filter(eligible | is_total), "stem-counts"
    )
    total = counts_df.filter(is_total).first()
    base_rate = (total.n_positive + 0.5) / (total.n + 1) if total else 0.5
    evidence = sum(
        F.zeroifnull(observed * F.log(observed / (n * rate)))
        for observed, rate in ((n_positive, base_rate), (n - n_positive, 1 - base_rate))
    )
    is_predictive = (
        (evidence >= _MIN_EVIDENCE) & (n_positive > base_rate * n) & ~is_total
    )
    stem_scores = dict(
        counts_df.filter(is_predictive).select("form", evidence).collect()
    )
    selected = sorted(
        form
        for form, score in stem_scores.items()
        if all(stem_scores.get(form[:length], 0) < score for length in range(len(form)))
    )
    return Stems(
        pa.array(selected, pa.string()),
        np.array([*map(stem_scores.get, selected)], float),
    )


def _save_term_space(stems: Stems, terms_df: DataFrame) -> TermSpace:
    folder = new_scratch_path(terms_df.sparkSession, "terms")
    terms_df.write.parquet(folder)
    return TermSpace(stems, folder_uri(terms_df.sparkSession, folder))


def _document_frequencies(space: TermSpace, docs: DataFrame) -> DataFrame:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(space.n_terms, np.int64)
        for batch in text_batches(batches):
            np.add.at(doc_freqs, space.counts(batch["text"]).features, 1)
        term_ids = np.flatnonzero(doc_freqs[:-1])
        yield pa.record_batch({"term_no": term_ids, "n": doc_freqs[term_ids]})

    counts_df = map_wide_rows(
        docs.select(valid_text()), count_documents, "term_no bigint, n bigint"
    )
    return counts_df.groupBy("term_no").agg(F.sum("n").alias("n"))


def _dictionary_encode_words(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    for first_row, chunk in pieces(texts):
        words = split_lowercase_words(chunk)
        encoded = words.values.dictionary_encode()
        rows = np.repeat(first_row + np.arange(len(chunk)), np.diff(words.offsets))
        yield rows, encoded.indices.to_numpy(), encoded.dictionary


def _candidate_stems(words: pa.Array) -> list[pa.Array]:
    """Return one prefix array per stem length (null for shorter words), then the whole words."""
    word_lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.if_else(
            word_lengths >= length, pc.utf8_slice_codeunits(words, 0, length), None
        )
        for length in _STEM_LETTERS
    ]
    return [*stems, pc.binary_join_element_wise(words, "", _WORD_END)]


def _count_candidate_stems(examples: DataFrame) -> DataFrame:
    """Count each form's total and positive occurrences, and the positive texts that contain it.

    The row with an empty form holds the total word counts.
    """
    columns = ["form", "n", "n_positive", "n_texts"]

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 20):
            words, labels = split_lowercase_words(batch["text"]), *columns_to_numpy(
                batch, "label"
            )
            encoded = words.values.dictionary_encode()
            n_words = np.diff(words.offsets)
            row_keys = np.repeat(np.arange(len(batch)) << 32, n_words)
            rows, word_ids = np.divmod(
                tallied(row_keys | encoded.indices.to_numpy())[0], 1 << 32
            )
            forms = pa.concat_arrays(
                _candidate_stems(encoded.dictionary)
            ).dictionary_encode()
            form_ids = (
                forms.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(_STEM_LETTERS) + 1, -1)
            )
            form_ids = form_ids[:, word_ids]
            row_form_keys, counts = tallied((rows << 32 | form_ids)[form_ids >= 0])
            rows, form_ids = np.divmod(row_form_keys, 1 << 32)
            sums = (
                np.bincount(form_ids, weights, len(forms.dictionary)).astype(np.int64)
                for weights in (counts, counts * labels[rows], labels[rows])
            )
            yield pa.record_batch([forms.dictionary, *sums], columns)
            yield pa.record_batch(
                [[""], [n_words.sum()], [n_words[labels].sum()], [0]], columns
            )

    schema = "form string, n bigint, n_positive bigint, n_texts bigint"
    return (
        map_wide_rows(examples, count_forms, schema)
        .groupBy("form")
        .sum()
        .toDF(*columns)
    )
