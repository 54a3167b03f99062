"""Score documents with a subword lattice model and a word-frequency baseline.

Subword pieces never cross word boundaries, so a document's marginal probability is the product of
its word probabilities and the end token probability. The corpus is therefore aggregated to word
counts, and the weights of the fixed vocabulary are fitted by expectation maximisation (EM).

Scoring broadcasts the frequent words and joins only the remaining words to the materialized
counts. This keeps the shuffle small and excludes the hot keys seen in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.corpus import select_id_and_text, normalize_text
from crewlens.llm.lattice import END, Lattice, Subwords
from crewlens.llm.workers import (
    MIB,
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    sliced,
    segment_sums,
)
from crewlens.sources.scratch import materialize

TEXT_SLICE_BYTES = 4 * MIB
WORD_SLICE_BYTES = MIB // 8
BYTES_PER_ENTRY = 24
SMOOTHING_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class LatticeModel:
    """Subword log probabilities and the word counts they were fitted to."""

    subwords: Broadcast
    log_probabilities: np.ndarray
    frequent_words: Broadcast
    rare_words: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_path: str,
        n_iterations: int = 2,
        prior_weight: float = 1000.0,
        broadcast_bytes: int = 12 * MIB,
    ) -> "LatticeModel":
        """Fit the model on the full text of `docs`, initialised from the vocabulary scores.

        These scores also act as a smoothing prior, adding `prior_weight` pseudocounts in total per
        iteration. With no iterations or no rows, the model equals the prior. `broadcast_bytes`
        limits the size of the frequent-word table and does not affect results.
        """
        sc = docs.sparkSession.sparkContext
        subwords = sc.broadcast(Subwords.load(vocabulary_path))
        word_counts = materialize(_count_words(docs))
        n_documents = docs.count()

        probabilities = subwords.value.prior
        for _ in range(n_iterations):
            piece_counts = _expected_piece_counts(
                word_counts, subwords, np.log(probabilities)
            )
            piece_counts[END] = n_documents
            piece_counts += prior_weight * subwords.value.prior
            probabilities = piece_counts / piece_counts.sum()
        log_probabilities = np.log(probabilities)

        # Bucket by log frequency to collect at most 500 rows, regardless of the number of words.
        bucket = F.floor(8 * F.log2("n"))
        size_bytes = F.sum(F.octet_length("word") + BYTES_PER_ENTRY)
        bucket_stats = sorted(
            word_counts.groupBy(bucket)
            .agg(size_bytes, F.sum("n"), F.count("*"))
            .collect()
        )[::-1]
        bucket_ids, bucket_bytes, token_counts, distinct_counts = (
            np.array(bucket_stats, np.int64).reshape(-1, 4).T
        )
        is_frequent = bucket.isin(
            bucket_ids[np.cumsum(bucket_bytes) <= broadcast_bytes].tolist()
        )
        frequent_words = _with_likelihood(
            word_counts.filter(is_frequent), subwords, log_probabilities
        )
        return cls(
            subwords,
            log_probabilities,
            sc.broadcast(frequent_words.toArrow().combine_chunks()),
            word_counts.filter(~is_frequent),
            n_documents,
            n_tokens=int(token_counts.sum()) + n_documents,
            n_distinct=int(distinct_counts.sum()) + (n_documents > 0),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

        Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token. `score`
        is the log10 marginal probability over all segmentations. `base_score` is the log10
        probability under word frequencies with additive smoothing of 0.1. `n_known` counts tokens
        seen in training.

        Null or empty text yields only the end token. Texts and words are never truncated, and
        unknown characters fall back to bytes. Rows with null ids and duplicate rows are scored
        independently. Other columns are ignored, and empty input returns no rows.
        """
        indexed_scores = self._score_with_frequent_words(docs).withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores = materialize(indexed_scores)
        rare_word_stats = (
            partial_scores.select("row", F.explode("other_words").alias("word"))
            .join(self.rare_words, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("n") / SMOOTHING_PSEUDOCOUNT)).alias(
                    "rare_gain"
                ),
            )
        )
        unknown_log_prob = math.log10(
            SMOOTHING_PSEUDOCOUNT
            / (self.n_tokens + SMOOTHING_PSEUDOCOUNT * (self.n_distinct + 1))
        )
        end_gain = math.log10(1 + self.n_documents / SMOOTHING_PSEUDOCOUNT)
        n_tokens = F.col("n_words") + 1
        n_known = (
            F.col("known") + F.zeroifnull("rare_known") + int(self.n_documents > 0)
        )
        gain = F.col("gain") + F.zeroifnull("rare_gain") + end_gain
        log_likelihood = F.col("likelihood") + float(self.log_probabilities[END])
        return partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (n_tokens * unknown_log_prob + gain).alias("base_score"),
            (log_likelihood / math.log(10)).alias("score"),
        )

    def _score_with_frequent_words(self, docs: DataFrame) -> DataFrame:
        """Compute the full lattice log-likelihood and the baseline `gain` from frequent words.

        `gain` is the increase in log10 probability over treating those words as unknown.
        """
        frequent_broadcast = self.frequent_words
        subwords = self.subwords
        log_probs = self.log_probabilities

        def score_batches(batches: Batches) -> Iterator[Columns]:
            frequent_words = frequent_broadcast.value
            # Append a sentinel so words missing from the lookup (index -1) map to zero.
            gain_lookup = np.append(
                np.log10(1 + frequent_words["n"].to_numpy() / SMOOTHING_PSEUDOCOUNT), 0
            )
            likelihood_lookup = np.append(frequent_words["likelihood"].to_numpy(), 0)
            for batch in sliced(batches, TEXT_SLICE_BYTES):
                words, offsets = _split_words(batch["text"])
                encoded = words.dictionary_encode()
                word_ids = encoded.indices.to_numpy()
                lookup_indices = (
                    pc.index_in(encoded.dictionary, frequent_words["word"])
                    .fill_null(-1)
                    .to_numpy()
                )
                log_likelihoods = likelihood_lookup[lookup_indices]
                unmatched_words = encoded.dictionary.filter(lookup_indices < 0)
                log_likelihoods[lookup_indices < 0] = _log_likelihoods(
                    unmatched_words, subwords.value, log_probs
                )
                is_unmatched = (lookup_indices < 0)[word_ids]
                n_unmatched = segment_sums(is_unmatched, offsets)
                yield {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "known": np.diff(offsets) - n_unmatched,
                    "gain": segment_sums(
                        gain_lookup[lookup_indices][word_ids], offsets
                    ),
                    "likelihood": segment_sums(log_likelihoods[word_ids], offsets),
                    "other_words": pa.LargeListArray.from_arrays(
                        lengths_to_offsets(n_unmatched), words.filter(is_unmatched)
                    ),
                }

        score_fields = "n_words long, known long, gain double, likelihood double"
        schema = f"doc_id long, {score_fields}, other_words array<string>"
        return map_batches(select_id_and_text(docs), score_batches, schema)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of lowercase words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_word), lengths_to_offsets(
        segment_sums(is_word, tokens.offsets.to_numpy())
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch_words(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, 4 * TEXT_SLICE_BYTES):
            words = [
                _split_words(chunk["text"])[0]
                for chunk in sliced([batch], TEXT_SLICE_BYTES)
            ]
            word_counts = pc.value_counts(pa.chunked_array(words))
            yield {
                "word": word_counts.field("values"),
                "n": word_counts.field("counts"),
            }

    partial_counts = map_batches(
        docs.select(normalize_text()), count_batch_words, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _log_likelihoods(
    words: pa.Array, subwords: Subwords, log_probs: np.ndarray
) -> np.ndarray:
    chunks = sliced([pa.record_batch({"word": words})], WORD_SLICE_BYTES, "word")
    lattices = (Lattice(chunk["word"], subwords, log_probs) for chunk in chunks)
    return np.concatenate([[], *(lattice.log_likelihoods for lattice in lattices)])


def _with_likelihood(
    word_counts: DataFrame, subwords: Broadcast, log_probs: np.ndarray
) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            log_likelihoods = _log_likelihoods(batch["word"], subwords.value, log_probs)
            yield {
                "word": batch["word"],
                "n": batch["n"],
                "likelihood": log_likelihoods,
            }

    return map_batches(
        word_counts, score_batches, "word string, n long, likelihood double"
    )


def _expected_piece_counts(
    word_counts: DataFrame, subwords: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step over all distinct words and return the expected count of each piece."""

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        piece_counts = np.zeros(len(log_probs))
        for batch in sliced(batches, WORD_SLICE_BYTES, "word"):
            lattice = Lattice(batch["word"], subwords.value, log_probs)
            piece_counts += lattice.expected_counts(batch["n"].to_numpy())
        yield {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts > 0],
        }

    partial_counts = map_batches(
        word_counts, compute_partial_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(log_probs))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts
