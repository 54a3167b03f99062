"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar (+1/-1) vector. An n-gram is encoded as the element-wise
product of its letter vectors, each rotated by its position, and a text as the sum of its n-gram
vectors. A language prototype is the sum of its training text vectors. Each text is assigned the
language whose prototype has the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.corpus import normalize_text
from crewlens.llm.words import GOLDEN_GAMMA, SLICE_BYTES, code_points, mix64
from crewlens.llm.workers import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    to_python_strings,
    ship_package,
    sliced,
)
from crewlens.sources.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
NGRAMS_PER_MATMUL = 512

# The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions).
CHANCE_Z_SCORE = 4


@dataclass(frozen=True)
class Hypervectors:
    """Hypervector text encoder. Letter vectors are derived from code points rather than stored."""

    dimensions: int = 2048
    gram_size: int = 3

    def __post_init__(self):
        if self.dimensions % 64 or not 1 <= self.gram_size <= 3:
            raise ValueError(
                "Dimensions come in multiples of 64, and n-grams have 1 to 3 letters"
            )

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Encode each group of texts as one vector, which is zero if the group has no letters.

        Each n-gram is weighted by the rounded square root of its frequency in a text, so repeated
        n-grams do not dominate. Integer weights make the sums independent of order.
        """
        alphabet, ngrams, offsets = self._grams(texts)
        counts_per_text = [
            np.unique(ngrams[start:end], return_counts=True)
            for start, end in pairwise(offsets)
        ]
        rows = np.repeat(
            group_ids, [len(unique_ngrams) for unique_ngrams, _ in counts_per_text]
        )
        ngrams, counts = map(np.concatenate, zip(*counts_per_text, strict=True))
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        weights = np.zeros((group_ids.max() + 1, len(unique_ngrams)), np.float32)
        sqrt_counts = np.rint(np.sqrt(counts, dtype=np.float32)) * (ngrams >= 0)
        np.add.at(
            weights.ravel(),
            rows * len(unique_ngrams) + encoded.indices.to_numpy(),
            sqrt_counts,
        )

        rotated = self._rotated_letters(alphabet)
        negative_counts = np.zeros((len(weights), self.dimensions))
        for start in range(0, len(unique_ngrams), NGRAMS_PER_MATMUL):
            block = slice(start, start + NGRAMS_PER_MATMUL)
            letter_ids = np.unravel_index(
                unique_ngrams[block].clip(0), (len(alphabet),) * self.gram_size
            )
            # A set bit represents -1, so the element-wise product reduces to XOR.
            ngram_bits = np.bitwise_xor.reduce(
                [rotated[i][ids] for i, ids in enumerate(letter_ids)]
            )
            negative_counts += weights[:, block] @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
        return weights.sum(axis=1, dtype=np.float64)[:, None] - 2 * negative_counts

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the alphabet, the n-grams as base-`len(alphabet)` integers, and the text offsets.

        Letters are lowercased, runs of non-letters collapse to one space, and each text is padded
        with spaces. N-grams that cross a text boundary or consist of a single space are set to -1.
        """
        padded = [f" {text} " for text in to_python_strings(texts)]
        codes = code_points("".join(padded))
        char_offsets = lengths_to_offsets(list(map(len, padded)))
        unique_codes = np.flatnonzero(np.bincount(codes))
        normalized = [
            ord(c.lower()[0] if c.isalpha() else " ")
            for c in map(chr, unique_codes.tolist())
        ]
        alphabet, alphabet_ids = np.unique(normalized, return_inverse=True)
        code_to_id = np.zeros(unique_codes[-1] + 1, np.int64)
        code_to_id[unique_codes] = alphabet_ids

        letter_ids = code_to_id[codes]
        keep_mask = letter_ids > 0
        keep_mask[1:] |= letter_ids[:-1] > 0
        keep_mask[char_offsets[:-1]] = True
        keep_idx = np.flatnonzero(keep_mask)
        letter_ids = np.pad(letter_ids[keep_idx], (0, self.gram_size))
        offsets = np.searchsorted(keep_idx, char_offsets)
        ngrams = np.zeros(len(keep_idx), np.int64)
        for pos in range(self.gram_size):
            ngrams = ngrams * len(alphabet) + letter_ids[pos : pos + len(keep_idx)]
        ngrams[ngrams == 0] = -1
        for pos_from_end in range(1, self.gram_size):
            ngrams[np.maximum(offsets[1:] - pos_from_end, offsets[:-1])] = -1
        return alphabet, ngrams, offsets

    def _rotated_letters(self, alphabet: np.ndarray) -> list[np.ndarray]:
        """Return the bit-packed letter vectors, rotated for each n-gram position."""
        steps = np.arange(self.dimensions // 64, dtype=np.uint64) * GOLDEN_GAMMA
        hashes = mix64(mix64(alphabet.astype(np.uint64))[:, None] + steps).astype("<u8")
        bits = np.unpackbits(hashes.view(np.uint8), axis=1)
        return [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in range(self.gram_size)
        ]


@dataclass(frozen=True)
class LanguageProfiles:
    """L2-normalized prototype vectors, one row per language in alphabetical order."""

    encoding: Hypervectors
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, encoding: Hypervectors = Hypervectors()
    ) -> "LanguageProfiles":
        """Fit on the full `text` of every row with a non-null `lang`, including duplicate rows.

        Each task pre-aggregates its vectors, so skew in `lang` does not affect the shuffle.
        """

        def sum_by_language(batches: Batches) -> Iterator[Columns]:
            sums = defaultdict(int)
            for batch in _slice_batches(batches):
                labels = batch["lang"].dictionary_encode()
                vectors = encoding.bundle(
                    batch["text"], labels.indices.to_numpy().astype(np.int64)
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), vectors, strict=True
                ):
                    sums[language] += vector.astype(np.int64)
            yield {"lang": list(sums), "vector": list(sums.values())}

        labelled = docs.select(
            F.col("lang").cast("string").alias("lang"), normalize_text()
        ).dropna()
        dimension_sums = (
            map_batches(labelled, sum_by_language, "lang string, vector array<long>")
            .select("lang", F.posexplode("vector").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
        )
        with materialized(docs.sparkSession, dimension_sums) as materialized_sums:
            if materialized_sums.count() > MAX_LANGUAGES * encoding.dimensions:
                raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
            table = materialized_sums.toArrow().sort_by(
                [("lang", "ascending"), ("dimension", "ascending")]
            )
        sums = table["value"].to_numpy().astype(float).reshape(-1, encoding.dimensions)
        norms = np.linalg.norm(sums, axis=1)
        languages = pc.unique(table["lang"]).filter(norms > 0).to_pylist()
        return cls(encoding, languages, sums[norms > 0] / norms[norms > 0, None])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` (cosine similarity, 0 to 1) and `kept` per row.

        Predictions depend only on each row's full text, so null ids and duplicate rows need no
        special handling. Text that is null or has no letters is labelled `und` with score 0. Ties
        are broken alphabetically. `kept` is true if the score is significantly above chance. If no
        languages were fitted, all rows are labelled `und` and kept. Other columns are ignored, and
        empty input returns no rows.
        """
        predictions = docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("prediction")
        )
        return predictions.select("doc_id", "prediction.*")

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows `identify` marks as `kept`, preserving all columns, with no shuffle."""
        return docs.filter(self._prediction(docs.sparkSession)["kept"])

    def _prediction(self, spark: SparkSession) -> Column:
        ship_package(spark)
        profiles = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, kept boolean")
        def predict(texts: pa.Array) -> pa.Array:
            batches = _slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [profiles.value._nearest(batch["text"]) for batch in batches]
            )

        return predict(normalize_text())

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        vectors = self.encoding.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        # Score `und` so that it is only preferred for text without letters (all similarities zero).
        und_scores = np.where(norms > 0, -2, 0)
        similarities = np.hstack(
            [und_scores, vectors @ self.prototypes.T / norms.clip(1)]
        ).round(12)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            similarities.argmax(axis=1)
        )
        scores = similarities.max(axis=1).clip(0, 1)
        min_score = (
            CHANCE_Z_SCORE / self.encoding.dimensions**0.5 if self.languages else 0
        )
        columns = {"lang_pred": labels, "score": scores, "kept": scores >= min_score}
        return pa.record_batch(columns).to_struct_array()


def _slice_batches(batches: Batches, max_rows: int = 128) -> Iterator[pa.RecordBatch]:
    """Split by bytes and rows to bound the text-by-n-gram matrix, even with many short texts."""
    for batch in sliced(batches, SLICE_BYTES):
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )
