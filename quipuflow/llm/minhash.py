"""MinHash signatures of shingle sets, LSH banding, and pairwise comparison of the texts within a tile."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from quipuflow.llm.ragged import Ragged, to_struct_array
from quipuflow.llm.words import LOWER_CASE, Words, map_text_slices, shingles, text_udf

# A signature keeps the low 16 bits of each minimum (b-bit MinHash; Li and König, 2010).
_MINHASH_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts match if their `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    ASCII letters are lowercased. The number of bands is derived from `miss_chance`, the probability that two texts
    exactly at the threshold share no band. Signature verification has at most the same false negative rate, and
    both rates fall steeply as similarity increases. Every link is confirmed against the full shingle sets.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    band_rows: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within `miss_chance`."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values: the binomial quantile at `miss_chance`."""
        n, p = self.hashes, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(k for k, prob in enumerate(cdf) if prob > self.miss_chance)

    def _sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        return shingles(
            Words.of(texts, LOWER_CASE).fingerprints(), self.shingle_words
        ).distinct()

    def shingle_set(self, text: Column | str) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles."""

        def extract_shingles(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            return Ragged(sets.values.view(np.int64), sets.offsets).to_arrow()

        return text_udf(extract_shingles, "array<bigint>")(text)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of a text's `n_shingles`, a 128-bit `digest` of its shingle set, and its `signature`."""
        # Universal hash family a * x + b (mod 2**32) with odd a.
        factors, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.hashes), dtype=np.uint32
        )

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            nonempty_rows = np.flatnonzero(sets.sizes)
            starts = sets.offsets[nonempty_rows]
            keys = sets.values.astype(np.uint32)
            min_hashes = np.empty((self.hashes, len(nonempty_rows)), np.uint32)
            hashed = np.empty_like(keys)
            for factor, shift, min_hash_row in zip(factors | 1, shifts, min_hashes):
                np.add(np.multiply(keys, factor, out=hashed), shift, out=hashed)
                np.minimum.reduceat(hashed, starts, out=min_hash_row)
            signatures = np.zeros((len(sets), self.hashes), _MINHASH_DTYPE)
            signatures[nonempty_rows] = min_hashes.T
            digests = [
                hashlib.blake2b(sets[row], digest_size=16).digest()
                for row in range(len(sets))
            ]
            return to_struct_array(
                n_shingles=sets.sizes,
                digest=pa.array(digests, pa.binary()),
                signature=pa.array(
                    [signature.tobytes() for signature in signatures], pa.binary()
                ),
            )

        return text_udf(
            compute_sketches, "n_shingles bigint, digest binary, signature binary"
        )(text)

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Explode to one row per band, replacing `signature` with the band's LSH `bucket`."""
        band_bytes = self.band_rows * _MINHASH_DTYPE.itemsize
        banded_df = sketches.withColumn(
            "band", explode(sequence(lit(0), lit(self.bands - 1)))
        )
        bucket = expr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
        )
        return banded_df.withColumn("bucket", bucket).drop("band", "signature")

    def links(self, tiled_df: DataFrame) -> DataFrame:
        """Return edges between the `component`s of similar rows within each `tile`. Tile size must be bounded.

        Only a spanning forest is emitted, so there are fewer edges than rows, however many pairs are similar.
        """
        min_matches = self.least_agreement

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in _rebatch_by_tile(batches):
                component_ids = pc.unique(tiles["component"]).sort()
                components = pc.index_in(tiles["component"], component_ids).to_numpy()
                pairs = _verified_pairs(tiles, components, min_matches)
                roots = self._unite(pairs, components, self._sets(tiles["text"]))
                merged = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {
                        "a": component_ids.take(merged),
                        "b": component_ids.take(roots[merged]),
                    }
                )

        id_type = tiled_df.schema["component"].dataType.simpleString()
        partitioned_df = tiled_df.select(
            "tile", "component", "signature", "text"
        ).repartition("tile")
        return map_text_slices(
            partitioned_df.sortWithinPartitions("tile"),
            find_edges,
            f"a {id_type}, b {id_type}",
        )

    def _unite(
        self, pairs: np.ndarray, components: np.ndarray, sets: Ragged
    ) -> np.ndarray:
        """Merge the components of similar row `pairs` with union-find and return each component's root.

        Full shingle sets are compared only for pairs that are not yet connected.
        """
        parents = list(range(components.max() + 1))

        def find_root(component: int) -> int:
            while parents[component] != component:
                parents[component] = parents[parents[component]]
                component = parents[component]
            return component

        for (left_row, right_row), (left, right) in zip(
            pairs.tolist(), components[pairs].tolist()
        ):
            left, right = find_root(left), find_root(right)
            if left != right and self._are_similar(sets[left_row], sets[right_row]):
                parents[max(left, right)] = min(left, right)
        return np.array([find_root(component) for component in range(len(parents))])

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        if not len(right):
            return False
        n_shared = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return (
            n_shared * self.threshold.denominator
            >= (len(left) + len(right) - n_shared) * self.threshold.numerator
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `tile` into small tables without splitting a tile across tables."""
    buffered = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (
            buffered and buffered[0]["tile"][0].as_py() != tile_ids[-1]
        ):
            yield pa.Table.from_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _verified_pairs(
    tiles: pa.Table, components: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return row pairs with at least `min_matches` equal signature values, sorted by descending match count.

    Only rows in the same tile and in different components are compared.
    """
    tile_ids = tiles["tile"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), _MINHASH_DTYPE
    ).reshape(len(tile_ids), -1)
    remaining_in_tile = (
        np.searchsorted(tile_ids, tile_ids, "right") - np.arange(len(tile_ids)) - 1
    )
    pair_chunks = [np.empty((0, 3), np.int64)]
    for offset in range(1, remaining_in_tile.max() + 1):
        rows = np.flatnonzero(
            (remaining_in_tile[:-offset] >= offset)
            & (components[:-offset] != components[offset:])
        )
        match_counts = np.count_nonzero(
            signatures[rows] == signatures[rows + offset], axis=1
        )
        pair_chunks.append(
            np.column_stack([match_counts, rows, rows + offset])[
                match_counts >= min_matches
            ]
        )
    verified = np.concatenate(pair_chunks)
    return verified[np.argsort(-verified[:, 0]), 1:]
