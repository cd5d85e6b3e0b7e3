"""Vectorised trigram extraction and sketching for batches of texts. These functions run inside Spark tasks."""

import numpy as np
import pyarrow as pa

BITMAP_WORDS = 4


def extract_trigram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted `(row, trigram)` arrays of each text's distinct trigrams, packing three code points into 63 bits."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    char_row_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    within_one_text = char_row_ids[:-2] == char_row_ids[2:]
    row_ids = char_row_ids[:-2][within_one_text]
    grams = (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[
        within_one_text
    ]
    vocabulary, gram_ids = np.unique(grams, return_inverse=True)
    packed_pairs = np.sort(row_ids << 32 | gram_ids)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return packed_pairs >> 32, vocabulary[packed_pairs & 0xFFFFFFFF]


def sketch(
    texts: list[str], frequent_grams: np.ndarray, counts: np.ndarray, threshold: float
) -> dict[str, pa.Array]:
    """Compute the sketch columns for a similarity join. Each text must have at least three code points.

    `grams` is the exact trigram set. `rare` holds the hashes of the text's prefix: its rarest trigrams, ranked by the
    `counts` of the sorted `frequent_grams`. The prefix is long enough that texts with similarity >= `threshold` must
    share a prefix trigram. For each of these, `rests` hashes the suffix: that trigram and all more frequent ones.
    The `bits` words form an XOR bitmap of the hashes, so Hamming distance is a lower bound on differing trigrams.
    """
    row_ids, grams = extract_trigram_sets(texts)
    sizes = np.bincount(row_ids)
    offsets = np.cumsum(sizes) - sizes
    hashes = _splitmix64(grams.view(np.uint64))

    lookup_indices = np.minimum(
        np.searchsorted(frequent_grams, grams), len(frequent_grams) - 1
    )
    frequency_order = np.lexsort(
        (
            np.where(
                frequent_grams[lookup_indices] == grams, counts[lookup_indices], 0
            ),
            row_ids,
        )
    )
    prefix_sizes = sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1
    in_prefix = np.arange(len(row_ids)) - offsets[row_ids] < prefix_sizes[row_ids]
    prefix_hashes = hashes[frequency_order][in_prefix]
    hash_cumsum = np.cumsum(hashes[frequency_order])
    suffix_hashes = (hash_cumsum[(offsets + sizes - 1)[row_ids]] - hash_cumsum)[
        in_prefix
    ] + prefix_hashes

    bit_masks = np.uint64(1) << (hashes & np.uint64(63))
    word_indices = (hashes >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
    bitmap = [
        np.bitwise_xor.reduceat(bit_masks * (word_indices == i), offsets)
        for i in range(BITMAP_WORDS)
    ]
    return {
        "size": pa.array(sizes),
        "grams": _to_list_array(grams, sizes),
        "rare": _to_list_array(prefix_hashes.astype(np.int32), prefix_sizes),
        "rests": _to_list_array(suffix_hashes.view(np.int64), prefix_sizes),
        **{f"bits{i}": pa.array(bits.view(np.int64)) for i, bits in enumerate(bitmap)},
    }


def compute_band_keys(gram_sets: pa.Array, num_bands: int, band_size: int) -> pa.Array:
    """Return one MinHash key per band for each trigram set in the sketches' `grams` column."""
    sizes = gram_sets.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    hashes = _splitmix64(gram_sets.flatten().to_numpy().view(np.uint64))

    buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(gram_sets), 1))
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = _splitmix64(
        np.arange(1, num_bands * band_size + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    for hash_index, multiplier in enumerate(multipliers):
        band = hash_index // band_size
        buckets[:, band] = _splitmix64(
            buckets[:, band] ^ np.minimum.reduceat(hashes32 * multiplier, offsets)
        )
    return _to_list_array(
        buckets.ravel().view(np.int64), np.full(len(gram_sets), num_bands)
    )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
