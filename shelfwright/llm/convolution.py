"""Exact pattern matching using the number-theoretic transform (NTT). This runs inside Spark tasks.

A block `x` occurs at offset `d` of a window `y` if and only if the sum of `(x[i] - y[d + i])**2` is zero. This expands
to two sums of squares and one cross-correlation, which the NTT computes for all offsets at once. All arithmetic is on
integers, modulo primes. A sum is zero if it is zero modulo primes whose product exceeds its upper bound.

Arrays hold one sequence per column, so that every step is vectorized over contiguous memory.
"""

import numpy as np

# Primes of the form c * 2**27 + 1, each with a primitive root. The product of two residues fits in 64 bits.
PRIMITIVE_ROOTS = {3_892_314_113: 3, 3_489_660_929: 3, 3_221_225_473: 5}
MAX_WINDOW_LENGTH = 1 << 27


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the offsets at which each block occurs in its window.

    The window length must be a power of two, and values must be unsigned and below 2**31. The result has a row for
    each offset at which a block fits.
    """
    if len(windows) > MAX_WINDOW_LENGTH:
        raise ValueError(f"A window may hold at most {MAX_WINDOW_LENGTH} values.")
    value_range = np.maximum(blocks.max(0), windows.max(0)) - np.minimum(
        blocks.min(0), windows.min(0)
    )
    max_sum = len(blocks) * int(value_range.max()) ** 2
    modulus = 1
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    for prime in PRIMITIVE_ROOTS:
        candidates = np.flatnonzero(matches.any(0))
        if modulus > max_sum or not len(candidates):
            break
        matches[:, candidates] &= (
            squared_differences(
                blocks.take(candidates, 1), windows.take(candidates, 1), prime
            )
            == 0
        )
        modulus *= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum of squared differences between each block and its window at every offset, modulo `prime`."""
    block_size = len(blocks)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:block_size] = blocks[::-1]
    spectrum = _mod_in_place(
        transform(reversed_blocks, prime) * transform(windows, prime), prime
    )
    # The convolution is cyclic, but wraparound affects only its first `block_size - 1` rows.
    correlation = transform(spectrum, prime, inverse=True)[block_size - 1 :]

    prefix_sums = np.cumsum(_mod_in_place(windows * windows, prime), axis=0)
    sum_of_squares = prefix_sums[block_size - 1 :] + _mod_in_place(
        blocks * blocks, prime
    ).sum(0)
    sum_of_squares[1:] -= prefix_sums[:-block_size]
    return _mod_in_place(sum_of_squares + 2 * (prime - correlation), prime)


def transform(values: np.ndarray, prime: int, inverse: bool = False) -> np.ndarray:
    """Compute the NTT of each column with the Stockham algorithm, which needs no bit-reversal permutation."""
    length = len(values)
    twiddles = _powers(_root_of_unity(length, prime, inverse), length // 2, prime)
    spectra = values[None]
    while half := spectra.shape[1] // 2:
        even = spectra[:, :half]
        odd = _mod_in_place(spectra[:, half:] * twiddles[::half, None, None], prime)
        spectra = np.concatenate([even + odd, even + prime - odd])
        # Unsigned subtraction wraps around for values below the prime, so the minimum is the residue.
        np.minimum(spectra, spectra - prime, out=spectra)
    return (
        _mod_in_place(spectra[:, 0] * pow(length, -1, prime), prime)
        if inverse
        else spectra[:, 0]
    )


def _root_of_unity(order: int, prime: int, inverse: bool) -> int:
    return pow(
        PRIMITIVE_ROOTS[prime], (prime - 1) // order * (-1 if inverse else 1), prime
    )


def _powers(root: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(
            powers, _mod_in_place(powers * pow(root, len(powers), prime), prime)
        )
    return powers


def _mod_in_place(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `values` modulo `prime` in place. In NumPy, division by a constant is several times faster than `%`."""
    values -= values // prime * prime
    return values
