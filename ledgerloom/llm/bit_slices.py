"""Bit-sliced Hamming distance between 64-bit fingerprints, computed 64 at a time.

Fingerprints are transposed into bit planes: word `b` of plane `p` holds bit `p` of the 64 fingerprints in
block `b`. A single XOR compares one probe bit against a whole block, and the 64 distances accumulate in
bit-sliced counters with one word per counter bit.
"""

import numpy as np

from ledgerloom.llm.arrays import ragged_range

BITS = LANES = 64

_ALL_ONES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block."""
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `i < j < ends[i]` whose unsigned fingerprints are within Hamming distance `radius`."""
    planes = bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    probes, block_offsets = ragged_range(
        np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    )
    blocks = starts[probes] // LANES + block_offsets
    rejected = _lower_lanes_mask(starts[probes] - blocks * LANES) | ~_lower_lanes_mask(
        ends[probes] - blocks * LANES
    )

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_ONES if bias >> bit & 1 else 0, np.uint64)
        for bit in range(counter_bits)
    ]

    def xor_plane(plane: int) -> np.ndarray:
        return (
            planes[plane][blocks]
            ^ (fingerprints[probes] >> np.uint64(plane) & np.uint64(1)) * _ALL_ONES
        )

    for plane in range(0, BITS, 2):
        counters[0], carry = _carry_save_add(
            counters[0], xor_plane(plane), xor_plane(plane + 1)
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        rejected |= carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(rejected != _ALL_ONES)
            probes, blocks, rejected, *counters = (
                array[active] for array in (probes, blocks, rejected, *counters)
            )
    matches, lanes = np.nonzero(unpack_bits(~rejected))
    return probes[matches], blocks[matches] * LANES + lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _lower_lanes_mask(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane >= LANES,
        _ALL_ONES,
        ~(_ALL_ONES << np.clip(lane, 0, LANES - 1).astype(np.uint64)),
    )
