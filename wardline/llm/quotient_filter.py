"""A counting quotient filter with vectorized bulk build, merge and read operations.

See Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter", SIGMOD 2017.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardline.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_HEADER = struct.Struct("<BBQ")
_MAX_LOAD = 0.95
_MIN_REMAINDER_BITS = 2


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints.

    A fingerprint's high bits (the quotient) index its home slot, so only the low bits (the
    remainder) are stored. Remainders with the same quotient form a sorted run that starts at the
    home slot or is shifted right by earlier runs. A count above one is stored in counter slots
    after its remainder, least significant digit first, so a billion copies take two slots.
    """

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> CountingQuotientFilter:
        """Build a filter from ``bits``-bit fingerprints, which may be unsorted or duplicated."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(
        cls, filters: Sequence[CountingQuotientFilter]
    ) -> CountingQuotientFilter:
        """Merge filters of any size by summing their counts.

        The merge is lossless because resizing only moves bits from the remainder to the quotient.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # The inputs are already sorted, so a stable sort only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        totals = np.add.reduceat(counts[order], group_starts)
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_sorted(fingerprints[order[group_starts]], totals, bits)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        quotient_bits, remainder_bits, n_slots = _HEADER.unpack_from(data)
        slot_bytes = -(-remainder_bits // 8)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :slot_bytes] = body[: n_slots * slot_bytes].reshape(
            n_slots, slot_bytes
        )
        flags = (
            np.unpackbits(body[n_slots * slot_bytes :], count=3 * n_slots)
            .view(bool)
            .reshape(3, n_slots)
        )
        return cls(quotient_bits, remainder_bits, slots.view("<i8").ravel(), *flags)

    def to_bytes(self) -> bytes:
        slot_bytes = -(-self.remainder_bits // 8)
        slots = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :slot_bytes]
        flags = np.packbits([self.occupied, self.run_end, self.counter])
        header = _HEADER.pack(self.quotient_bits, self.remainder_bits, len(self.slots))
        return header + slots.tobytes() + flags.tobytes()

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        # The n-th occupied quotient corresponds to the n-th run end.
        quotients = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.append(0, stops)[:-1])
        used_slots = concat_ranges(starts, stops - starts)
        entry_indices = np.flatnonzero(~self.counter[used_slots])
        positions = used_slots[entry_indices]
        n_digits = np.diff(entry_indices, append=len(used_slots)) - 1
        counts = np.ones(len(entry_indices), np.int64)
        for digit in range(n_digits.max(initial=0)):
            has_digit = n_digits > digit
            counts[has_digit] += (
                self.slots[positions[has_digit] + 1 + digit]
                << digit * self.remainder_bits
            )
        high_bits = (
            np.repeat(quotients, stops - starts)[entry_indices] << self.remainder_bits
        )
        return high_bits | self.slots[positions], counts

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        target_slots = int((len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD)
        quotient_bits = min(target_slots.bit_length(), bits - _MIN_REMAINDER_BITS)
        remainder_bits = bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits

        shifts = range(0, int(counts.max(initial=1) - 1).bit_length(), remainder_bits)
        widths = np.ones(len(counts), np.int64)
        for shift in shifts:
            widths += (counts - 1) >> shift > 0
        # Place each entry at its home slot or right after the previous entry, whichever is later.
        packed_offsets = lengths_to_offsets(widths)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        n_slots = int((positions + widths).max(initial=1 << quotient_bits))
        slots = np.zeros(n_slots, np.int64)
        occupied, run_end, counter = np.zeros((3, n_slots), bool)
        slots[positions] = fingerprints & mask
        for digit, shift in enumerate(shifts, 1):
            has_digit = widths > digit
            slots[positions[has_digit] + digit] = (
                counts[has_digit] - 1
            ) >> shift & mask
            counter[positions[has_digit] + digit] = True
        occupied[quotients] = True
        run_end[(positions + widths - 1)[np.roll(run_start_mask(quotients), -1)]] = True
        return cls(quotient_bits, remainder_bits, slots, occupied, run_end, counter)
