"""Hashes of words and shingles over texts made up here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from payfold.llm.words import set_keys, shingle_sets


def test_long_words_of_regular_build_stay_apart():
    """Words that swap two letters by the parity of each place's bits."""
    parity = [i.bit_count() % 2 for i in range(4096)]
    words = ["".join(pair[p] for p in parity[:n]) for n in (64, 512, 1024, 4096) for pair in ("ab", "ba", "0p", "p0")]
    values, counts = shingle_sets(pa.array([*words, " x y z ".join(words)]), 4)
    assert counts.tolist() == [1] * len(words) + [4 * len(words) - 6]
    assert len(np.unique(set_keys(values, counts))) == len(words) + 1
