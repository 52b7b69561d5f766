"""Texts that share a long passage, compared as near duplicates."""

import numpy as np

from quarry.llm.near_duplicates import compare_sets


def test_comparison_equals_all_pairs_among_texts_with_a_common_passage():
    rng = np.random.default_rng(5)
    passage = np.arange(100)
    sets = [np.concatenate([passage, rng.integers(1000, 1 << 40, 100)]) for _ in range(60)]
    sets += [np.concatenate([s[:190], rng.integers(1000, 1 << 40, 10)]) for s in sets[:10]]  # near copies
    sets += [np.concatenate([passage, rng.integers(1000, 1 << 40, extra)]) for extra in (24, 25, 26, 0)]
    sets = [np.unique(s).astype(np.int64) for s in sets]
    ids = np.arange(len(sets)) * 3
    ones, zeros = np.ones(len(sets), np.int64), np.zeros(len(sets), np.int64)
    links, root = compare_sets(ids, ones, zeros, zeros, sets, 0.8)
    alike = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    near = [[j for j, s in enumerate(sets) if alike(own, s)] for own in sets]
    assert list(links) == [len(others) - 1 for others in near]
    smallest = list(ids)
    for _ in sets:
        smallest = [min(smallest[j] for j in others) for others in near]
    assert list(root) == smallest
