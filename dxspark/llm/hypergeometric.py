"""Exact draws without replacement, for counts of any size."""

from __future__ import annotations

from math import sqrt

import numpy as np


def draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many good ones are among ``sample`` drawn from ``good + bad``."""
    low, high = max(0, sample - bad), min(sample, good)
    if low == high:
        return low
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, sample))
    total, share = good + bad, good / (good + bad)
    middle = int(sample * share)
    wide = 40 + int(12 * sqrt(sample * share * (1 - share) * (total - sample) / total))
    k = np.arange(max(low, middle - wide), min(high, middle + wide) + 1)
    # Weights by the ratio of successive ones: no difference of huge logarithms.
    ratio = np.log((good - k[:-1]).astype(float)) + np.log((sample - k[:-1]).astype(float)) - np.log(k[1:].astype(float)) - np.log((bad - sample + k[1:]).astype(float))
    log = np.append(0.0, np.cumsum(ratio))
    weight = np.exp(log - log.max())
    return int(rng.choice(k, p=weight / weight.sum()))


def deal(rng: np.random.Generator, counts: list[int], sample: int) -> list[int]:
    """How many of each colour are among ``sample`` drawn from an urn with these counts."""
    left, out = sum(counts), []
    for n in counts:
        left -= n
        took = draw(rng, n, left, sample)
        out.append(took)
        sample -= took
    return out


def split_tree(rng: np.random.Generator, quotas: list[int], shards: int) -> list[list[int]]:
    """Split exact quotas of each colour among shards of nearly equal total, halving the shards again and again."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = deal(rng, quotas, sum(quotas) * half // shards)
    return split_tree(rng, left, half) + split_tree(rng, [q - n for q, n in zip(quotas, left)], shards - half)
