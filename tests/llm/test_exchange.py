"""Totals of keys that many blocks send to one bucket."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from hiyari.llm import exchange


def test_a_bucket_totals_its_keys_in_little_memory():
    rng = np.random.default_rng(1)
    blocks = [exchange.count_keys(rng.integers(0, 1 << 20, 100_000, dtype=np.uint64) << np.uint64(44)) for _ in range(20)]
    rows = pa.concat_tables(exchange.pack(k, *block, 1) for k, block in enumerate(blocks))
    tracemalloc.start()
    got = exchange._answer_bucket(rows, np.add, lambda total, own: total > own)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * 8 * sum(len(keys) for keys, _ in blocks)

    total = Counter()
    for keys, counts in blocks:
        total.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    assert (sum(got["n_keys"].to_pylist()), sum(got["total"].to_pylist())) == (len(total), 2_000_000)
    for k, (keys, counts) in enumerate(blocks):
        want = [(key, total[key]) for key, own in zip(keys.tolist(), counts.tolist(), strict=True) if total[key] > own]
        heard = exchange.heard(got.slice(k, 1))
        assert list(zip(*(x.tolist() for x in heard), strict=True)) == want
