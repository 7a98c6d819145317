"""SimHash groups against brute force, on texts made up for the test."""

import random

import numpy as np
import xxhash

from roadtime.llm.simhash import hamming_links, simhash_groups


def test_links_equal_brute_force(spark):
    rng = random.Random(4)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(300):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 4)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    want = {(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3}
    assert {(max(r.a, r.b), min(r.a, r.b)) for r in hamming_links(rows, 3).collect()} == want


def test_fingerprints_and_groups(spark):
    long = " ".join(f"w{k % 97}" for k in range(3000))
    docs = [(5, None), (3, ""), (9, " \n"), (2, "One two"), (8, "one\ttwo"), (7, long), (1, long.upper()), (4, long + " end"), (6, "É a b c"), (6, "É a b c")]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[5].fingerprint == got[3].fingerprint == got[9].fingerprint == 0
    assert got[5].component_id == got[9].component_id == 3
    assert got[2].fingerprint & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", 42)
    assert got[8].component_id == 2 and got[7].component_id == got[4].component_id == 1 and got[6].component_id == 6
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
