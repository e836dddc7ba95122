"""SimHash groups against brute force over all pairs."""

import numpy as np
import xxhash

from skyfare.llm import simhash


def plain_fingerprint(text, width=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split() if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_bit_majority():
    for text in ("One two", "a b c d e f g", "A b\tc\x0b d\n\n e a b c", None, "", " \n"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_links_join_exactly_what_all_pairs_join(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False)) for b in base for _ in range(60)]
    prints = np.unique(np.array([*flips, 0, 3, (1 << 64) - 1], dtype=np.uint64))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    want = np.arange(len(prints))
    while (now := np.where(near, want, len(prints)).min(axis=1)).tolist() != want.tolist():
        want = now
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    at = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    got = np.arange(len(prints))
    links = simhash.fingerprint_links(df).collect()
    assert all(near[at[r["a"]]].any() for r in links)
    simhash._merge(got, np.array([at[r["a"]] for r in links]), np.array([at[r["b"]] for r in links]))
    assert got.tolist() == want.tolist()
    assert simhash.local_links(prints, 2).tolist() == want.tolist()


def test_odd_rows_and_survivors(odd_docs):
    found = {(r["id"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (7, 7), (None, None)} == found
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 6, 7]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
