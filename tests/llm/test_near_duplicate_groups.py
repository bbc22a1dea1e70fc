"""SimHash and embedding near-duplicates against all pairs."""

import numpy as np
import xxhash

from revlens.llm import embedding_dedup, simhash
from revlens.llm.components import components


def component_of(ids, links):
    """Smallest id reachable from each id, by repeated relaxation."""
    out = {i: i for i in ids}
    while True:
        before = dict(out)
        for a, b in links:
            out[a] = out[b] = min(out[a], out[b])
        if out == before:
            return out


def slow_fingerprint(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_all_pairs(spark, documents):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["Red", "fox", "É", "jumps", "over", "dogs", "at", "noon", "a", "b"], 300)) for _ in range(40)]
    texts = [None, "", "one", "one two", "Ünï  x", "word " * 5000]
    for text in base:
        words = text.split(" ")
        texts += [text, text, " ".join(words[:-1]), " ".join([*words, "end"]), " ".join(["New", *words[2:]]), text.replace(" ", "\n")]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert all(int(rows[i]["fingerprint"], 16) == p and len(rows[i]["fingerprint"]) == 16 for i, p in enumerate(prints))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {i: r["component_id"] for i, r in rows.items()} == component_of(range(len(texts)), links)


def test_trie_walk_finds_every_link_over_many_subtries(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 400, dtype=np.uint64) * np.uint64(2)
    near = seeds.copy()
    for k in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
    bits = np.unique(np.concatenate([seeds, near, near ^ np.uint64(1 << 40)]))
    prints = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "id long, bits long")
    found = {r["node"]: r["component"] for r in components(simhash.fingerprint_links(prints, subtrie_rows=16)).collect()}
    differ = np.bitwise_count(bits[:, None] ^ bits[None, :])
    want = component_of(range(len(bits)), list(zip(*np.nonzero(differ <= 3))))
    assert {i: found.get(i, i) for i in want} == want


def test_crowded_subtries_are_divided_without_losing_links(spark):
    rng = np.random.default_rng(8)
    # Most fingerprints share 12 leading bits, so that they crowd under one path in the first trie.
    crowd = np.uint64(0x123 << 52) | rng.integers(0, 1 << 52, 900, dtype=np.uint64)
    apart = crowd[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    bits = np.unique(np.concatenate([crowd, apart, rng.integers(0, 2**63, 100, dtype=np.uint64)]))
    prints = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "id long, bits long")
    found = {r["node"]: r["component"] for r in components(simhash.fingerprint_links(prints, subtrie_rows=8)).collect()}
    differ = np.bitwise_count(bits[:, None] ^ bits[None, :])
    want = component_of(range(len(bits)), list(zip(*np.nonzero(differ <= 3))))
    assert {i: found.get(i, i) for i in want} == want


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(500, x) for x in range(501, 600)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    want = component_of({x for p in links for x in p} - {7}, links[:-1])
    assert {r["node"]: r["component"] for r in found.collect()} == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * (0.03 if i % 60 else 0.01)).tolist(), i % 3) for i in range(900)]
    rows += [(900 + i, rows[0][1], 0) for i in range(50)]  # copies
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [1.0, 0.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(1100, rows[0][1], None), (1101, [1e200 * x for x in rows[3][1]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table, shard_rows=100, recall=1.0, audit=100).collect()}
    good = [(i, np.array(v) / max(map(abs, v)), c) for i, v, c in rows if i < 1000 or i == 1101]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    labels = np.array([c for *_, c in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    ids = [i for i, *_ in good]
    want = component_of([r[0] for r in rows], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert {i: found[i]["n_links"] for i in ids} == dict(zip(ids, (near.sum(axis=1) - 1).tolist()))
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items()) and found[1100]["n_links"] == 0


def test_empty_tables(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(table).count() == 0


def test_one_labels_shard_pairs_run_in_many_tasks(spark, monkeypatch):
    """Without broadcasts and adaptive planning, a label's pairs must not end up in one task."""
    from pyspark import TaskContext

    for name, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")):
        spark.conf.set(name, value)
    real = embedding_dedup._pair_links

    def noting(*settings):
        link = real(*settings)

        def run(pair):
            found = link(pair)
            found["root"] = TaskContext.get().partitionId()
            return found
        return run

    seen = []
    monkeypatch.setattr(embedding_dedup, "_pair_links", noting)
    monkeypatch.setattr(embedding_dedup, "components", lambda edges: seen.extend(r.b for r in edges.select("b").distinct().collect())
                        or spark.createDataFrame([], "node long, component long"))
    try:
        draw = np.random.default_rng(1)
        rows = [(i, draw.normal(size=8).tolist(), 1) for i in range(400)]
        embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), shard_rows=50)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(seen) >= 4
