"""Near-duplicate groups, connected components, shards and mixing against plain Python."""

import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from fundscope.llm import simhash
from fundscope.llm.components import components
from fundscope.llm.mixing import leaf_budgets, mix
from fundscope.llm.sharding import assign_shards, slot_owners


def grouped(links, nodes):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def slow_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ")
    w = [x for x in w if x]
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1100)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [x for x in links if x[0] != x[1]]
    assert found == grouped(links, {n for x in links for n in x})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_and_groups(odd_documents, documents):
    for docs in (odd_documents, documents):
        rows = [r for r in docs.select("doc_id", "text").distinct().collect()]
        prints = {r.doc_id: slow_fingerprint(r.text) for r in rows}
        named = [i for i in prints if i is not None]
        links = [(a, b) for a in named for b in named if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
        expected = grouped(links, named) | {None: None}
        found = simhash.simhash_groups(docs).collect()
        assert len(found) == docs.count()
        assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == expected[r.doc_id] for r in found)
        kept = simhash.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i in prints if expected[i] == i}


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 20)
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = list({b ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for b in base for _ in range(120)})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(signed, "id long, bits long"), 3).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert grouped(links, range(len(prints))) == grouped(pairs, range(len(prints)))


def test_slots_are_shared_evenly_and_mostly_kept():
    shards = [f"s{i}" for i in range(20)]
    before, after = slot_owners(shards, 4099), slot_owners(shards[:-1], 4099)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 19)
    assert moved < 0.1 * 4099
    with pytest.raises(ValueError):
        slot_owners(shards, 4098)


def test_shards(odd_documents, no_documents, documents):
    placed = assign_shards(odd_documents, ["a", "b", "c"], 13)
    assert placed.columns == [*odd_documents.columns, "shard"] and placed.count() == odd_documents.count()
    assert placed.where("shard is null").count() == 0
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    replaced = assign_shards(odd_documents, ["a", "b", "c"], 13, column="slot")
    assert sorted(replaced.columns) == sorted(odd_documents.columns) and {r.slot for r in replaced.collect()} <= {"a", "b", "c"}
    assert assign_shards(no_documents, ["a"], 13).count() == 0
    counts = [r["count"] for r in assign_shards(documents, ["a", "b"]).groupBy("shard").count().collect()]
    assert min(counts) > 60


def test_mix_redistributes_to_siblings_first(spark):
    # Two kinds of equal weight; in the first, source x has 10 of the 50 tokens that it should give.
    rows = [("p", "x", i) for i in range(10)] + [("p", "y", 100 + i) for i in range(200)] + [("q", "z", 1000 + i) for i in range(300)]
    docs = spark.createDataFrame(rows, "kind string, source string, doc_id long").withColumn("text", F.lit("word"))
    levels = {"kind": F.col("kind"), "source": F.col("source")}
    taken = Counter(r.source for r in mix(docs, levels, {}, share=200 / 510).collect())
    assert taken == {"x": 10, "y": 90, "z": 100}
    taken = Counter(r.source for r in mix(docs, levels, {("p",): 3.0}, share=400 / 510).collect())
    assert taken == {"x": 10, "y": 200, "z": 190}
    repeated = mix(docs, levels, {}, share=200 / 510, epochs=4, epoch_column="epoch").collect()
    assert Counter(r.source for r in repeated) == {"x": 40, "y": 60, "z": 100}
    assert Counter(r.epoch for r in repeated if r.source == "x") == dict.fromkeys(range(4), 10)
    assert {r.source for r in mix(docs, levels, {("p", "x"): 0.0}, share=1.0).collect()} == {"y", "z"}


def test_mix_shares_evenly_among_equal_siblings(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit("word").alias("text"))
    for budget, weights, wanted in ((150, {}, (50, 50, 50)), (240, {}, (80, 80, 80)), (150, {("s2",): 0.5}, (60, 60, 30)), (300, {}, (100, 100, 100))):
        taken = Counter(r.source for r in mix(docs, {"source": F.col("source")}, weights, share=budget / 300).collect())
        assert taken == dict(zip(("s0", "s1", "s2"), wanted, strict=True))


def test_mix_takes_a_prefix_of_a_seeded_order(documents):
    levels = {"lang": F.col("lang")}
    small, large = ({r.doc_id for r in mix(documents, levels, {}, share=s, seed=3).collect()} for s in (0.2, 0.5))
    assert small < large and small != {r.doc_id for r in mix(documents, levels, {}, share=0.2, seed=4).collect()}
    words = defaultdict(int)
    for r in documents.collect():
        words["all"] += len(r.text.split())
        words["small"] += len(r.text.split()) * (r.doc_id in small)
    longest = max(len(r.text.split()) for r in documents.collect())
    assert 0.2 * words["all"] <= words["small"] <= 0.2 * words["all"] + 4 * longest


def test_mix_odd_rows(odd_documents, no_documents):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert mix(no_documents, levels, {}, share=0.5).count() == 0
    kept = mix(odd_documents, levels, {}, share=1.0)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()


def test_shards_of_documents_equal_a_plain_lookup(spark):
    shards, size = [f"s{i}" for i in range(5)], 101
    orders = [[(xxhash.xxh64_intdigest(s, 1) + n * (xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1)) % size for n in range(size)] for s in shards]
    owner = {}
    for turn in range(size):
        shard = turn % len(shards)
        owner[next(slot for slot in orders[shard] if slot not in owner)] = shards[shard]
    ids = [0, 1, -5, 2**62, *range(1000, 1300)]
    placed = assign_shards(spark.createDataFrame([(i,) for i in ids], "doc_id long"), shards, size)
    # Python's % counts from 0 for negative hashes as well.
    assert {r.doc_id: r.shard for r in placed.collect()} == {
        i: owner[int.from_bytes(xxhash.xxh64_digest(i.to_bytes(8, "little", signed=True), 42), "big", signed=True) % size] for i in ids}


def shared_out(budget, children):
    """The part of each child (capacity, weight) by halving the range of the common rate."""
    low, high = 0.0, sum(c for c, _ in children) / min(w for _, w in children) + 1
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(c, rate * w) for c, w in children) < budget else (low, rate)
    return [min(c, high * w) for c, w in children]


@pytest.mark.parametrize("seed", range(3))
def test_budgets_equal_a_plain_search(spark, seed):
    dice = random.Random(seed)
    leaves = {(f"k{i}", f"s{j}"): dice.choice([10, 10, 50, 300, 2000]) for i in range(4) for j in range(dice.randint(1, 6))}
    weights = {path: dice.choice([0.5, 1.0, 3.0]) for path in [*leaves, *{(k,) for k, _ in leaves}] if dice.random() < 0.7}
    share, epochs = dice.choice([0.2, 0.8, 1.5]), 2
    got = leaf_budgets(spark.createDataFrame([(*k, n) for k, n in leaves.items()], "kind string, source string, tokens long"), ["kind", "source"], weights, share, epochs)
    kinds = sorted({k for k, _ in leaves})
    room = {k: [(n * epochs, weights.get(p, 1.0)) for p, n in leaves.items() if p[0] == k] for k in kinds}
    budgets = shared_out(sum(leaves.values()) * share, [(sum(c for c, _ in room[k]), weights.get((k,), 1.0)) for k in kinds])
    expected = {}
    for kind, budget in zip(kinds, budgets, strict=True):
        expected |= dict(zip([p for p in leaves if p[0] == kind], shared_out(budget, room[kind]), strict=True))
    assert {(r.kind, r.source): r.budget for r in got.collect()} == pytest.approx(expected)


def test_rows_without_a_key_are_mixed_one_by_one(spark):
    docs = spark.range(1000).selectExpr("CAST(null AS long) AS doc_id", "concat('word', id) AS text", "'a' AS source")
    assert mix(docs, {"source": F.col("source")}, {}, share=0.1).count() == 100
