import random

from shelfspark.operators import components


def test_long_chain_of_shuffled_ids_is_one_component(spark, monkeypatch):
    ids = list(range(2000))
    random.Random(1).shuffle(ids)
    passes = []
    once = components._star_pass
    monkeypatch.setattr(components, "_star_pass", lambda links: passes.append(1) or once(links))
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "node_a long, node_b long")
    found = components.connected_components(edges).collect()
    assert sorted(r.node for r in found) == sorted(ids) and {r.component for r in found} == {0}
    assert len(passes) <= 24


def test_components_match_plain_search(spark):
    r = random.Random(2)
    pairs = [(r.randrange(300), r.randrange(300)) for _ in range(180)] + [(1, 1), (None, 5), (7, None)] + [(400, n) for n in range(401, 460)]
    label = {n: n for p in pairs for n in p if None not in p and p[0] != p[1]}
    for _ in label:
        for a, b in pairs:
            if a in label and b in label and a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = components.connected_components(spark.createDataFrame(pairs, "node_a long, node_b long"))
    assert {x.node: x.component for x in found.collect()} == label and found.count() == len(label)
    assert components.connected_components(spark.createDataFrame([], "node_a long, node_b long")).count() == 0
