"""The conversation trie against one built turn by turn."""

from hashlib import sha256

import pytest

from shelfspark.llm import conversation_trie
from shelfspark.llm.conversation_trie import ends_digests

SCHEMA = "conv_id long, turn int, role string, text string, x long, level string"


def expected(turns, silent=()):
    """For each beginning: smallest member, members, children, leaves below, words saved below, conversations that end there."""
    told = {c: [] for c in silent}
    for c, turn, role, text, *_ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            told.setdefault(c, []).append((role or "", text or ""))
    members, children = {}, {}
    for c, said in told.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
            if d:
                children.setdefault(tuple(said[:d - 1]), set()).add(tuple(said[:d]))
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[x] for x in children.get(node, ())]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        sums[node] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    return sorted((len(node), min(m), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, ())), *sums[node],
                   ",".join(map(str, sorted(c for c in m if len(told[c]) == len(node))))) for node, m in members.items())


def found(trie):
    ends = {(r.x, r.y): r.ends_sha256 for r in ends_digests(trie.ends).collect()}
    rows = trie.nodes.collect()
    return sorted(((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens), ends.get((r.x, r.y), sha256(b"").hexdigest())) for r in rows)


@pytest.mark.parametrize("name", ["odd rows", "one long conversation", "one turn each"])
def test_trie_matches_brute_force(spark, name):
    # Made-up turns.
    if name == "odd rows":
        turns = [(c, t if t != 2 else None, "user" if t % 2 else None, f"hello  {min(c, 3) if t else 'all'} {t}" if t < 4 else None, 1, "x") for c in range(-3, 9) for t in range(c % 6 + 1)]
        turns += [*turns[-3:], (None, 1, "user", "nobody's", 1, "x"), (20_000, 1, "user", "", 1, "x"), (20_001, 1, "user", "", 1, "x")]
    elif name == "one long conversation":
        turns = [(1, t, "user", f"line {t // 3}", 1, "x") for t in range(700)] + [(c, t, "user", f"line {t // 3}", 1, "x") for c in (2, 3) for t in range(130 * c)]
    else:
        turns = [(c, 0, "user", f"hello {c % 2}", 1, "x") for c in range(9000)]
    silent = [50, -7] if name == "odd rows" else []
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    trie = conversation_trie.conversation_trie(table, spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None)
    assert found(trie) == [(r[:-1], sha256(r[-1].encode()).hexdigest()) for r in expected(turns, silent)]


def test_no_conversations(spark):
    trie = conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
