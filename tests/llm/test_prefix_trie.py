"""The trie against one built from whole turn sequences in Python."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from tessa.llm import prefix_trie
from tessa.llm.prefix_trie import conversation_trie, prefix_nodes, rebuilt
from tests.conftest import data_root


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(own):
        h = zlib.crc32(str(conv).encode()) % 4
        turns = own.get(conv - conv % 20, [])[:h] + own[conv][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv, d == len(turns)))
    nodes = {p: [0, 0, (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0] for p, m in members.items()}
    for prefix in sorted(nodes, key=len, reverse=True):
        node = nodes[prefix]
        node[1] = node[1] or 1
        if prefix:
            above = nodes[prefix[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + node[1], above[2] + node[2]
    return sorted((m[0][0], len(p), members[p[:-1]][0][0] if p else -1, len(m), *nodes[p],
                   hashlib.sha256(",".join(str(c) for c, end in m if end).encode()).hexdigest()) for p, m in members.items())


def result(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def made_up_turns(seed=2):
    """Chat turns made up for the test: few different ones, so that many conversations begin alike."""
    rng = random.Random(seed)
    texts = ["hi", "hello  there", "", None, "a b\tc", "É x"]
    rows = []
    for conv in [*range(0, 300), *range(1000, 1019), 10 ** 12]:
        rows += [(conv, t if t != 1 else None, rng.choice(["user", "assistant", None]), rng.choice(texts[:rng.randrange(1, 7)])) for t in range(1, rng.randrange(2, 9))]
    same = [(conv, t, "user", f"copied {t}") for conv in range(2000, 2400) for t in range(5)]
    return rows + same + [(20000, t, "user", f"word {t % 3}") for t in range(700)]


def test_nodes_equal_brute_force(spark, monkeypatch):
    rows = made_up_turns()
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    want = brute_force(rows)
    assert result(prefix_nodes(rebuilt(df))) == want
    monkeypatch.setattr(prefix_trie, "_cells", lambda batch, a, b, cells, real=prefix_trie._cells: real(batch, a, b, cells) // 4096 * 4096)
    assert result(prefix_nodes(rebuilt(df))) == want  # with a sketch of so few cells that it takes most prefixes for shared ones


def test_whole_table(spark):
    root = data_root("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert result(conversation_trie(spark, root)) == brute_force(rows)


def test_empty_table(spark):
    assert prefix_nodes(rebuilt(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
