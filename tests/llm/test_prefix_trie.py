import hashlib
import random
import re

from pyspark.sql import functions as F

from riskpair.llm.prefix_trie import earlier_turns, number_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(rows, more=()):
    """Every node and its totals, from the conversations as lists."""
    conversations = {c: [] for c in more}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, convs in members.items():
        branch = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in branch if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in members)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in branch if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in branch)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(frame):
    rows = frame.collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_matches_a_tree_of_lists(spark):
    draw = random.Random(1)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a b", "a b", "c\x0bd e", "", None])) for c in draw.sample(range(500), 120) for t in range(draw.randrange(1, 7))]
    deep = [(1000 - c, t, "user", f"same {t}") for c in range(3) for t in range(40 - 7 * c)]
    odd = [(None, 1, "user", "no conversation"), (3, None, "user", "first"), (3, None, "user", "first"), rows[0], rows[1]]
    rows += deep + odd
    more = [2, 77, 5000]
    frame = spark.createDataFrame(rows, TURNS).withColumns({x: F.lit("x") for x in ("depth", "words", "part", "up")})
    assert found(prefix_trie(frame, spark.createDataFrame([(c,) for c in [*more, 2, None]], "conv_id long"))) == expected(rows, more)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    assert found(prefix_trie(empty, spark.createDataFrame([(4,), (3,)], "conv_id long"))) == expected([], [3, 4])


def test_one_conversation_spans_tasks(spark):
    """A conversation that is most of the input gets the same numbers and hashes as a copy among small ones."""
    rows = [(c, t, "user", f"turn {t}") for c in (1, 2) for t in range(3000)] + [(0, 0, "user", "x"), (3, 0, "user", "x")]
    out = number_turns(spark.createDataFrame(rows, TURNS)).where("conv_id IN (1, 2)").groupBy("depth").agg(F.count("*").alias("n"), F.countDistinct("one", "two").alias("hashes")).collect()
    assert len(out) == 3000 and {(r.n, r.hashes) for r in out} == {(2, 1)}


def test_turns_before_a_task_are_carried_over_several():
    ends = [(0, 1, (5, 2, 0, 0)), (1, 5, (5, 3, 0, 0)), (2, 5, (6, 1, 0, 0)), (3, 7, (7, 1, 0, 0))]
    assert {p: x[:2] for p, x in earlier_turns(ends).items()} == {1: (5, 2), 2: (5, 5)}
