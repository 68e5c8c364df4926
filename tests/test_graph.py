"""Graph walks against brute-force Python walks on small made-up graphs."""

from __future__ import annotations

from collections import deque

from chatlake.operators import graph
from chatlake.operators.crawl import page_day


def bfs(edges, seeds):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for seed in seeds:
        dist = {seed: 0}
        q = deque([seed])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            out[(seed, v)] = d
    return out


def brute_threads(parents):
    out = {}
    for m in parents:
        seen, cur, depth = set(), m, 0
        while True:
            p = parents[cur]
            if p is None or p not in parents:
                out[m] = (cur, depth)
                break
            if cur in seen:
                out[m] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def test_reply_threads_long_chain_cycle_and_missing(spark):
    parents = {i: i - 1 for i in range(1, 300)}
    parents[0] = None
    parents.update({1000: 1001, 1001: 1002, 1002: 1000, 1003: 1002})  # a cycle and a path into it
    parents.update({2000: 99999, 2001: 2000, 2002: 2000})  # parent not a message
    df = spark.createDataFrame(list(parents.items()), "id bigint, parent_message_id bigint")
    got = {r.id: (r.root_id, r.depth) for r in graph.reply_threads(df).collect()}
    assert got == brute_threads(parents)


def test_chain_positions_functional_and_branching(spark):
    chain = [(f"d{i}", f"d{i + 1}") for i in range(150)] + [("d150", "d40")]  # long chain ending in a cycle
    branching = [("x", "y1"), ("x", "y2"), ("y1", "z"), ("y2", "z"), ("z", "x"), ("z", "w")]
    for edges, seeds in [(chain, ["d0", "d120"]), (chain + branching, ["d0", "x"])]:
        e = spark.createDataFrame(edges, "src string, dst string")
        s = spark.createDataFrame([(x,) for x in seeds], "seed string")
        got = {(r.seed, r.url): r.position for r in graph.chain_positions(e, s).collect()}
        assert got == bfs(edges, seeds)


def test_multi_source_hops_with_pager_cliques(spark):
    edges = []
    for day in range(12):
        hours = [f"r/{day}/{h}" for h in range(4)]
        edges += [(a, b) for a in hours for b in hours]  # pager links, including self links
        edges.append((f"r/{day}", hours[0]))
        edges.append((hours[2], f"r/{day + 1}"))  # next link from one hour page
        edges.append((f"r/{day}", f"r/{day + 1}"))
    edges.append(("r/12", "r/0"))
    e = spark.createDataFrame(edges, "src string, dst string")
    s = spark.createDataFrame([("r/0",), ("r/6/1",)], "seed string")
    got = {r.url: r.hops for r in graph.multi_source_hops(e, s).collect()}
    want = {}
    for (seed, url), d in bfs(edges, ["r/0", "r/6/1"]).items():
        want[url] = min(d, want.get(url, d))
    assert got == want


def test_days_of_many_pages_need_few_rounds(spark, monkeypatch):
    rounds = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: rounds.append(1) or cut(df))

    def hops(days):
        edges = [("r/5/1-2", "r/2"), ("r/3/0-1", "elsewhere"), ("elsewhere", "r/7/2-3")]
        for day in range(days):
            hours = [f"r/{day}/{h}-{h + 1}" for h in range(3)]
            edges += [(a, b) for a in hours for b in hours]
            edges += [(f"r/{day}", hours[0]), (hours[day % 3], f"r/{day + 1}")]
        seeds = ["r/0", "r/6/1-2", "not linked"]
        rounds.clear()
        found = graph.hops_by_region(
            spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(x,) for x in seeds], "seed string"), page_day
        )
        want = {}
        for (_, url), d in bfs(edges, seeds).items():
            want[url] = min(d, want.get(url, d))
        assert {r.url: r.hops for r in found.collect()} == want
        return len(rounds)

    assert hops(80) <= hops(20) + 4


def test_no_links_reach_only_the_seeds(spark):
    edges, seeds = spark.createDataFrame([], "src string, dst string"), spark.createDataFrame([("a",), ("a",)], "seed string")
    assert [tuple(r) for r in graph.hops_by_region(edges, seeds, page_day).collect()] == [("a", 0)]


def test_thread_stats_match_python(spark, sf_medium):
    from chatlake.operators import store
    from chatlake.sources import tables

    messages = store.current_messages(tables.message_docs(spark, sf_medium), columns=["owner_user_id", "parent_message_id"])
    rows = {r.id: (r.owner_user_id, r.parent_message_id) for r in messages.collect()}
    threads = brute_threads({i: p for i, (_, p) in rows.items()})
    want = {}
    for i, (root, depth) in threads.items():
        if root is None:
            continue
        n, d, owners, lo, hi = want.get(root, (0, 0, set(), i, i))
        want[root] = (n + 1, max(d, depth), owners | {rows[i][0]}, min(lo, i), max(hi, i))
    want = {k: (n, d, len(o), lo, hi) for k, (n, d, o, lo, hi) in want.items()}
    got = {
        r.root_id: (r.messages, r.max_depth, r.participants, r.first_message_id, r.last_message_id)
        for r in graph.thread_stats(messages, graph.reply_threads(messages)).collect()
    }
    assert got == want
