import heapq
from collections import defaultdict

import pytest

from cairn.plans import campus as ca
from oracle import assert_same


@pytest.fixture(scope="module")
def graph(duck):
    rows = duck.execute("""select start, "end", distance from campus_paths where start is not null and start <> ''
                          and "end" is not null and "end" <> '' and distance is not null""").fetchall()
    adj = defaultdict(dict)
    nodes = set()
    for a, b, w in rows:
        nodes.update([a, b])
        if a == b:
            continue
        for x, y in ((a, b), (b, a)):
            adj[x][y] = min(w, adj[x].get(y, w))
    return nodes, adj


def brute_paths(nodes, adj, s):
    best = {s: (0, 0, None)}
    heap = [(0, 0, "", s)]
    done = set()
    while heap:
        d, h, p, u = heapq.heappop(heap)
        if u in done:
            continue
        done.add(u)
        for v, w in adj[u].items():
            c = (d + w, h + 1, u)
            if v not in best or c < best[v]:
                best[v] = c
                heapq.heappush(heap, (d + w, h + 1, u, v))
    return best


def test_edge_list(spark, duck, sf_dir):
    assert_same(ca.campus_edge_list(spark, sf_dir), duck, ca.CAMPUS_EDGE_LIST_SQL)


def test_shortest_paths_match_dijkstra(spark, sf_dir, graph):
    nodes, adj = graph
    got = {(r["source"], r["target"]): (r["distance"], r["hops"], r["predecessor"])
           for r in ca.campus_shortest_paths(spark, sf_dir).collect()}
    expect = {}
    for s in nodes:
        for t, v in brute_paths(nodes, adj, s).items():
            expect[(s, t)] = v
    assert got == expect


def test_components_and_forest(spark, sf_dir, graph):
    nodes, adj = graph
    comps = {r["place"]: (r["component"], r["size"]) for r in ca.campus_components(spark, sf_dir).collect()}
    seen, expect = set(), {}
    for n in sorted(nodes):
        if n in seen:
            continue
        stack, group = [n], set()
        while stack:
            u = stack.pop()
            if u in group:
                continue
            group.add(u)
            stack.extend(adj[u])
        seen |= group
        for u in group:
            expect[u] = (min(group), len(group))
    assert comps == expect
    # Kruskal in (weight, a, b) order.
    edges = sorted({(w, min(a, b), max(a, b)) for a in adj for b, w in adj[a].items()})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    chosen = set()
    for w, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            chosen.add((a, b, w))
    forest = ca.campus_spanning_tree(spark, sf_dir).collect()
    assert {(r["a"], r["b"], r["weight"]) for r in forest} == chosen
    assert forest[0]["total"] == sum(w for _, _, w in chosen)
    assert forest[0]["connected"] == (len({c for c, _ in expect.values()}) == 1)


def test_navigation_paths_are_valid(spark, sf_dir, graph):
    nodes, adj = graph
    routes = ca.campus_navigation_job(spark, sf_dir).collect()
    for r in routes:
        if r["status"] == "ok":
            p = r["path"]
            assert p[0] == r["origin"] and p[-1] == r["destination"]
            assert sum(adj[a][b] for a, b in zip(p, p[1:])) == r["length"]
            assert r["hops"] == len(p) - 1
        else:
            assert r["length"] is None and list(r["path"]) == []
            if r["status"] == "unknown_place":
                assert r["origin"] not in nodes or r["destination"] not in nodes


def test_popularity_ranks_permutation(spark, sf_dir, graph):
    nodes, _ = graph
    pop = ca.destination_popularity(spark, sf_dir).collect()
    assert sorted(r["rank"] for r in pop) == list(range(1, len(nodes) + 1))
    vol = ca.route_volume_by_day(spark, sf_dir).collect()
    assert sum(r["ok"] for r in vol) == sum(r["visits"] for r in pop)
