import pytest

from visitledger.llm.link_trust import judge_urls

RULES = [("good.org/", "allow"), ("bad.net/spam/", "block"), ("ok.bad.net/spam/", "allow")]
LINK = '<a class="x" href="https://{}/page">there</a>'
# Invented pages of a small web.
PAGES = [
    (1, "HTTP://Www.Good.org/a?b#c", LINK.format("friend.com")),
    (2, "http://bad.net/spam/1", None),
    (3, "http://ok.bad.net/spam/1", ""),
    (4, "http://farm.com/x", LINK.format("BAD.net") * 3),
    (5, "http://friend.com/?q=://", "<a href='/local'>"),
    (6, "http://good.org", "no path, so no rule"),
    (7, "no scheme", ""),
    (8, None, None),
    (8, None, None),
    (9, "http://notgood.org/", ""),
]


def test_rules_and_links(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as score")
    found = sorted(tuple(r[:5]) for r in judge_urls(pages, RULES).collect())
    assert found == [
        (1, "www.good.org", "/a", "good.org/", "allow"),
        (2, "bad.net", "/spam/1", "bad.net/spam/", "block"),
        (3, "ok.bad.net", "/spam/1", "ok.bad.net/spam/", "allow"),
        (4, "farm.com", "/x", None, "block"),
        (5, "friend.com", "/", None, "allow"),
        (6, "good.org", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "notgood.org", "/", None, "allow"),
    ]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def pagerank(hosts, links, seeds, damping):
    """Dense personalised PageRank; hosts without links lead back to the seeds."""
    score = dict(seeds)
    for _ in range(200):
        after = {h: (1 - damping) * seeds.get(h, 0) for h in hosts}
        for host in hosts:
            targets = [t for s, t in links if s == host]
            for target, share in [(t, 1 / len(targets)) for t in targets] or list(seeds.items()):
                after[target] += damping * score.get(host, 0) * share
        score = after
    return score


def test_scores_equal_a_dense_pagerank(spark):
    # An invented web with a ring, a dead end and hosts far from every seed.
    links = [("a.x", "b.x"), ("b.x", "c.x"), ("c.x", "a.x"), ("c.x", "d.x"), ("d.x", "e.x"), ("f.x", "e.x"), ("f.x", "g.x")]
    hosts = sorted({h for link in links for h in link})
    pages = [(i, f"http://{h}/", "".join(LINK.format(t) for s, t in links if s == h)) for i, h in enumerate(hosts)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = judge_urls(frame, [("a.x/", "allow"), ("f.x/", "allow"), ("e.x/", "block")], damping=0.5, tolerance=1e-5).collect()
    trust = pagerank(hosts, links, {"a.x": 0.5, "f.x": 0.5}, 0.5)
    distrust = pagerank(hosts, [(t, s) for s, t in links], {"e.x": 1.0}, 0.5)
    for row in found:
        assert row["trust"] == pytest.approx(trust[row["host"]], abs=1e-4)
        assert row["distrust"] == pytest.approx(distrust[row["host"]], abs=1e-4)
    assert sum(r["trust"] for r in found) == pytest.approx(1)
    assert sum(r["distrust"] for r in found) == pytest.approx(1)
