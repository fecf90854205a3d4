"""Page verdicts by rule and by host reputation on made-up pages."""

import re

import numpy as np
import pytest

from strideflow.llm import host_reputation as H

RULES = [H.Rule("allow", "org", "/"), H.Rule("block", "a.org", "/x/"), H.Rule("block", "a.org", "/x/y"),
         H.Rule("allow", "b.a.org", "/x/"), H.Rule("block", "com", "/de/")]


def plain(url):
    """Host, path and longest fitting rule of an url."""
    found = re.search("://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_rules_and_parts_of_urls(spark):
    urls = ["http://A.org/x/1", "https://b.a.org/x/y?q=/z", "x://a.org", "a.org/x/", "http://xa.org/x/#/y", "http://s.COM/de/://k.org/", None,
            "", "://", "http://com/de/", "http://É.org:80/x", "http://b.a.org/x/q", "http://me@s.com?/de/", "http://1.2.3.4/de/", "http://a.org/x\n/"]
    pages = spark.createDataFrame([(k, u, "clash", 1) for k, u in enumerate(urls)] + [(None, "http://q.org/", None, None)],
                                  "page_id long, url string, host string, id int")
    labels = spark.createDataFrame([], "id long, bad boolean")
    got = {r.row.page_id: r for r in H.judge(pages, labels, RULES, ["page_id", "host"]).collect()}
    assert len(got) == len(urls) + 1
    for k, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict) == (host, path, rule, verdict or "allow"), url
    assert H.judge(pages.limit(0), labels, RULES, ["page_id"]).count() == 0


def test_hosts_with_many_bad_pages_are_blocked(spark):
    draw = np.random.default_rng(5)
    shares = {"www.good.net": (3000, 0.1), "spam.net": (200, 0.9), "new.spam.net": (1, 1.0), "one.info": (1, 1.0),
              "fine.co.uk": (50, 0.1), "bad.co.uk": (60, 0.95), "unseen.net": (0, 0.0)}
    shares |= {f"h{k}.good{k % 9}.com": (20, 0.1) for k in range(60)}
    pages, labels = [], []
    for host, (count, share) in shares.items():
        for k in range(count + 2):
            pages.append((len(pages), f"http://{host}/{k}"))
            if k < count:
                labels.append((pages[-1][0], bool(draw.random() < share) or share == 1))
    labels += [labels[0], (None, True), (7, None)]
    got = H.judge(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "id long, bad boolean"),
                  [], ["page_id"]).collect()
    assert len(got) == len(pages)
    found = {r.host: r for r in got}
    assert {h for h, r in found.items() if r.verdict == "block"} - {"new.spam.net"} == {"spam.net", "bad.co.uk"}
    assert 0.02 < found["unseen.net"].bad_share < found["one.info"].bad_share < 0.9  # one label says little
    assert found["new.spam.net"].bad_share > found["one.info"].bad_share             # its domain says more
    assert all(0 <= r.bad_bound < r.bad_share <= 1 for r in got)


@pytest.mark.parametrize("a, b", [(3.0, 7.0), (60.0, 55.0), (0.4, 2.0), (2000.0, 90.0)])
def test_lower_bounds_match_drawn_samples(a, b):
    sample = np.random.default_rng(6).beta(a, b, 400_000)
    below = np.mean(sample < H.lower_bounds(np.array([a]), np.array([b]), 0.05)[0])
    assert abs(below - 0.05) < 0.003
