"""Path templates against a plain statement of the tree, on addresses made up for the test."""

import random
from collections import defaultdict

import pytest

from fleetlake.llm import urls


def smoothed(rows, parent):
    """(purity, prior, addresses) of a branch, from those of its parent."""
    if len(rows) == parent[2]:
        return parent
    labels = [label for *_, label in rows if label is not None]
    purity = (sum(labels) + urls.PRIOR * parent[1]) / (len(labels) + urls.PRIOR)
    known = len(labels) / len(rows)
    return purity, known * purity + (1 - known) * parent[1], len(rows)


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def descend(rows, level, template, judged, found):
    """Give every row (id, host, segments, label) its template and share of blocked addresses."""
    ended = [r for r in rows if len(r[2]) == level or (level and len(rows) < urls.LEAST_URLS)]
    found.update({r[0]: (template, judged[0]) for r in ended})
    rows = [r for r in rows if r[0] not in found]
    sizes = {s: len(g) for s, g in grouped(rows, lambda r: r[2][level]).items()}
    kept = {s for s, n in sizes.items() if n >= urls.LEAST_URLS and n >= urls.RARE * len(rows)}
    children = grouped(rows, lambda r: r[2][level] if r[2][level] in kept else urls.ANY)
    parent = (*judged[:2], len(rows))
    step = {name: round(smoothed(g, parent)[0] * urls.MERGE_STEPS) for name, g in children.items()}
    for name, group in children.items():
        alike = [r for other, g in children.items() if step[other] == step[name] for r in g]
        descend(group, level + 1, f"{template}/{name}", smoothed(alike, parent), found)


def brute_force(rows):
    rows = [(i, host, [*segments, ""], label) for i, host, segments, label in rows]
    labels = [label for *_, label in rows if label is not None]
    prior = sum(labels) / len(rows)
    everything = ((sum(labels) + urls.PRIOR * prior) / (len(labels) + urls.PRIOR), prior, len(rows))
    found = {}
    for of_domain in grouped(rows, lambda r: ".".join(r[1].split(".")[-2:])).values():
        domain = smoothed(of_domain, everything)
        domain = (*domain[:2], len(of_domain))
        for of_host in grouped(of_domain, lambda r: r[1]).values():
            descend(of_host, 0, "", smoothed(of_host, domain), found)
    return found


def addresses(seed, n):
    """Sites whose sections are mostly blocked or mostly allowed, some seven segments deep."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        host = pick.choice(["a.site.com", "b.site.com", "c.org", "d.org", "lone.net"])
        segments = [pick.choice(["ads", "news", "u"])]
        if segments == ["u"]:
            segments = ["u", "".join(pick.choices("abcdefgh", k=6)), pick.choice(["ads", "photos"])]
        segments += pick.choice([[], ["x", "y", "z", pick.choice(["ads", "text"])]])
        rows.append((i, host, segments, ("ads" in segments) != (pick.random() < 0.03)))
    return rows


def judged(spark, rows):
    table = [(i, f"http://{host}/{'/'.join(segments)}", label) for i, host, segments, label in rows]
    return urls.judge(spark.createDataFrame(table, "page_id long, url string, bad boolean"), {}, "bad").collect()


def test_templates_equal_brute_force(spark):
    pick = random.Random(5)
    rows = [(*r[:3], r[3] if pick.random() < 0.5 else None) for r in addresses(1, 900)]
    expected = brute_force(rows)
    found = {r.page_id: (r.template, r.purity) for r in judged(spark, rows)}
    assert {i: t for i, (t, _) in found.items()} == {i: t for i, (t, _) in expected.items()}
    assert [found[i][1] for i in expected] == pytest.approx([p for _, p in expected.values()])
    assert any(t.startswith("/u/?/photos/x/y/z/") for t, _ in found.values())


def test_templates_judge_addresses_without_label(spark):
    truth = addresses(2, 2000)
    found = {r.page_id: r.verdict for r in judged(spark, [(*r[:3], r[3] if r[0] % 3 else None) for r in truth])}
    held_out = [r for r in truth if r[0] % 3 == 0]
    right = sum((found[i] == "block") == bad for i, _, _, bad in held_out) / len(held_out)
    by_overall_share = max(sum(r[3] for r in held_out), sum(not r[3] for r in held_out)) / len(held_out)
    assert right > 0.9 > by_overall_share


def test_few_blocked_sections_do_not_block_a_site(spark):
    rows = [(f"http://s.net/{part}/{i}",) for part in ("es", "fr", "de", "en", "it") for i in range(20)] + [("http://s.net",)]
    pages = spark.createDataFrame([(i, url) for i, (url,) in enumerate(rows)], "page_id long, url string")
    blocked = {r.path[:3] for r in urls.judge(pages).collect() if r.verdict == "block"}
    assert blocked == {"/es", "/fr"}
