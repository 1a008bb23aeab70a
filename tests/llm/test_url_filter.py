"""Page verdicts against a plain version: rules tried one by one, aliases joined one by one."""

import re

from lapsewise.llm.url_filter import RULES, judged_pages, judged_pages_job

SCHEMA = "page_id long, url string, html string, host string, verdict int"


def address(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def own_rule(url):
    host, path = address(url)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<head><LINK href="{}" rel="canonical"></head>'
    pages = {  # made-up pages
        1: ("http://a.example.com/en/1", ""), 2: ("http://b.org/x", canonical.format("http://a.example.com/en/1")),
        3: ("http://c.org/y", '<meta http-equiv="refresh" content="0; url=http://b.org/x?a=1&amp;utm_source=q">'),
        4: ("http://b.org/x?a=1", canonical.format("/x")), 5: ("http://www.example.com/en/2", ""),
        6: ("http://d.org/", canonical.format("http://a.net/es/")), 7: ("http://a.net/es/", ""),
        8: ("http://d.org/#top", canonical.format("http://www.example.com/en/2")), 9: (None, None), 10: ("nothing", "x"),
        11: ("http://e.org/1", ""), 12: ("HTTP://WWW.F.ORG/1/", None), 13: ("http://f.org/1?ref=z", ""),
        14: ("http://f.org/1", canonical.format("http://x.net/fr/")), 15: ("http://x.net/fr/", ""),
        16: ("http://g.com", ""), 17: ("http://h.org/", ""),
    }
    table = spark.createDataFrame([(i, u, h, "x", 1) for i, (u, h) in pages.items()] + [(None, "http://c.org/y", "", "x", 1)], SCHEMA)
    redirects = spark.createDataFrame([("http://h.org/", "http://old.org/"), ("http://old.org", "https://x.net/fr"),
                                       (None, "http://x.net/fr/")], "source string, target string")
    found = judged_pages(table, RULES, redirects).collect()
    assert len(found) == len(pages) + 1
    blocked = {r.page_id for r in found if r.verdict == "block"}
    assert blocked == {1, 2, 3, 4, 7, 12, 13, 14, 15, 17, None}  # 6 and 8 have an allowed alias
    assert judged_pages(table.limit(0), RULES).count() == 0


def test_every_page_gets_its_longest_rule(spark, data_root):
    for name in ("odd", "sf0.01"):
        urls = [(r.page_id, r.url) for r in spark.read.parquet(f"{data_root}/{name}/pages.parquet").select("page_id", "url").collect()]
        found = judged_pages_job(spark, f"{data_root}/{name}").collect()
        want = sorted((i, *address(u), r and r.host + r.path) for i, u in urls for r in [own_rule(u)])
        assert sorted((r.page_id, r.host, r.path, r.rule) for r in found) == want
        verdicts = {r.host + r.path: r.verdict for r in RULES}
        assert all(r.verdict == verdicts[r.rule] for r in found if r.rule)
        assert {r.verdict for r in found} == {"allow", "block"}
