"""The page, url and embedding operators on small tables with odd rows. All pages, urls
and vectors are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuecraft.llm import main_text, url_rules, vectors, warc
from valuecraft.llm.components import connected_components
from valuecraft.llm.html_blocks import split_blocks
from valuecraft.llm.tables import new_folder


def test_archive_reads_back_what_it_stored(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "<p>é</p>", "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 3_000_000, "z"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.b/{i} \n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = new_folder(spark, "archive")
    index = warc.write_archive(pages, folder)
    got = {r["page_id"]: r for r in warc.read_archive(index, folder).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data, last = (h or "").encode(), max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
        assert i != last or bytes(got[i]["payload"]) == data
    one = index.filter("page_id = 7").first()  # a single record costs a single frame
    frame = next(warc.read_frames(f"{folder}/{one['bundle']}", [one["frame"]]))
    assert next(warc.parse_records(frame[one["offset"]:one["offset"] + one["length"]]))[0] == 7
    assert warc.read_archive(warc.write_archive(pages.filter("false"), folder), folder).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "/", "block")],
                                  "host string, path string, verdict string")
    cases = {
        "http://x.NET/": ("x.net", "/", "net/", "block"), "https://q.a.net/en/1?x#y": ("q.a.net", "/en/1", "a.net/en/", "allow"),
        "http://a.net/e": ("a.net", "/e", "net/", "block"), "http://net?q": ("net", "", None, "allow"),
        "http://xb.com/": ("xb.com", "/", None, "allow"), "b.com/": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://b.com/http://c": ("b.com", "/http://c", "b.com/", "block"), "://É.b.com/É": ("É.b.com", "/É", "b.com/", "block")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("verdict", F.lit(1))
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_rules.judge_urls(pages.filter("false"), rules).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    story = "<h1>The title</h1><p>A <b>long</b>&amp; calm   story, told at length.<p>It goes on &eacute; ends here.</p>"
    around = "<nav><ul><li><a href=/>Home</a></li></ul></nav><div class='cookie notice'><p>We use cookies.</p></div>"
    pages = [around + f"<script>if (a<b) x='</p>'</script><article>{story}</article><footer>Rights</footer>",
             f"<body>{around}<div class=content>{story}</div><div class=comments><p>Nice one!</p></div></body>", None, "", "<p", "<!-- x"]
    table = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table, main_text.train_on_practice(table)).collect()}
    want = "The title A long& calm story, told at length. It goes on é ends here."
    assert [got[i] for i in range(4)] == [want, want, "", ""] and len(got) == 6


@pytest.mark.parametrize("page, want", [
    ("<div><p>a <video src=x> b<p>c</div><p>d", ["a", "b", "c", "d"]),
    ("<p>a <select><option>x<option>y</select> b<p>c", ["a", "b", "c"]),
    ("<p>a <svg><svg><text>x</text></svg>y</svg>b<p>c", ["a b", "c"]),
    ("<p>a<object>x<p>y</p>z</object><p>c</p><noscript>d", ["a", "c", "d"]),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", ["so x=2 holds"]),
    ("<div><audio>a</div><div>b<audio>x</audio></div>", ["a", "b"]),
])
def test_only_closed_elements_hide_their_text(page, want):
    assert [b.text for b in split_blocks(page)] == want


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((60, 32))
    data = np.repeat(centres, 5, axis=0) + 0.2 * random.standard_normal((300, 32))
    rows = [(i, v.astype(np.float32).tolist(), int(i % 10 == 0)) for i, v in enumerate(data)]
    rows += [(300 + i, rows[7][1], 0) for i in range(20)]  # equal copies
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[7][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [(i, v, k) for i, v, k in rows if i < 400]
    unit = np.array([v for _, v, _ in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([k for *_, k in usable])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    low = np.arange(len(usable))
    for _ in usable:
        low = np.where(linked, low, 10**6).min(axis=1)
    want = {i: (int(n) - 1, int(k)) for i, n, k in zip([i for i, *_ in usable], linked.sum(axis=1), low)}
    want |= {i: (0, i) for i, *_ in rows if i >= 400}
    ids = [i for i, *_ in usable]
    want = {i: (n, ids[k] if i < 400 else k) for i, (n, k) in want.items()}
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.group_near_vectors(table).collect()}
    assert got == want
    assert vectors.group_near_vectors(table.filter("false")).count() == 0


@pytest.mark.parametrize("dim, rows", [(64, 600_000), (64, 20_000_000), (3, 1000), (16, 60_000)])
def test_near_vectors_share_a_filter_in_tables_of_any_size(dim, rows):
    a, b = np.random.default_rng(7).standard_normal((2, 500, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    apart = np.ones(500, bool)
    for code in vectors.cap_filters(dim, rows, 0.93):
        of_a, of_b = code.scores(a), code.scores(b)
        for i in np.flatnonzero(apart):
            apart[i] = not np.intersect1d(code.decode([s[i] for s in of_a]), code.decode([s[i] for s in of_b])).size
    assert apart.sum() <= 5


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 199: 199, 200: 199}
