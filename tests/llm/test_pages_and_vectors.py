"""Page, URL and vector operators over small rows made up for the tests."""

import numpy as np
import pytest

from quarry.llm import embedding_duplicates, main_text, url_filter
from quarry.llm.components import components


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_longest_rule_wins(spark):
    rules = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("block", "good.net", "/en/bad"), ("allow", "org", "/")]
    urls = {
        "http://A.good.NET/en/x?q": ("a.good.net", "/en/x", "good.net/en/", "allow"),
        "http://good.net/en/bad1#f": ("good.net", "/en/bad1", "good.net/en/bad", "block"),
        "http://xgood.net/en/": ("xgood.net", "/en/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, hash string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == urls


def test_cascade_is_exact_over_its_universe(spark):
    hashes = spark.range(20_000).selectExpr("xxhash64(id) hash", "id")
    cascade = url_filter.build_cascade(hashes.where("id < 500").select("hash"), hashes.select("hash"))
    rows = hashes.collect()
    found = cascade.listed(np.array([r.hash for r in rows]))
    assert found.tolist() == [r.id < 500 for r in rows]


def test_main_text_without_furniture(spark):
    page = (
        "<head><title>t</title></head><body><header>Site</header><div class='x1'><a>Tip</a> of the day</div>"
        "<div><h1>T&eacute;a {i}</h1><p>One <b>b</b>old&nbsp;{i}<p>two<script>x<p></script></div>"
        "<div class='user-comments'>first!</div><!-- <p>no</p> --><footer>f</footer></body>"
    )
    rows = [(i, "http://a.example/", page.replace("{i}", str(i))) for i in range(8)] + [(8, None, None), (9, "", "a < b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {**{i: f"Téa {i} One bold {i} two" for i in range(8)}, 8: "", 9: "a < b"}


def test_copies_of_a_page_keep_their_text(spark):
    marked = "<body><div class='w'><article><h1>Tea</h1><div>Leaves {i}</div></article></div></body>"
    plain = "<body><div class='x1'>Tip of the day</div><div class='b'><p>Long story {i}</p></div></body>"
    rows = [(i, f"http://a.example/?v={i}", marked.replace("{i}", "dry")) for i in range(6)]
    rows += [(10 + i, f"http://b.example/?v={i}", plain.replace("{i}", str(max(0, i - 60)))) for i in range(66)]
    rows += [(100 + i, "http://c.example/", marked.replace("{i}", "dry").replace("Tea", f"Tea {i}")) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert all(found[i] == "Tea Leaves dry" and found[100 + i] == f"Tea {i} Leaves dry" for i in range(6))
    assert all(found[10 + i] == f"Long story {max(0, i - 60)}" for i in range(66))


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    vectors = [list(map(float, centres[i % 40] + random.normal(size=16) * 0.1)) for i in range(200)]
    vectors[7], vectors[9] = vectors[5], [2 * x for x in vectors[5]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    group = np.arange(200)
    for _ in range(200):
        group = np.array([group[row].min() for row in links])
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None, 1.0]), (304, [])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.link_vectors(table, recall=0.999999).collect()}
    expected = {i: (int(links[i].sum()) - 1, int(group[i])) for i in range(200)}
    assert found == {**expected, **{i: (0, i) for i, _ in odd}}
    assert embedding_duplicates.link_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found_by_default(spark):
    random = np.random.default_rng(11)
    first, other = np.split(np.linalg.qr(random.normal(size=(3000, 64, 2)))[0], 2, axis=2)
    second = 0.9001 * first + np.sqrt(1 - 0.9001**2) * other
    vectors = np.concatenate([first, second])[:, :, 0].tolist()
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")
    linked = embedding_duplicates.link_vectors(table).where("n_links > 0").count()
    assert linked >= 0.995 * len(vectors)


@pytest.mark.parametrize(
    "source",
    [
        '<body class="single no-sidebar"><article><p>The story.</p></article></body>',
        '<div class="content ad-free"><p>The story.</p></div>',
        '<div class="has-sidebar"><main><p>The story.</p></main><div class="sidebar">Links</div></div>',
        '<article><section class="social-policy"><p>The story.</p></section><div class="social-share">Share</div></article>',
        '<div class="widget"><article><p>The story.</p></article></div><div class="related"><article>More</article></div>',
        '<div id="page-banner">Buy</div><p>The story.</p><div class="comments"><p>A much longer opinion of a reader.</p></div>',
    ],
)
def test_names_of_the_layout_do_not_empty_pages(source):
    assert main_text.Page(source).text() == "The story."
