"""Web pages and embeddings, with markup and vectors that the tests make up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.embedding_dedup import embedding_components, find_links
from orderlens.llm.html_extraction import extract_pages, main_text
from orderlens.llm.language_id import identify_languages

PAGE = """<html lang="fr"><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this</div>
<article><h1>A &amp; B</h1><p><b>One<br>two  <i>three</i><p>Four.</p>
<aside>Not this</aside><p>Last</p><div class="comments"><p>Nice!</p></div></article>
<footer>&copy; us</footer>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == "A & B\n\nOne two three\n\nFour.\n\nLast"
    body = "".join(f"<p>{'sentence ' * 20}{n}</p>" for n in range(3))
    plain = main_text(f"<body><div id='menu'>Home</div>{body}<div class='footer'>End</div></body>")
    assert len(plain.split("\n\n")) == 3 and "Home" not in plain and "End" not in plain
    assert [main_text(x) for x in ("", "<p></p>", "<nav>only</nav>")] == ["", "", ""]


def test_short_parts_of_an_unmarked_article_stay():
    long = "<p>" + "sentence " * 20 + "</p>"
    page = f"<div>Unmarked</div><nav>n</nav><div><h1>Title</h1><div class='share'>Share</div>{long}{long}" \
           "<div class='ad'>Buy</div><p>The end.</p></div><div class='site-footer'>Us</div>"
    got = main_text(page).split("\n\n")
    assert (got[0], got[-1], len(got)) == ("Title", "The end.", 4)


def test_layout_classes_hide_no_article():
    for name in ("has-sidebar", "no-sidebar", "content-sidebar-wrap"):
        for tag in ("article", "main"):
            assert main_text(f"<div class='{name}'><{tag}><p>Text of it</p></{tag}></div><p>Us</p>") == "Text of it"
    assert main_text("<div class='no-sidebar'><p>Text</p></div>") == "Text"
    assert main_text("<article>Own</article><div class='related'><article>A longer teaser</article></div>") == "Own"


def test_names_made_from_titles_hide_no_text():
    long = "A sentence of the section that has some forty letters. " * 3
    body = f"""<h2 id="search">Search</h2><h2 id="social-impact">Impact</h2><p id="side-effects">Effects</p>
        <section id="related-work"><h2>Related work</h2><p>{long}</p><p>End.</p></section>"""
    aside = """<div class="related"><a href="/a">A long title of another article on this site</a>
        <a href="/b">And one more title that is about as long as the first</a></div>
        <div class="share">Share this</div><div class="ad">Buy this now</div><div class="menu"><p>Home</p></div>"""
    comments = f"<div class='comments'><p>{long}</p></div><div class='sponsored-post'><p>{long}</p></div>"
    want = ["Search", "Impact", "Effects", "Related work", long.strip(), "End."]
    assert main_text(f"<article>{body}{aside}{comments}</article>").split("\n\n") == want


def test_pages_and_their_languages(spark):
    rows = [(1, "http://a.example.fr/x", PAGE, "c"), (2, None, None, None), (2, None, None, None), (3, "no address", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    texts = extract_pages(pages)
    assert sorted((r.page_id, r.n_chars) for r in texts.collect()) == [(1, len(main_text(PAGE))), (2, 0), (2, 0), (3, 0)]
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et les chiens", "fr"), (None, "fr"),
                                   ("x", None)], "text string, lang string")
    found = identify_languages(pages, known).collect()
    assert len(found) == 4 and all(r.lang in ("en", "fr") and 0 < r.probability <= 1 for r in found)
    assert identify_languages(pages.limit(0), known).count() == 0
    assert identify_languages(pages, known.limit(0)).where("lang IS NULL").count() == 4


def test_languages_of_sample_pages(spark, medium_dir):
    pages, docs = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("pages", "documents"))
    found = identify_languages(pages, docs)
    assert found.where(F.col("lang") == F.col("declared")).count() > 0.95 * pages.count()


def test_embedding_links_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    vectors = [c + random.normal(scale=0.25, size=16) for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], 2 * vectors[1]]
    rows = [(n, v.astype(np.float32).tolist()) for n, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0], []]
    rows += [(len(vectors) + n, v) for n, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("list", F.lit("x"))
    units = np.array([v for _, v in rows[:len(vectors)]], dtype=float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    label = np.arange(len(units))
    for _ in label:
        label = np.array([label[row].min() for row in near])
    got = {r.vec_id: r for r in embedding_components(table).collect()}
    assert [got[n].n_links for n in range(len(units))] == (near.sum(axis=1) - 1).tolist()
    assert [got[n].component_id for n in range(len(units))] == label.tolist()
    for n in range(len(units), len(rows)):
        assert (got[n].n_links, got[n].component_id, got[n].kept) == (0, n, True)
    assert embedding_components(table.limit(0)).count() == 0


def test_links_within_a_large_dense_group(spark):
    random = np.random.default_rng(6)
    group = random.normal(size=64) + random.normal(scale=0.27, size=(1_000, 64))
    vectors = np.concatenate([group, random.normal(size=(2_000, 64))]).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_components(table).collect()}
    assert links.sum() > 500_000 and [got[n] for n in range(len(vectors))] == links.tolist()


def links_of(vectors: np.ndarray) -> list[int]:
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    return ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()


def test_vectors_of_several_lengths_and_without_ids(spark):
    random = np.random.default_rng(8)
    rows, want = [], []
    for length, groups in ((16, 20), (5, 6), (3, 2)):
        vectors = np.repeat(random.normal(size=(groups, length)), 5, axis=0) + random.normal(scale=0.1, size=(5 * groups, length))
        vectors = vectors.astype(np.float32)
        rows += vectors.tolist()
        want += links_of(vectors)
    assert sum(want[100:]) > 100
    ids = [None if n % 5 == 0 or n >= 130 else n for n in range(len(rows))]
    table = spark.createDataFrame([*zip(ids, rows, range(len(rows)))], "vec_id long, embedding array<float>, place long")
    found = embedding_components(table).collect()
    assert sorted((r.vec_id or -1, r.n_links) for r in found) == sorted((n or -1, links) for n, links in zip(ids, want))
    assert all(r.component_id is not None for r in found if r.vec_id is not None)


def test_lists_of_centres_and_offsets(spark):
    random = np.random.default_rng(9)
    vectors = np.repeat(random.normal(size=(600, 24)), 4, axis=0) + random.normal(scale=0.15, size=(2_400, 24))
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(v, n, 1) for n, v in enumerate(vectors.tolist())], "vector array<float>, node long, copies long")
    found = find_links(table, len(vectors), 0.9, most_centres=20).groupBy("node").agg(F.sum("links").alias("n")).collect()
    assert sum(row.n for row in found) >= 0.95 * sum(links_of(vectors))


def test_components_of_long_paths(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}
