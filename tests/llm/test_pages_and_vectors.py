"""Operators on web pages and on vectors."""

import numpy as np

from healthspark.llm import neighbours, pagetext

PAGES = "page_id long, url string, html string"


def test_main_text_of_articles_and_of_plain_templates(spark):
    article = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><article><h1>Head&amp;line</h1><p>A <b>b</b>old\n line"
        "<script>x='</p>'</script><p>Second<aside>Ad</aside><div id='comments'>Me too</div></article><footer>F</footer>"
    )
    plain = "<body><div class=top-menu>Menu</div><div id=note><p>Same on every page</div><section><p>Text {} &eacute;</section>"
    rows = [(1, "http://a.example/1", article), (2, None, None), (3, "http://c.example", ""), (4, "x", "loose & text")]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(4)]
    got = {r.page_id: r.text for r in pagetext.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[1] == "Head&line A bold line Second"
    assert (got[2], got[3], got[4]) == ("", "", "loose & text")
    assert got[12].endswith("Text 2 é") and "Menu" not in got[12]
    assert pagetext.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_layout_names_and_open_heads_hide_no_article(spark):
    pages = [
        "<html class=no-sidebar><body class='has-sidebar'><p>Text</p><div class=sidebar>Side</div>",
        "<body><article class='post comments-open'>Text<article class=comment>Me too</article></article>",
        "<body><main class='search-results'><p>Text</p></main>",
        "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><body><p>Text</p>",
        "<head><title>T</title><link rel=icon href=x><p>Text</p>",
    ]
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    got = pagetext.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert [r.text for r in got] == ["Text"] * len(pages)


def test_common_kinds_of_markup_hide_no_article(spark):
    pages = [
        "<body><form method=post runat=server id=form1><nav>Menu</nav><article><p>Text</p></article><input></form>",
        "<body><svg-icon></svg-icon><svg viewBox='0 0 1 1'/><article><p>Text</p></article>",
        "<body><div><div class='main-image'></div><p>Text</p></div>",
        "<body><p title=John's>Text</p><div class=menu title='x>y'>Menu</div>",
        "<body><p id=a\">Text</p>",
        "<body><article><section class='social-history'>Text</section><div class='social-links'>Share</div></article>",
        "<body><article><p>Text</p><form><p>Write to us</p><input></form></article>",
    ]
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    got = pagetext.extract_main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Text"] * len(pages)


def test_template_texts_inside_articles_are_left_out(spark):
    page = (
        "<body><div>Welcome to this site</div><article id='post-{0}' class='post tag-{1}'><p>Text {0}</p><p>More {0}</p>"
        "<div class=box>{2}</div></article>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i, "xyzabc"[i], "Read our offers")) for i in range(6)]
    # Only a few pages of this host have the box.
    rows += [(10 + i, f"http://b.example/{i}", page.format(i, "x", "Rate this")) for i in range(3)]
    rows += [(20 + i, f"http://b.example/{i}", f"<body><article><p>Note {i}</p></article>") for i in range(9)]
    got = {r.page_id: r.text for r in pagetext.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Note {i - 20}" if i >= 20 else f"Text {i % 10} More {i % 10}" for i, *_ in rows}


def test_near_copies_keep_the_texts_they_share(spark):
    page = "<body><div class=legal>Same {1}</div><div class=text><p>Shared one</p><p>Shared two</p><p>Own {0}</p></div>"
    for wrap in ("{}", "<article>{}</article>"):
        rows = [(i, f"http://a.example/{i}", wrap.format(page.format(i, "notice"))) for i in range(5)]
        got = pagetext.extract_main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()
        assert [r.text for r in got] == [f"Shared one Shared two Own {i}" for i in range(5)]


def test_templates_equal_classes_of_whole_occurrence_vectors(spark):
    rng = np.random.default_rng(3)
    pages = []
    for i in range(40):
        parts = [
            f"<div class={name}><p>Text {rng.integers(1 + k % 3)}</p></div>"
            for k, name in enumerate("uvwxyz") for _ in range(rng.integers(3))
        ]
        pages.append("<body>" + "".join(parts) + f"<p>Own {i}</p>")
    vectors, places = {}, {}
    for i, page in enumerate(pages):
        for element, text in pagetext.page_blocks(page):
            vectors.setdefault((element.token, text), [0] * len(pages))[i] += 1
            places.setdefault(element.token, set()).add(text)
    want = {
        place for place, texts in places.items()
        if len(texts) > 1 and len({tuple(vectors[place, text]) for text in texts}) == 1
        and sum(map(bool, vectors[place, None])) >= pagetext.LEAST_PAGES
    }
    table = spark.createDataFrame([(i, "http://a.example/", page) for i, page in enumerate(pages)], PAGES)
    (template,) = pagetext.deduce_templates(table).collect()
    assert want and set(template.fixed) == want and not template.has_article


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><script>now({})</script><div>Only text</div><section><p>And more</p></section>"
    for copies in (1, 2, 3, 8):
        rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(copies)]
        got = pagetext.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
        assert [r.text for r in got] == ["Only text And more"] * copies


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 12))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Rows that take no part.
    rows += [(900, None), (901, [0.0] * 12), (902, [float("nan")] + [1.0] * 11), (903, [None] + [1.0] * 11)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert got == {i: np.argsort(-scores[i], kind="stable")[:5].tolist() for i in range(0, 300, 20)}
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_recall_on_vectors_without_clusters(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(got[i * 100] & set(row.tolist())) / 20 for i, row in enumerate(best)]) >= 0.9
