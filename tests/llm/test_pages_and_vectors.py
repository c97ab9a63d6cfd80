"""Page texts by hand-worked pages, cuts and vector links by brute force."""

from itertools import product

import numpy as np

from lojaflow.llm.mincut import cut_sides
from lojaflow.llm.pages import extract_text, main_text
from lojaflow.llm.vectors import near_vectors


def test_cut_is_the_cheapest_of_all():
    random = np.random.default_rng(0)
    for _ in range(40):
        leaning = random.integers(-5, 6, 7).tolist()
        edges = [(i, j, int(random.integers(0, 4))) for i in range(7) for j in range(i)]

        def cost(sides):
            against = sum(abs(x) for x, side in zip(leaning, sides) if x and (x > 0) != side)
            return against + sum(w for i, j, w in edges if sides[i] != sides[j])

        assert cost(cut_sides(leaning, edges)) == min(map(cost, product([True, False], repeat=7)))


def test_page_texts(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>One\n  two <b>three</b>.<p>Four&nbsp;five.</p><div class='comments'><p>Great post, thank you very much!</p></div></article>"
    page = f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=x>Home</a></nav><div id='cookie-notice'>We use cookies.</div>{article}<aside>More</aside><footer>&copy; us</footer></body></html>"
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<!-- open", None), (5, "<div>" * 5000 + "<p>A long enough sentence stays here.", None)], "page_id long, html string, text string")
    got = [(r.text, r.n_chars) for r in extract_text(pages).orderBy("page_id").collect()]
    first = "A & B\nOne two three.\nFour five."
    last = "A long enough sentence stays here."
    assert got == [(first, len(first)), ("", 0), ("", 0), ("", 0), (last, len(last))]
    assert extract_text(pages.limit(0)).count() == 0


def test_names_of_outer_elements_do_not_hide_an_article():
    prose = "The river rose by two metres in the night, and the people of the lower town carried what they could to the hill, " * 3 + "as before."
    for page in (
        f"<body class='post has-sidebar'><p>{prose}</p><p>Short end.</p><div class=sidebar>More news</div></body>",
        f"<body><div class='content-with-sidebar'><p>{prose}</p><p>Short end.</p><div class=sidebar>More news</div></div></body>",
        f"<body><div class='banner page'><article><p>{prose}</p><p>Short end.</p></article><div class=sidebar>More news</div></div></body>",
        f"<body class=modal><div class=widget><main><p>{prose}</p><p>Short end.</p><div class=related>More news</div></main></div></body>",
    ):
        assert main_text(page) == f"{prose}\nShort end."
    assert main_text(f"<body><div class=widget><p>{prose}</p></div><div class=widget>More news</div></body>") == prose


def test_named_boilerplate_stays_out_at_any_length():
    prose = "The river rose by two metres in the night, and the people of the lower town carried what they could to the hill."
    extra = "I have lived here for years and never saw the water come this far up the road before."
    for words in (10, 20, 50, 200):
        text = " ".join((extra.split() * 12)[:words]) + "."
        for opening in ("div class=comments", "section id='comments'", "div class='sidebar left'", "div class=advert", "div class=cookie-notice", "form action=/x"):
            other = f"<{opening}><p>{text}</p></{opening.split()[0]}>"
            assert main_text(f"<body><article><p>{prose}</p>{other}<p>Short end.</p></article></body>") == f"{prose}\nShort end."
            assert main_text(f"<body><article><p>{prose}</p></article>{other}</body>") == prose
            assert main_text(f"<body><h1>Flood</h1><div><p>{prose}</p><p>{prose}</p></div>{other}</body>") == f"Flood\n{prose}\n{prose}"
    comments = f"<div class=comments><article><p>{extra}</p></article></div>"
    assert main_text(f"<body><div class='page widget'><article><p>{prose}</p></article></div>{comments}</body>") == prose
    assert main_text(f"<body><form><div><p>{prose}</p></div><p><input name=q></p></form>{comments}</body>") != ""
    assert main_text(f"<body><form><div><p>{prose}</p></div></form><div class=comments><p>{extra}</p></div></body>") == prose


def test_vectors_of_every_width_are_compared(spark):
    rows = [(1, [1.0, 0.01]), (2, [1.0, 0.02]), *((i, [float(i == k) for k in (3, 4, 5)]) for i in (3, 4, 5)), (6, [0.0, 0.1, 0.99]), (7, [2.0]), (8, [-2.0]), (9, [3.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (1, 7), 8: (0, 8), 9: (1, 7)}


def test_vector_links_against_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 16))
    vectors = [(centres[i % 60] + random.normal(size=16) * 0.08).tolist() for i in range(300)]
    vectors[7] = vectors[8]
    labels = [i % 3 if i % 50 else None for i in range(300)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    table = spark.createDataFrame([(i, v, x) for i, (v, x) in enumerate(zip(vectors + odd, labels + [0] * len(odd)))], "vec_id long, embedding array<float>, label int")
    exact = np.array([np.float32(v) for v in vectors], float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = (exact @ exact.T >= 0.93) & np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    found = sum(got[i].n_links for i in range(300))
    assert len(got) == 306 and 0.95 * linked.sum() <= found <= linked.sum() and linked.sum() > 500
    assert all(got[i].n_links <= linked[i].sum() for i in range(300))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(300, 306))
    assert near_vectors(table.limit(0)).count() == 0
