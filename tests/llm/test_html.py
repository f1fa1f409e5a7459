"""Main text of made-up pages: surroundings by element and by template, broken markup, and tree matching."""

from functools import cache
import random

import pytest

from medledger.llm.html import align, extract_text, main_text, outline, read_page

PAGES = "page_id long, url string, html string, text string, n_chars string"


@pytest.mark.parametrize(("source", "text"), [
    ("", ""), (" \n ", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two <b>bold\n</b>word<br>next", "one\ntwo bold word next"),
    ("<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text</article><footer>End</footer>", "Title\nText"),
    ("<nav><a href=x>Home</a></nav><main>Text<aside>Also</aside> more</main>", "Text\nmore"),
    ("<body class='has-sidebar'><div id='cookieBanner'>OK?</div><div>Text</div><section class='reader comments'><article>Nice</article></section>", "Text"),
    ("<form action='/'><article><p>Text<form><label>Name</label></form></article>More</form>", "Text"),
    ("<script>var t='</p><article>no';</script><style>p{}</style><p>a < b and c <1 &lt;b&gt;</p>", "a < b and c <1 <b>"),
    ("<p title='a > b'>quoted</p><p title=it's>plain</p><!-- <p>no</p> --><p>last <a href='cut", "quoted\nplain\nlast"),
    ("<table><tr><td>a<td>b</div>c<tr><th>d</table>e", "a\nbc\nd\ne"),
    ("<p>one <span class='ad'>buy</span>two <span hidden>x</span></p><div><a>Home</a> <a>News</a></div>", "one two"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul></b></p></i>d", "a\nb\nc\nd"),
    ("<P>Gro&szlig;&#x20AC;&nbsp;1</P>", "Groß€ 1")])
def test_pages_on_their_own(source, text):
    assert main_text(source, None, set()) == text


def test_very_deep_and_very_wide_pages():
    assert main_text("<div>x" * 5000, None, set()) == "\n".join("x" * 5000)
    assert len(main_text("<p>a<h2>b" * 20_000 + "<" * 1000, None, set())) > 79_000


def test_matching_pairs_as_many_nodes_as_an_exhaustive_search():
    rng = random.Random(6)

    def tree(depth=0):
        return (rng.choice("abc") if depth else "", [tree(depth + 1) for _ in range(rng.randint(0, 3) if depth < 3 else 0)])

    def written(root):
        rows, waiting = [], [(root, 0)]
        for node, number in waiting:
            for child in node[1]:
                rows.append(f"{number} {child[0]}")
                waiting.append((child, len(rows)))
        return ",".join(rows)

    def best(a, b):
        if a[0] != b[0]:
            return 0

        @cache
        def of(i, j):
            if i == len(a[1]) or j == len(b[1]):
                return 0
            return max(of(i + 1, j), of(i, j + 1), best(a[1][i], b[1][j]) + of(i + 1, j + 1))
        return 1 + of(0, 0)

    for _ in range(300):
        a, b = tree(), tree()
        slots = align(written(a), written(b))
        used = [s for s in slots if s >= 0]
        assert len(used) == len(set(used)) == best(a, b)


def test_runs_of_equal_neighbours_are_one_node():
    long, short = (outline(read_page(f"<div><h2>t</h2>{'<p>x' * n}</div>")) for n in (9, 1))
    assert long[0] == short[0] == "0 div,1 h2,1 p"
    assert long[1] == [0, 1, 2, *[3] * 9]


def made_up_page(k, extra=""):
    """Markup without telling names: only other pages show what belongs to the site."""
    return (f"<title>No {k}</title><div><div>Our shop since 1990</div>{extra}</div><div><h1>Part {k}</h1>"
            f"<p>About part {k}.</p><p>Said on all pages, in the first place.</p><p>{'Many words. ' * (k % 3 + 1)}</p></div><div>Call us</div>")


def test_texts_that_pages_of_a_host_share_are_left_out(spark):
    rows = [(k, f"http{'s' * (k % 2)}://Shop.example.com:80/{k}", made_up_page(k, "<p>New</p>" * (k % 4 == 0))) for k in range(40)]
    # Copies of one article on a site of their own, and pages that stand alone.
    rows += [(100 + k, "https://copies.example.com/", made_up_page(7)) for k in range(30)]
    rows += [(200, None, made_up_page(1)), (201, "no address", made_up_page(2)), (202, "https://shop.example.com/x", None), (None, "https://shop.example.com", "")]
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], PAGES)
    got = extract_text(frame).collect()
    assert extract_text(frame, broadcast_bytes=-1).exceptAll(extract_text(frame)).count() == 0
    assert frame.columns[:2] + ["text", "n_chars"] == got[0].__fields__ and len(got) == len(rows)
    texts = {r["page_id"]: r["text"] for r in got}
    for k in range(40):
        assert texts[k].replace("New\n", "") == f"Part {k}\nAbout part {k}.\n{' '.join(['Many words.'] * (k % 3 + 1))}"
    for k, part in [(100, 7), (129, 7), (200, 1), (201, 2)]:
        assert texts[k] == main_text(made_up_page(part), None, set()) and "Call us" in texts[k]
    assert texts[202] == texts[None] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_an_empty_table(spark):
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []
