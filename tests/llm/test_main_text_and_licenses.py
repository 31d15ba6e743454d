"""Main text of invented pages, and licences written in other ways."""

from __future__ import annotations

import random
import re
import textwrap
import time
from pathlib import Path

import paysieve.llm
from paysieve.llm.licenses import find_licenses, known_licenses
from paysieve.llm.main_text import best_stretch, extract_main_text, main_text

# Invented pages.
ARTICLE = "<h1>On  rivers</h1><p><b>Rivers run &amp; run<br><p>They carry<i>&nbsp;sand</i>,\n stone and leaf<b>s</b> to the sea every day of the year.</p><ul><li>One <a href='x>y'>link</a></li></ul><p>End.</p>"
AROUND = '<!DOCTYPE html><head><title>On rivers</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home page of the site</a></ul></nav><!-- x --><div class="top ad">Buy these very good boats now or never, my friend.</div>{}<div id="comments"><p>I liked this text very much, thank you for it all.</p></div><footer>&copy; river</footer>'
TEXT = "On rivers\nRivers run & run\nThey carry sand, stone and leafs to the sea every day of the year.\nOne link\nEnd."


def test_article_without_its_surroundings(spark):
    pages = [AROUND.replace("{}", f"<article>{ARTICLE}</article>"), AROUND.replace("{}", f"<div>{ARTICLE}</div>")]
    rows = [(i, "u", p, "x") for i, p in enumerate([*pages, None, "", "<nav>a b c</nav>", "plain words only", "<p>cut off &am", "a < b <"])]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert [r.text for r in got.orderBy("page_id").collect()] == [TEXT, TEXT, "", "", "", "plain words only", "cut off &am", "a < b <"]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def words(n: int, word: str) -> str:
    return " ".join([word] * n)


def test_interrupted_articles_are_whole():
    # Invented pages; every tag costs as much as it can.
    cost = dict.fromkeys("p div form li ul a article main label input".split(), 4.0)
    form = f"<form><p>{words(60, 'subscribe')}</p><label>mail</label><input></form>"
    start, end = words(500, "river"), words(40, "sea")
    assert main_text(f"<div><p>{start}</p>{form}<p>{end}</p></div>", cost) == f"{start}\n{end}"
    assert main_text(f"<div><p>{end}</p>{form}<p>{start}</p></div>", cost) == f"{end}\n{start}"
    items = "<ul>" + "".join(f"<li><a>{x}</a></li>" for x in "abc") + "</ul>"
    assert main_text(f"<article>{items}<p>{start}</p>{items}</article>", cost) == "\n".join([*"abc", start, *"abc"])


def test_wrapped_articles_are_found():
    # Invented pages.
    head = "On the long and quiet rivers of the north"
    text, menu = words(200, "river"), "<nav>home</nav><div class='sidebar'>more to read</div>"
    for page in (
        f"<form id='aspnetForm'>{menu}<h1>{head}</h1><p>{text}</p></form>",
        f"<div class='has-sidebar'>{menu}<h1>{head}</h1><p>{text}</p></div>",
        f"<form><div class='no-sidebar'>{menu}<article><h1>{head}</h1><p>{text}</p></article></div></form>",
        f"<nav>{words(900, 'link')}</nav><div class='has-sidebar'>{menu}<main><h1>{head}</h1><p>{text}</p></main></div>",
        f"<form><h1>{head}</h1><p>{text}</p><div class='comments'><p>{words(900, 'nice')}</p></div></form>",
        f"<article><h1>{head}</h1><p>{text}</p></article><div class='comments'><article>{words(900, 'nice')}</article></div>",
    ):
        assert main_text(page, {}) == f"{head}\n{text}", page[:60]


def test_best_stretch_equals_trying_all():
    draw = random.Random(3)
    for _ in range(300):
        scores = [(draw.choice([0, 1, 2, 5]), draw.choice([0, 0, 1, 3, 9])) for _ in range(draw.randint(0, 9))]
        total = {(i, j): sum(g for _, g in scores[i:j]) - sum(c for c, _ in scores[i + 1 : j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)}
        span = best_stretch(scores)
        assert total.get((span.start, span.stop), 0) == max([0, *total.values()])


def test_the_scan_leaves_out_menus_without_telling_names():
    # Invented page without a marked article: link lists and a notice that only their tags give away.
    links = "<ul class='x1'>" + "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(9)) + "</ul>"
    page = f"<div>{links}</div><div><h1>On rivers</h1><p>{words(80, 'river')}</p><p>{words(40, 'sea')}</p></div><div>{links}<span>All rights</span></div>"
    cost = {"h1": 0.02, "p": 0.02}
    assert main_text(page, cost) == f"On rivers\n{words(80, 'river')}\n{words(40, 'sea')}"


def test_identifiers_from_headings_and_formulas_stay():
    # Invented article.
    page = "<article><h2 id='related-work'>Related work</h2><section id='search-algorithms'><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p></section><div id='comments'>Nice!</div></article>"
    assert main_text(page, {}) == "Related work\nSo x=1 holds."


def test_long_broken_pages_take_little_time():
    # Deliberately broken markup of about a megabyte each.
    for part in ("x <b ", "<b>x", "<b 'x", "<b \"' ", "<script ", "<!-- ", "<! ", "</p ", "<p><i>", "<div class='ad'>", "<a \"<a\"", "</b>x<i>", "<b '\" <b \"'"):
        began = time.process_time()
        main_text(part * (1_000_000 // len(part)), {})
        assert time.process_time() - began < 20, part


def test_licences_in_other_spellings(spark):
    mit = (Path(paysieve.llm.__file__).parent / "license_texts" / "MIT.txt").read_text()
    rows = [
        (1, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Someone").replace("SUBLICENSE", "sub-licence").replace(",", " ;\n")),
        (2, "released under the mit licence"),
        (3, "A story.\n\nLicensed under CC BY-NC 4.0.\nIts end."),
        (4, mit + "and more"),
        (5, None),
        (6, ""),
        (7, "Copyright 2001 Someone"),
    ]
    got = find_licenses(spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, digest string"), known_licenses(spark))
    assert sorted((r.doc_id, r.line, r.license_id) for r in got.collect()) == [(1, 0, "MIT"), (2, 0, "MIT"), (3, 3, "CC-BY-NC-4.0")]


def test_full_texts_in_any_wrapping(spark):
    def wrap(text: str, width: int) -> str:
        parts = re.split(r"\n\s*\n", text)
        return "\n\n".join(p if re.search(r"(?i)copyright [(\[]|reserved", p) else textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False) for p in parts)

    files = sorted((Path(paysieve.llm.__file__).parent / "license_texts").glob("*.txt"))
    rows = [(f"{p.stem} {width}", wrap(p.read_text(), width)) for p in files for width in (30, 66, 67, 72, 79, 100)]
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {p.stem for p in files}
    isc = next(p for p in files if p.stem == "ISC").read_text().replace("that the above copyright", "that the above\ncopyright").replace("<year> <copyright holders>", "2001 Someone")
    rows += [("ISC usual", isc), ("ISC untitled", isc.partition("\n\n")[2])]
    got = find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), known_licenses(spark)).where("line = 0").collect()
    assert {(r.doc_id, r.license_id) for r in got} == {(name, re.split("[ ~]", name)[0]) for name, _ in rows}
