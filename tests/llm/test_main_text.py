"""Main text of small made-up pages."""

from __future__ import annotations

import random

from wayline.llm.main_text import main_text

LONG = "A sentence of the article that is long enough to weigh something. " * 2


def test_small_pages_never_fail_and_invent_nothing():
    rng = random.Random(3)
    parts = ["<p>", "</p>", "One.", "<nav>", "</nav>", "m", "<a href=x>", "</a>", "<div class=menu>", "</div>", LONG]
    parts += ["<article>", "</article>", "<main>", "<br>", "<h1>", "</h1>", "<!--", "<", "&amp;"]
    for _ in range(5000):
        page = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        for line in main_text(page).split("\n"):
            assert line == " ".join(line.split())
            assert "menu" not in line


def test_short_paragraphs_on_both_sides_of_furniture_stay():
    assert main_text("<p>One.</p><nav>m</nav><p>Two.</p>") == "One.\nTwo."


def test_linked_titles_and_paragraphs_stay_without_an_article_element():
    page = (
        "<nav><a href=a>Home</a></nav><h1><a href=b>Title</a></h1>"
        f"<p>{LONG}</p><p><a href=c>Linked paragraph</a></p><p>Short end.</p><footer>Imprint</footer>"
    )
    assert main_text(page) == f"Title\n{LONG.strip()}\nLinked paragraph\nShort end."
