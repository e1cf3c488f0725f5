"""Main text, secrets, nearest neighbours and context trees on small made-up cases."""

from __future__ import annotations

import base64
import gzip
import itertools
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayline.llm import context_tree
from wayline.llm.main_text import main_text
from wayline.llm.neighbours import nearest
from wayline.llm.secret_scan import find_secrets, redact_secrets, scan

# Not a real credential: made up for the test.
SECRET = "password = made-up-value-1"


@pytest.mark.parametrize(
    "hide",
    [
        lambda s: s,
        quote,
        lambda s: quote(quote(s)),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(quote(s).encode())).decode(),
    ],
)
def test_secrets_in_layers(hide):
    hidden = hide(SECRET)
    assert ("assign", 5, 5 + len(hidden)) in [f[:3] for f in scan(f"é is {hidden} here")]


def test_every_copy_of_an_encoded_secret_is_found():
    hidden = base64.b64encode(SECRET.encode()).decode()
    text = f"{hidden} and {hidden}"
    assert [f[1:3] for f in scan(text)] == [(0, len(hidden)), (len(text) - len(hidden), len(text))]


def _encoded(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


@pytest.mark.parametrize(
    "text, hidden",
    [
        ("https://h.example/reset/{}/confirm", _encoded(SECRET)),
        ("https://h.example/a/{}", _encoded(SECRET + "?")),
        ("user-{} and", _encoded(SECRET)),
        ("my_id_{}", _encoded(SECRET)),
        ("{}", base64.b64encode(gzip.compress(gzip.compress(SECRET.encode()))).decode()),
        ("path/to/{}", base64.b64encode(gzip.compress(SECRET.encode())).decode()),
        # Begins with the two bytes of a zlib header.
        ("{}", _encoded("hbase " + SECRET)),
    ],
)
def test_secrets_beside_paths_and_in_repeated_compression(text, hidden):
    start = text.index("{")
    assert [f[:3] for f in scan(text.format(hidden))] == [("assign", start, start + len(hidden))]


@pytest.mark.parametrize("before", ["", "Data:\n\n", "Attachment\n"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n> "])
def test_secrets_in_wrapped_base64(before, line_end):
    lines = base64.encodebytes(("é " * 16 + SECRET + " and more" * 20).encode()).decode().split()
    text = before + line_end.join(lines) + "\nRegards\nAnn"
    # The secret begins on the first line and ends on the second.
    assert [f[:3] for f in scan(text)] == [("assign", len(before), len(before + line_end.join(lines[:2])))]
    packed = base64.encodebytes(gzip.compress((SECRET + str(list(range(99)))).encode())).decode().strip()
    assert [f[:3] for f in scan(f"{before}{packed}\nRegards")] == [("assign", len(before), len(before + packed))]


def test_redaction_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, f"a {SECRET} b"), (2, None), (3, ""), (4, "%%% \\u12")], "id int, text string")
    found = docs.withColumn("found", find_secrets(F.col("text")))
    clean = {r.id: r.t for r in found.select("id", redact_secrets(F.col("text"), F.col("found")).alias("t")).collect()}
    assert clean == {1: "a [secret] b", 2: None, 3: "", 4: "%%% \\u12"}


def test_main_text_leaves_furniture_out():
    prose = "The article goes on. " * 10
    page = (
        "<html><title>t</title><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        f"<article><header><h1>Title</h1></header><p>{prose}<p>Tom &amp;\n Ann<aside>More</aside><p>End.</article>"
        f"<div id=comments><p>{prose * 3}</div><script>'</p>'</script><footer>&copy;</footer>"
    )
    assert main_text(page) == f"Title\n{prose.strip()}\nTom & Ann\nEnd."
    assert main_text("") == main_text("<p></p>") == ""
    assert main_text(f"<div><a>Menu</a></div><div>{prose}</div>") == prose.strip()


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><article><h1>Title</h1><p>{0}</p></article></body>",
        "<body class='sidebar'><article class='post category-social'><h1>Title</h1><p>{0}</p></article></body>",
        "<article><h1 id='search'>Title</h1><section id='related-work'><p>{0}</p></section></article>",
        "<div class='site-footer'>Imprint</div><div class='widget'><h2 id='search-engines'>Title</h2><p>{0}</p></div>",
        "<article><h1>Title</h1><p>{0}</p></article><div class='comment-list'><p>{0}{0}{0}</p></div>",
    ],
)
def test_names_alone_do_not_make_an_article_furniture(page):
    prose = "The article goes on. " * 10
    assert main_text(page.format(prose)) == f"Title\n{prose.strip()}"


@pytest.mark.parametrize(
    "page",
    [
        "<main><h1>Title</h1><article><p>{0}</p><p><a href=x>Source</a></p></article><p>End.</p></main>",
        "<article><h1>Title</h1><p>{0}</p></article><article><a href=x>Source</a><p>End.</p></article>"
        "<article class='comment'><p>{0}{0}</p></article>",
    ],
)
def test_main_text_keeps_the_whole_article(page):
    prose = "The article goes on. " * 10
    assert main_text(page.format(prose)) == f"Title\n{prose.strip()}\nSource\nEnd."


def test_short_and_linked_lines_of_an_unmarked_article_stay():
    prose = "The article goes on. " * 10
    page = f"<nav>Menu</nav><h1>Title</h1><p>By Ann</p><p>In May</p><p>{prose}</p>"
    page += f"<p><a href=x>Source</a></p><p>{prose}</p><p>So.</p><p>End.</p><div><a>More</a></div>"
    assert main_text(page) == f"Title\nBy Ann\nIn May\n{prose.strip()}\nSource\n{prose.strip()}\nSo.\nEnd."


@pytest.mark.parametrize(("every", "block_rows"), [(50, 30), (5, 3)])
def test_nearest_neighbours(spark, every, block_rows):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 16)).round(1)
    vectors[150:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") % every == 0, block_rows=block_rows).orderBy("query_id", "rank").collect()
    norms = np.linalg.norm(vectors, axis=1)
    for query, part in itertools.groupby(found, lambda r: r.query_id):
        part = list(part)
        scores = vectors @ vectors[query] / (norms * norms[query])
        scores[query] = -2
        assert [r.rank for r in part] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in part], np.sort(scores)[::-1][:5], atol=1e-12)
        # Copies of one vector tie; the smaller id comes first.
        assert [r.vec_id for r in part] == np.lexsort((np.arange(200), -scores.round(12)))[:5].tolist()
    assert len({r.query_id for r in found}) == 200 // every
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_context_tree_predicts_as_sequential_weighting():
    """Probabilities of the eight bits after one context are those of a full tree, and sum to one over all bytes."""
    text = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    seen, counts = np.unique(context_tree.text_grams(text, 3), return_counts=True)
    context = seen[5] & ~np.uint64(255)
    every = context | np.arange(256, dtype=np.uint64)
    grams = np.union1d(seen[(seen >> np.uint64(24)) == (context >> np.uint64(24))], every)
    totals = np.zeros(len(grams))
    known = np.isin(grams, seen)
    totals[known] = counts[np.searchsorted(seen, grams[known])]
    bits, _ = context_tree.subtree(grams, totals, 3, 1)
    assert np.isclose(bits.prod(axis=0)[np.isin(grams, every)].sum(), 1)
