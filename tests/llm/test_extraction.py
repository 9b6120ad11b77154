"""Pages whose names mislead, and tree alignment against plain recursion."""

from __future__ import annotations

import random
import time
import tracemalloc

import pytest

from riskframe.llm.extraction import Node, align, main_text, nodes, parse, skeleton

# Made-up pages.
STORY = "<h1>Harbour opens again</h1><p>After two years of work the harbour is open.</p><p>The first ships arrived on Monday morning.</p>"
TEXT = "Harbour opens again\nAfter two years of work the harbour is open.\nThe first ships arrived on Monday morning."
TEASER = "<article><h3>Bridge closed</h3></article><article><h3>New bus line</h3></article>"


@pytest.mark.parametrize("page,text", [
    (f"<body><form id=aspnetForm><div class=menu>Home News</div><div>{STORY}</div><div class=footer>Imprint</div></form>", TEXT),
    ("<body><nav>Home</nav><div class='elementor-widget elementor-widget-heading'><h1>Harbour opens again</h1></div>"
     "<div class='elementor-widget elementor-widget-text-editor'>" + STORY.partition("</h1>")[2] + "</div><div class='widget widget_tags'>tags</div>", TEXT),
    (f"<body><div class='right-sidebar'><div>{STORY}</div><div class='sidebar'><ul><li>Most read</ul><p>Weather</div></div>", TEXT),
    (f"<body><div class='content'>{STORY}</div>{TEASER}", TEXT + "\nBridge closed\nNew bus line"),
    (f"<body><article>{STORY}</article><div>by the way</div><article><p>Part two follows here.</article>", TEXT + "\nPart two follows here."),
    (f"<body><div>{STORY}<p class='share-price'>The share rose to 12.</p><p class='share-buttons'>Tweet</p></div>", TEXT + "\nThe share rose to 12."),
    (f"<body><article>{STORY}</article><div class='comments-area'>" + "<p>I remember the old harbour very well.</p>" * 50 + "</div>", TEXT),
    (f"<body><article>{STORY}</article><div class='sidebar'>" + "<p>Read this other story as well.</p>" * 50 + "</div>", TEXT),
    (f"<body><div>{STORY}</div><div class='sidebar'><ul>" + "<li>Another headline of the week</li>" * 12 + "</ul></div>", TEXT)],
    ids=["form", "page builder", "named after the sidebar", "teasers", "two parts", "share price", "comments", "long sidebar", "headlines"])
def test_names_are_evidence_not_proof(page, text):
    assert main_text(parse(page), set()) == text


def plain_match(a, b):
    """Nodes in the largest match, by the recursion that defines it."""
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            both = best[i][j] + plain_match(x, y) if x[0] == y[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], both)
    return 1 + best[-1][-1]


def random_page(draw, depth=0):
    if depth == 3 or draw.random() < 0.3:
        return draw.choice("xyz")
    return "".join(f"<{name}>{random_page(draw, depth + 1)}</{name}>" for name in draw.choices(["div", "p", "section"], k=draw.randrange(1, 6)))


def tree(page):
    return Node(skeleton(page), iter(range(1 << 60)))


def test_alignment_equals_plain_recursion():
    draw = random.Random(7)
    for _ in range(400):
        ours, theirs = parse(random_page(draw)), parse(random_page(draw))
        found = []
        assert align(ours, tree(theirs), found) == plain_match(skeleton(ours), skeleton(theirs))
        assert len({number for _, number in found}) == len(found) == len({id(block) for block, _ in found})
        numbers = [number for _, number in found]
        assert sorted(numbers) == sorted(set(numbers))


def test_long_pages_align_in_little_time_and_memory():
    """Pages of 10,000 paragraphs that agree neither at the start nor at the end."""
    draw = random.Random(1)
    body = lambda: "".join(draw.choice(["<p>a</p>", "<p>b</p>", "<div><p>c</p></div>"]) for _ in range(10_000))
    ours, theirs = parse(f"<body><ul>x</ul>{body()}<table>y</table>"), tree(parse(f"<body><table>x</table>{body()}<ul>y</ul>"))
    start, found = time.perf_counter(), []
    tracemalloc.start()
    size = align(ours, theirs, found)
    assert tracemalloc.get_traced_memory()[1] < 300e6 and time.perf_counter() - start < 30
    tracemalloc.stop()
    assert nodes(ours) * 0.7 < size < nodes(ours)
