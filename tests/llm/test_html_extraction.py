import html
import random
import re
from collections import Counter

import pytest

from plumecast.llm import jobs
from plumecast.llm.dom import Tree, parse_page
from plumecast.llm.tree_matching import align
from tests.llm.corpus import generate_text, read_sample_rows, write_tables

# Synthetic page templates. The last five have no semantic tags or class names, so their boilerplate can only be
# detected by comparing pages.
LAYOUTS = {
    "named": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><div class='cookie-notice'>{legal}</div>"
        "<main class=has-sidebar><article><header><h1>{title}</h1></header>{body}<div class=adSlot>{own}</div>"
        "<form><p>{own}</form></article><section id=comments><article><p>{long_own}</article></section></main>"
        "<aside>{own}</aside><footer>{own}</footer>"
    ),
    "table": (
        "<form><table><tr><td class=menu>{menu}<td class=content><h1>{title}</h1>{body}"
        "<tr><td class=footer>{legal}</table></form>"
    ),
    "opaque": (
        "<div class=xa>{menu}</div>{optional}<div class=xb>{rotating}</div><div class=xc><h1>{title}</h1>"
        "<div class=xd>{body}<div class=xe>{rotating}</div></div></div><div class=xf><p>{own}</div>"
        "<div><p>{legal}</div>"
    ),
    "bare": "{optional}<div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{legal}</div>",
    "flat": "<div>{menu}</div><div>{rotating}</div><h1>{title}</h1>{body}<div>{legal}</div>",
    "branded": "<div><div><h1>Site</h1></div><div class=x><h2>{title}</h2>{body}</div><div><p>{own}</div></div>",
    "signed": "<div><h1>{title}</h1>{body}<p>Thank you for reading.</p></div>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title, *paragraphs = (
        generate_text((layout, seed, n), 25 if n else 4) for n in range(3 + seed % 4)
    )
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu=" | ".join(
            f"<a href=/{word}>{word}</a>" for word in generate_text(seed % 2, 6).split()
        ),
        legal=generate_text("legal", 200),
        rotating=generate_text(("advert", seed % 2), 12),
        optional="<div><div>On offer today</div></div>" * (seed % 3 == 0),
        own=generate_text(("own", seed), 10),
        long_own=generate_text(("own", seed), 300),
    )
    return markup, "\n\n".join([title, *paragraphs])


def extract_sample_article(markup: str) -> str:
    blocks = re.split(
        "<h1>|<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_extracts_article_text(spark, small_dir, tmp_path):
    cases = [
        (f"https://{layout}.example/{seed}", *make_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(8)
    ]
    cases += [
        (f"https://only-{layout}.example/", *make_page(layout, 1))
        for layout in ("named", "table")
    ]
    cases += [
        (f"https://pair.example/{seed}", *make_page("bare", seed)) for seed in (2, 3)
    ]
    cases += [
        (f"https://mirror.example/{n}", *make_page("named", n // 30)) for n in range(31)
    ]
    for _, url, markup in read_sample_rows(small_dir, "pages"):
        generic_markup = re.sub(
            r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", markup
        )
        cases += [
            (url, markup, extract_sample_article(markup)),
            ("//unnamed.example/", generic_markup, extract_sample_article(markup)),
        ]
    paragraphs = [generate_text(n, 8) for n in range(20_000)]
    cases += [
        (None, None, ""),
        ("no url", "", ""),
        ("http://a.example", "<nav>only a menu</nav>", ""),
        ("http://b.example", "just &lt;text&gt;", "just <text>"),
        ("http://c.example", "<div>" * 5000 + "deep", "deep"),
        (
            "http://d.example",
            "".join(f"<div>{text}</div>" for text in paragraphs),
            "\n\n".join(paragraphs),
        ),
    ]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [rows[20], (None, "http://e.example", "<p>no id", "no id")]

    result_rows = jobs.main_texts(
        spark, write_tables(tmp_path, pages=[row[:3] for row in rows])
    ).collect()

    expected = Counter((n, url, text, len(text)) for n, url, _, text in rows)
    assert [row[:2] for row in Counter(map(tuple, result_rows)) - expected] == []
    assert len(result_rows) == len(rows)


# Synthetic articles in common markup that is easily misclassified as boilerplate. Placeholders vary per page.
PAGE_TEMPLATE = (
    "<div><a href=/>Home</a> <a href=/news>News</a></div>%s<div><p>"
    + generate_text("legal", 200)
    + "</div>"
)
BOILERPLATE = (
    "<div class=sidebar><p>{x}</div><div class=comment-list><p>{y}<p>{z}</div>"
)
COMMON_PAGE_CASES = {
    "category": (
        "<article class='post category-social-media'><h2>{a}</h2><p>{b}<p>{c}</article>"
        + BOILERPLATE,
        "a b c",
    ),
    "wrapper": (
        "<div class='content has-sidebar'><h2>{a}</h2><p>{b}<p>{c}</div>" + BOILERPLATE,
        "a b c",
    ),
    "misnamed": (
        "<div class='wide sidebar'><div><p>{a}<p>{b}<p>{c}</div>"
        + BOILERPLATE
        + "</div>",
        "a b c",
    ),
    "ids": (
        "<article><h1>{a}</h1><p>{b}<section id=related-work><h2 id=search>{c}</h2><p>{d}</section></article>",
        "a b c d",
    ),
    "lead": (
        "<h1>{a}</h1><div class=lead>{b}</div><div class=text><p>{c}<p>{d}</div>",
        "a b c d",
    ),
    "anchor": (
        "<article><h1>{a}</h1><p>{b}<h2><a href=#x>{c}</a></h2><p>{d}</article>",
        "a b c d",
    ),
    "labels": (
        "<article><h1>{a}</h1><p>{b}<p>{c}<h2>Facts</h2><table><tr><th>Price<td>{d}</table></article>",
        "a b c Facts Price d",
    ),
    "sections": (
        "<div><h2>{a}</h2><section><h2>{b}</h2><p>{c}<p>{d}</section></div>"
        + BOILERPLATE,
        "a b c d",
    ),
    "deep": (
        "<div>" * 1500 + "<div><h1>{a}</h1><p>{b}<p>{c}</div>" + BOILERPLATE,
        "a b c",
    ),
    "wide": (
        "<article><h1>{a}</h1><p>{b}"
        + "<div></div>" * 40
        + "<div>{c}</div><div>Follow us</div>",
        "a b c",
    ),
}


def test_extracts_complete_article_from_common_markup(spark, tmp_path):
    def make_case(
        host: str, markup: str, blocks: str, seed: int
    ) -> tuple[str, str, str]:
        fields = {name: generate_text((host, seed, name), 20) for name in "abcdxyz"}
        article = "\n\n".join(fields.get(name, name) for name in blocks.split())
        return (
            f"https://{host}.example/{seed}",
            PAGE_TEMPLATE % markup.format(**fields),
            article,
        )

    cases = [
        make_case(host, *layout, seed)
        for host, layout in COMMON_PAGE_CASES.items()
        for seed in range(8)
    ]
    cases += [
        make_case("wrapper", BOILERPLATE, "", 9),
        ("https://lonely.example", BOILERPLATE, ""),
    ]
    for n in range(8):
        cases.append(make_case("twice", "<div><p>{a}<p>{b}</div>", "a b", n // 2))
        cases.append(
            make_case(
                "stamped",
                f"<div><p>{{a}}<p>{{b}}</div><footer>Visitor {n}</footer>",
                "a b",
                n // 2,
            )
        )

    result_df = jobs.main_texts(
        spark,
        write_tables(tmp_path, pages=[(n, *case[:2]) for n, case in enumerate(cases)]),
    )

    assert {
        row.url for row in result_df.collect() if row.text != cases[row.page_id][2]
    } == set()


def test_alignment_size_matches_recursive_reference():
    def reference_match_count(
        tree: Tree, template: Tree, tree_nodes: list[int], template_nodes: list[int]
    ) -> int:
        if not tree_nodes or not template_nodes:
            return 0
        best = max(
            reference_match_count(tree, template, tree_nodes[1:], template_nodes),
            reference_match_count(tree, template, tree_nodes, template_nodes[1:]),
        )
        if tree.labels[tree_nodes[0]] != template.labels[template_nodes[0]]:
            return best
        descendant_matches = reference_match_count(
            tree,
            template,
            tree.children()[tree_nodes[0]],
            template.children()[template_nodes[0]],
        )
        return max(
            best,
            1
            + descendant_matches
            + reference_match_count(tree, template, tree_nodes[1:], template_nodes[1:]),
        )

    rng = random.Random(0)
    for _ in range(300):
        tree, template = (
            Tree(
                ["body", *rng.choices("aab", k=size)],
                [-1, *(rng.randint(0, n // 2) for n in range(size))],
            )
            for size in rng.choices(range(14), k=2)
        )
        alignment = align(tree, template)
        assert (
            len(alignment)
            == len(set(alignment.values()))
            == reference_match_count(tree, template, [0], [0])
        )
        for node, template_node in alignment.items():
            assert tree.labels[node] == template.labels[template_node]
            matched_children = [
                alignment[child]
                for child in tree.children()[node]
                if child in alignment
            ]
            assert matched_children == [
                child
                for child in template.children()[template_node]
                if child in alignment.values()
            ]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b> <i>c\n\t d</i><br>e<p>f", ["ab c d e", "f"]),
        ("<p>&amp;lt; &eacute;&#233;&#xE9;&nbsp;x & y", ["&lt; ééé x & y"]),
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c --><p>x",
            ["x"],
        ),
        ("<div>a<p>b</p>c</span></div>d", ["a", "b", "c", "d"]),
        ("<p hidden>a<p style='display: none'>b<p>c<button>d</button>", ["c"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]),
    ],
)
def test_parse_page_extracts_text_blocks(markup, texts):
    assert [block.text for block in parse_page(markup)[1]] == texts


def test_alignment_matches_by_subtree_not_position():
    template, _ = parse_page("<div><h1></h1><p></p></div><div><ul></ul></div>")
    tree, _ = parse_page(
        "<div></div><div><h1></h1><p></p><p></p></div><nav></nav><div><ul></ul></div>"
    )
    assert align(tree, template) == {0: 0, 2: 1, 3: 2, 4: 3, 6: 4, 7: 5}
