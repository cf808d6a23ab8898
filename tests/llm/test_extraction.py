import html
import re

import numpy as np
import pytest

from gridtally.llm.extraction.blocks import split_pages
from gridtally.llm.extraction.examples import generate_synthetic_examples
from gridtally.llm.extraction.features import extract_block_features
from gridtally.llm.extraction.lstm import SequenceLabeller
from gridtally.llm.extraction.main_text import extract_main_text, fit_block_labeller
from gridtally.llm.queries import page_main_texts, read_table
from tests.llm.made_up import collect_sorted, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"

# The pages below, including their notices and reader comments, are synthetic test data.
TITLE = "Harbour bridge reopens"
PARAGRAPHS = [
    "The harbour bridge reopened on Monday after eight months of repairs to its deck & cables.",
    "Engineers said that the work had finished two weeks early, and somewhat under its budget.",
    "Tolls stay.",
    "A second stage, which adds a cycle lane on the seaward side, is planned for next spring.",
]
ARTICLE_TEXT = "\n".join([TITLE, *PARAGRAPHS])
FIRST = f"<p>{html.escape(PARAGRAPHS[0])}</p>"
REST = "".join(f"<p>{p}</p>" for p in PARAGRAPHS[1:])
ARTICLE_HTML = f"<h1>{TITLE}</h1>{FIRST}{REST}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
COMMENT_HTML = "<p>I drove over it this morning, and I must say that it was a great deal smoother.</p>"
LAYOUTS = [
    f"""<header><h1>The Post</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><h2>Comments</h2><article>{COMMENT_HTML}</article></section></main>
        <aside>{COMMENT_HTML}</aside><footer>&copy; The Post</footer>""",
    f"""<body class=has-sidebar><div class=cookieBar>We use cookies on this site.</div>
        <div id=menu>{NAV_LINKS_HTML}</div><div class="post-body tag-social"><h1>{TITLE}</h1>{FIRST}
        <div class=ad-slot>Buy one today, and get another one for free.</div>{REST}</div>
        <div class=comment-list>{COMMENT_HTML * 6}</div><form><label>Your name</label></form>""",
    f"""<div class=q1>{NAV_LINKS_HTML}</div><div class=q2><div class=q3>{ARTICLE_HTML}</div>
        <div class=q4><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class=q5>&copy; The Post</div>""",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div><a href=/>Imprint</a></div>",
    f"<nav>{NAV_LINKS_HTML}</nav><article><header><h1>{TITLE}</h1></header>{FIRST}{REST}<footer>{NAV_LINKS_HTML}",
    ARTICLE_HTML,
]
CARD_HTML = f"<article class=card><h3><a href=/ferry>Ferry fares rise</a></h3>{COMMENT_HTML}</article>"
WRAPPED_PARAGRAPHS_HTML = "".join(
    f"<div class=txt><p>{html.escape(p)}</p></div>" for p in PARAGRAPHS
)
MISLEADING_LAYOUTS = [
    f"<nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><section>{CARD_HTML * 3}</section></main>",
    f"""<div id=topnav>{NAV_LINKS_HTML}</div><div id=maincontent>{ARTICLE_HTML}<div class=adbox>Buy one today, and
        get another one for free.</div></div><div id=usercomments>{COMMENT_HTML * 4}</div>""",
    f"<div class=hd>{NAV_LINKS_HTML}</div><div class=bd><h1>{TITLE}</h1>{WRAPPED_PARAGRAPHS_HTML}</div><div>{NAV_LINKS_HTML}</div>",
    f"""<nav>{NAV_LINKS_HTML}</nav><article class=post><header class=entry-header><h1 class=entry-title>
        {TITLE}</h1></header><div class=entry-content>{FIRST}{REST}</div></article>""",
    f"""<div class="layout sidebar-right"><div class=wide>{ARTICLE_HTML}</div>
        <div class=sidebar>{COMMENT_HTML}{NAV_LINKS_HTML}</div></div><div class=footer>&copy; The Post</div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_block_labeller(
        with_conflicting_columns(read_table(spark, small_dir, "pages"))
    )


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in split_pages([page])[0]]


def test_extracts_article_text_from_every_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = collect_sorted(
        read_table(spark, medium_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (id, url, extract_article(page), len(extract_article(page)))
        for id, url, page in pages
    ]
    assert collect_sorted(page_main_texts(spark, medium_dir), "*") == expected


@pytest.mark.parametrize("layouts", [LAYOUTS, MISLEADING_LAYOUTS])
def test_extracts_article_text_from_unseen_layouts(spark, labeller, layouts):
    extracted_df = extract_main_text(
        spark.createDataFrame(enumerate(layouts), PAGES_SCHEMA), labeller
    )
    assert collect_sorted(extracted_df, "page_id", "text") == [
        (id, ARTICLE_TEXT) for id in range(len(layouts))
    ]


def test_accuracy_on_held_out_synthetic_pages(labeller):
    pages, labels = zip(
        *generate_synthetic_examples(ARTICLE_TEXT.split(), 300, seed=99)
    )
    logits = labeller.logits(
        extract_block_features(pages), np.array([len(page) for page in pages])
    )
    assert np.mean((logits > 0) == np.concatenate(labels)) > 0.97


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    long_html = f"<nav>{NAV_LINKS_HTML}</nav><article>{(FIRST + REST) * 4000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<script>1"),
        (4, long_html),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    texts = [
        text
        for _, text in collect_sorted(
            extract_main_text(pages_df, labeller), "page_id", "text"
        )
    ]
    assert texts == [
        "",
        "",
        "",
        "\n".join(PARAGRAPHS * 4000),
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]


def test_fits_labeller_on_empty_table(spark):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    labeller = fit_block_labeller(empty_df, composed_pages=20, steps=2)
    assert extract_main_text(empty_df, labeller).collect() == []


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> \n c<P>d<br>e</p></p>f", ["ab c", "d", "e", "f"]),
        ("&lt;p&gt;&nbsp;&amp;amp; &#233;&#x41;&am", ["<p> &amp; éA&am"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        (
            '<p title="a>b">1 < 2 <span hidden>no</span><i style="display: none">no</i>',
            ["1 < 2"],
        ),
        ("<svg/>a<svg><text>no</text></svg><div><p>b</div>c<p", ["a", "b", "c"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A\ufffd"]),
    ],
)
def test_splits_malformed_html_into_blocks(page, blocks):
    assert extract_block_texts(page) == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<b>", "<a x='", "<!--", "<!", "<li><td>"]
)
def test_parses_pathological_html_in_linear_time(piece):
    assert extract_block_texts("a" + piece * 100_000) == ["a"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(5, rng, dense=4, hidden=3)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    lengths = np.array([3, 0, 5, 1])
    features = rng.normal(size=(9, 5))
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1, 0])

    def compute_loss() -> float:
        logits = model.logits(features, lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in model.gradients(features, lengths, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-7
        base_loss = compute_loss()
        model.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_logits_use_bidirectional_context_from_same_sequence_only():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(5, rng)
    lengths = np.array([5, 2])
    features = rng.normal(size=(7, 5))
    perturbed = [features + np.eye(7)[:, [row]] for row in (0, 4, 5)]
    middle_logit = model.logits(features, lengths)[2]
    assert [model.logits(x, lengths)[2] != middle_logit for x in perturbed] == [
        True,
        True,
        False,
    ]
