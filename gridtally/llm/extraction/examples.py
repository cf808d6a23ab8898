"""Build training examples without manual annotation.

Real pages are weakly labelled where their markup is unambiguous. To cover the remaining cases,
their words also fill synthetic pages with known labels, varied layouts and often no semantic cues.
"""

import math
from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from gridtally.llm.extraction.blocks import (
    Block,
    find_block_groups,
    is_card,
    split_pages,
)
from gridtally.llm.extraction.markup import (
    ANY_CUE,
    CUE_WORDS,
    CUE_BITS,
    FURNITURE,
    HEADINGS,
    IN_UNKNOWN_BOX,
    TAG_BITS,
)

Example = tuple[list[Block], list[float]]

# Unicode private-use character that marks article text in a synthetic page.
_MARK = "\ue000"
_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_IN_ARTICLE_SECTIONS = ("advert", "sidebar", "form", "notice", "footer", "comments")
# HTML templates for a user comment, formatted with the author's name and the comment text.
_COMMENT_TEMPLATES = (
    "<div><b>{}</b><p>{}</p></div>",
    "<li><div>{}</div>{}</li>",
    "<p>{}: {}</p>",
    "<div><a>{}</a><div>{}</div><a>Reply</a></div>",
    "<div><h4>{}</h4><div><p>{}</p></div></div>",
    "<article><footer>{}</footer><div class=content><p>{}</p></div></article>",
)


def label_by_markup(page: list[Block]) -> list[float]:
    """Label each block from its markup: 1 for article content, 0 for boilerplate, NaN if unsure."""
    candidates = [block for block in page if not block.path & FURNITURE]
    content = [block for block in candidates if block.path & CUE_BITS["content"]]
    if 2 * sum(len(block.text) for block in content) <= sum(
        len(block.text) for block in candidates
    ):
        return [math.nan] * len(page)
    has_article = any(block.path & TAG_BITS["article"] for block in content)
    article_bit = TAG_BITS["article"] if has_article else CUE_BITS["content"]
    article_header_bits = CUE_BITS["content"] | CUE_BITS["header"]

    def label_block(block: Block, in_card: bool) -> float:
        if block.path & ANY_CUE == article_header_bits and block.box.tag in HEADINGS:
            return math.nan
        if block.path & FURNITURE:
            return 0
        if (
            block.path & article_bit
            and not block.path & IN_UNKNOWN_BOX
            and block.linked_share < 0.5
        ):
            return math.nan if in_card else 1
        return (
            math.nan if block.path & CUE_BITS["content"] or block.box.tag == "h1" else 0
        )

    return [
        label_block(block, is_card(group, page))
        for block, group in zip(page, find_block_groups(page))
    ]


def generate_synthetic_examples(
    words: Sequence[str], num_pages: int, seed: int
) -> list[Example]:
    """Generate labelled pages with random layouts, filled with spans of the given words."""
    rng = Random(seed)
    words = [escape(word.replace(_MARK, "?")) for word in words] or ["text"]
    pages = split_pages(
        _SyntheticPageGenerator(words, rng).page() for _ in range(num_pages)
    )
    return [
        (
            [block._replace(text=block.text.replace(_MARK, "")) for block in page],
            [float(_MARK in block.text) for block in page],
        )
        for page in pages
    ]


class _SyntheticPageGenerator:
    """Generates one HTML page. The probability of semantic tags and class names varies per page."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._telling = rng.choice([0, 0.5, 0.9, 1, 1])
        self._semantic = rng.choice([0, 0.5, 1])

    def page(self) -> str:
        column = self._some(menu=0.2, advert=0.2, notice=0.1) + self._article()
        if self._chance(0.15):
            column += self._element(
                self._random.choice(["div", "section"]), self._teasers()
            )
        column += self._some(sidebar=0.3, advert=0.2, comments=0.5, form=0.2)
        if self._chance(0.6):
            has_content_cue = self._chance(self._telling * 0.7)
            tag = "main" if has_content_cue and self._chance(self._semantic) else "div"
            column = self._element(tag, column, "content" if has_content_cue else "")
        columns = [
            self._some(sidebar=0.2, menu=0.1),
            column,
            self._some(sidebar=0.4, advert=0.2),
        ]
        top = self._some(notice=0.3, header=0.6, menu=0.7, advert=0.3)
        bottom = self._some(comments=0.1, footer=0.9, notice=0.2)
        middle = "".join(columns)
        if self._chance(0.06):
            middle = self._element(
                "div", middle, self._random.choice(["advert", "sidebar"])
            )
        body = top + middle + bottom
        if self._chance(0.2):
            rows = [
                self._furniture("header"),
                "<td>".join(columns),
                self._furniture("footer"),
            ]
            rows = rows[self._chance(0.5) : 2 + self._chance(0.5)]
            table = f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
            body = top * self._chance(0.5) + table + bottom
        if self._chance(0.04):
            body = self._element(self._random.choice(["form", "div"]), body, "sidebar")
        for _ in range(self._random.randrange(3)):
            body = self._element("div", body)
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def _article(self) -> str:
        count = self._random.choice([1, 2, 3, 5, 8, 13])
        if self._chance(0.1):
            body = "<br>".join(self._prose(_MARK) for _ in range(count))
        else:
            templates = [
                "<p>{}</p>",
                self._element("div", "{}"),
                self._element("div", "<p>{}</p>"),
            ]
            templates.append(self._element("p", "{}"))
            (template,) = self._random.choices(templates, weights=[7, 1, 1, 1])
            parts = [
                template.format(self._prose(_MARK)) + self._insert()
                for _ in range(count)
            ]
            if self._chance(0.15):
                halves = parts[: count // 2], parts[count // 2 :]
                parts = [self._element("section", "".join(half)) for half in halves]
            body = "".join(parts)
        if self._chance(0.3):
            body = self._element(
                "div", body, "content" if self._chance(self._telling / 2) else ""
            )
        if self._chance(0.1):
            body += self._element("div", self._links(self._random.choice([1, 9])))

        tag = "h1" if self._chance(0.85) else "h2"
        kind = "content" if self._chance(self._telling / 2) else ""
        title = (
            self._element(tag, _MARK + self._phrase(1, 12), kind)
            if self._chance(0.85)
            else ""
        )
        if self._chance(0.1):
            return title + self._part("content", body)
        if self._chance(0.2 * self._telling):
            return self._element(
                "article", self._element("header", title, kind) + body, kind
            )
        return (
            title + body if self._chance(0.05) else self._part("content", title + body)
        )

    def _insert(self) -> str:
        """Generate optional HTML after a paragraph: more content, or boilerplate with a cue."""
        items = [_MARK + self._phrase(1, 12) for _ in range(self._random.randint(2, 4))]
        tag = self._random.choice(["h2", "h2", "h3", "h4", "pre", "blockquote"])
        snippets = [
            f"<{tag}>{items[0]}</{tag}>",
            f"<{tag}>{items[0]}</{tag}><p>{self._prose(_MARK)}</p>",
            f"<blockquote><p>{items[0]}</p></blockquote>",
            f"<figure><img><figcaption>{items[0]}</figcaption></figure>",
            f"<dl><dt>{items[0]}<dd>{items[1]}</dl>",
            self._element(
                self._random.choice(["ul", "ol"]), "<li>" + "<li>".join(items)
            ),
            "<table><tbody><tr><th>{}<tr><td>{}</table>".format(
                items[0], "<td>".join(items)
            ),
        ]
        if self._chance(0.12):
            kind = self._random.choice(_IN_ARTICLE_SECTIONS)
            return self._part(kind, self._furniture(kind), telling=True)
        return self._random.choice(snippets) if self._chance(0.25) else ""

    def _furniture(self, kind: str) -> str:
        phrase = self._phrase(1, 3)
        sentence = self._phrase(4, 35) + "."
        text = self._random.choice([sentence, f"<p>{sentence}</p>"])
        heading = self._random.choice(["", f"<h2>{phrase}</h2>", f"<h3>{phrase}</h3>"])
        match kind:
            case "menu":
                choices = [self._links(2)]
            case "header":
                logo = self._random.choice([phrase, f"<a>{phrase}</a>"])
                logo = self._element(
                    self._random.choice(["h1", "h1", "h2", "div"]), logo
                )
                choices = [phrase, logo, logo + self._links(2), logo + text]
            case "footer":
                choices = [f"© {sentence}", f"{self._links(2)}<p>© {phrase}</p>", text]
            case "sidebar":
                bodies = [
                    self._links(9),
                    text,
                    text + self._links(6),
                    f"<p>{self._prose()}</p>",
                ]
                choices = [*[heading + body for body in bodies], self._teasers()]
            case "notice":
                choices = [
                    text,
                    f"{text} <a>{phrase}</a>",
                    f"{text}<button>{phrase}</button>",
                ]
            case "form":
                choices = [
                    f"{heading}<label>{phrase}</label><button>{phrase}</button>",
                    text,
                ]
            case "comments":
                template = self._random.choice(_COMMENT_TEMPLATES)
                count = self._random.randint(1, 5)
                comments = [
                    template.format(phrase, self._prose()) for _ in range(count)
                ]
                choices = [heading + "".join(comments)]
            case _:
                choices = [
                    text,
                    f"<a>{sentence}</a>",
                    f"{text} <a>{phrase}</a>",
                    phrase,
                ]
        return self._random.choice(choices)

    def _teasers(self) -> str:
        """Generate teaser cards for other pages, each with a linked heading and an excerpt."""
        tag = self._random.choice(["article", "div", "li"])
        level = self._random.randint(2, 4)
        template = self._element(tag, f"<h{level}><a>{{}}</a></h{level}><p>{{}}.</p>")
        count = self._random.randint(1, 5)
        cards = [
            template.format(self._phrase(2, 9), self._phrase(5, 30))
            for _ in range(count)
        ]
        return f"<h2>{self._phrase(1, 3)}</h2>" * self._chance(0.6) + "".join(cards)

    def _some(self, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(self._part(kind, self._furniture(kind)) for kind in kinds)

    def _part(self, kind: str, inner_html: str, telling: bool = False) -> str:
        if not (telling or "<article" in inner_html or self._chance(self._telling)):
            return self._element("div", inner_html)
        if kind in _SEMANTIC_TAGS and self._chance(self._semantic):
            return self._element(_SEMANTIC_TAGS[kind], inner_html)
        tags = ["div", "div", "section"] if "<" in inner_html else ["div", "div", "p"]
        return self._element(self._random.choice(tags), inner_html, kind)

    def _element(self, tag: str, inner_html: str, kind: str = "") -> str:
        class_names = [self._random.choice(CUE_WORDS[kind].split())] if kind else []
        if self._chance(0.5):
            class_names.append("".join(self._random.choices(ascii_lowercase, k=6)))
        return '<{0} class="{1}">{2}</{0}>'.format(
            tag, " ".join(class_names), inner_html
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._phrase(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _prose(self, marker: str = "") -> str:
        link = f" <a>{self._phrase(1, 3)}</a>" if self._chance(0.2) else ""
        max_words = self._random.choice([5, 30, 60, 120])
        return f"{marker}{self._phrase(1, max_words)}{link}{'.' * self._chance(0.9)}"

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        indices = range(start, start + self._random.randint(min_words, max_words))
        return " ".join([self._words[index % len(self._words)] for index in indices])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
