"""Generate labelled training pages for the block labeller without manual annotation.

Pages whose markup identifies the article can be labelled automatically, but a model trained only on those would not
generalise to other pages. Synthetic pages are therefore generated by placing corpus words in random layouts, where the
article is known by construction. These use semantic tags, semantic class names only, or no semantic markup, leaving
block order and structure as the only signals.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from pixelspark.llm.html_blocks import Block, Leaf

# Typical tags, class names and phrases for each page section.
PARTS = {
    "article": (
        "article main",
        "article article-body articleBody content entry entry-content main-content post "
        "post-body story story-text",
        "",
    ),
    "header": (
        "header",
        "header site-header masthead topbar top-bar banner branding logo head",
        "Skip to content|Sign in|Log in|Register|Welcome to",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination pager toolbar",
        "Home|About|News|Contact|Blog|Shop|Next|Previous",
    ),
    "sidebar": (
        "aside",
        "sidebar side-bar side widget rail complementary related related-posts recommended popular",
        "Related articles|Most read|Categories|Archives|You may also like|About the author",
    ),
    "notice": (
        "dialog aside",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal overlay paywall",
        "We use cookies to improve your experience on this site.|Accept all|By continuing you agree to our "
        "privacy policy.|Please enable JavaScript.|Subscribe to continue reading.",
    ),
    "advert": (
        "aside ins",
        "ad ads advert advertisement ad-slot adsbygoogle sponsor sponsored promo banner-ad",
        "Advertisement|Sponsored|Buy now|Special offer",
    ),
    "sharing": (
        "nav aside footer",
        "share sharing social share-buttons tags post-tags",
        "Share|Tweet|Share this article|Follow us|Print",
    ),
    "form": (
        "form",
        "form newsletter subscribe signup search login respond",
        "Subscribe to our newsletter|Your email address|Search|Leave a reply|Submit",
    ),
    "comments": (
        "",
        "comment comments comment-list commentlist comments-area discussion replies responses disqus",
        "Comments|Reply|says:|wrote:|Great post, thanks!",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal contentinfo colophon",
        "© All rights reserved.|Copyright|Privacy policy|Terms of use|Powered by",
    ),
}
# Uninformative wrapper class names. Page-level wrappers often refer to other sections of the page.
GENERIC_CLASS_NAMES = "wrapper container inner row col box item text body section clearfix left right".split()
PAGE_CLASS_NAMES = "page site layout wrap main content has-sidebar with-sidebar no-ads nav-open has-comments".split()

ARTICLE_MARKERS = frozenset(("article", "main"))
BOILERPLATE_MARKERS = frozenset(
    "nav aside footer form dialog button select hidden .ad .ads .advert .advertisement .banner .breadcrumb "
    ".breadcrumbs .comment .comments .consent .cookie .cookies .footer .menu .nav .newsletter .notice .pagination "
    ".promo .related .share .sidebar .social .sponsored .subscribe .tags .widget".split()
)


def extract_text_from_markup(blocks: Sequence[Block]) -> str | None:
    """Return the main text identified by the page's markup, or None if no article is marked up."""

    def in_article(leaf: Leaf) -> bool:
        return not ARTICLE_MARKERS.isdisjoint(
            leaf.path
        ) and BOILERPLATE_MARKERS.isdisjoint(leaf.path)

    return (
        "\n".join(block.text for block in blocks if any(map(in_article, block.leaves)))
        or None
    )


class RandomLayout:
    """A synthetic page built from spans of the given words. ``html`` is the page and ``text`` is its article text."""

    def __init__(self, words: Sequence[str], seed: int):
        self._draw = random.Random(seed)
        self._words = words
        self._lines = []
        self._by_tag, self._by_name = self._draw.choice(
            [(1, 0.1), (0.9, 0.6), (0.5, 1), (0, 1), (0, 1), (0, 0)]
        )
        self._phrasing = self._draw.choice([0, 0.2, 0.7])
        self._paragraph_tag = self._draw.choice(["p"] * 6 + ["div", ""])
        self.html = self._page() if self._chance(0.92) else self._content()
        self.text = "\n".join(self._lines)

    def _page(self) -> str:
        top = self._some(
            (self._notice, 0.3),
            (self._header, 0.6),
            (self._menu, 0.7),
            (self._advert, 0.3),
        )
        left = self._some((self._sidebar, 0.2), (self._form, 0.15))
        column = self._some((self._menu, 0.15), (self._advert, 0.1)) + self._some(
            (self._article, 0.95)
        )
        column += self._some(
            (self._comments, 0.5),
            (self._sharing, 0.2),
            (self._sidebar, 0.2),
            (self._form, 0.2),
        )
        middle = (
            f"<main>{column}</main>"
            if self._chance(self._by_tag / 3)
            else self._wrapped(column)
        )
        middle = self._wrapped(
            left + middle + self._some((self._sidebar, 0.4), (self._advert, 0.2)),
            PAGE_CLASS_NAMES,
        )
        page = self._wrapped(
            top + middle + self._some((self._footer, 0.85), (self._notice, 0.2)),
            PAGE_CLASS_NAMES,
        )
        return (
            f"<form>{page}</form>"
            if self._chance(0.03)
            else page if self._chance(0.93) else column
        )

    def _article(self) -> str:
        boilerplate = self._some(
            (self._sharing, 0.2),
            (self._comments, 0.15),
            (self._footer, 0.1 * self._by_tag),
        )
        content = self._content() + boilerplate
        return content if self._chance(0.12) else self._part("article", content)

    def _content(self) -> str:
        parts = (
            [self._line(self._draw.choice(["h1", "h1", "h1", "h2"]), 1, 14)]
            if self._chance(0.7)
            else []
        )
        if parts and self._chance(0.3):
            parts = [
                self._element(
                    "header" if self._chance(self._by_tag) else "div",
                    "post-title",
                    parts[0],
                )
            ]
        builders = [
            self._paragraph,
            self._heading,
            self._list,
            self._quote,
            self._table,
            self._inset,
        ]
        n_blocks = int(
            self._draw.choice([4, 8, 8, 16, 40]) ** self._draw.random()
            + self._draw.random()
        )
        weights = [
            self._draw.choice([3, 14, 50]),
            2,
            2,
            1.5,
            0.5,
            self._draw.choice([0, 2, 5]),
        ]
        body = "".join(
            build() for build in self._draw.choices(builders, weights, k=n_blocks)
        )
        return "".join(parts) + self._wrapped(
            body, GENERIC_CLASS_NAMES + PARTS["article"][1].split()
        )

    def _paragraph(self) -> str:
        tag = (
            self._paragraph_tag
            if self._chance(0.9)
            else self._draw.choice(["p", "div", ""])
        )
        return self._line(tag, *self._draw.choice([(1, 12), (10, 60), (10, 200)]))

    def _heading(self) -> str:
        return self._wrapped(
            self._line(self._draw.choice(["h2", "h3", "h4"]), 1, 9) + self._paragraph()
        )

    def _list(self) -> str:
        outer, inner = self._draw.choice(
            [("ul", "li")] * 6 + [("ol", "li")] * 2 + [("dl", "dt"), ("dl", "dd")]
        )
        max_words = self._draw.choice([3, 25])
        return f"<{outer}>{self._several(lambda: self._line(inner, 1, max_words), 2, 5)}</{outer}>"

    def _quote(self) -> str:
        outer, inner = self._draw.choice(
            [
                ("blockquote", "p"),
                ("div", "blockquote"),
                ("div", "pre"),
                ("figure", "figcaption"),
                ("section", "p"),
            ]
        )
        return (
            self._line(inner, 3, 50)
            if self._chance(0.3)
            else f"<{outer}>{self._line(inner, 3, 50)}</{outer}>"
        )

    def _table(self) -> str:
        rows = (
            self._several(lambda cell=cell: self._line(cell, 1, 5), 2, 3)
            for cell in ("th", "td", "td")
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _inset(self) -> str:
        """Generate in-article boilerplate. Most types are indistinguishable from paragraphs without semantic markup."""
        if self._chance(0.1):
            return f"<div hidden>{self._text('notice', 1, 40)}</div>"
        builders = [
            self._advert,
            self._advert,
            self._notice,
            self._sidebar,
            self._form,
            self._sharing,
        ]
        return self._draw.choice(
            builders if self._by_tag or self._by_name else builders[-2:]
        )()

    def _line(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block with random links or other inline elements, and record its plain text."""
        words = self._stretch(min_words, max_words)
        self._lines.append(" ".join(words))
        words = list(map(html.escape, words))
        while self._chance(0.3):
            inline = self._draw.choice(
                ["a", "a", "a", "b", "em", "i", "strong", "span", "code"]
            )
            start = self._draw.randrange(len(words))
            start, end = (
                (0, -1)
                if inline != "a" and self._chance(0.3)
                else (start, min(start + 2, len(words) - 1))
            )
            words[start] = f"<{inline}>{words[start]}"
            words[end] += f"</{inline}>"
        if not tag:
            return f"{' '.join(words)}<br><br>"
        return self._element(
            tag,
            self._draw.choice(GENERIC_CLASS_NAMES) if self._chance(0.1) else "",
            " ".join(words),
        )

    def _header(self) -> str:
        site_name = self._link("header") if self._chance(0.5) else self._text("header")
        title = self._element(self._draw.choice(["h1", "div", "p"]), "", site_name)
        return self._part(
            "header",
            title + self._prose("header", 0, 1, 15) + self._some((self._menu, 0.4)),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _sharing(self) -> str:
        return self._part("sharing", self._links("sharing", 2))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            heading = f"<h3>{self._text('sidebar')}</h3>" * self._chance(0.7)
            return heading + (
                self._links("sidebar", 10)
                if self._chance(0.6)
                else self._prose("sidebar", 1, 2, 70)
            )

        return self._part(
            "sidebar", self._several(lambda: self._wrapped(build_widget()), 1, 2)
        )

    def _notice(self) -> str:
        button = f"<button>{self._text('form')}</button>" * self._chance(0.5)
        return self._part("notice", self._prose("notice", 1, 2, 50) + button)

    def _advert(self) -> str:
        return self._part(
            "advert",
            (
                self._link("advert", 12)
                if self._chance(0.3)
                else self._prose("advert", 1, 1, 50)
            ),
        )

    def _form(self) -> str:
        fields = self._several(
            lambda: f"<div><label>{self._text('form')}</label><input></div>", 0, 2
        )
        dropdown = f"<select>{self._several(lambda: '<option>' + self._text('menu'), 2, 3)}</select>"
        button = f"<button>{self._text('form')}</button>"
        return self._part(
            "form",
            self._prose("form", 0, 1, 30)
            + fields
            + dropdown * self._chance(0.2)
            + button,
        )

    def _comments(self) -> str:
        tag = self._draw.choice(["div", "div", "li", "article"])
        class_name = self._draw.choice(["", "comment", "comment"])
        author_tag = self._draw.choice(["", "b", "a", "span", "h4", "cite"])
        body_class = self._draw.choice(["", "comment-content"])

        def build_comment() -> str:
            byline = (
                self._element(author_tag, "author", self._text("comments"))
                if author_tag
                else ""
            )
            body = self._prose("comments", 1, 2, 120)
            return self._element(
                tag,
                class_name,
                byline
                + (self._element("div", body_class, body) if body_class else body),
            )

        heading = self._element(
            self._draw.choice(["h2", "h3"]), "", self._text("comments")
        ) * self._chance(0.7)
        return self._part("comments", heading + self._several(build_comment, 1, 5))

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._links("footer", 3) * self._chance(0.4)
            + self._prose("footer", 1, 2, 50),
        )

    def _part(self, section: str, content: str) -> str:
        """Wrap a page section in a semantic tag, class or both. Pages without semantic markup use neither."""
        tags, class_names = (choices.split() for choices in PARTS[section][:2])
        if tags and self._chance(
            self._by_tag * (0.3 if section in ("advert", "notice", "sharing") else 1)
        ):
            return self._element(
                self._draw.choice(tags), self._draw.choice(class_names), content
            )
        class_name = (
            self._draw.choice(class_names)
            if self._by_tag or self._by_name and self._chance(0.95)
            else ""
        )
        tag = self._draw.choice(["div"] * 6 + ["section", "section", "td"])
        element = f'<{tag} class="{class_name} {self._draw.choice(GENERIC_CLASS_NAMES) * self._chance(0.2)}">{content}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def _prose(
        self, section: str, min_blocks: int, max_blocks: int, max_words: int
    ) -> str:
        tag = self._draw.choice(["p", "p", "div", ""] if min_blocks else ["p", "div"])
        if not tag:
            return f" {self._text(section, 1, max_words)}<hr>"
        return self._several(
            lambda: f"<{tag}>{self._text(section, 1, max_words)}</{tag}>",
            min_blocks,
            max_blocks,
        )

    def _links(self, section: str, max_words: int) -> str:
        links = [
            self._link(section, max_words) for _ in range(self._draw.randint(2, 6))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return f"<div>{self._draw.choice([' ', ' | ', ' &middot; ', ' &gt; ']).join(links)}</div>"

    def _link(self, section: str, max_words: int = 3) -> str:
        return f"<a>{self._text(section, 1, max_words)}</a>"

    def _text(self, section: str, min_words: int = 1, max_words: int = 3) -> str:
        words = self._stretch(min_words, max_words)
        if self._chance(self._phrasing):
            words = [
                self._draw.choice(PARTS[section][2].split("|")),
                *words[3:] * self._chance(0.5),
            ]
        return html.escape(" ".join(words))

    def _stretch(self, min_words: int, max_words: int) -> list[str]:
        """Sample consecutive words, or occasionally random or repeated tokens to make the model robust to wording."""
        length = int(
            min_words * ((max_words + 1) / min_words) ** self._draw.random() ** 0.7
        )
        if not self._words or self._chance(0.1):
            return [f"{self._draw.getrandbits(24):x}" for _ in range(length)]
        start = self._draw.randrange(len(self._words))
        step = self._chance(0.96)
        return [
            self._words[(start + step * i) % len(self._words)] for i in range(length)
        ]

    def _element(self, tag: str, class_name: str, content: str) -> str:
        return f'<{tag} class="{class_name * self._chance(self._by_name)}">{content}</{tag}>'

    def _wrapped(
        self, content: str, class_names: Sequence[str] = GENERIC_CLASS_NAMES
    ) -> str:
        while self._chance(0.35):
            content = self._element("div", self._draw.choice(class_names), content)
        return content

    def _some(self, *builders: tuple[Callable[[], str], float]) -> str:
        """Call each builder with its given probability and concatenate the results in random order."""
        return "".join(
            build()
            for build, prob in self._draw.sample(builders, len(builders))
            if self._chance(prob)
        )

    def _several(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(build() for _ in range(self._draw.randint(min_count, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
