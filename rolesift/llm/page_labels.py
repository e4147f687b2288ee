"""Generate training data for the block labeller from an unlabelled corpus.

There are two sources. Pages whose markup clearly identifies a single article are weakly labelled from that markup.
Synthetic pages render corpus text in random layouts with all, some or none of the usual tags and class names, so
the network also learns to find an article from block order and structure alone.
"""

from __future__ import annotations

import math
import random
import re
from html import escape

from rolesift.llm.kernels.block_labeller import UNLABELLED
from rolesift.llm.kernels.html_leaves import Page

# Maps each section type to its semantic HTML tag and common CSS class names.
BOILERPLATE_SECTIONS = {
    "header": ("header", "header masthead banner topbar branding logo"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags share sharing social",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal newsletter subscribe paywall",
    ),
    "advert": (
        "aside",
        "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside secondary rail widget related recommended popular trending complementary",
    ),
    "form": ("form", "form search signup login contact"),
    "comments": (
        "section",
        "comment comments discussion replies reply responses reviews thread feedback",
    ),
    "footer": ("footer", "footer foot colophon copyright legal contentinfo"),
    "byline": ("footer", "byline meta"),
}
ARTICLE_WORDS = "article post entry story content main body text prose".split()
LAYOUT_WORDS = "page site wrapper wrap container inner row col column layout box block item list area top left".split()
# Phrases typical of boilerplate sections, although they can also appear in articles.
BOILERPLATE_PHRASES = {
    "menu": [
        "Home",
        "About us",
        "Contact",
        "Log in",
        "Next",
        "Share",
        "Skip to content",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "Subscribe to our newsletter",
    ],
    "advert": ["Advertisement", "Sponsored"],
    "sidebar": ["Related articles", "Most read"],
    "comments": ["Comments", "Reply", "Leave a comment"],
    "footer": ["© All rights reserved.", "Privacy policy", "Terms of use"],
}
MIN_FILLER_WORDS = 10_000

_FILLER_WORD_PATTERN = re.compile(r"\S{1,20}")
_BOILERPLATE_CLASSES = {
    f".{word}" for _, words in BOILERPLATE_SECTIONS.values() for word in words.split()
}
_BOILERPLATE_CLASSES |= {tag for tag, _ in BOILERPLATE_SECTIONS.values()} - {"section"}
# Private-use character prefixed to each synthetic article block and stripped once the labels are derived.
_MAIN_TEXT_MARKER = chr(0xE000)


def labels_from_markup(page: Page) -> list[int]:
    """Return a label per leaf if the page has exactly one ``article`` outside boilerplate, else an empty list."""
    in_boilerplate, article_ids = [False], [None]
    for index, element in enumerate(page.elements[1:], 1):
        in_boilerplate.append(
            in_boilerplate[element.parent]
            or not _BOILERPLATE_CLASSES.isdisjoint(element.names)
        )
        article_ids.append(
            index
            if element.tag == "article" and not in_boilerplate[-1]
            else article_ids[element.parent]
        )
    if len({article_ids[leaf.element] for leaf in page.leaves} - {None}) != 1:
        return []

    def get_label(index: int) -> int:
        element = page.elements[index]
        if in_boilerplate[index]:
            return UNLABELLED if article_ids[index] or element.tag == "h1" else 0
        return (
            1
            if article_ids[index] == element.parent and len(element.names) == 1
            else UNLABELLED
        )

    return [get_label(leaf.element) for leaf in page.leaves]


def collect_filler_words(pages: list[Page]) -> list[str]:
    """Collect the pages' words in order, repeating them if too few. Unspaced text is split into word-sized chunks."""
    words = [
        word
        for page in pages
        for leaf in page.leaves
        for word in _FILLER_WORD_PATTERN.findall(leaf.text)
    ] or LAYOUT_WORDS
    return words * math.ceil(MIN_FILLER_WORDS / len(words))


def generate_synthetic_page(words: list[str], seed: str) -> tuple[Page, list[int]]:
    """Generate a random page and its labels, sampling both article and boilerplate text from ``words``."""
    page = Page(_SyntheticLayout(words, random.Random(seed)).page())
    labels = [int(leaf.text.startswith(_MAIN_TEXT_MARKER)) for leaf in page.leaves]
    page.leaves = [
        leaf._replace(text=leaf.text.removeprefix(_MAIN_TEXT_MARKER))
        for leaf in page.leaves
    ]
    return page, labels


class _SyntheticLayout:
    """HTML generator for one synthetic site with randomly chosen markup conventions."""

    def __init__(self, words: list[str], rng: random.Random):
        self.words, self.dice = words, rng
        self.tag_use = rng.choice([0, 0.5, 1])
        self.name_use = rng.choice([0, 0.7, 1, 1])
        self.paragraph = rng.choice(["<p>{}</p>"] * 9 + ["<div>{}</div>", "{}<br><br>"])
        self.shortest, self.longest = rng.choice(
            [(1, 4), (1, 12), (1, 150), (6, 150), (20, 150), (20, 80)]
        )

    def page(self) -> str:
        if self.chance(0.03):
            return self.dice.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
                _MAIN_TEXT_MARKER + self.text(1, 100)
            )
        title = self.text(2, 12)
        article = self.article(title) if self.chance(0.95) else ""
        top = [self.parts(0.6, "header", "menu"), self.parts(0.3, "notice", "advert")]
        column = [self.parts(0.15, "menu", "advert", "notice"), article]
        column += [
            self.parts(0.15, "menu", "advert", "sidebar", "form"),
            self.parts(0.5, "comments"),
        ]
        left = self.parts(0.2, "sidebar")
        right = self.parts(0.4, "sidebar")
        bottom = [
            self.parts(0.15, "advert", "form"),
            self.parts(0.8, "footer"),
            self.parts(0.15, "notice"),
        ]
        if self.chance(0.06):
            body = article
        elif article and self.chance(0.04):
            trailing_kinds = self.dice.sample(
                ["comments", "comments", "sidebar", "advert", "footer"],
                self.amount(1, 3),
            )
            body = self.table(
                [
                    self.filling("menu"),
                    self.article(title, 1),
                    *map(self.filling, trailing_kinds),
                ],
                "<tr><td>",
            )
        elif self.chance(0.06):
            body = self.table([*top, left, *column, right, *bottom], "<tr><td>")
        else:
            main = "".join(column)
            if self.chance(0.5):
                main = self.box(
                    "main" if self.chance(self.tag_use) else "div",
                    main,
                    ARTICLE_WORDS,
                    self.name_use,
                )
            middle = (
                self.table([left, main, right], "<td>")
                if self.chance(0.06)
                else self.wrapped(left + main + right)
            )
            body = self.wrapped("".join([*top, middle, *bottom]))
        return f"<title>{title if self.chance(0.5) else ''}</title>{body}"

    def table(self, cells: list[str], opening_tags: str) -> str:
        """Render page sections as table rows or columns."""
        return (
            "<table><tr>"
            + "".join(f"{opening_tags}{cell}</td>" for cell in cells)
            + "</table>"
        )

    def article(self, title: str, no_wrapper_prob: float = 0.08) -> str:
        heading = self.dice.choice(["h1"] * 6 + ["h2"])
        header = (
            f"<{heading}>{_MAIN_TEXT_MARKER}{title}</{heading}>"
            if self.chance(0.85)
            else ""
        )
        header += self.parts(0.12, "byline", named=True)
        if self.chance(0.2):
            header = self.box(
                "header" if self.chance(self.tag_use) else "div",
                header,
                ["header", "title"],
                self.name_use,
            )
        blocks = [self.article_block() for _ in range(self.amount(1, 30))]
        if self.chance(0.04):
            blocks.insert(0, self.paragraph.format(_MAIN_TEXT_MARKER + title))
        for _ in range(self.dice.choice([0, 0, 0, 1, 2])):
            boilerplate = self.part(
                self.dice.choice(
                    ["advert", "advert", "sidebar", "notice", "form", "menu"]
                ),
                named=True,
            )
            blocks.insert(self.dice.randint(0, len(blocks)), boilerplate)
        if self.chance(0.15):
            size, tag = self.amount(1, 5), self.dice.choice(["section", "div"])
            groups = [
                "".join(blocks[start : start + size])
                for start in range(0, len(blocks), size)
            ]
            if self.chance(0.3):
                header, groups[0] = "", header + groups[0]
            blocks = [
                self.box(tag, group, ARTICLE_WORDS, self.name_use / 2)
                for group in groups
            ]
        body = (
            self.box("div", "".join(blocks), ARTICLE_WORDS, self.name_use)
            if self.chance(0.3)
            else "".join(blocks)
        )
        article_html = (
            header + body + self.parts(0.1, "menu", "footer", "comments", named=True)
        )
        if self.chance(no_wrapper_prob):
            return article_html
        tag = (
            "article"
            if self.chance(self.tag_use)
            else self.dice.choice(["div"] * 4 + ["section"])
        )
        return self.box(
            tag,
            article_html,
            ARTICLE_WORDS,
            self.name_use / (2 if tag == "article" else 1),
        )

    def article_block(self) -> str:
        def render_items(tag: str, count: int, max_words: int) -> str:
            return "".join(
                f"<{tag}>{_MAIN_TEXT_MARKER}{self.text(1, max_words)}</{tag}>"
                for _ in range(count)
            )

        if self.chance(0.02):
            return self.paragraph.format(
                _MAIN_TEXT_MARKER
                + self.dice.choice(sum(BOILERPLATE_PHRASES.values(), []))
            )
        if self.chance(0.8):
            link = (
                f" <a>{self.text(1, 4)}</a> {self.text(2, 20)}"
                if self.chance(0.2)
                else ""
            )
            return self.paragraph.format(
                _MAIN_TEXT_MARKER + self.text(self.shortest, self.longest) + link
            )
        tag = self.dice.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "pre",
                "blockquote",
                "ul",
                "ol",
                "dl",
                "table",
                "figure",
            ]
        )
        if tag == "table":
            rows = [
                render_items(self.dice.choice(["td", "td", "th"]), 2, 8)
                for _ in range(self.amount(1, 4))
            ]
            return "<table><tr>" + "<tr>".join(rows) + "</table>"
        child_tag = {
            "ul": "li",
            "ol": "li",
            "dl": self.dice.choice(["dt", "dd"]),
            "figure": "figcaption",
        }.get(tag)
        child_tag = "p" if tag == "blockquote" and self.chance(0.5) else child_tag
        if child_tag:
            return f"<{tag}>{render_items(child_tag, self.amount(1, 5), 30)}</{tag}>"
        return render_items(tag, 1, 10 if tag.startswith("h") else 80)

    def parts(self, probability: float, *kinds: str, named: bool = False) -> str:
        return "".join(
            self.part(kind, named)
            for kind in self.dice.sample(kinds, len(kinds))
            if self.chance(probability)
        )

    def part(self, kind: str, named: bool) -> str:
        """Render a boilerplate section. ``named`` forces a semantic tag or class, the only signal inside an article."""
        semantic_tag, class_names = BOILERPLATE_SECTIONS[kind]
        tag_prob = {
            "form": 1,
            "notice": self.tag_use / 3,
            "advert": self.tag_use / 3,
        }.get(kind, self.tag_use)
        tag = semantic_tag if self.chance(tag_prob) else "div"
        is_boilerplate_tag = tag in _BOILERPLATE_CLASSES
        class_prob = (
            self.name_use / 2 if is_boilerplate_tag else max(self.name_use, named)
        )
        tag = "section" if tag == "div" and self.chance(0.1) else tag
        return self.box(
            tag, self.wrapped(self.filling(kind)), class_names.split(), class_prob
        )

    def filling(self, kind: str) -> str:
        def render_line(max_words: int, *tags: str) -> str:
            tag = self.dice.choice(tags)
            text = self.phrase(kind, max(max_words // 10, 1), max_words)
            text += (
                f" <a>{self.text(1, 3)}</a>"
                if max_words > 10 and self.chance(0.2)
                else ""
            )
            return f"<{tag}>{text}</{tag}>" if tag else text

        heading = render_line(4, "h2", "h3", "h4") if self.chance(0.6) else ""
        if kind == "menu":
            return self.links(kind, 3)
        if kind == "header":
            return (
                render_line(4, "", "a", "div", "h1")
                + render_line(12, "p", "div") * self.chance(0.4)
                + self.parts(0.5, "menu")
            )
        if kind == "form":
            return heading + render_line(20, "label", "p", "div")
        if kind == "comments":
            tag = self.dice.choice(["div", "div", "li", "article", "blockquote"])
            has_author = self.chance(0.7)
            posts = [
                render_line(4, "div", "p", "b", "h4") * has_author
                + render_line(80, "p")
                for _ in range(self.amount(1, 8))
            ]
            return heading + "".join(
                self.box(tag, post, LAYOUT_WORDS + ARTICLE_WORDS, 0.2) for post in posts
            )
        prose = "".join(
            render_line(60, "", "", "p", "p", "div", "a")
            for _ in range(self.amount(1, 2))
        )
        if kind == "sidebar":
            return heading + self.dice.choice(
                [prose, self.links(kind, 12), prose + self.links(kind, 8)]
            )
        return prose + (
            self.links(kind, 3) if kind == "footer" and self.chance(0.5) else ""
        )

    def links(self, kind: str, max_words: int) -> str:
        links = [
            f"<a>{self.phrase(kind, 1, max_words)}</a>"
            for _ in range(self.amount(1, 9))
        ]
        if self.chance(0.6):
            return "<ul><li>" + "<li>".join(links) + "</ul>"
        return (
            " | ".join(links)
            if self.chance(0.6)
            else self.dice.choice(["<p>", "<br><br>"]).join(["", *links])
        )

    def box(
        self, tag: str, inner_html: str, class_names: list[str], class_prob: float
    ) -> str:
        """Wrap ``inner_html`` in an element that may have one of ``class_names`` and an uninformative class."""
        classes = [self.dice.choice(class_names)] if self.chance(class_prob) else []
        classes += self.dice.sample(
            LAYOUT_WORDS + ARTICLE_WORDS * len(classes), self.dice.choice([0, 0, 1])
        )
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        return (
            self.box("div", inner_html, LAYOUT_WORDS + ["content", "main"], 0.5)
            if self.chance(0.3)
            else inner_html
        )

    def phrase(self, kind: str, min_words: int, max_words: int) -> str:
        use_predefined = kind in BOILERPLATE_PHRASES and self.chance(0.15)
        return (
            self.dice.choice(BOILERPLATE_PHRASES[kind])
            if use_predefined
            else self.text(min_words, max_words)
        )

    def text(self, min_words: int, max_words: int) -> str:
        start = self.dice.randrange(len(self.words))
        count = self.amount(min_words, max_words)
        return escape(" ".join(self.words[start : start + count])) + "." * self.chance(
            0.7 if max_words > 12 else 0.1
        )

    def amount(self, low: int, high: int) -> int:
        """Sample a log-uniform integer from ``low`` to ``high`` inclusive, favouring small values."""
        return int(low * ((high + 1) / low) ** self.dice.random())

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
