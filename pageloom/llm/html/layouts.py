"""Synthetic training pages with known labels, generated from the words of the corpus.

Labels can only be derived from markup on pages that identify their article. Synthetic pages cover
the remaining cases: the same regions with different names, in different positions, or with no
descriptive name at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from pageloom.llm.html.leaves import Leaf, parse_leaves
from pageloom.llm.html.markup import INLINE_REGIONS, REGIONS

# Private-use character prefixed to each main-text block and stripped once labels are extracted.
_MAIN_TEXT_MARKER = "\ue000"

# Common boilerplate phrases, by region.
_BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Privacy policy",
    ),
    "advert": ("Advertisement", "Sponsored content", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Your email address", "Sign up", "Search"),
    "comments": ("Comments", "3 comments", "Leave a reply", "What readers say"),
    "extras": ("Related articles", "Share this", "Read more", "You may also like"),
    "footer": (
        "All rights reserved.",
        "Copyright © 2024",
        "Terms of use",
        "Contact us",
    ),
}
# Ambiguous keywords that can name either a boilerplate region or the topic of an article section.
_TOPIC_WORDS = " ".join(
    REGIONS[name][1] for name in ("notice", "form", "menu", "footer")
).split()


def generate_synthetic_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Leaf], list[bool]]:
    """Generate a random page from ``words`` and return its leaves and their main-text labels."""
    leaves = parse_leaves(_PageGenerator(words, rng).html())
    labels = [leaf.text.startswith(_MAIN_TEXT_MARKER) for leaf in leaves]
    return [
        leaf._replace(text=leaf.text.lstrip(_MAIN_TEXT_MARKER)) for leaf in leaves
    ], labels


class _PageGenerator:
    """Generates a page whose regions are marked by semantic tags, by classes, or not at all."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self.words, self.rng = words, rng
        self.tagged, self.named = rng.choice(
            [(0.9, 0.95), (0.0, 0.95), (0.5, 0.7), (0.0, 0.0)]
        )

    def html(self) -> str:
        above = self.some(notice=0.4, header=0.7, menu=0.85, advert=0.4, form=0.15)
        below = self.some(
            extras=0.4, comments=0.5, form=0.25, advert=0.3, hidden=0.1 * self.named
        )
        if self.chance(0.2 * self.named):
            main_column = self.article(below)
        else:
            main_column = self.article("") + below
        if self.chance(0.5):
            main_column = self.region("main", main_column)
        columns = [main_column, self.some(sidebar=0.6)]
        self.rng.shuffle(columns)
        body = (
            above
            + self.wrap("".join(columns))
            + self.some(footer=0.9)
            + self.some(notice=0.15)
        )
        return f"<html><body>{self.wrap(body)}</body></html>"

    def article(self, trailing_html: str) -> str:
        title = (
            f"<h1>{_MAIN_TEXT_MARKER}{self.text(1, 12)}</h1>"
            if self.chance(0.85)
            else self.passage("h2")
        )
        if self.chance(0.25):
            title = self.region(
                "header", title + self.region("extras", self.text(2, 5), True)
            )
        paragraph_tag = self.rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        kinds = [paragraph_tag, "h2", "h3", "ul", "blockquote", "pre", "table"]
        kinds += ["inset", "section", "inline"]
        weights = [20] + [1] * 9
        count = self.rng.choice([0, 1, 2, 3, 5, 8, 12, 25])
        body = "".join(
            map(
                self.passage,
                [paragraph_tag, *self.rng.choices(kinds, weights, k=count)],
            )
        )
        if self.chance(0.3):
            body = self.region("main", body)
        if self.chance(0.1):
            return title + self.region("article", body + trailing_html)
        return self.region(
            self.rng.choice(["article", "article", "main"]),
            title + body + trailing_html,
        )

    def passage(self, kind: str) -> str:
        """Generate one article block, or boilerplate embedded in the article."""
        match kind:
            case "inset":
                name = self.rng.choice(
                    ["advert", "advert", "extras", "form", "sidebar", "notice"]
                )
                return self.region(name, self.filling(name), True)
            case "section":
                paragraphs = "".join(map(self.passage, "p" * self.rng.randint(1, 3)))
                content = self.passage(self.rng.choice(["h2", "h3"])) + paragraphs
                return (
                    f'<section id="{self.rng.choice(_TOPIC_WORDS)}">{content}</section>'
                )
            case "inline":
                name = self.rng.choice(
                    REGIONS[self.rng.choice(INLINE_REGIONS)][1].split()
                )
                span = f'<span class="{name}">{self.text(1, 6)}</span>'
                return f"<p>{self.prose(60)} {span} {self.prose(30) * self.chance(0.5)}</p>"
            case "h2" | "h3":
                return f"<{kind}>{_MAIN_TEXT_MARKER}{self.text(1, 9)}</{kind}>"
            case "ul":
                tag = self.rng.choice(["ul", "ol"])
                return f"<{tag}>{self.several(lambda: f'<li>{self.prose(25)}</li>')}</{tag}>"
            case "table":
                format_row = "<tr><th>{}</th><td>{}</td></tr>".format
                return f"<table>{self.several(lambda: format_row(self.prose(3), self.prose(6)))}</table>"
            case "br":
                return f"{self.prose(150)}<br><br>"
            case "blockquote" if self.chance(0.5):
                return f"<blockquote><p>{self.prose(60)}</p></blockquote>"
        return f"<{kind}>{self.prose(self.rng.choice([6, 40, 90, 150]))}</{kind}>"

    def filling(self, name: str) -> str:
        """Generate the inner HTML of a boilerplate region."""
        phrase = (
            self.rng.choice(_BOILERPLATE_PHRASES.get(name, [""]))
            if self.chance(0.4)
            else ""
        )
        heading = f"<h{(level := self.rng.randint(2, 5))}>{phrase or self.text(1, 4)}</h{level}>"
        heading *= self.chance(0.6)
        blurb = f"{phrase} {self.text(3, self.rng.choice([12, 25, 60]))}"
        blurb = f"<p>{blurb}</p>" if self.chance(0.6) else blurb
        match name:
            case "menu":
                return self.links(2)
            case "header":
                logo_tag = self.rng.choice(["div", "div", "p", "h1"])
                return f"<{logo_tag}><a>{self.text(1, 3)}</a></{logo_tag}>{blurb * self.chance(0.4)}"
            case "sidebar" | "extras" | "footer":
                parts = [
                    self.links(self.rng.choice([2, 10])),
                    blurb,
                    f"<p>{self.text(8, 60)}</p>",
                ]
                return heading + "".join(self.rng.sample(parts, self.rng.randint(1, 2)))
            case "comments":
                author_tag = self.rng.choice(["b", "span", "div", "a"])
                reply_link = "<a>Reply</a>"
                template = f"<{author_tag}>{{}}</{author_tag}><p>{{}}</p>{reply_link * self.chance(0.4)}"
                template = self.rng.choice(["<div>{}</div>", "<li>{}</li>"]).format(
                    template
                )
                return heading + self.several(
                    lambda: template.format(self.text(1, 4), self.text(4, 90))
                )
            case "form" | "notice":
                label = f"<label>{self.text(1, 3)}</label><input>" * (name == "form")
                return (
                    f"{blurb}{label}"
                    + f"<button>{self.text(1, 2)}</button>" * self.chance(0.6)
                )
        return f"<a>{blurb}</a>" if self.chance(0.3) else blurb

    def some(self, **probabilities: float) -> str:
        """Generate each named region with the given probability, in random order."""
        names = [
            name
            for name, probability in probabilities.items()
            if self.chance(probability)
        ]
        self.rng.shuffle(names)
        return "".join(
            self.region(name, self.filling(name), name == "hidden") for name in names
        )

    def region(self, name: str, content: str, always_named: bool = False) -> str:
        tags, keywords = (entry.split() for entry in REGIONS[name])
        if tags and self.chance(self.tagged):
            tag = name if name in tags and name != "menu" else tags[-1]
            return f"<{tag}>{content}</{tag}>"
        tag = self.rng.choice(["div", "div", "div", "section"])
        keyword = (
            self.rng.choice(keywords) if always_named or self.chance(self.named) else ""
        )
        if keyword and name not in ("article", "main", "header") and self.chance(0.2):
            # Teasers and comments often contain their own nested "article" or "body" element.
            content = self.region(self.rng.choice(["article", "main"]), content)
        if keyword and "<" not in content and self.chance(0.3):
            tag = "p"
        attribute = (
            "id" if keyword not in ("", *_TOPIC_WORDS) and self.chance(0.5) else "class"
        )
        return f'<{tag} {attribute}="{keyword}">{content}</{tag}>'

    def wrap(self, content: str) -> str:
        templates = [
            "{}",
            "<div>{}</div>",
            '<div id="content">{}</div>',
            "<table><tr><td>{}</table>",
        ]
        return self.rng.choices(templates, [10, 6, 2, 1])[0].format(content)

    def links(self, max_words: int) -> str:
        if self.chance(0.7):
            return f"<ul>{self.several(lambda: f'<li><a>{self.text(1, max_words)}</a></li>')}</ul>"
        return (
            f"<div>{self.several(lambda: f'<a>{self.text(1, max_words)}</a> | ')}</div>"
        )

    def prose(self, max_words: int) -> str:
        tag = self.rng.choice(["a", "a", "b", "em", "span", "strong", "code", "i"])
        text = _MAIN_TEXT_MARKER + self.text(max(1, max_words // 8), max_words)
        if self.chance(0.2):
            return f"{text} <{tag}>{self.text(1, 4)}</{tag}> {self.text(1, 12)}"
        return f"<{tag}>{text}</{tag}>" if tag != "a" and self.chance(0.15) else text

    def text(self, min_words: int, max_words: int) -> str:
        start = self.rng.randrange(len(self.words))
        count = self.rng.randint(min_words, max_words)
        return escape(" ".join(self.words[start : start + count]))

    def several(self, make_item: Callable[[], str]) -> str:
        return "".join(make_item() for _ in range(self.rng.randint(2, 7)))

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
