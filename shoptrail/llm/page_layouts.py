"""Synthetic labelled pages for training the extractor, built by embedding known articles in randomized layouts.

The extractor uses page structure and text shape rather than vocabulary, so the words are random filler.
"""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.html_blocks import REGION_WORDS
from shoptrail.llm.texts import map_texts

DEFAULT_PAGE_COUNT = 1000

# Semantic HTML tag for each region that has one.
_REGION_TAGS = {"menu": "nav", "sidebar": "aside"} | {
    tag: tag for tag in ("header", "footer", "article", "main")
}

# Typical boilerplate phrases for each region.
_PHRASES = {
    "notice": ["We use cookies.", "See our privacy policy."],
    "advert": ["Advertisement", "Sponsored"],
    "footer": ["©", "All rights reserved.", "Terms of use"],
    "extras": ["Subscribe", "Sign up", "Log in"],
}


def generate_labelled_pages(
    spark: SparkSession, count: int = DEFAULT_PAGE_COUNT
) -> DataFrame:
    """Generate `count` deterministic pages with their `html` and main `text`."""
    page = map_texts(
        spark,
        labelled_page,
        F.col("id").cast("string"),
        "struct<html: string, text: string>",
    )
    return spark.range(count).select(page.alias("page")).select("page.*")


def labelled_page(seed: str) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from `seed`."""
    builder = _PageBuilder(random.Random(seed))
    return builder.page(), "\n".join(builder.article_lines)


class _PageBuilder:
    """Builds one page whose regions are marked with semantic tags, with class names, or not at all."""

    def __init__(self, rng: random.Random):
        self.dice, self.article_lines = rng, []
        self.style = rng.choice(["elements", "elements", "names", "names", "bare"])

    def page(self) -> str:
        top = self.some([self.header, self.menu, self.notice, self.advert], 0.6)
        sidebar = self.some([self.sidebar], 0.5)
        sidebar_on_left = self.chance(0.4)
        content = self.article() + self.some(
            [self.comments, self.extras, self.advert, self.form], 0.35
        )
        if self.chance(0.4):
            content = self.region(
                "main", self.some([self.menu, self.advert, self.notice], 0.2) + content
            )
        columns = [sidebar, content] if sidebar_on_left else [content, sidebar]
        if self.chance(0.12):
            content = f"<table><tr><td>{self.links(2)}<td>{'<td>'.join(columns)}<tr><td>{self.blurb('footer')}</table>"
        else:
            content = "".join(columns) + self.some([self.footer], 0.9)
        body = top + content + self.some([self.notice], 0.2)
        wrapper = self.dice.choice(
            ["{}"] * 12 + ["<div>{}</div>"] * 7 + ["<form>{}</form>"]
        )
        return ("<html><body>{}</body></html>" if self.chance(0.9) else "{}").format(
            wrapper.format(body)
        )

    def article(self) -> str:
        parts = []
        if self.chance(0.9):
            tag = self.dice.choice(["h1", "h1", "h1", "h1", "h2"])
            parts.append(f"<{tag}>{self.keep(self.words(1, 12))}</{tag}>")
            if self.style != "bare" and self.chance(0.25):
                parts[0] = self.region("header", parts[0])
        tag = "p" if self.chance(0.85) else "div"
        body = "".join(
            self.article_part(tag)
            for _ in range(self.dice.choice([1, 1, 2, 3, 5, 8, 14]))
        )
        parts.append(
            self.dice.choice(
                ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
            ).format(body)
        )
        if self.style != "bare":
            parts.append(
                self.some([self.extras, self.footer, self.comments, self.form], 0.15)
            )
        return (
            self.region("article", "".join(parts))
            if self.chance(0.85)
            else f"<div>{''.join(parts)}</div>"
        )

    def article_part(self, paragraph_tag: str) -> str:
        if self.chance(0.7):
            words = self.keep(self.prose()).split()
            if len(words) > 8 and self.chance(0.25):
                words[2] = f'<a href="/">{words[2]}</a>'
            boilerplate = self.some(
                [self.advert, self.sidebar, self.notice, self.menu],
                0.04 * (self.style != "bare"),
            )
            return f"<{paragraph_tag}>{' '.join(words)}</{paragraph_tag}>{boilerplate}"
        wrapper, tag, max_lines = self.dice.choice(
            [
                ("{}", "h2", 1),
                ("{}", "h3", 1),
                ("{}", "h4", 1),
                ("{}", "pre", 1),
                ("{}", "blockquote", 1),
            ]
            + [
                ("<ul>{}</ul>", "li", 4),
                ("<ol>{}</ol>", "li", 4),
                ("<blockquote>{}</blockquote>", "p", 2),
            ]
            + [("<table><tr>{}</tr></table>", cell, 4) for cell in ("td", "th")]
            + [
                ("<figure>{}</figure>", "figcaption", 1),
                ("<dl>{}</dl>", "dt", 2),
                ("<dl>{}</dl>", "dd", 2),
            ]
        )
        lines = [
            self.keep(self.words(1, 14)) for _ in range(self.dice.randint(1, max_lines))
        ]
        return wrapper.format("".join(f"<{tag}>{line}</{tag}>" for line in lines))

    def header(self) -> str:
        template = self.dice.choice(
            [
                "<h1>{}</h1>" if self.style != "bare" else "{}",
                '<a href="/">{}</a>',
                "<p>{}</p>",
            ]
        )
        return self.region(
            "header",
            template.format(self.words(1, 5)) + self.some([self.menu, self.form], 0.3),
        )

    def menu(self) -> str:
        return self.region("menu", self.links(2))

    def sidebar(self) -> str:
        return self.region(
            "sidebar",
            self.some([self.heading], 0.5)
            + self.some([self.links, self.paragraph], 0.7),
        )

    def extras(self) -> str:
        content = self.links() if self.chance(0.5) else self.blurb("extras")
        return self.region("extras", self.some([self.heading], 0.5) + content)

    def notice(self) -> str:
        return self.region(
            "notice", self.blurb("notice") + self.chance(0.4) * "<button>OK</button>"
        )

    def advert(self) -> str:
        return self.region(
            "advert",
            self.dice.choice(["{}", "{}", '<a href="/">{}</a>']).format(
                self.blurb("advert")
            ),
        )

    def footer(self) -> str:
        return self.region(
            "footer", self.some([self.links], 0.4) + self.blurb("footer")
        )

    def form(self) -> str:
        label = self.dice.choice(["<label>{}</label>", "<p>{}</p>"]).format(
            self.words(1, 15)
        )
        return f"<form>{label}<input><button>{self.words(1, 2)}</button></form>"

    def comments(self) -> str:
        tag = self.dice.choice(
            ["div", "div", "li", "article" if self.style == "elements" else "div"]
        )
        entries = [
            self.dice.choice(
                [
                    f"<div>{self.words(1, 3)}</div>{self.paragraph()}",
                    self.paragraph(),
                    self.prose(),
                ]
            )
            for _ in range(self.dice.randint(1, 4))
        ]
        items = "".join(f"<{tag}>{entry}</{tag}>" for entry in entries)
        comment_list = f"<ol>{items}</ol>" if tag == "li" else items
        heading = self.dice.choice(["<h2>Comments</h2>", "<h3>3 replies</h3>"])
        return self.region(
            "comments",
            (self.style == "bare" or self.chance(0.5)) * heading + comment_list,
        )

    def region(self, name: str, content: str) -> str:
        if self.style == "bare":
            return f"<div>{content}</div>"
        if self.style == "elements" and name in _REGION_TAGS:
            return f"<{_REGION_TAGS[name]}>{content}</{_REGION_TAGS[name]}>"
        tag = self.dice.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{self.dice.choice(REGION_WORDS[name].split())}">{content}</{tag}>'

    def links(self, max_words: int = 8) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.dice.randint(1, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def blurb(self, region: str) -> str:
        phrase = self.dice.choice(_PHRASES[region]) if self.chance(0.5) else ""
        return self.dice.choice(["{}", "<p>{}</p>"]).format(
            f"{phrase} {self.words(1, self.dice.choice([8, 20, 50]))}"
        )

    def heading(self) -> str:
        return self.dice.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]).format(
            self.words(1, 4)
        )

    def paragraph(self) -> str:
        return f"<p>{self.prose()}</p>"

    def prose(self) -> str:
        return self.words(1, self.dice.choice([3, 20, 60, 120, 120]))

    def words(self, min_words: int, max_words: int) -> str:
        count = self.dice.randint(min_words, max_words)
        words = (
            "".join(self.dice.choices(ascii_lowercase, k=self.dice.randint(1, 9)))
            for _ in range(count)
        )
        return " ".join(words) + "." * self.chance(0.85 if count > 12 else 0.4)

    def keep(self, line: str) -> str:
        self.article_lines.append(line)
        return line

    def some(self, builders: list, probability: float) -> str:
        return "".join(
            build()
            for build in self.dice.sample(builders, len(builders))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
