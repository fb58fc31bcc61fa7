"""Generate training pages for users without labelled data by embedding known article text in synthetic boilerplate."""

import random
from collections.abc import Iterator
from html import escape

from pyspark.sql import DataFrame

from cutsmith.llm.frames import map_rows, training_sample
from cutsmith.llm.page_blocks import (
    MAIN_NAMES,
    MAIN_TAGS,
    BOILERPLATE_NAMES,
    extract_leaf_blocks,
)

_SYLLABLES = "ba de fi ko lu ma ne or pi ra su ten vo wi".split()


def generate_training_pages(
    pages: DataFrame, sample_size: int = 150, n_synthetic_pages: int = 700
) -> DataFrame:
    """Generate labelled training pages (``html``, ``main_text``) from ``pages`` (``page_id``, ``html``).

    The headings and paragraphs of up to ``sample_size`` pages are re-rendered as articles in random layouts, and
    another ``n_synthetic_pages`` use filler text. Labels are therefore known by construction rather than inferred from
    a page's original markup.
    """

    def generate_labelled_page(row: dict) -> Iterator[tuple[str, str]]:
        blocks = extract_leaf_blocks(row["html"])
        yield made_up_page(
            row["seed"],
            [block.text for block in blocks if block.element.tag in ("h1", "h2", "p")],
        )

    sample = training_sample(pages.select("page_id", "html"), "page_id", sample_size)
    blank_pages = pages.sparkSession.range(
        n_synthetic_pages, numPartitions=4
    ).selectExpr("id", "NULL")
    sources = sample.selectExpr("xxhash64(html) AS seed", "html").union(blank_pages)
    return map_rows(sources, "html string, main_text string", generate_labelled_page)


def made_up_page(seed: int, article: list[str] | None = None) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page.

    ``article`` is a headline followed by paragraphs. If it is missing or empty, nine in ten seeds use filler text and
    the rest produce a boilerplate-only page.
    """
    layout = _Layout(random.Random(seed))
    if not article and seed % 10 == 0:
        return layout.page([]), ""
    article = article or layout.filler_article()
    return layout.page(article), "\n\n".join(article)


class _Layout:
    """A random page layout that marks its sections with semantic tags, class names, both or neither."""

    def __init__(self, rng: random.Random) -> None:
        self._draw = rng
        self._marks = rng.choice(
            [("tag",), ("name",), ("tag", "name"), ("tag", "name"), ("nothing",)]
        )
        self._paragraph = rng.choice(["p", "p", "p", "div"])

    def filler_article(self) -> list[str]:
        sizes = (
            self._draw.choice([1, 1, 2, 3, 5, 8])
            for _ in range(self._draw.choice([1, 2, 4, 6, 9, 14]))
        )
        return [self._phrase(3, 10), *map(self._prose, sizes)]

    def page(self, article: list[str]) -> str:
        if not article and self._marks == ("nothing",):
            self._marks = ("name",)
        banner = self._side(
            "header",
            f"<{(tag := self._draw.choice(['h1', 'div', 'p']))}>{self._phrase(1, 4)}</{tag}>",
        )
        before = self._some(
            self._notice(),
            banner,
            self._side("nav", self._links()),
            self._advert(),
            self._sidebar(),
        )
        after = self._some(
            self._advert(), self._comments(), self._form(), self._sidebar()
        )
        footer = self._side(
            "footer",
            self._draw.choice(["&copy; {}", "<p>&copy; {}</p>"]).format(
                self._phrase(2, 12)
            ),
        )
        after += self._some(
            footer, self._notice(), self._some(f"<div>{self._phrase(2, 12)}</div>")
        )
        body = (
            before + self._article(article) + after
            if article
            else self._some(before, self._comments(), after)
        )
        wrappers = ["{}"] * 5 + ["<div>{}</div>", '<div id="content">{}</div>']
        wrappers += ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
        return f"<html><body>{self._draw.choice(wrappers).format(body)}</body></html>"

    def _article(self, texts: list[str]) -> str:
        headline = self._draw.choice(
            ["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>", "<p>{}</p>"]
        ).format(escape(texts[0]))
        parts = []
        has_semantic_markup = self._marks != ("nothing",)
        for text in texts[1:]:
            templates = [f"<{self._paragraph}>{{}}</{self._paragraph}>"] * 12
            templates += [
                "<blockquote><p>{}</p></blockquote>",
                "<ul><li>{}</li></ul>",
                "<pre>{}</pre>",
            ]
            templates += [
                "<h2>{}</h2>",
                "<h3>{}</h3>",
                "<table><tr><td>{}</td></tr></table>",
            ] * (len(text) < 70)
            first_word, space, rest = escape(text).partition(" ")
            first_word_html = (
                f'<a href="/">{first_word}</a>'
                if rest and self._draw.random() < 0.2
                else first_word
            )
            parts.append(
                self._draw.choice(templates).format(first_word_html + space + rest)
            )
            if has_semantic_markup and self._draw.random() < 0.08:
                parts.append(
                    self._draw.choice(
                        [self._advert, self._notice, self._form, self._sidebar]
                    )()
                )
        body = self._draw.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        ).format("".join(parts))
        comments = (
            self._comments()
            if has_semantic_markup and self._draw.random() < 0.2
            else ""
        )
        tag = self._draw.choice(MAIN_TAGS)
        name = self._draw.choice(MAIN_NAMES)
        if has_semantic_markup and self._draw.random() < 0.15:
            return f'<{tag} class="{name} {self._some(self._draw.choice(BOILERPLATE_NAMES))}">{headline}{body}{comments}</{tag}>'
        return self._marked(tag, name, headline + body + comments)

    def _comments(self) -> str:
        templates = [
            "<div>{}</div>",
            "<li>{}</li>",
            "<article>{}</article>",
            '<div class="text">{}</div>',
        ]
        templates += ['<article class="comment">{}</article>']
        template = (
            templates[0]
            if self._marks == ("nothing",)
            else self._draw.choice(templates)
        )
        comments = (
            self._some(f"<div>{self._phrase(1, 3)}</div>")
            + f"<p>{self._prose(self._draw.randint(1, 4))}</p>"
            for _ in range(self._draw.randint(1, 5))
        )
        return self._side(
            None,
            self._some(f"<h3>{self._phrase(1, 2)}</h3>")
            + "".join(map(template.format, comments)),
        )

    def _sidebar(self) -> str:
        blurb = self._some(f"<h3>{self._phrase(1, 3)}</h3>", f"<p>{self._prose(2)}</p>")
        return self._side("aside", blurb + self._links())

    def _advert(self) -> str:
        return self._side(
            None, self._draw.choice(["{}", '<a href="/">{}</a>']).format(self._prose(1))
        )

    def _notice(self) -> str:
        return self._side(
            None,
            f"<p>{self._prose(self._draw.randint(1, 3))}</p>"
            + self._some("<button>OK</button>"),
        )

    def _form(self) -> str:
        return f"<form><p>{self._prose(1)}</p><label>{self._phrase(1, 2)}</label><input><button>Go</button></form>"

    def _links(self) -> str:
        max_words = self._draw.choice([1, 2, 9])
        links = [
            f'<a href="/">{self._phrase(1, max_words)}</a>'
            for _ in range(self._draw.randint(2, 7))
        ]
        return self._draw.choice(
            [
                "<ul><li>" + "<li>".join(links) + "</ul>",
                "<div>" + " | ".join(links) + "</div>",
            ]
        )

    def _side(self, tag: str | None, content: str) -> str:
        return self._marked(tag, self._draw.choice(BOILERPLATE_NAMES), content)

    def _marked(self, tag: str | None, name: str, content: str) -> str:
        style = self._draw.choice(self._marks)
        if style == "tag" and tag:
            return f"<{tag}>{content}</{tag}>"
        wrapper = self._draw.choice(["div", "div", "div", "section"])
        return (
            f"<{wrapper}>{content}</{wrapper}>"
            if style == "nothing"
            else f'<{wrapper} class="{name}">{content}</{wrapper}>'
        )

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._draw.random() < 0.6)

    def _prose(self, n_sentences: int) -> str:
        return " ".join(
            self._phrase(1, 18) + self._draw.choice("........?!:")
            for _ in range(n_sentences)
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        syllable_counts = self._draw.choices(
            [1, 2, 3, 4], k=self._draw.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._draw.choices(_SYLLABLES, k=count))
            for count in syllable_counts
        ).capitalize()
