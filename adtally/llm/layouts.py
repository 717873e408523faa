"""Generate synthetic training pages, filler articles in random site layouts, for when no labelled data is available.

The layouts mimic the variation in a real crawl: semantic tags, descriptive class names or neither; wrappers and tables;
short and long articles; and menus, notices, adverts, teasers and comments around and inside them. The words are random
strings, because the features are language-independent.
"""

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adtally.llm.dom import HINT_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
}


def generate_example_pages(
    spark: SparkSession, n_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` pages with their ``html`` and main ``text``. Each page is fully determined by its seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_example_page(seed) for seed in batch["id"].to_pylist()]
            )

    return spark.range(first_seed, first_seed + n_pages).mapInArrow(
        generate_batches, "html string, text string"
    )


def generate_example_page(seed: int) -> dict[str, str]:
    site = _SyntheticSite(seed)
    return {"html": site.page(), "text": "\n".join(site.main_text)}


class _SyntheticSite(random.Random):
    """Generates a page using one site's randomly chosen markup conventions and records its main text."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_text: list[str] = []
        self._semantic, self._telling = self.choice([0, 0, 0.6, 1, 1]), self.choice(
            [0, 0.5, 0.9, 1, 1]
        )
        self._classless = self.choice([0, 0, 0.5, 1])
        self._boxes_only = self._chance(0.08)
        self._stops = self.choice([0.2, 0.8, 0.95, 1])
        self._words = [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(2, 9)))
            for _ in range(400)
        ]

    def page(self) -> str:
        if self._chance(0.03):
            return (
                self._article() if self._chance(0.5) else self._body(self.randint(1, 4))
            )
        middle = [] if self._chance(0.03) else [self._article()]
        middle += self._some(
            0.3, self._advert, self._teasers, self._comments, self._comments, self._form
        )
        middle = self._some(0.15, self._advert, self._menu, self._notice) + middle
        if self._chance(0.5):
            middle = [
                (
                    self._tag("main", "".join(middle))
                    if self._chance(self._semantic)
                    else self._wrap(middle)
                )
            ]
        for sidebar in self._some(0.3, self._sidebar, self._sidebar):
            middle.insert(self.choice([0, len(middle)]), sidebar)
        if self._chance(0.08):
            middle = [
                f"<table><tr>{''.join(f'<td>{part}</td>' for part in middle)}</tr></table>"
            ]
        elif self._chance(0.4):
            middle = [self._wrap(middle)]

        top = self._some(0.6, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        bottom = self._some(0.2, self._menu, self._advert) + self._some(
            0.85, self._footer
        )
        parts = top + middle + bottom + self._some(0.15, self._notice)
        return self._wrap(parts) if self._chance(0.3) else "".join(parts)

    def _article(self) -> str:
        head = []
        if self._chance(0.9):
            tag = "div" if self._boxes_only else self.choice(["h1"] * 6 + ["h2"])
            head.append(self._tag(tag, self._kept(self._text(1, 14, 0.3), 0.03)))
        if self._chance(0.25):
            head.append(
                self._tag(
                    self.choice(["div", "p"]),
                    self._text(2, 8, 0),
                    self._class("byline", 1),
                )
            )
        if head and self._chance(0.2):
            head = [
                self._tag(
                    self.choice(["header", "div"]), "".join(head), self._class("header")
                )
            ]

        body = self._sections() if self._chance(0.25) else self._body(self._size(1, 24))
        for _ in range(self.choice([0, 0, 0, 1, 1, 2])):
            body = self._tag("div", body, self._class("content"))
        tail = self._some(
            0.1, self._comments, self._comments, self._teasers, self._form
        )
        if self._chance(0.1):
            tail.append(self._tag("footer", f"{self._text(2, 20)} {self._link()}"))

        inner = "".join([*head, body, *tail])
        if self._chance(0.04):
            return inner
        if self._chance(self._semantic):
            return self._tag(
                self.choice(["article"] * 4 + ["main", "section"]),
                inner,
                self._class(None),
            )
        return self._tag("div", inner, self._class("content"))

    def _sections(self) -> str:
        tag = self.choice(["section", "div"])
        class_attr = self._class(self.choice(["content", None]))
        title_rand = self.random()
        parts = [self._body(self._size(1, 6))] if self._chance(0.4) else []
        for _ in self._times(1, 4):
            title = self._subheading() if title_rand < 0.5 else ""
            parts += [
                self._tag(tag, title + self._body(self._size(1, 8)), class_attr),
                *self._some(0.3, self._inline_advert),
            ]
        return "".join(parts)

    def _body(self, n_blocks: int) -> str:
        div_template = f"<div{self._class(None)}>{{}}</div>"
        template = (
            div_template
            if self._boxes_only
            else self.choice(["<p>{}</p>"] * 7 + ["<p>{}", div_template, "{}<br><br>"])
        )
        max_words = self.choice([8, 40, 150, 300])
        parts = []
        for _ in range(n_blocks):
            parts.append(
                template.format(
                    self._kept(
                        self._text(self.choice([1, max_words // 8]), max_words), 0.2
                    )
                )
            )
            if self._chance(0.2):
                parts.append(
                    self.choice(
                        [
                            self._subheading,
                            self._subheading,
                            self._list,
                            self._table,
                            self._quote,
                        ]
                    )()
                )
            if self._chance(0.06):
                parts.append(
                    self.choice(
                        [
                            self._inline_advert,
                            self._inline_advert,
                            self._teasers,
                            self._form,
                        ]
                    )()
                )
        return "".join(parts)

    def _subheading(self) -> str:
        return self._tag(self.choice(["h2", "h3"]), self._kept(self._text(1, 10, 0.2)))

    def _list(self) -> str:
        items = [
            self._tag("li", self._kept(self._text(1, 30, 0.5), 0.15))
            for _ in self._times(2, 7)
        ]
        return self._tag(self.choice(["ul", "ol"]), "".join(items))

    def _table(self) -> str:
        columns = self._times(2, 4)
        rows = [
            "".join(self._tag("td", self._kept(self._text(1, 6, 0.1))) for _ in columns)
            for _ in self._times(1, 4)
        ]
        return self._tag("table", "".join(self._tag("tr", row) for row in rows))

    def _quote(self) -> str:
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
            "<figure><figcaption>{}</figcaption></figure>",
        ]
        return self.choice(templates).format(self._kept(self._text(3, 80)))

    def _header(self) -> str:
        site_name = self._tag(
            self.choice(["div", "div", "h1"]),
            self._link() if self._chance(0.6) else self._text(1, 3, 0),
        )
        parts = self._some(
            0.4, lambda: self._tag("p", self._text(3, 20, 0.5)), self._menu, self._form
        )
        return self._region("header", site_name + "".join(parts))

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _footer(self) -> str:
        parts = self._some(0.4, lambda: self._links(3), lambda: self._paragraphs(2, 60))
        line = " | ".join(
            [self._text(3, 30), *self._some(0.25, self._link, self._link, self._link)]
        )
        return self._region(
            "footer", "".join(parts) + self.choice(["{}", "<p>{}</p>"]).format(line)
        )

    def _sidebar(self) -> str:
        def make_widget() -> str:
            inner = self.choice(
                [
                    lambda: self._links(8),
                    lambda: self._paragraphs(3, 90),
                    self._advert,
                    self._form,
                ]
            )()
            inner = self._tag("h3", self._text(1, 3, 0)) * self._chance(0.6) + inner
            return (
                self._tag("div", inner, self._class("sidebar"))
                if self._chance(0.5)
                else inner
            )

        return self._region(
            "sidebar", "".join(make_widget() for _ in self._times(1, 3))
        )

    def _teasers(self) -> str:
        tag = self.choice(["div", "li", "article"])
        class_attr = self._class(None)
        cards = [
            self._tag("h3", self._link(10)) + self._paragraphs(1, 40)
            for _ in self._times(2, 5)
        ]
        inner = (
            "".join(self._tag(tag, card, class_attr) for card in cards)
            if self._chance(0.4)
            else self._links(10)
        )
        return self._region(
            "related", self._tag("h3", self._text(1, 3, 0)) * self._chance(0.6) + inner
        )

    def _advert(self) -> str:
        return self._region("advert", self._pitch())

    def _inline_advert(self) -> str:
        """Generate an advert between paragraphs, where only markup or a link distinguishes it from the article."""
        if not self._chance(max(self._telling, self._semantic)):
            return self._tag("div", self._link(20), self._class(None))
        if self._chance(self._semantic / 3):
            return self._tag("aside", self._pitch())
        hint = self.choice(["advert", "advert", "notice", "related", "form"])
        return self._tag(
            self.choice(["div", "div", "p"]), self._text(1, 50), self._class(hint, 1)
        )

    def _pitch(self) -> str:
        return self.choice(
            [self._text(1, 40), self._link(20), self._paragraphs(2, 50) + self._link()]
        )

    def _notice(self) -> str:
        call_to_action = self.choice(["", f" {self._link()}", "<button>OK</button>"])
        return self._region(
            "notice",
            self.choice([self._text(6, 60), self._paragraphs(2, 60)]) + call_to_action,
        )

    def _form(self) -> str:
        inner = (
            self._paragraphs(1, 40) * self._chance(0.6)
            + f"<label>{self._text(1, 4, 0)}</label><input>"
        )
        return self._tag("form", inner + "<button>Send</button>", self._class("form"))

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        comment_class = self._class("comments")
        author_class = self._class("byline")
        content_class = self._class("content")
        has_author = self.choice([0, 1, 1, 1])
        has_wrapper = self._chance(0.3)
        max_words = self.choice([20, 60, 200])
        make_author = self.choice([self._link, lambda: self._text(1, 5, 0)])
        comments = []
        for _ in range(self._size(1, 10)):
            text = self._paragraphs(self.choice([1, 1, 3]), max_words)
            text = self._tag("div", make_author(), author_class) * has_author + (
                self._tag("div", text, content_class) if has_wrapper else text
            )
            comments.append(self._tag(tag, text, comment_class))
        inner = self._tag("ol", "".join(comments)) if tag == "li" else "".join(comments)
        inner = (
            self._tag("h3", self._text(1, 3, 0)) * self._chance(0.6)
            + inner
            + self._form() * self._chance(0.3)
        )
        return self._tag(
            self.choice(["div", "section"]),
            inner,
            self._class("comments", None if has_author else 1),
        )

    def _region(self, hint: str, inner: str) -> str:
        if self._chance(0.2):
            inner = self._tag("div", inner, self._class("content", 0.2))
        if hint in _SEMANTIC_TAGS and self._chance(self._semantic):
            return self._tag(_SEMANTIC_TAGS[hint], inner, self._class(None))
        return self._tag("div", inner, self._class(hint))

    def _wrap(self, parts: list[str]) -> str:
        """Wrap the parts in a layout ``div`` whose class name may be misleading."""
        hint = self.choice(
            [
                None,
                None,
                "content",
                "content",
                "content",
                "sidebar",
                self.choice(list(HINT_KEYWORDS)),
            ]
        )
        return self._tag("div", "".join(parts), self._class(hint))

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in self._times(2, 8)]
        if self._chance(0.3):
            return self.choice([" ", " | "]).join(links).join(["<div>", "</div>"])
        return self._tag("ul", "".join(self._tag("li", link) for link in links))

    def _link(self, max_words: int = 3) -> str:
        return self._tag("a", self._text(1, max_words, 0.1), ' href="/"')

    def _paragraphs(self, max_paragraphs: int, max_words: int) -> str:
        return "".join(
            self._tag("p", self._text(4, max_words))
            for _ in self._times(1, max_paragraphs)
        )

    def _text(
        self, min_words: int, max_words: int, punctuation_prob: float = 1.0
    ) -> str:
        return " ".join(
            self.choices(self._words, k=self._size(min_words, max_words))
        ) + "." * self._chance(punctuation_prob * self._stops)

    def _kept(self, text: str, link_prob: float = 0.0) -> str:
        """Record a block as main text, capitalized to distinguish it from identical filler elsewhere on the page."""
        self.main_text.append(text.capitalize())
        words = self.main_text[-1].split()
        if self._chance(link_prob):
            start = self.randrange(len(words))
            words[start : start + 4] = [
                self._tag("a", " ".join(words[start : start + 4]), ' href="/"')
            ]
        return " ".join(words)

    def _class(self, hint: str | None, hint_prob: float | None = None) -> str:
        if hint and self._chance(self._telling if hint_prob is None else hint_prob):
            return f' class="{self.choice(HINT_KEYWORDS[hint].split())}{self.choice(["", "", "", "-box", "-text"])}"'
        return (
            "" if self._chance(self._classless) else f' class="x{self.randrange(1000)}"'
        )

    @staticmethod
    def _tag(name: str, inner: str, attributes: str = "") -> str:
        return f"<{name}{attributes}>{inner}</{name}>"

    def _some(self, probability: float, *builders: Callable[[], str]) -> list[str]:
        return [
            build()
            for build in self.sample(builders, len(builders))
            if self._chance(probability)
        ]

    def _size(self, min_size: int, max_size: int) -> int:
        return round(min_size * (max_size / min_size) ** self.random())

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
