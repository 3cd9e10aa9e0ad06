"""Synthetic labelled pages in common web layouts, used to bootstrap the content model before it sees real pages.

A page uses semantic elements, descriptive class names, opaque class names or none. Parts of its article may have
misleading names. The text is filler because the model has no lexical features.
"""

from collections.abc import Sequence
from random import Random

from tabulark.llm.dom import AMBIGUOUS_WORDS

# Maps each page component to its typical HTML tag and class names.
PARTS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "header masthead site-header"),
    "footer": ("footer", "footer site-footer legal post-footer"),
    "sidebar": ("aside", "sidebar widget related related-content"),
    "share": ("aside", "share social tags post-meta byline"),
    "notice": ("div", "cookie-notice alert banner consent"),
    "advert": ("div", "ad ads promo sponsored-content"),
    "form": ("form", "newsletter search subscribe"),
    "comments": ("section", "comments discussion post-comments responses"),
    "comment": ("article", "comment reply comment-body"),
    "main": ("main", "main content page-content"),
    "article": ("article", "article post story entry-content"),
    "body": ("div", "article-body text content"),
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (HTML, main text) pairs."""
    return [_PageGenerator(Random(f"{seed}:{index}")).build() for index in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choice(["semantic", "named", "bare", "mixed"])
        self.content: list[str] = []

    def build(self) -> tuple[str, str]:
        [render_layout] = self.random.choices(
            [self.in_boxes, self.in_table, self.flat, self.fragment], [20, 2, 2, 1]
        )
        body = render_layout()
        return (
            f"<body>{f'<div>{body}</div>' if self.chance(0.3) else body}</body>",
            "\n\n".join(self.content),
        )

    def in_boxes(self) -> str:
        middle = self.sometimes(0.1, self.advert) + self.part("article", self.article())
        middle += self.sometimes(
            0.2, self.advert, self.share, self.form
        ) + self.sometimes(0.45, self.comments)
        if self.chance(0.5):
            middle = self.part("main", middle) + self.sometimes(0.15, self.comments)
        middle = (
            self.sometimes(0.2, self.sidebar)
            + middle
            + self.sometimes(0.4, self.sidebar)
        )
        if self.chance(0.4):
            middle = f'<div class="{self.random.choice(["row", "wrap", "layout with-sidebar"])}">{middle}</div>'
        top = self.sometimes(0.7, self.header, self.menu) + self.sometimes(
            0.35, self.notice, self.advert
        )
        return (
            top
            + middle
            + self.sometimes(0.2, self.form, self.notice)
            + self.sometimes(0.85, self.footer)
        )

    def in_table(self) -> str:
        def build_boilerplate_cell() -> str:
            return (
                f"<td>{self.links() if self.chance(0.4) else self.remark(2, 25)}</td>"
            )

        middle = f"{self.sometimes(0.8, build_boilerplate_cell)}<td>{self.article()}</td>{self.sometimes(0.5, build_boilerplate_cell)}"
        return f"<table><tr>{build_boilerplate_cell()}</tr><tr>{middle}</tr><tr>{build_boilerplate_cell()}</tr></table>"

    def flat(self) -> str:
        footer = self.part(
            "footer", f"{self.filler(2, 10)} {self.several(3, 8, self.link)}"
        )
        return self.menu() + self.article() + self.sometimes(0.5, self.share) + footer

    def fragment(self) -> str:
        return self.sometimes(0.5, self.title) + self.sometimes(
            0.7, self.blocks
        ) or self.kept(1, 60)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def sometimes(self, probability: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self.random.sample(builders, len(builders))
            if self.chance(probability)
        )

    def several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def filler(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.random.random())
        return f"{self.random.getrandbits(24):x}" + " filler" * (n_words - 1)

    def kept(self, min_words: int, max_words: int) -> str:
        self.content.append(self.filler(min_words, max_words))
        return self.content[-1]

    def part(self, name: str, inner_html: str, require_hint: bool = False) -> str:
        tag, classes = PARTS[name]
        style = (
            self.random.choice(["semantic", "named", "bare"])
            if self.style == "mixed"
            else self.style
        )
        if style == "bare" and not require_hint:
            return f"<div{self.meaningless_name()}>{inner_html}</div>"
        tag = tag if style == "semantic" else "div"
        needs_name = (
            tag == "div" or tag == "section" and require_hint or self.chance(0.4)
        )
        attribute = "id" if self.chance(0.3) else "class"
        return f'<{tag} {attribute}="{self.random.choice(classes.split()) if needs_name else ""}">{inner_html}</{tag}>'

    def meaningless_name(self) -> str:
        return f' class="x{self.random.randrange(1000)}"' if self.chance(0.4) else ""

    def misleading_name(
        self, attribute: str, words: Sequence[str], probability: float
    ) -> str:
        return (
            f' {attribute}="{self.random.choice(words)}"'
            if self.chance(probability)
            else ""
        )

    def article(self) -> str:
        title = self.sometimes(0.85, self.title)
        if title and self.style != "bare" and self.chance(0.2):
            title = f'<header class="post-header">{title}<p class="byline">{self.filler(2, 6)}</p></header>'
        body = self.blocks()
        if self.chance(0.2):
            body += self.several(1, 3, self.section)
        body = self.part("body", body) if self.chance(0.3) else body
        boilerplate = self.sometimes(
            0.15, self.share, lambda: self.comments(True), lambda: self.footer(True)
        )
        return title + body + boilerplate

    def section(self) -> str:
        tag = "section" if self.chance(0.8) else "div"
        id_attr = self.misleading_name("id", AMBIGUOUS_WORDS, 0.5)
        heading = (
            f"<h2>{self.kept(1, 8)}</h2>" if tag == "div" or self.chance(0.6) else ""
        )
        return f"<{tag}{id_attr}>{heading}{self.blocks() if self.chance(0.4) else self.paragraph()}</{tag}>"

    def title(self) -> str:
        tag = "h1" if self.chance(0.8) else "h2"
        return f"<{tag}>{self.kept(1, 14)}</{tag}>"

    def blocks(self) -> str:
        tag = "div" if self.chance(0.08) else "p"
        builders = [lambda: self.paragraph(tag), self.structured, self.intrusion]
        sampled_builders = self.random.choices(
            builders, [12, 3, 2], k=self.random.choice([0, 1, 2, 4, 6, 9, 16])
        )
        # Mimic page-builder tools, which wrap every block in its own nested divs.
        depth = self.random.randint(1, 2) if self.chance(0.1) else 0
        blocks = [
            f"<{tag}>{self.kept(8, 200)}</{tag}>",
            *(builder() for builder in sampled_builders),
        ]
        return "".join("<div>" * depth + block + "</div>" * depth for block in blocks)

    def paragraph(self, tag: str = "p") -> str:
        text = self.kept(*((1, 12) if self.chance(0.2) else (15, 200)))
        if self.chance(0.08):
            return f"<{tag}>{self.with_phrase(text)}</{tag}>"
        link_length = (
            int(len(text) * self.random.random() ** 2 * 0.7) if self.chance(0.25) else 0
        )
        return (
            f'<{tag}><a href="/">{text[:link_length]}</a>{text[link_length:]}</{tag}>'
        )

    def with_phrase(self, text: str) -> str:
        """Insert an inline advert into the text, or wrap part of the text in a span with a misleading class name."""
        offset = self.random.randrange(1, len(text))
        if self.chance(0.5):
            class_name = self.random.choice(PARTS["advert"][1].split())
            advert = self.link(12) if self.chance(0.3) else self.filler(1, 30)
            return f'{text[:offset]}<span class="{class_name}">{advert}</span>{text[offset:]}'
        class_name = self.random.choice("brand comment menu meta related alert".split())
        return f'{text[:offset]}<span class="{class_name}">{text[offset : offset + 40]}</span>{text[offset + 40 :]}'

    def table(self) -> str:
        def build_row(tag: str, max_words: int, attrs: str = "") -> str:
            return (
                f"<tr{attrs}>"
                + self.several(
                    1, 3, lambda: f"<{tag}>{self.kept(1, max_words)}</{tag}>"
                )
                + "</tr>"
            )

        header_row = build_row(
            self.random.choice(["th", "td"]),
            4,
            self.misleading_name("class", ["header"], 0.4),
        )
        return f"<table>{header_row}{build_row('td', 10, self.misleading_name('class', ['footer'], 0.15))}</table>"

    def structured(self) -> str:
        builders = [
            lambda: f"<h2{self.misleading_name('id', AMBIGUOUS_WORDS, 0.3)}>{self.kept(1, 10)}</h2>",
            lambda: "<ul>"
            + self.several(2, 4, lambda: f"<li>{self.kept(1, 30)}</li>")
            + "</ul>",
            self.table,
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            lambda: f"<figure><img><figcaption>{self.kept(2, 20)}</figcaption></figure>",
            lambda: f"<div{self.meaningless_name()}>{self.several(1, 3, self.paragraph)}</div>",
            lambda: f"{self.kept(5, 100)}<hr>",
        ]
        return self.random.choice(builders)()

    def intrusion(self) -> str:
        if self.chance(0.15):
            return self.random.choice(
                ["<p hidden>{}</p>", '<span class="ad">{}</span><hr>']
            ).format(self.filler(2, 60))
        return self.random.choice([self.advert, self.notice, self.sidebar, self.form])(
            True
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.filler(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.several(2, 6, lambda: self.link(max_words))
        return (
            "<ul>"
            + self.several(2, 6, lambda: f"<li>{self.link(max_words)}</li>")
            + "</ul>"
        )

    def remark(self, min_words: int, max_words: int) -> str:
        text = f"{self.filler(min_words, max_words)} {self.sometimes(0.3, self.link)}"
        return f"<p>{text}</p>" if self.chance(0.6) else text

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        title_template = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<h1><a href="/">{}</a></h1>', "<p>{}</p>"]
        )
        extras = self.sometimes(0.4, self.menu, lambda: self.remark(3, 15))
        return self.part("header", title_template.format(self.filler(1, 4)) + extras)

    def footer(self, require_hint: bool = False) -> str:
        return self.part(
            "footer", self.sometimes(0.4, self.links) + self.remark(3, 50), require_hint
        )

    def sidebar(self, require_hint: bool = False) -> str:
        heading = f"<h3>{self.filler(1, 3)}</h3>" if self.chance(0.6) else ""
        inner_html = self.sometimes(0.7, lambda: self.links(10)) + self.sometimes(
            0.4, lambda: self.remark(8, 80)
        )
        return self.part("sidebar", heading + inner_html, require_hint)

    def share(self) -> str:
        return self.part("share", self.links())

    def notice(self, require_hint: bool = False) -> str:
        return self.part(
            "notice",
            self.remark(6, 50) + "<button>OK</button>" * self.chance(0.5),
            require_hint,
        )

    def advert(self, require_hint: bool = False) -> str:
        return self.part(
            "advert",
            self.link(12) if self.chance(0.3) else self.remark(1, 50),
            require_hint,
        )

    def form(self, require_hint: bool = False) -> str:
        return self.part(
            "form", f"{self.remark(2, 30)}<input><button>Send</button>", require_hint
        )

    def comments(self, require_hint: bool = False) -> str:
        as_list = self.chance(0.25)
        show_author = self.chance(0.8)

        def build_comment() -> str:
            author = (
                f"<div>{self.link() if self.chance(0.5) else self.filler(1, 5)}</div>"
                * show_author
            )
            inner_html = author + self.several(
                1, 2, lambda: f"<p>{self.filler(4, 120)}</p>"
            )
            return (
                f"<li>{inner_html}</li>"
                if as_list
                else self.part("comment", inner_html)
            )

        thread = self.several(1, 6, build_comment)
        heading = f"<h3>{self.filler(1, 3)}</h3>" * self.chance(0.6)
        return self.part(
            "comments",
            heading + (f"<ol>{thread}</ol>" if as_list else thread),
            require_hint,
        )
