"""Generate labeled pages in common layouts to bootstrap extraction without manual annotation.

The model uses markup and text length, never the words themselves, so all text is placeholder.
"""

from __future__ import annotations

from random import Random

from starloom.llm.html_tree import HINTS, LABEL_ATTRIBUTE

_CONTENT_ATTRIBUTE = f' {LABEL_ATTRIBUTE}="content"'
_CLUTTER_ATTRIBUTE = f' {LABEL_ATTRIBUTE}="clutter"'
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
    "form": "form",
}
_CLUTTER_BEFORE_ARTICLE = (
    "header",
    "menu",
    "menu",
    "notice",
    "advert",
    "sidebar",
    "form",
)
_CLUTTER_WITHIN_ARTICLE = (
    "advert",
    "share",
    "related",
    "form",
    "notice",
    "sidebar",
    "menu",
)
_CLUTTER_AFTER_ARTICLE = (
    "comments",
    "comments",
    "sidebar",
    "related",
    "advert",
    "form",
    "share",
    "notice",
)


def generate_synthetic_page(seed: int) -> str:
    """Generate a random HTML page with elements labeled as content or clutter."""
    return _PageGenerator(Random(seed)).page()


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        # Per-page probabilities of using semantic HTML5 tags and descriptive class names.
        self._semantic = rng.choice((0.0, 0.5, 1.0, 1.0))
        self._named = rng.choice((0.0, 1.0, 1.0, 1.0))

    def page(self) -> str:
        choice = self._random.choice
        body = self._article() + self._nameless_thread() * self._chance(0.25)
        for _ in range(choice((0, 0, 1, 1, 2, 3))):
            body = (
                self._some(_CLUTTER_BEFORE_ARTICLE, 1)
                + body
                + self._some(_CLUTTER_AFTER_ARTICLE, 2)
            )
            class_name = choice(
                ("wrap", "row", "container", "main", "content", "has-sidebar")
            )
            tag = (
                "main"
                if self._chance(0.4 * self._semantic) and "<main" not in body
                else "div"
            )
            tag = "form" if self._chance(0.03) else tag
            body = f'<{tag} class="{class_name}">{body}</{tag}>'
        if self._chance(0.08):
            body = (
                f"<table><tr><td{_CLUTTER_ATTRIBUTE}>{self._links()}<td>{body}</table>"
            )
        trailing_clutter = self._some(_CLUTTER_AFTER_ARTICLE, 2) + self._clutter(
            "footer"
        ) * self._chance(0.9)
        return self._some(_CLUTTER_BEFORE_ARTICLE, 4) + body + trailing_clutter

    def _article(self) -> str:
        choice = self._random.choice
        blocks = [self._block() for _ in range(choice((0, 1, 1, 2, 3, 5, 8, 14)))]
        blocks.insert(0, f"<p>{self._text(1, 120)}</p>")
        while self._chance(0.35):
            blocks.insert(
                self._random.randint(0, len(blocks)),
                self._clutter(choice(_CLUTTER_WITHIN_ARTICLE)),
            )
        body = f"<div>{self._text(2, 6)}</div>" * self._chance(0.2) + "".join(blocks)
        if self._chance(0.3):
            body = f"<div{self._name('content')}>{body}</div>"
        headline = f"<h1>{self._text(1, 14)}</h1>"
        variants = (
            f"<header>{headline}</header>",
            f'<div class="entry-header">{headline}</div>',
        )
        headline = choice(
            (*[headline] * 5, *variants, headline.replace("h1", "h2"), "")
        )
        trailing_clutter = self._some(("comments", "footer", "share"), 1)
        tag = (
            choice(("article", "article", "main"))
            if self._chance(self._semantic)
            else "div"
        )
        class_attr = self._name("content") if tag == "div" or self._chance(0.3) else ""
        return f"<{tag}{class_attr}{_CONTENT_ATTRIBUTE}>{headline}{body}{trailing_clutter}</{tag}>"

    def _block(self) -> str:
        text = self._text(1, 120)
        short_text = self._text(1, 8)
        variants = (
            *[f"<p>{text}</p>"] * 6,
            f"<p>{short_text}</p>",
            f'<p>{self._text(1, 40)} <a href="#">{short_text}</a> {short_text}</p>',
            f"<h2>{short_text}</h2>",
            f"<div>{text}</div>",
            f"{text}<br>{text}",
            f"<blockquote><p>{text}</p></blockquote>",
            f"<section><h3>{short_text}</h3><p>{text}</p></section>",
            f"<ul><li>{short_text}<li>{self._text(1, 30)}</ul>",
            f"<table><tr><th>{short_text}<td>{self._text(1, 20)}</table>",
            f"<figure><img><figcaption>{short_text}</figcaption></figure>",
        )
        return self._random.choice(variants)

    def _nameless_thread(self) -> str:
        """Generate comments identifiable only by structure: one container each, byline first."""
        choice = self._random.choice
        tag = choice(("div", "div", "li"))
        byline = choice(("<b>{}</b>", '<a href="#">{}</a>', "<div>{}</div>"))
        thread = "".join(
            f"<{tag}>{byline.format(self._text(1, 6))}<p>{self._text(3, 150)}</p></{tag}>"
            for _ in range(choice((1, 2, 3, 5, 8)))
        )
        heading = f"<h3>{self._text(1, 4)}</h3>" * self._chance(0.7)
        return f"<div{_CLUTTER_ATTRIBUTE}>{heading}{f'<ol>{thread}</ol>' if tag == 'li' else thread}</div>"

    def _some(self, roles: tuple[str, ...], max_count: int) -> str:
        sampled_roles = self._random.choices(
            roles, k=self._random.randint(0, max_count)
        )
        return "".join(map(self._clutter, sampled_roles))

    def _clutter(self, role: str) -> str:
        inner_html = self._random.choice(self._fillings(role))
        if role in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = _SEMANTIC_TAGS[role]
            class_attr = self._name(role) * self._chance(0.3)
        else:
            # Text without links needs a class name, or it is indistinguishable from the article.
            tags = (
                ("div", "div", "section")
                if "<" in inner_html
                else ("div", "div", "p", "span")
            )
            tag = self._random.choice(tags)
            class_attr = self._name(role, always="href" not in inner_html)
        return f"<{tag}{class_attr}{_CLUTTER_ATTRIBUTE}>{inner_html}</{tag}>"

    def _fillings(self, role: str) -> tuple[str, ...]:
        text = self._text(1, 50)
        short_text = self._text(1, 4)
        links = self._links()
        if role == "comments":
            tag = self._random.choice(("div", "li", "article"))
            start_tag = self._random.choice((f"<{tag}>", f'<{tag} class="comment">'))
            bodies = [
                self._text(3, 150) for _ in range(self._random.choice((1, 2, 4, 7)))
            ]
            thread = "".join(
                f"{start_tag}<b>{short_text}</b><p>{body}</p></{tag}>"
                for body in bodies
            )
            return (
                f"<h3>{short_text}</h3>{thread}",
                thread,
                "<p>".join(["", *bodies]),
                text,
            )
        if role == "header":
            return (
                f'<h1><a href="/">{short_text}</a></h1>{links}',
                f"<h1>{short_text}</h1>",
                links,
                text,
            )
        if role == "form":
            return (
                f"<label>{short_text}</label><input><button>{short_text}</button>",
                f"<p>{text}</p><input>",
            )
        if role in ("menu", "share"):
            return links, links, f"<h4>{short_text}</h4>{links}", short_text
        teaser = (
            f'<article><h3><a href="#">{short_text}</a></h3><p>{text}</p></article>'
        )
        prose = f"<h3>{short_text}</h3><p>{text}</p><p>{self._text(5, 120)}</p>"
        return (
            text,
            f"<p>{text}</p>",
            f"<p>{short_text}</p>{links}",
            prose,
            teaser,
            links,
        )

    def _links(self) -> str:
        count = self._random.randint(1, 5)
        links = [f'<a href="#">{self._text(1, 6)}</a>' for _ in range(count)]
        return self._random.choice(
            (f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links))
        )

    def _name(self, role: str, always: bool = False) -> str:
        if not (always or self._chance(self._named)):
            return ""
        suffix = self._random.choice(("", "", "", "-box", "-content"))
        return f' class="{self._random.choice(HINTS[role].split())}{suffix}"'

    def _text(self, min_words: int, max_words: int) -> str:
        return "word " * round(
            min_words * (max_words / min_words) ** self._random.random() ** 0.6
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
