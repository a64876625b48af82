"""Synthetic training pages whose main text is labelled during generation.

The pages mimic the variety of real sites: semantic tags, named or anonymous ``div`` elements or
layout tables; articles ranging from absent to many screens long; and boilerplate before, after and
inside the article. The model has no lexical features, so the text is filler.
"""

import random
from collections.abc import Callable, Iterator
from itertools import batched

from evenkeel.llm.extraction.dom import HINT_WORDS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_PARAGRAPH_WRAPPERS = (
    "<section>{}</section>",
    "<div>{}</div>",
    "<div><div>{}</div></div>",
)
_KEEP = f'{LABEL_ATTRIBUTE}="keep"'
_DROP = f'{LABEL_ATTRIBUTE}="drop"'


def generate_labelled_pages(n_pages: int, seed: int = 0) -> Iterator[str]:
    """Generate ``n_pages`` HTML pages with their main text labelled by ``LABEL_ATTRIBUTE``."""
    return (
        _SyntheticSite(random.Random(f"{seed} {index}")).page()
        for index in range(n_pages)
    )


class _SyntheticSite:
    """A page generator that follows one site's randomly chosen markup conventions."""

    def __init__(self, rng: random.Random) -> None:
        self._dice = rng
        self._uses_semantic_tags = self._chance(0.5)
        self._naming = rng.choice((0, 0, 0.7, 1, 1, 1))
        self._paragraph_words = rng.choice(
            (2, 8, 25, 60, 60) if self._naming == 1 else (25, 60)
        )
        self._paragraph_tag = "div" if self._chance(0.15) else "p"

    def page(self) -> str:
        """Generate the HTML for a complete page."""
        top = self._some(self._header, self._menu, self._notice, self._advert)
        bottom = self._some(self._form, self._advert, self._notice, share=0.2)
        article = "" if self._naming == 1 and self._chance(0.08) else self._article()
        main = article + self._some(
            self._comments, self._related, self._social, share=0.45
        )
        columns = [
            self._wrapped(main),
            *([self._sidebar()] if self._chance(0.5) else []),
        ]
        self._dice.shuffle(columns)
        if not self._uses_semantic_tags and self._chance(0.2):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        else:
            middle = self._wrapped("".join(columns))
        return self._wrapped(
            top + middle + bottom + self._some(self._footer, share=0.85)
        )

    def _article(self) -> str:
        heading_tag = self._dice.choice(("h1", "h1", "h1", "h2"))
        title = (
            f"<{heading_tag}>{self._text(6)}</{heading_tag}>"
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.25):
            title += f"<p>{self._text(3)}</p>"
        if self._chance(0.2):
            title = self._part("header", title, _KEEP)
        n_blocks = self._dice.choice((1, 1, 2, 3, 5, 8, 14))
        blocks = [self._prose() for _ in range(n_blocks)]
        for build_boilerplate in (
            self._advert,
            self._related,
            self._form,
            self._notice,
        ):
            if self._naming == 1 and self._chance(0.15):
                blocks.insert(self._dice.randint(0, len(blocks)), build_boilerplate())
        body = "".join(blocks)
        if self._chance(0.3):
            wrapper = self._dice.choice(_PARAGRAPH_WRAPPERS)
            groups = batched(blocks, self._dice.choice((1, 2, 4)))
            body = "".join(wrapper.format("".join(group)) for group in groups)
        if self._chance(0.3):
            body = self._part("content", body, _KEEP)
        body += self._some(self._social, self._comments, self._footer, share=0.12)
        if self._uses_semantic_tags:
            tag = self._dice.choice(("article", "article", "main"))
            return f"<{tag} {_KEEP}>{title}{body}</{tag}>"
        if self._chance(0.15):
            return f"<font {_KEEP}>{title}{body}</font>"
        if self._chance(0.15):
            return f"<span {_KEEP}>{title}</span>{self._part('content', body, _KEEP)}"
        return self._part("content", title + body, _KEEP)

    def _prose(self) -> str:
        text = self._text(self._paragraph_words)
        if self._chance(0.2):
            text += f" {self._link()} {self._text(self._paragraph_words)}"
        if self._chance(0.7):
            return f"<{self._paragraph_tag}>{text}</{self._paragraph_tag}>"
        cells = self._several(lambda: f"<td>{self._text(2)}</td>", 3)
        return self._dice.choice(
            (
                f"<h2>{self._text(4)}</h2><p>{text}</p>",
                f"<p>{text}</p><ul>{self._several(lambda: f'<li>{self._text(7)}</li>', 5)}</ul>",
                f"<p>{text}</p><table>{self._several(lambda: f'<tr>{cells}</tr>', 3)}</table>",
                f"<figure><figcaption>{self._text(7)}</figcaption></figure><p>{text}</p>",
                f"<blockquote><p>{text}</p></blockquote>",
                f"<pre>{text}</pre>",
                f"<div>{text}</div>",
                f"{text}<br><br>{self._text(self._paragraph_words)}<br>",
            )
        )

    def _header(self) -> str:
        tag = self._dice.choice(("div", "div", "p", "h1", "h2"))
        site_name = (
            f"<{tag}>{self._link() if self._chance(0.5) else self._text(2)}</{tag}>"
        )
        return self._part(
            "header", site_name + self._some(self._blurb, self._menu, self._form)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._blurb() + self._some(self._links, self._blurb, share=0.3)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _social(self) -> str:
        return self._part("social", f"{self._text(1)} {self._links()}")

    def _advert(self) -> str:
        return self._part("advert", self._blurb() + self._some(self._link, share=0.3))

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb() + self._some(self._link, lambda: "<input>")
        )

    def _form(self) -> str:
        fields = self._several(lambda: f"<label>{self._text(2)}</label><input>", 3)
        return f"<form {_DROP}>{self._some(self._heading, self._blurb)}{fields}</form>"

    def _related(self) -> str:
        teasers = self._several(
            lambda: f"<div><h4>{self._link()}</h4>{self._blurb()}</div>", 3
        )
        items = teasers if self._chance(0.4) else self._links()
        return self._part("sidebar", self._some(self._heading) + items)

    def _sidebar(self) -> str:
        widgets = self._some(
            self._blurb, self._links, self._related, self._advert, self._form
        )
        return self._part("sidebar", self._some(self._heading) + widgets)

    def _comments(self) -> str:
        tag = self._dice.choice(("div", "div", "li", "article"))
        typical_words = self._dice.choice((8, 20, 30, 70))
        item_class, body_class = self._dice.choice(
            (("", ""), ("comment", ""), ("comment", "content"))
        )
        author = self._dice.choice(
            ("", f"<b>{self._text(2)}</b>", f"<div>{self._link()}</div>")
        )

        def build_comment() -> str:
            body = self._several(lambda: f"<p>{self._text(typical_words)}</p>", 2)
            body = f'<div class="{body_class}">{body}</div>' if body_class else body
            return f'<{tag} class="{item_class}">{author}{body}</{tag}>'

        thread = self._several(build_comment, 5) + self._some(self._form, share=0.3)
        return self._part("comment", self._some(self._heading) + thread)

    def _part(self, category: str, inner_html: str, label: str = _DROP) -> str:
        tag = self._dice.choice(("div", "div", "div", "section"))
        class_name = "c1"
        if self._uses_semantic_tags and category in _SEMANTIC_TAGS:
            tag = _SEMANTIC_TAGS[category]
        elif self._chance(self._naming):
            class_name = self._dice.choice(HINT_WORDS[category].split())
            class_name = (
                self._dice.choice(("", "", "", "site-", "main-", "post-")) + class_name
            )
            tag = "p" if "<" not in inner_html and self._chance(0.2) else tag
        return f'<{tag} class="{class_name}" {label}>{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.55):
            return inner_html
        if self._uses_semantic_tags and self._chance(0.3):
            return f"<main>{inner_html}</main>"
        class_names = (
            "row",
            "page",
            "main",
            "content",
            "content has-sidebar",
            "with-sidebar",
            "form",
        )
        class_name = (
            self._dice.choice(class_names) if self._chance(self._naming) else "c2"
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _links(self) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(lambda: f'<li>{self._link()}</li>', 6)}</ul>"
        return self._several(lambda: f"{self._link()} | ", 6)

    def _link(self) -> str:
        return f'<a href="/">{self._text(2)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._text(2)}</h3>"

    def _blurb(self) -> str:
        text = self._text(self._dice.choice((5, 12, 25)))
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _text(self, typical_words: int) -> str:
        return "word " * int(1 + typical_words * self._dice.lognormvariate(0, 0.7))

    def _some(self, *builders: Callable[[], str], share: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._chance(share))

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._dice.randint(1, max_count)))

    def _chance(self, share: float) -> bool:
        return self._dice.random() < share
