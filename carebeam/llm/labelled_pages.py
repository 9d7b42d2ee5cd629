"""Invented web pages with known main text, to train the extractor on.

Pages are put together from the parts real ones have, in the markups sites use
for them: semantic elements, or plain containers told apart by their class
names. Words are random letters, so a model can only learn from structure and
the shape of the text.
"""

from __future__ import annotations

import random

# Class names that sites give to the container of an article's text.
CONTENT_NAMES = "article content post entry story main body text page single detail blog news prose".split()

# Parts that are not main text: elements, class names and the kind of text they hold.
OTHER_PARTS = {
    "menu": (["nav", "div", "ul"], "nav menu navbar navigation topnav breadcrumb breadcrumbs tabs links", "links"),
    "header": (["header", "div"], "header masthead topbar logo branding site-header", "short"),
    "footer": (["footer", "div"], "footer bottom site-footer copyright legal credits imprint", "legal"),
    "sidebar": (["aside", "div"], "sidebar side widget related recommended popular trending rail teaser", "mixed"),
    "advert": (["div", "aside", "ins"], "ad ads advert advertisement adsense sponsor sponsored promo promotion banner", "prose"),
    "notice": (["div", "section"], "notice cookie cookies consent gdpr alert privacy popup modal newsletter subscribe", "prose"),
    "form": (["form"], "form search login signup contact", "fields"),
    "share": (["div", "ul"], "share social sharing follow tags toolbar meta", "links"),
    "comments": (["section", "div", "ol"], "comments comment discussion replies responses disqus respond", "comments"),
}
CONTENT, OTHER = 1, 0


class PageMaker:
    """Builds pages as pieces of markup and (text, label) blocks."""

    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.out: list[str] = []
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        letters = "abcdefghijklmnoprstuvwzéüñ"
        n = self.rng.randint(low, high)
        words = ["".join(self.rng.choices(letters, k=self.rng.randint(1, 10))) for _ in range(n)]
        words = [w + self.rng.choice(["", "", "", "", "", ",", "."]) for w in words]
        return " ".join(words).capitalize()

    def block(self, tag: str, text: str, label: int, attributes: str = "") -> None:
        end = "" if tag in ("p", "li", "td") and self.rng.random() < 0.15 else f"</{tag}>"
        self.out.append(f"<{tag}{attributes}>{text}{end}")
        self.labels.append(label)

    def names(self, names: list[str]) -> str:
        name = self.rng.choice(names)
        if self.rng.random() < 0.3:
            name += self.rng.choice(["-box", "_wrap", "-1", " clearfix", "-inner", " row"])
        return f' {self.rng.choice(["class", "class", "id"])}="{name}"'

    def link(self, text: str) -> str:
        return f'<a href="/{text[:5]}">{text}</a>'

    def other(self, part: str) -> None:
        tags, names, kind = OTHER_PARTS[part]
        tag = self.rng.choice(tags)
        plain = tag not in ("div", "section", "ul", "ol", "ins") and self.rng.random() < 0.5
        opening = f"<{tag}{'' if plain else self.names(names.split())}>"
        if kind == "prose" and self.rng.random() < 0.6 or kind == "legal" and self.rng.random() < 0.6:
            mark = "&copy; 2021 &middot; " if kind == "legal" else ""
            self.out.append(f"{opening}{mark}{self.words(1, 40)}</{tag}>")
            self.labels.append(OTHER)
            return
        self.out.append(opening)
        for _ in range(self.rng.randint(1, 6)):
            if kind == "links" or kind == "mixed" and self.rng.random() < 0.6:
                self.block("li" if self.rng.random() < 0.8 else "div", self.link(self.words(1, 5)), OTHER)
            elif kind == "fields":
                self.block("label", self.words(1, 4), OTHER)
                self.out.append('<input name="q"><br>')
                self.block("p", self.words(1, 8), OTHER)
            else:
                self.block(self.rng.choice(["p", "div", "h3", "p"]), self.words(1, 8 if kind == "short" else 50), OTHER)
        self.out.append(f"</{tag}>")

    def article(self) -> None:
        rng = self.rng
        style = rng.random()
        tag = "article" if style < 0.45 else "main" if style < 0.6 else rng.choice(["div", "section", "td"])
        named = tag not in ("article", "main") or rng.random() < 0.3
        wrap = rng.random() < 0.3
        self.out.append(("<main>" if wrap else "") + f"<{tag}{self.names(CONTENT_NAMES) if named else ''}>")
        if rng.random() < 0.8:
            self.block("h1", self.words(2, 12), CONTENT)
        for _ in range(rng.randint(1, 14)):
            draw = rng.random()
            if draw < 0.68:
                text = self.words(1, rng.choice([4, 30, 120]))
                if rng.random() < 0.2:
                    text = f"<b>{text}" + rng.choice(["</b>", "<br>"])
                if rng.random() < 0.15:
                    text += " " + self.link(self.words(1, 3)) + " " + self.words(1, 9)
                self.block("p", text, CONTENT)
            elif draw < 0.76:
                self.block(rng.choice(["h2", "h3"]), self.words(1, 7), CONTENT)
            elif draw < 0.84:
                self.out.append("<ul>")
                for _ in range(rng.randint(1, 4)):
                    self.block("li", self.words(1, 15), CONTENT)
                self.out.append("</ul>")
            elif draw < 0.92:
                self.block(rng.choice(["blockquote", "pre", "div", "figcaption"]), self.words(2, 40), CONTENT)
            else:
                self.other(rng.choice(["advert", "share", "sidebar", "notice", "form"]))
        if rng.random() < 0.2:
            self.other("comments")
        self.out.append(f"</{tag}>" + ("</main>" if wrap else ""))

    def page(self) -> tuple[str, list[int]]:
        rng = self.rng
        self.out.append("<!DOCTYPE html><html><head><title>")
        self.out.append(self.words(2, 12) + "</title><style>p{margin:0}</style></head><body>")
        self.labels.append(OTHER)
        for part in ("header", "menu", "notice", "advert", "sidebar"):
            if rng.random() < 0.5:
                self.other(part)
        self.article()
        for part in ("share", "comments", "sidebar", "advert", "form", "notice", "footer"):
            if rng.random() < 0.45:
                self.other(part)
        self.out.append("</body></html>")
        return "".join(self.out), self.labels


def labelled_pages(count: int, seed: int = 11) -> list[tuple[str, list[int]]]:
    """``count`` pages, each with one label per text block in page order."""
    rng = random.Random(seed)
    return [PageMaker(rng).page() for _ in range(count)]
