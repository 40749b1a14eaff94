"""Labelled pages to learn extraction from.

Real pages come without labels, so pages are composed at random from parts
whose role is known: an article and what surrounds or interrupts it.  Words
of the article begin with ``k`` and all others with ``x``; extraction looks
at the amount and markup of text, never at its words.
"""

from __future__ import annotations

import random

KEPT, OTHER = "k", "x"

#: Elements and attribute words that pages use for each part.
PARTS = {
    "menu": (("nav", "ul", "div"), """nav navbar navigation menu breadcrumb breadcrumbs tabs topbar toolbar pagination
        skip toc sitemap dropdown"""),
    "header": (("header", "div"), "header masthead banner logo top branding site-header page-header"),
    "footer": (("footer", "div"), "footer copyright colophon legal bottom site-footer imprint credits"),
    "sidebar": (("aside", "div", "section"), """sidebar aside widget related recommended trending popular links more
        secondary rail teaser teasers latest archive tags author-box"""),
    "notice": (("div", "section", "aside"), """cookie cookies consent notice alert gdpr privacy popup modal overlay
        toast disclaimer paywall warning announcement message"""),
    "advert": (("div", "aside", "section", "ins"), """ad ads advert advertisement adsense sponsored sponsor promo
        promotion banner commercial outbrain taboola marketing"""),
    "form": (("form", "div"), "form search login newsletter subscribe signup contact survey register poll feedback"),
    "comments": (("section", "div", "ol", "ul", "aside"), """comments comment discussion replies reply respond disqus
        reader readers thread responses user-comments guestbook reviews"""),
    "share": (("div", "ul"), "share social sharing follow buttons tools print"),
}
ARTICLE = (("article", "main", "div", "section"), """article content post entry story main body text page-content
    post-body entry-content article-body prose blog news""")
WRAPPER = (("div", "div", "main", "section"), "wrapper container page site outer row columns layout app root grid")


class PageMaker:
    """Composes pages from one stream of random numbers."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, low: int, high: int, kept: bool) -> str:
        first = KEPT if kept else OTHER
        ends = ("", "", "", "", "", "", "", ",", ".")
        return " ".join(first + "a" * self.draw.randrange(1, 9) + self.draw.choice(ends)
                        for _ in range(self.draw.randint(low, high)))

    def element(self, kind: tuple[tuple[str, ...], str], inside: str, named: float = 0.85) -> str:
        """``inside`` in an element that usually tells its role by its name
        or an attribute."""
        tag, words = self.draw.choice(kind[0]), kind[1].split()
        told = self.draw.random() < named or tag == "div"
        name = self.draw.choice(("class", "class", "id"))
        attribute = f' {name}="{" ".join(self.draw.sample(words, self.draw.choice((1, 1, 2))))}"' if told else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = "".join(f'<li><a href="#">{self.words(1, 6, False)}</a></li>' for _ in range(self.draw.randint(low, high)))
        return f"<ul>{items}</ul>"

    def part(self, role: str) -> str:
        some = self.draw.randint
        if role == "comments":
            inside = f"<h3>{self.words(1, 3, False)}</h3>" * some(0, 1) + "".join(
                self.draw.choice(("<div class='comment'>{}</div>", "<p>{}</p>", "<div>{}</div>", "<li>{}</li>")).format(
                    f"<b>{self.words(1, 2, False)}</b> <p>{self.words(3, 70, False)}</p>") for _ in range(some(1, 6)))
        elif role == "form":
            inside = f"<label>{self.words(1, 12, False)}</label><input><button>{self.words(1, 2, False)}</button>"
            if some(0, 1):
                inside = f"<p>{self.words(3, 30, False)}</p><form>{inside}</form>"
        elif role in ("menu", "share"):
            inside = self.links(2, 12)
        else:
            texts = (lambda: self.words(2, 35, False), lambda: f"<p>{self.words(3, 45, False)}</p>",
                     lambda: self.links(1, 6), lambda: f"<h3>{self.words(1, 5, False)}</h3><p>{self.words(4, 30, False)}</p>")
            inside = "".join(self.draw.choice(texts)() for _ in range(some(1, 3)))
        return self.element(PARTS[role], inside)

    def some_parts(self, roles: str, chance: float) -> str:
        return "".join(self.part(r) for r in roles.split() if self.draw.random() < chance)

    def article(self) -> str:
        some, blocks = self.draw.randint, []
        title = f"<h1>{self.words(2, 12, True)}</h1>"
        blocks.append(self.draw.choice((title, title, f"<header>{title}<p>{self.words(2, 25, True)}</p></header>", "")))
        for _ in range(some(1, 14)):
            blocks.append(self.draw.choices((
                f"<p>{self.words(1, 90, True)}</p>", f"<h2>{self.words(1, 7, True)}</h2><p>{self.words(5, 80, True)}</p>",
                f"<ul><li>{self.words(2, 20, True)}</li><li>{self.words(2, 20, True)}</li></ul>",
                f"<blockquote><p>{self.words(5, 50, True)}</p></blockquote>",
                f"<p>{self.words(3, 30, True)} <a href='#'>{self.words(1, 4, True)}</a> {self.words(3, 30, True)}</p>",
                f"<figure><img><figcaption>{self.words(3, 15, True)}</figcaption></figure>",
                f"<table><tr><td>{self.words(1, 5, True)}</td><td>{self.words(1, 5, True)}</td></tr></table>",
                f"<div>{self.words(5, 80, True)}</div>", f"<pre>{self.words(3, 40, True)}</pre>"),
                (20, 4, 2, 1, 3, 1, 1, 1, 1))[0])
            if self.draw.random() < 0.08:
                blocks.append(self.part(self.draw.choice(("advert", "sidebar", "form", "share", "notice"))))
        inside = "".join(blocks)
        if self.draw.random() < 0.3:
            inside = self.element(ARTICLE, inside)
        inside += self.some_parts("share comments sidebar form", 0.15)
        return self.element(ARTICLE, inside)

    def page(self) -> str:
        body = self.article()
        beside = self.some_parts("sidebar advert", 0.3)
        if beside or self.draw.random() < 0.3:
            body = self.element(WRAPPER, self.draw.choice((body + beside, beside + body)) + self.some_parts("comments", 0.25))
        body = (self.some_parts("notice", 0.3) + self.some_parts("header menu", 0.6) + self.some_parts("advert form", 0.3)
                + body + self.some_parts("comments sidebar", 0.2) + self.some_parts("footer", 0.8) + self.some_parts("notice", 0.2))
        return f"<html><body>{self.element(WRAPPER, body) if self.draw.random() < 0.4 else body}</body></html>"
