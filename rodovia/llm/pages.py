"""Parse web pages into trees of elements, and make labelled pages to learn from."""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr img br".split())
#: Elements whose text is never shown as text of the page.
SILENT = frozenset("head script style noscript template iframe svg object select option textarea button title".split())
#: What can stand in a head; anything else ends it, as its closing tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An opening tag ends an open element of these kinds first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Where the search for an element to end stops.
FENCES = frozenset("ul ol dl table td th div article section main aside nav body".split())
MARK = "data-main"  # on made-up pages: whether the text below belongs to the article


class Page(HTMLParser):
    """Elements in order of their start: ``tags``, ``parents`` and ``names`` (words of class, id and role);
    ``texts`` has (element, block, text) in page order. Text in one block runs on without a break."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marks = ["#page"], [-1], [()], [None]
        self.open, self.block, self.silent = [0], 0, 0
        self.texts: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()

    def updatepos(self, i, j):
        return j  # line numbers aren't needed

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in HEAD and self.tags[self.open[-1]] == "head":
            self._end(("head",), ())
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.block += tag == "hr"
            return
        if tag not in INLINE:
            self.block += 1
            self._end(CLOSES.get(tag, ()) if tag in CLOSES else ("p",), FENCES)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.silent += tag in SILENT
        own = [v for k, v in attrs if v and k in ("class", "id", "role")]
        self.names.append(tuple(re.findall(r"[a-z]+", " ".join(own).lower())) if own else ())
        self.marks.append(next((v for k, v in attrs if k == MARK), None))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # as browsers do, "<div/>" opens an element

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        self._end((tag,), ())

    def _end(self, tags, fences):
        for k in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[k]]
            if name in tags:
                for element in self.open[k:]:
                    self.silent -= self.tags[element] in SILENT
                del self.open[k:]
                return
            if name in fences:
                return

    def handle_data(self, data):
        if self.silent and self.tags[self.open[-1]] == "head" and data.strip():
            self._end(("head",), ())
        if not self.silent and data:
            self.texts.append((self.open[-1], self.block, data))


#: Words that page authors use in class and id, for text around the article and for the article.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs links", "header": "header masthead top branding logo",
    "footer": "footer bottom copyright legal imprint", "aside": "sidebar side related widget more popular recommended",
    "div": "ad ads advert advertisement sponsored banner promo cookie consent notice alert popup share social newsletter",
    "form": "form search subscribe signup login contact", "section": "comments comment discussion replies respond reader",
}
#: Letters of made-up words: frequent ones of some scripts.
ALPHABETS = ["etaoinshrdlu"] * 5 + ["аеиностврлкмдпу", "αεηικνοπρστ", "的一是不了人我在有他这中大来上", "ابتدرسلمنهوي", "अकतनमरलसहि"]
INSIDE = "content article post entry main body text story page blog single"


def made_up_page(rng: random.Random) -> str:
    """An invented page whose article is marked: varied layouts, with and without telling names."""

    letters = rng.choice(ALPHABETS)

    def words(low: int, high: int) -> str:
        out = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(",.") if rng.random() < 0.12 else w for w in out)

    def attributes(names: str, sure: float) -> str:
        some = "-".join(rng.sample(names.split(), rng.randint(1, 2)))
        return f' {rng.choice(("class", "id"))}="{some}"' if rng.random() < sure else ""

    def around(mark: str = "") -> str:
        kind = rng.choice([*AROUND, "div", "div"])
        tag = kind if rng.random() < 0.7 else "div"
        links = "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 9)))
        reply = rng.choice(("div", "div", "li", "article", ""))
        reply = (f"<{reply}{attributes('comment reply user', 0.7)}>", f"</{reply}>") if reply else ("", "")
        inner = {"nav": f"<ul>{links}</ul>", "form": f"<label>{words(1, 4)}</label><input><p>{words(2, 12)}</p>",
                 "aside": f"<h3>{words(1, 4)}</h3><ul>{links}</ul>" if rng.random() < 0.6 else f"<p>{words(5, 40)}</p>",
                 "section": "".join(f"{reply[0]}<p>{words(1, 50)}</p>{reply[1]}" for _ in range(rng.randint(1, 6)))}
        return f"<{tag}{attributes(AROUND[kind], 1 if tag == 'div' else 0.6)}{mark}>{inner.get(kind, words(1, 40))}</{tag}>"

    def several(tag: str, most: int, low: int, high: int) -> str:
        return "".join(f"<{tag}>{words(low, high)}</{tag}>" for _ in range(rng.randint(1, most)))

    def paragraph() -> str:
        inner = words(1, 6) if rng.random() < 0.25 else words(5, 120)
        if rng.random() < 0.1:
            return f"<p><b>{inner}</p>"
        link = f'<a href="#">{words(1, 12)}</a>'
        return f"<p>{rng.choice([inner] * 7 + [f'{inner} {link}', f'{link} {inner}', link])}</p>"

    def block() -> str:
        kind = rng.choice(["p"] * 10 + ["around", "heading", "heading", "quote", "list", "table", "terms", "figure", "other"])
        if kind == "p":
            return paragraph()
        if kind == "around":
            return around(f' {MARK}="0"')
        if kind == "heading":
            level = rng.choice("223456")
            return f"<h{level}>{words(1, 12)}</h{level}>"
        if kind == "quote":
            inner = words(2, 60) if rng.random() < 0.3 else "".join(paragraph() for _ in range(rng.randint(1, 3)))
            return f"<blockquote>{inner}{f'<cite>{words(1, 4)}</cite>' if rng.random() < 0.2 else ''}</blockquote>"
        if kind == "list":
            tag = rng.choice(("ul", "ol"))
            return f"<{tag}>{several('li', 8, 1, 20)}</{tag}>"
        if kind == "table":
            head = f"<tr>{several('th', 4, 1, 4)}</tr>" if rng.random() < 0.7 else ""
            side = f"<th>{words(1, 3)}</th>" if rng.random() < 0.3 else ""
            rows = "".join(f"<tr>{side}{several('td', 4, 1, 8)}</tr>" for _ in range(rng.randint(1, 6)))
            if head and rng.random() < 0.4:
                head, rows = f"<thead>{head}</thead>", f"<tbody>{rows}</tbody>"
            return f"<table>{f'<caption>{words(1, 8)}</caption>' if rng.random() < 0.2 else ''}{head}{rows}</table>"
        if kind == "terms":
            return f"<dl>{''.join(several('dt', 1, 1, 4) + several('dd', 2, 1, 30) for _ in range(rng.randint(1, 5)))}</dl>"
        if kind == "figure":
            return f"<figure><img src='x'><figcaption>{words(1, 25)}</figcaption></figure>"
        tag = rng.choice(("div", "pre"))
        return f"<{tag}>{words(3, 80)}</{tag}>"

    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = f"<h1>{words(1, 14)}</h1>" * (rng.random() < 0.85) + "".join(block() for _ in range(rng.randint(1, 16)))
    names = attributes(INSIDE, 1 if tag in ("div", "section") else 0.4)
    page = f'<{tag}{names} {MARK}="1">{body}</{tag}>'
    for _ in range(rng.randint(0, 3)):
        page = "".join(around() for _ in range(rng.randint(0, 2))) + page + "".join(around() for _ in range(rng.randint(0, 2)))
        if rng.random() < 0.6:
            page = f"<div{attributes('wrapper container page site layout row column', 0.7)}>{page}</div>"
    head = around() if rng.random() < 0.7 else ""
    return f"<html><head><title>{words(1, 9)}</title></head><body>{head}{page}{around() if rng.random() < 0.8 else ''}</body></html>"
