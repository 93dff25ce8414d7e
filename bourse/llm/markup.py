"""A small reader of HTML: a page as a run of elements and text, tolerant of broken markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

#: Elements whose content is not markup.
RAW = "script|style|textarea|noscript|template|iframe|svg"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({RAW})\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|$)|<[!?][^>]*(?:>|$)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that only mark up text within a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open element of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

#: Elements that are never part of an article.
CHROME = frozenset("head nav header footer aside button select menu dialog".split())
#: Names (in class, id or role) of such elements, as a whole or with a place before or a part behind them.
CHROME_NAMES = (
    "ads? advert advertisement banner breadcrumbs? comments? consent cookies? discussion footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related repl(?:y|ies) share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
PLACES = "bottom global left main page primary right secondary site top"
PARTS = "area bar block box buttons container content form inner items? left links? list menu message posts? right section text top wrap wrapper"
CHROME_NAME = re.compile(
    "(?:(?:{})[-_])*(?:{})(?:[-_](?:{}|[0-9]+))*".format(*("|".join(names.split()) for names in (PLACES, CHROME_NAMES, PARTS)))
)
#: Elements around a whole page; their names tell what else is on it.
WHOLE = frozenset("html body main".split())
#: A form, or an element with such a name, that holds more than this share of the page's text is not chrome.
WHOLE_SHARE = 0.9
SPLIT_NAMES = re.compile(r"[^a-z]+")

#: The path of a page's outermost level.
ROOT = ""


def is_heading(path: str) -> bool:
    return re.search(r"/h[1-6][^/]*$", path) is not None


def _element(name: str, attributes: str) -> tuple[str, bool]:
    """An element's label (name and classes, without digits) and whether it is chrome unless it holds the page."""
    found = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    words = [w for w in SPLIT_NAMES.split(found) if w]
    named = name not in WHOLE and any(CHROME_NAME.fullmatch(n) for n in found.split())
    return ".".join([name, *words]), named or name == "form"


def read_blocks(html: str) -> Iterator[tuple[str, bool, str]]:
    """``(path, chrome, text)`` of every element that opens (text is empty) and of every block of text.

    The path names the enclosing block elements from the outermost inwards.
    ``chrome`` tells whether any of them is a menu, footer, advert or the like.
    Character references are decoded and white space becomes single spaces.
    """
    blocks = list(_blocks(html))
    held = Counter()
    for _, chrome, maybe, text in blocks:
        if not chrome:
            held.update(dict.fromkeys((0, *maybe), len(text)))
    around = {element for element, chars in held.items() if chars > WHOLE_SHARE * held[0]}
    for path, chrome, maybe, text in blocks:
        yield path, chrome or not around.issuperset(maybe), text


def _blocks(html: str) -> Iterator[tuple[str, bool, tuple[int, ...], str]]:
    """Like ``read_blocks``, with the numbers of the elements around a block that are chrome unless they hold the page."""
    open_: list[tuple[str, str, bool, tuple[int, ...]]] = [("", ROOT, False, ())]
    text: list[str] = []

    def block() -> Iterator[tuple[str, bool, tuple[int, ...], str]]:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            yield *open_[-1][1:], joined

    for number, token in enumerate(TOKEN.finditer(html), 1):
        _, closes, name, attributes, said = token.groups()
        if said is not None:
            text.append(said)
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        yield from block()
        if closes:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                del open_[depth:]
            continue
        if name in SIBLINGS and open_[-1][0] == name:
            open_.pop()
        label, maybe_chrome = _element(name, attributes)
        _, path, chrome, maybe = open_[-1]
        inside = (f"{path}/{label}", chrome or name in CHROME, (*maybe, number) if maybe_chrome else maybe)
        yield *inside, ""
        if name not in VOID:
            open_.append((name, *inside))
    yield from block()
