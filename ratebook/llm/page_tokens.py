"""Tokenize a web page into a flat sequence of tags and text runs, with features for scoring."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# In a labelled page, these two comments delimit the main text.
CONTENT_START = "<!--content-->"
CONTENT_END = "<!--/content-->"

# HTML element categories: block (breaks the text), void (has no content), raw text (content is not
# parsed as markup), and implicitly closed (by the next element with the same tag).
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li td th tr".split())

# Elements and class, id or role keywords that indicate boilerplate rather than article content.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button dialog footer header menu nav select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Ranks for elements, classes, ids and roles that mark the article (2 and up) or its container (1).
ELEMENT_RANKS = {"article": 3, "main": 1}
NAME_RANKS = {"article": 2, "entry": 2, "post": 2, "story": 2, "content": 1, "main": 1}

LONG_RUN_WORDS = 10

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_STATE_CLASS_PREFIX = re.compile("(?:has|with|no|tag|category)[-_]")


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    depth: int
    is_named_furniture: bool = False
    is_furniture: bool = False
    rank: int = 0
    block: "_Element | None" = None
    in_link: bool = False
    n_words: int = 0
    has_title: bool = False
    has_prose: bool = False
    zone: str = "unmarked"


@dataclass
class Token:
    """A tag or a run of ``n_words`` words, with ``features`` ordered from general to specific."""

    features: tuple[str, ...]
    text: str
    n_words: int
    breaks_text: bool
    is_labelled: bool


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page in linear time, even if its markup is malformed.

    Comments, scripts and styles are skipped, and each boilerplate subtree collapses to one tag.
    Tag features are the name and neighbouring tokens; text features are the length, enclosing block
    and whether it is a link. Both include the zone, which records whether the page marks an article
    and whether the token is inside it.
    """
    elements, raw_tokens = _scan_markup(page)
    _classify_elements(elements)
    filtered_tokens = []
    for name, element, text, is_labelled in raw_tokens:
        if not element.is_furniture:
            filtered_tokens.append((name, element, text, is_labelled))
        elif name == element.name and not element.parent.is_furniture:
            filtered_tokens.append(("#furniture", element, "", is_labelled))

    names = ["", *(name for name, *_ in filtered_tokens if name != "#space"), ""]
    tokens, index = [], 0
    for name, element, text, is_labelled in filtered_tokens:
        n_words = len(text.split())
        if name == "#text":
            link_feature = str(element.in_link)
            length_feature = str(n_words >= LONG_RUN_WORDS)
            features = (
                "word",
                element.zone,
                link_feature,
                length_feature,
                element.block.name,
            )
        elif name == "#space":
            features = ()
        else:
            features = ("tag", element.zone, name, f"{names[index]} {names[index + 2]}")
        index += name != "#space"
        breaks_text = not text and element.name in BLOCK_ELEMENTS
        tokens.append(Token(features, text, n_words, breaks_text, is_labelled))
    return tokens


def _scan_markup(
    page: str,
) -> tuple[list[_Element], list[tuple[str, _Element, str, bool]]]:
    """Parse a page into its elements and raw ``(name, element, text, is_labelled)`` tokens."""
    root = _Element("html", None, 0)
    root.block = root
    elements, stack, raw_tokens = [root], [root], []
    open_by_name = defaultdict(list)
    position, is_labelled = 0, False

    def close_element(element: _Element) -> None:
        while len(stack) > element.depth:
            open_by_name[stack.pop().name].pop()
        raw_tokens.append((f"/{element.name}", element, "", is_labelled))

    while position < len(page):
        match = _MARKUP.search(page, position)
        if text := _decode(page[position : match.start() if match else None]):
            n_words = len(text.split())
            stack[-1].n_words += 0 if stack[-1].in_link else n_words
            raw_tokens.append(
                ("#text" if n_words else "#space", stack[-1], text, is_labelled)
            )
        if not match:
            break
        position = match.end()
        name = (match[2] or "").lower()
        block = stack[-1].block
        if not name:
            is_labelled = (
                match[0] == CONTENT_START or is_labelled and match[0] != CONTENT_END
            )
        elif match[1]:
            open_elements = open_by_name[name]
            if open_elements and (
                name in BLOCK_ELEMENTS
                or open_elements[-1].is_furniture
                or open_elements[-1].block is block
            ):
                close_element(open_elements[-1])
            elif name in BLOCK_ELEMENTS:
                elements.append(_open(name, "", stack[-1]))
                raw_tokens.append((f"/{name}", elements[-1], "", is_labelled))
        elif name in RAW_TEXT_ELEMENTS:
            end_tag = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.end() if end_tag else len(page)
        else:
            ends_paragraph = (
                block.name == "p" and name in BLOCK_ELEMENTS and name != "br"
            )
            if ends_paragraph or block.name == name in IMPLICITLY_CLOSED_ELEMENTS:
                close_element(block)
            elements.append(_open(name, match[3], stack[-1]))
            raw_tokens.append((name, elements[-1], "", is_labelled))
            if name not in VOID_ELEMENTS and (
                name in BLOCK_ELEMENTS or name == "a" or not match[3].endswith("/")
            ):
                stack.append(elements[-1])
                open_by_name[name].append(elements[-1])
    return elements, raw_tokens


def _decode(text: str) -> str:
    """Decode character references, shortening overlong numbers first. Invalid ones stay invalid."""
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _open(name: str, attribute_text: str, parent: _Element) -> _Element:
    element = _Element(
        name, parent, parent.depth + 1, in_link=parent.in_link or name == "a"
    )
    element.block = element if name in BLOCK_ELEMENTS else parent.block
    element.is_furniture, element.is_named_furniture = (
        name in BOILERPLATE_ELEMENTS,
        name == "form",
    )
    element.rank = ELEMENT_RANKS.get(name, 0)
    if attribute_text and name not in ("html", "body"):
        matches = _ATTRIBUTE.findall(attribute_text.lower())
        attributes = {key: value.strip("\"'") for key, value in matches}
        identifiers = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        keywords = re.findall(
            "[a-z]+",
            " ".join(
                ident for ident in identifiers if not _STATE_CLASS_PREFIX.match(ident)
            ),
        )
        style = attributes.get("style", "").replace(" ", "")
        element.is_furniture |= "hidden" in attributes or "display:none" in style
        element.is_named_furniture |= not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        if name in ("div", "section", "td"):
            element.rank = max(
                (NAME_RANKS.get(ident, 0) for ident in identifiers), default=0
            )
    return element


def _classify_elements(elements: list[_Element]) -> None:
    """Flag boilerplate elements and assign zones in place. Parents must precede their children."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.has_title |= element.name == "h1"
        element.has_prose |= element.name == "p"
        element.parent.has_title |= element.has_title
        if not element.is_furniture:
            element.parent.has_prose |= element.has_prose
            element.parent.n_words += element.n_words
    for element in descendants:
        # A form, or an element with a class such as "sidebar-layout", may wrap the whole article.
        is_wrapper = (
            element.has_title
            and element.has_prose
            and 2 * element.n_words > root.n_words
        )
        element.is_furniture |= element.is_named_furniture and not is_wrapper
        element.is_furniture |= element.parent.is_furniture

    ranked = [
        elem
        for elem in descendants
        if elem.rank and elem.n_words and not elem.is_furniture
    ]
    articles = [elem for elem in ranked if elem.name == "article"]
    candidates = [
        elem
        for elem in ranked
        if elem.has_title or 4 * elem.n_words > root.n_words or articles == [elem]
    ]
    if candidates:
        main_element = max(
            candidates, key=lambda elem: (elem.has_title, elem.rank, elem.n_words)
        )
        root.zone, main_zone = "outside", (
            "article" if main_element.rank > 1 else "unmarked"
        )
        for element in descendants:
            element.zone = main_zone if element is main_element else element.parent.zone
