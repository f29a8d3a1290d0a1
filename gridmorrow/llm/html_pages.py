"""Parse HTML into text blocks within scored containers, with browser-like error tolerance."""

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import chain

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS_PATTERN = re.compile(r"\d+")
# Python refuses to parse integers with thousands of digits, and no valid code point is that long.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Candidate containers for the main text, followed by elements that only group blocks.
_CANDIDATE_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("ol table ul".split())
_GROUP_TAGS = frozenset("aside dialog footer header menu nav".split()) | _LIST_TAGS
_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li p pre "
    "summary tbody tfoot th thead tr".split()
).union(_HEADING_TAGS, _CANDIDATE_TAGS, _GROUP_TAGS)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle disqus gdpr masthead nav navbar pager pagination popup promo replies respond "
    "signup subscribe toolbar topbar topnav widget".split()
)
# These also match as substrings of longer words.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ar)|cookie|footer|menu|navigation|newsletter|sidebar|sponsor"
)
# These may also be a section's topic, so they are ignored in section ids.
_AMBIGUOUS_WORDS = frozenset(
    "alert banner consent copyright disclaimer discussion foot legal login modal notice notification rail "
    "related reply share sharing side social".split()
)
_LAYOUT_WORDS = frozenset(
    "area block bottom box container inline left list reader right section slot top user wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe a state or topic rather than the element's role.
_MODIFIER_WORDS = frozenset(
    "category format has is no status tag topic type with without".split()
)

_MAX_LINK_DENSITY = 0.8
# Score multipliers for containers that are marked as an article or contain the headline. Both can apply.
_MARKED_ARTICLE_BONUS = 3.0
_HEADLINE_BONUS = 4.0
_SCORE_PROPAGATION_FACTOR = 0.5
# Score multiplier applied when a candidate or one of its ancestors has a boilerplate class or id.
_AMBIGUOUS_NAME_PENALTY = 0.1
# Minimum prose length, relative to the best container, for a sibling to count as part of the article.
_MIN_PART_SHARE = 0.2
# With more parts than this, none could get enough votes, so their parent container is used instead.
_MAX_PARTS = 5


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` is a hash of the normalized path from the body to this element."""

    tag: str
    step: str
    path: int
    parent: "Element | None"
    is_furniture: bool = False
    # A boilerplate class or id is only a hint: it excludes descendants, never the selected container.
    is_named_furniture: bool = False
    is_named_comment: bool = False
    is_marked_article: bool = False
    may_list_links: bool = False
    has_headline: bool = False
    # Character counts for the element's subtree, excluding boilerplate.
    prose: int = 0
    links: int = 0
    headings: int = 0
    score: float = 0.0

    def merit(self) -> float:
        """Return the text score with the article and headline bonuses applied."""
        return (
            self.score
            * _MARKED_ARTICLE_BONUS**self.is_marked_article
            * _HEADLINE_BONUS**self.has_headline
        )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent

    def describe(self) -> str:
        """Return the path in readable form, such as ``body>div.post-#>article``."""
        return ">".join(
            reversed([element.step for element in self.lineage() if element.step])
        )


@dataclass(slots=True)
class _TextNode:
    block: int
    element: Element
    text: str
    in_link: bool
    in_heading: bool


class ParsedPage:
    """A parsed HTML page. Parsing takes linear time regardless of nesting depth or malformed markup."""

    def __init__(self, source: str):
        self.elements = [Element("body", "body", 0, None)]
        self._texts: list[_TextNode] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._block = 0
        self._read(source)
        self._acquit_wrappers()
        self._score()
        self._merits = self._weigh_containers()

    def best_parts(self) -> list[Element]:
        """Return the top-scoring container and any sibling content containers, based on this page only."""
        best = max(self._merits, key=self._merits.get)
        if best.score <= 0:
            return []
        best = _expand_to_article(best)
        siblings = (
            ()
            if _is_whole(best)
            else (e for e in self._merits if e.parent is best.parent)
        )
        candidates = (
            e for e in siblings if e.prose >= _MIN_PART_SHARE * best.prose > 0
        )
        by_path = {
            e.path: e
            for e in candidates
            if not e.is_named_furniture and e.path != best.path
        }
        if len(by_path) >= _MAX_PARTS and best.parent in self._merits:
            return [best.parent]
        return [best, *by_path.values()]

    def containers_at(self, paths: list[int]) -> list[Element]:
        """Return the top-scoring container for each given path that exists in the page."""
        by_path = {
            element.path: element
            for element in sorted(reversed(self._merits), key=self._merits.get)
        }
        return [by_path[path] for path in paths if path in by_path]

    def text_of(self, *containers: Element) -> str:
        """Return the containers' text blocks in document order, one per line, excluding boilerplate.

        Other elements at the same paths are included as continuations. Other articles are excluded, as
        are elements inside them or in another layout table cell, unless they also match by class.
        """
        is_named = {e.path: e.step != e.tag and e.tag != "article" for e in containers}
        ancestors = {
            element for container in containers for element in container.lineage()
        }
        included = set(containers)
        unrelated = set()
        excluded = set()
        for element in self.elements:
            if element in ancestors:
                continue
            if (
                element.is_furniture
                or element.is_named_furniture
                or element.parent in excluded
            ):
                excluded.add(element)
                continue
            if element.parent in unrelated or element.tag in ("article", "td"):
                unrelated.add(element)
            is_continuation = element.path in is_named and (
                is_named[element.path] or element not in unrelated
            )
            if is_continuation or element.parent in included:
                included.add(element)
        blocks: dict[int, list[str]] = {}
        for node in self._texts:
            if node.element in included:
                decoded = html.unescape(
                    _OVERSIZED_CHAR_REF_PATTERN.sub(
                        "\N{REPLACEMENT CHARACTER}", node.text
                    )
                )
                blocks.setdefault(node.block, []).append(decoded)
        return "\n".join(
            filter(
                None, (" ".join("".join(block).split()) for block in blocks.values())
            )
        )

    def _weigh_containers(self) -> dict[Element, float]:
        """Return the weighted score of each candidate container, in document order.

        Within an element that has a boilerplate class or id, a candidate needs prose plus an article
        marker or the headline. Comments are marked up like articles, so there only the headline counts.
        """
        scores = {}
        excluded = set()
        likely_boilerplate = set()
        in_comments = set()
        for element in self.elements:
            if element.is_furniture or element.parent in excluded:
                excluded.add(element)
            elif element.is_named_furniture or element.parent in likely_boilerplate:
                likely_boilerplate.add(element)
                if element.is_named_comment or element.parent in in_comments:
                    in_comments.add(element)
                is_article = element.is_marked_article and element not in in_comments
                if (
                    element.tag in _CANDIDATE_TAGS
                    and element.prose
                    and (is_article or element.has_headline)
                ):
                    scores[element] = _AMBIGUOUS_NAME_PENALTY * element.merit()
            elif element.tag in _CANDIDATE_TAGS:
                scores[element] = element.merit()
        return scores

    def _read(self, source: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            is_end_tag = match[1]
            tag = (match[2] or "").lower()
            attributes = match[3]
            if tag in ("", "html", "head", "body"):
                continue
            if is_end_tag:
                self._close(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            self._block += tag in _BLOCK_TAGS
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if text:
            in_heading = not _HEADING_TAGS.isdisjoint(self._open_tags)
            self._texts.append(
                _TextNode(
                    self._block,
                    self._open[-1],
                    text,
                    "a" in self._open_tags,
                    in_heading,
                )
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            self._close("p")
            while self._open[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        elif tag == "a":
            self._close("a")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        element = _build_element(tag, attributes, self._open[-1], self._open_tags)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while tag in self._open_tags:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if not self._open_tags[closed_tag]:
                del self._open_tags[closed_tag]
            if closed_tag == tag:
                return

    def _acquit_wrappers(self) -> None:
        """Clear the boilerplate flags on wrappers that contain the headline and most of the text."""
        text_lengths = Counter()
        for node in self._texts:
            text_lengths[node.element] += (
                0 if node.in_link or node.in_heading else len(node.text.strip())
            )
        headline_ancestors = set()
        for element in reversed(self.elements[1:]):
            text_lengths[element.parent] += text_lengths[element]
            if element.tag in ("h1", "main") or element in headline_ancestors:
                headline_ancestors.add(element.parent)
        for element in headline_ancestors:
            if (
                element.tag in _CANDIDATE_TAGS
                and text_lengths[element] > 0.7 * text_lengths[self.elements[0]]
            ):
                element.is_furniture = element.is_named_furniture = False

    def _score(self) -> None:
        """Add each text's full score to its nearest container and propagate it to ancestors with decay."""
        for node in self._texts:
            element = node.element
            n_chars = len(node.text.strip())
            if node.in_heading:
                element.headings += n_chars
            elif node.in_link:
                element.links += n_chars
            else:
                element.prose += n_chars
            element.score += 0 if node.in_link else n_chars
        for element in reversed(self.elements[1:]):
            n_chars = element.prose + element.links
            parent = element.parent
            if element.may_list_links:
                element.links = 0
            elif element.step and element.tag not in ("article", "main", "td"):
                element.is_furniture |= element.links > _MAX_LINK_DENSITY * n_chars
            if not element.is_furniture and not element.is_named_furniture:
                parent.prose += element.prose
                parent.links += element.links
                parent.headings += element.headings
                if element.tag == "h1" or (
                    element.has_headline and element.tag not in _CANDIDATE_TAGS
                ):
                    parent.has_headline = parent.parent is not None
                parent.score += element.score * (
                    _SCORE_PROPAGATION_FACTOR if element.tag in _CANDIDATE_TAGS else 1
                )


def _build_element(
    tag: str, attributes: str, parent: Element, open_tags: Container[str]
) -> Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name for name in attrs.get("class", "").split() if not _is_modifier_class(name)
    ]
    in_article = (
        "article" in open_tags or "main" in open_tags or parent.is_marked_article
    )
    # Classes in code blocks are for syntax highlighting. Heading and article section ids are usually title slugs.
    words = (
        set()
        if "pre" in open_tags or "code" in open_tags
        else _tokenize_names(" ".join(classes))
    )
    id_words = _tokenize_names(attrs.get("id", ""))
    if tag not in _HEADING_TAGS and not (
        tag == "section" and in_article and _is_title_slug(id_words)
    ):
        words |= id_words
    has_boilerplate_name = any(
        word in _AMBIGUOUS_WORDS or _is_boilerplate_word(word) for word in words
    )
    is_article = (
        tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
        or not (has_boilerplate_name or words.isdisjoint(_ARTICLE_WORDS))
    )
    is_boilerplate = (
        ((tag == "header" or "header" in words) and not (in_article or is_article))
        or tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        # Treat a nested article as a comment on the outer one.
        or (tag == "article" and tag in open_tags)
    )
    flags = (
        is_boilerplate,
        has_boilerplate_name,
        any("comment" in word for word in words),
    )
    if tag not in _CANDIDATE_TAGS and tag not in _GROUP_TAGS:
        return Element(tag, "", parent.path, parent, *flags)
    # Digits and ids vary between pages, so mask digits and use the id only when there is no class.
    names = sorted(
        {
            _DIGITS_PATTERN.sub("#", name)
            for name in classes or attrs.get("id", "").split()
        }
    )
    step = ".".join([tag, *names])
    path = xxhash.xxh3_64_intdigest(step.encode(), parent.path) >> 1
    in_article_body = "article" in open_tags or (
        parent.is_marked_article and parent.tag != "main"
    )
    return Element(
        tag,
        step,
        path,
        parent,
        *flags,
        is_article,
        tag in _LIST_TAGS and in_article_body,
    )


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_PART_PATTERN.findall(names)}


def _is_boilerplate_word(word: str) -> bool:
    return word in _BOILERPLATE_WORDS or bool(_BOILERPLATE_STEM_PATTERN.search(word))


def _is_title_slug(id_words: set[str]) -> bool:
    """Return whether an id names a topic (``cookie-recipes``) rather than boilerplate (``comments-area``)."""
    return not all(map(_is_boilerplate_word, id_words - _LAYOUT_WORDS - _ARTICLE_WORDS))


def _is_modifier_class(class_name: str) -> bool:
    return "-" in class_name and class_name.partition("-")[0].lower() in _MODIFIER_WORDS


def _is_whole(container: Element) -> bool:
    """Return whether the markup indicates that this container holds the complete article."""
    is_article_with_headline = container.is_marked_article and container.has_headline
    return is_article_with_headline or container.tag in ("article", "main", "td")


def _expand_to_article(best: Element) -> Element:
    """Expand to an enclosing ``article``, a ``main`` if incomplete, or an ancestor adding only headings."""
    ancestors = [
        element for element in best.lineage() if element.tag in _CANDIDATE_TAGS
    ]
    articles = (element for element in ancestors if element.tag == "article")
    mains = (
        element
        for element in ancestors
        if element.tag == "main" and not _is_whole(best)
    )
    heading_wrappers = (
        e
        for e in ancestors
        if e.parent and e.prose == best.prose and e.headings > best.headings
    )
    expanded = next(chain(articles, mains, heading_wrappers), best)
    # Don't expand past an element with a boilerplate class or id, as that would exclude the article.
    return (
        best
        if any(
            element.is_named_furniture
            for element in ancestors[: ancestors.index(expanded)]
        )
        else expanded
    )
