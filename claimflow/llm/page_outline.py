"""Lenient HTML parsing into an element tree, with container scoring for main content extraction."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cached_property
from html import unescape

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong"
    " sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Open elements implicitly closed by each start tag. Other block-level tags close only an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Keywords that describe an element's position or presentation rather than its purpose.
LAYOUT_WORDS = CONTENT_WORDS | frozenset(
    "area articles bar block bottom box btn button buttons col column container form holder icons inline inner item"
    " items left link links list media module outer page panel posts primary right secondary section site slot stories"
    " thread title top unit wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?", re.I) for name in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_ARTICLE_BONUS = 3.0
_HINT_BONUS = 1.5
_FURNITURE_PENALTY = 0.1
_PARENT_SHARE = 0.5
_NAME_PENALTY = 0.25
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.9
_PROSE_LINK_SHARE = 0.5


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its tag and attributes."""

    NONE = 0
    # A name merely contains a boilerplate keyword, e.g. "related-work". The element is classified by its content.
    MENTIONED = 1
    # One of several names indicates boilerplate, e.g. "layout sidebar-right". The element is excluded from the
    # surrounding text, but remains a main content candidate with a reduced score.
    NAMED = 2
    CERTAIN = 3


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    # Path segment: the tag plus the first class (falling back to the id), with numbers replaced by "#".
    step: str = ""
    classes: str = ""
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    hinted: bool = False
    in_article: bool = False
    # Totals over the element and its non-boilerplate descendants.
    prose: int = 0
    titles: int = 0
    link_chars: int = 0
    links: int = 0
    weight: float = 0.0
    # Indices of the direct child containers that contain text.
    parts: list[int] = field(default_factory=list)

    @property
    def furniture(self) -> bool:
        return self.mark >= BoilerplateLevel.NAMED

    @property
    def is_content(self) -> bool:
        return self.hinted or self.tag == "article"


@dataclass
class Outline:
    """A parsed page: elements in document order, root first, and text fragments paired with their element index."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    pieces: list[tuple[int, str]] = field(default_factory=list)

    @classmethod
    def of(cls, html: str) -> "Outline":
        outline = cls()
        outline._read(html)
        outline._weigh()
        return outline

    @cached_property
    def scores(self) -> dict[int, float]:
        """Main content score per container. Inside ``CERTAIN`` boilerplate, only containers marked as content score."""
        scores = {0: self.elements[0].weight}
        levels = [BoilerplateLevel.NONE]
        for index, element in enumerate(self.elements[1:], 1):
            levels.append(max(element.mark, levels[element.parent]))
            if element.tag in CONTAINER_TAGS:
                bonus = (
                    _ARTICLE_BONUS
                    if element.tag == "article"
                    else _HINT_BONUS if element.hinted else 1.0
                )
                if levels[index] == BoilerplateLevel.CERTAIN:
                    bonus *= _FURNITURE_PENALTY * (
                        element.is_content and not element.furniture
                    )
                scores[index] = (
                    element.weight
                    * bonus
                    * (_NAME_PENALTY if levels[index] == BoilerplateLevel.NAMED else 1)
                )
        return scores

    def best_container(self) -> int | None:
        """Return the highest-scoring container (the first on ties), expanded to cover the full text it belongs to."""
        best = max(self.scores, key=self.scores.get)
        return self._widened(best) if self.scores[best] > 0 else None

    def path_of(self, index: int) -> str:
        segments = []
        while index > 0:
            segments.append(self.elements[index].step)
            index = self.elements[index].parent
        return " ".join(reversed(segments))

    def container_at(self, path: str) -> int | None:
        """Return the highest-scoring container matching ``path``, if any, expanded as in :meth:`best_container`."""
        best = max(
            self._on_path(path),
            key=lambda index: self.scores.get(index, 0),
            default=None,
        )
        return self._widened(best) if self.scores.get(best) else best

    def text_of(self, container: int) -> str:
        """Extract whitespace-normalised, non-boilerplate text from a container and similar ones with the same path."""
        path_matches = self._on_path(self.path_of(container))
        included = {
            container,
            *(
                i
                for i in path_matches
                if self.scores.get(i) and self._are_alike(container, i)
            ),
        }
        for index in range(min(included) + 1, len(self.elements)):
            if (
                self.elements[index].parent in included
                and not self.elements[index].furniture
            ):
                included.add(index)
        return " ".join(
            "".join(
                text
                for element_index, text in self.pieces
                if element_index in included or text == " "
            ).split()
        )

    def _on_path(self, path: str) -> list[int]:
        segments, depths = path.split(), {0: 0}
        for index, element in enumerate(self.elements):
            depth = depths.get(element.parent, len(segments))
            if depth < len(segments) and element.step == segments[depth]:
                depths[index] = depth + 1
        return [index for index, depth in depths.items() if depth == len(segments)]

    def _widened(self, best: int) -> int:
        """Walk up the tree while each ancestor adds only more sections of the same text, or just its heading."""
        ancestor = best
        while ancestor > 0 and not self.elements[ancestor].furniture:
            child = ancestor
            ancestor = self.elements[ancestor].parent
            if self.elements[ancestor].prose > self.elements[best].prose:
                if not (self.scores.get(ancestor) and self._is_part_of_parent(child)):
                    break
                best = ancestor
            elif (
                ancestor > 0
                and self.elements[ancestor].titles > self.elements[best].titles
                and self.scores.get(ancestor)
            ):
                return ancestor
        return best

    def _is_part_of_parent(self, index: int) -> bool:
        element = self.elements[index]
        parent = self.elements[element.parent]
        siblings = [child for child in parent.parts if child != index]
        can_merge = element.tag not in ("article", "main") and (
            bool(siblings) or element.tag == "section" or parent.is_content
        )
        return can_merge and all(
            self._are_alike(index, sibling) for sibling in siblings
        )

    def _are_alike(self, left_index: int, right_index: int) -> bool:
        """Return whether two containers appear to be sections of the same text."""
        left = self.elements[left_index]
        right = self.elements[right_index]
        if (left.tag, left.mark) != (right.tag, right.mark):
            return False
        if left.tag == "section":
            return (
                left.classes == right.classes or self.elements[left.parent].is_content
            )
        if left.step != right.step:
            return False
        if not left.classes:
            return self.elements[left.parent].is_content
        return left.classes == right.classes or (left.hinted and right.hinted)

    def _read(self, html: str) -> None:
        stack = [("body", 0)]
        open_tags = Counter()
        position = 0
        while position < len(html):
            markup = _MARKUP.search(html, position)
            if text := html[position : markup.start() if markup else None]:
                self._add_text(stack[-1][1], _decode_entities(text), open_tags["a"] > 0)
            if not markup:
                return
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body", "wbr"):
                continue
            if tag not in INLINE_TAGS and tag not in RAW_TEXT_TAGS and tag != "img":
                self.pieces.append((0, " "))
            if closing:
                target_depth = open_tags[tag] - 1
                while open_tags[tag] > max(target_depth, 0):
                    open_tags[stack.pop()[0]] -= 1
            elif tag in RAW_TEXT_TAGS:
                end_tag = _END_TAG_PATTERNS[tag].search(html, position)
                position = end_tag.end() if end_tag else len(html)
            elif tag not in VOID_TAGS and not (
                attributes.endswith("/") and (tag == "svg" or open_tags["svg"])
            ):
                if tag not in INLINE_TAGS:
                    tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
                    while self.elements[stack[-1][1]].tag in tags_to_close:
                        open_tags[stack.pop()[0]] -= 1
                stack.append(
                    (
                        tag,
                        self._open(
                            tag,
                            attributes,
                            stack[-1][1],
                            open_tags["pre"] + open_tags["code"] > 0,
                        ),
                    )
                )
                open_tags[tag] += 1

    def _open(self, tag: str, attributes: str, parent_index: int, in_code: bool) -> int:
        """Handle a start tag and return the element index for its text. Plain inline tags reuse the parent."""
        parent = self.elements[parent_index]
        parent.links += tag == "a"
        in_article = parent.in_article or parent.tag == "article"
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        segment, classes, level, has_content_hint = _describe_element(
            tag, "" if in_code and tag in INLINE_TAGS else attributes, in_article
        )
        if tag in INLINE_TAGS and level < BoilerplateLevel.NAMED:
            return parent_index
        self.elements.append(
            Element(
                tag, parent_index, segment, classes, level, has_content_hint, in_article
            )
        )
        return len(self.elements) - 1

    def _add_text(self, element_index: int, text: str, in_link: bool) -> None:
        self.pieces.append((element_index, text))
        element = self.elements[element_index]
        n_chars = len(text.strip())
        if element.tag in HEADING_TAGS:
            element.titles += n_chars
        else:
            element.prose += n_chars
        element.link_chars += n_chars * in_link
        element.weight += n_chars * (not in_link)

    def _weigh(self) -> None:
        """Aggregate totals bottom-up. Containers outside an article propagate only a fraction of their weight."""
        for index in reversed(range(1, len(self.elements))):
            element = self.elements[index]
            element.mark = _classify_by_content(element)
            if not element.furniture:
                parent = self.elements[element.parent]
                if element.tag in CONTAINER_TAGS and element.prose:
                    parent.parts.append(index)
                parent.prose += element.prose
                parent.titles += element.titles
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.weight += element.weight * (
                    _PARENT_SHARE
                    if element.tag in CONTAINER_TAGS and not element.in_article
                    else 1
                )


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, and such references are not valid code points anyway.
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _classify_by_content(element: Element) -> BoilerplateLevel:
    """Classify link lists as boilerplate, and keep ``MENTIONED`` elements only if they resemble article sections."""
    n_chars = element.prose + element.titles
    is_link_list = element.tag in ("ul", "ol", "div") and element.links >= _MENU_LINKS
    if is_link_list and element.link_chars >= _MENU_LINK_SHARE * n_chars:
        return BoilerplateLevel.CERTAIN
    if element.mark != BoilerplateLevel.MENTIONED:
        return element.mark
    is_section = (
        element.is_content
        or element.tag == "section"
        or (element.titles and element.prose)
    )
    return (
        BoilerplateLevel.NONE
        if is_section and element.link_chars < _PROSE_LINK_SHARE * n_chars
        else BoilerplateLevel.NAMED
    )


def _describe_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, str, BoilerplateLevel, bool]:
    """Return an element's path segment, classes, boilerplate level and content hint flag."""
    exempt_names = {"header"} if in_article else set()
    level = (
        BoilerplateLevel.CERTAIN
        if tag in BOILERPLATE_TAGS and tag not in exempt_names
        else BoilerplateLevel.NONE
    )
    if not attributes:
        return tag, "", level, tag == "main"
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    ):
        level = BoilerplateLevel.CERTAIN
    # Ignore heading and paragraph ids, which are usually generated from their text.
    name_attrs = (
        ("class", "id", "role", "itemprop")
        if tag in CONTAINER_TAGS or tag in ("ul", "ol")
        else ("class", "role")
    )
    name_text = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in name_attrs)
    )
    names = [
        [word.lower() for word in _NAME_WORD.findall(name)]
        for name in name_text.split()
    ]
    name_levels = [
        _classify_by_name(
            [word for word in words if word not in exempt_names], tag in INLINE_TAGS
        )
        for words in names
    ]
    level = (
        max([level, *name_levels])
        if set(name_levels) != {BoilerplateLevel.NAMED}
        else BoilerplateLevel.CERTAIN
    )
    has_content_hint = any(
        not CONTENT_WORDS.isdisjoint(words)
        for words, name_level in zip(names, name_levels)
        if name_level == BoilerplateLevel.NONE
    )
    # Unlike ids, classes are not derived from section titles, so a keyword there means boilerplate unless marked as content.
    class_words = map(
        str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attrs.get("class", "")))
    )
    if level == BoilerplateLevel.MENTIONED and not (
        has_content_hint or tag in INLINE_TAGS or tag in ("article", "main")
    ):
        level = (
            level
            if BOILERPLATE_WORDS.isdisjoint(class_words)
            else BoilerplateLevel.NAMED
        )

    label = (attrs.get("class", "").split() or attrs.get("id", "").split() or [""])[0]
    segment = f"{tag}.{re.sub(r'[0-9]+', '#', label)}" if label else tag
    return segment, attrs.get("class", ""), level, tag == "main" or has_content_hint


def _classify_by_name(words: list[str], is_inline: bool) -> BoilerplateLevel:
    """Classify a name by its last non-layout word. For inline elements, all non-layout words must agree."""
    boilerplate_flags = [
        word in BOILERPLATE_WORDS for word in words if word not in LAYOUT_WORDS
    ]
    if not any(boilerplate_flags):
        return BoilerplateLevel.NONE
    return (
        BoilerplateLevel.NAMED
        if (all(boilerplate_flags) if is_inline else boilerplate_flags[-1])
        else BoilerplateLevel.MENTIONED
    )
