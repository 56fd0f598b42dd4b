"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each
container's score is discounted by its link density. The top-scoring container is selected, along
with any siblings that continue it. A thread of comments or teasers scores less than one of its
entries would alone, so it cannot outweigh the article regardless of its length.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from starclean.llm.html_tree import BLOCK_TAGS, HEADINGS, Element, parse_page
from starclean.llm.texts import as_bytes, make_text_udf

# Tags and ARIA roles that never contain article content.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select
    style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords that indicate comments or related content, boilerplate, or the article.
_DISCUSSION_WORDS = frozenset(
    "comment comments discussion disqus recommended related replies reply respond teaser".split()
)
_BOILERPLATE_WORDS = _DISCUSSION_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    consent cookie cookies copyright disclaimer foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice overlay pager pagination popup promo rail share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | frozenset("body content main text".split())
# Boilerplate keywords that are unambiguous even as substrings, as in "commentlist".
_BOILERPLATE_SUBSTRING = re.compile(
    r"comment(?!ary)|advert|breadcrumb|cookie|footer|newsletter|sidebar|\bads(?=by|ense|lot)"
)
# Classes such as "has-sidebar" describe an element's context or topic, not the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no|category|tag)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Comment section headings in English, French, German and Spanish.
_DISCUSSION_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|responses|commentaires|kommentare|comentarios)"
    r"(?: \(\d+\))?:?|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Tags that mark up prose itself, as opposed to containers of prose elements.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())
_ENTRY_TAGS = frozenset("article div li section".split())
_BOX_TAGS = _ENTRY_TAGS | {"ol", "ul"}
_SENTENCE_ENDS = tuple(".!?。")
_COMMAS = ",，、،"
# The fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MAX_LINK_DENSITY = 0.5
_WRAPPER_CHARS = 200
_BYLINE_CHARS = 40


def extract_text(pages: DataFrame) -> DataFrame:
    """Set ``text`` to the result of ``extract_main_text`` on each row's full ``html``.

    Null or empty HTML and pages without an article produce an empty string. All rows, including
    duplicates, and all other columns are preserved. Empty input stays empty. No shuffle is needed.
    """

    def extract_batch(column: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(html.decode("utf-8-sig", "replace"))
            for html in as_bytes(column)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Whitespace within each block is collapsed. If containers tie on score, the first is selected.
    """
    page = _Page(html)
    in_article = page.article()
    blocks = (
        "".join(text for idx, text in block if in_article[idx]) for block in page.blocks
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _score_paragraph(text: str) -> float:
    """Score a paragraph: a base of up to 1, up to 3 more for length, and 1 per comma."""
    return (
        min(len(text) / 25, 1)
        + min(len(text) // 100, 3)
        + sum(map(text.count, _COMMAS))
    )


def _extract_name_words(element: Element) -> set[str]:
    """Extract class, id and itemprop keywords. Skip a heading's id, which only repeats its text."""
    keys = (
        ("class", "itemprop")
        if element.tag in HEADINGS
        else ("class", "id", "itemprop")
    )
    names = _MODIFIER.sub(
        "", " ".join(element.attributes.get(key) or "" for key in keys)
    )
    return {
        *map(str.lower, _NAME_WORD.findall(names)),
        *_BOILERPLATE_SUBSTRING.findall(names.lower()),
    }


def _is_always_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


class _Page:
    """A parsed page with boilerplate removed. Feature lists have one entry per element."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse_page(html)
        self.tags = [element.tag for element in self.elements]
        self.words = [
            _extract_name_words(el) if el.attributes else set() for el in self.elements
        ]
        self.in_link = self._inherited(tag == "a" for tag in self.tags)
        self.titles = self._totals(tag in ("h1", "main") for tag in self.tags)
        self._drop(map(_is_always_boilerplate, self.elements))
        self._drop(self._furniture())
        self._drop(self._announced_comments())
        self.openers = self._openers()
        self.thread_sizes = self._thread_sizes()
        if any(self.thread_sizes):
            self._drop(self._nested_threads())

    def article(self) -> list[bool]:
        """Return a mask of the elements that belong to the article."""
        scores = self._scores()
        best = max(
            range(len(scores)), key=lambda i: scores[i] and scores[i] + self._bonus(i)
        )
        threshold = _SIBLING_SHARE * scores[best]
        unwrapped_scores = self._unwrapped(scores)
        best = self._widen(best)
        parent = self.elements[best].parent
        selected = [
            element.parent == parent
            and self._continues(best, i, unwrapped_scores[i], threshold)
            for i, element in enumerate(self.elements)
        ]
        selected[best] = True
        in_selection = self._inherited(selected)
        in_menu = self._inherited(
            in_selection[i]
            and i != best
            and tag in _LINK_LIST_TAGS
            and self._is_mostly_links(i)
            for i, tag in enumerate(self.tags)
        )
        return [
            keep and not is_menu
            for keep, is_menu in zip(in_selection, in_menu, strict=True)
        ]

    def _inherited(self, flags: Iterable[int]) -> list[int]:
        """Propagate flags down the tree, filling unset ones from the nearest flagged ancestor."""
        flags = list(flags)
        for idx, element in enumerate(self.elements):
            flags[idx] = flags[idx] or flags[element.parent]
        return flags

    def _totals(self, values: Iterable[int]) -> list[int]:
        """Sum ``values`` over each element and its descendants."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals

    def _drop(self, flags: Iterable[bool]) -> None:
        """Remove the text in the flagged subtrees and recompute the character counts."""
        dropped = self._inherited(flags)
        self.blocks = [
            [run for run in block if not dropped[run[0]]] for block in self.blocks
        ]
        direct_chars = [0] * len(self.elements)
        for block in self.blocks:
            for idx, text in block:
                direct_chars[idx] += len(text.strip())
        self.chars = self._totals(direct_chars)
        self.link_chars = self._totals(map(int.__mul__, direct_chars, self.in_link))

    def _furniture(self) -> Iterable[bool]:
        """Flag forms, page headers and boilerplate keyword matches, unless they wrap the page."""
        in_article = self._inherited(tag in ("article", "main") for tag in self.tags)
        in_code = self._inherited(tag in ("pre", "code") for tag in self.tags)
        article_counts = self._totals(tag == "article" for tag in self.tags)
        threshold = max(_WRAPPER_CHARS, (self.chars[0] - self.link_chars[0]) / 2)
        for i, (tag, words) in enumerate(zip(self.tags, self.words, strict=True)):
            if in_code[i] or not (
                tag in ("form", "header") or words & _BOILERPLATE_WORDS
            ):
                yield False
                continue
            is_layout = (
                article_counts[i] or tag == "form"
            ) and not words & _DISCUSSION_WORDS
            is_wrapper = (self.titles[i] or is_layout) and self.chars[
                i
            ] - self.link_chars[i] > threshold
            is_article_header = self.titles[i] and (
                in_article[i] or words & _STORY_WORDS
            )
            yield not (is_wrapper or is_article_header)

    def _openers(self) -> list[int | None]:
        """Map each element to the index of its first non-blank text node's parent, or None."""
        openers = [None] * len(self.elements)
        for text_parent in (
            idx for block in self.blocks for idx, text in block if text.strip()
        ):
            idx = text_parent
            while openers[idx] is None:
                openers[idx], idx = text_parent, self.elements[idx].parent
        return openers

    def _opens_with_heading(self, idx: int) -> bool:
        return self.tags[self.elements[self.openers[idx] or 0].block] in HEADINGS

    def _thread_sizes(self) -> list[int]:
        """Return the number of entries in each element's enclosing thread, or 0 if there is none.

        A thread is two or more similar siblings with no title, each starting with a byline or link.
        """
        last_text = {
            i: text.rstrip()
            for block in self.blocks
            for i, text in block
            if text.strip()
        }
        sentence_indices = {
            i for i, text in last_text.items() if text.endswith(_SENTENCE_ENDS)
        }
        threads = defaultdict(list)
        for i, lead_idx in enumerate(self.openers):
            if (
                lead_idx
                and lead_idx not in sentence_indices
                and self._is_entry(i, lead_idx)
            ):
                threads[
                    self.elements[i].parent, self._style(i), self._style(lead_idx)
                ].append(i)
        sizes = {
            i: len(group)
            for group in filter(self._is_thread, threads.values())
            for i in group
        }
        return self._inherited(sizes.get(i, 0) for i in range(len(self.elements)))

    def _is_entry(self, idx: int, lead_idx: int) -> bool:
        if (
            self.tags[idx] not in _ENTRY_TAGS
            or self.titles[idx]
            or self._is_mostly_links(idx)
        ):
            return False
        is_byline = self.chars[
            lead_idx
        ] <= _BYLINE_CHARS and not self._opens_with_heading(idx)
        return (is_byline or self.in_link[lead_idx]) and self.chars[
            lead_idx
        ] < self.chars[idx]

    def _is_thread(self, entries: list[int]) -> bool:
        """Return whether sibling entries form a thread.

        Entries that make up nearly all the text under a title are treated as the article itself.
        """
        parent = self.elements[entries[0]].parent
        heading = self.elements[self.openers[parent]].block
        remaining_chars = self.chars[parent] - sum(
            self.chars[idx] for idx in (heading, *entries)
        )
        return len(entries) > 1 and (
            remaining_chars > _BYLINE_CHARS or self.tags[heading] != "h1"
        )

    def _nested_threads(self) -> Iterable[bool]:
        """Flag threads of nested ``article`` elements, the HTML convention for user comments."""
        in_article = self._inherited(tag == "article" for tag in self.tags)
        for element, size in zip(self.elements, self.thread_sizes, strict=True):
            yield size > 0 and element.tag == "article" and in_article[element.parent]

    def _announced_comments(self) -> list[bool]:
        """Flag comment sections, detected by a heading like "3 comments" followed by a container.

        A section extends from that heading to the next sibling heading of the same level.
        """
        children = defaultdict(list)
        flags = [False] * len(self.elements)
        for i, element in enumerate(self.elements):
            children[element.parent].append(i)
        matches = {
            self.elements[block[0][0]].block
            for block in self.blocks
            if _DISCUSSION_HEADING.fullmatch("".join(text for _, text in block).strip())
        }
        for parent in {self.elements[i].parent for i in matches}:
            heading_tag = None
            for i, next_idx in pairwise([*children[parent], 0]):
                if (
                    i in matches
                    and self.tags[i] in HEADINGS
                    and self.tags[next_idx] in _BOX_TAGS
                ):
                    heading_tag = self.tags[i]
                elif self.tags[i] == heading_tag:
                    heading_tag = None
                flags[i] = heading_tag is not None
        return flags

    def _style(self, idx: int) -> tuple[str, str | None]:
        return self.tags[idx], self.elements[idx].attributes.get("class")

    def _link_density(self, idx: int) -> float:
        return self.link_chars[idx] / max(self.chars[idx], 1)

    def _is_mostly_links(self, idx: int) -> bool:
        return self._link_density(idx) > _MAX_LINK_DENSITY

    def _scores(self) -> list[float]:
        """Score each element from its descendant paragraphs, discounted by its link density."""
        paragraphs = []
        for block in self.blocks:
            if text := "".join(
                text for idx, text in block if not self.in_link[idx]
            ).strip():
                paragraphs.append(
                    (self.elements[block[0][0]].block, _score_paragraph(text))
                )
        direct_counts = Counter(element_idx for element_idx, _ in paragraphs)
        subtree_counts = self._totals(
            direct_counts[idx] for idx in range(len(self.elements))
        )
        scores = [0.0] * len(self.elements)
        for idx, paragraph_score in paragraphs:
            paragraph_score /= 2 * self.thread_sizes[idx] or 1
            if subtree_counts[idx] == 1 and not self._is_named_article(idx):
                idx = self.elements[idx].parent
            while self.tags[idx] in _PROSE_TAGS:
                idx = self.elements[idx].parent
            for weight in _ANCESTOR_WEIGHTS:
                scores[idx] += paragraph_score * weight
                if idx == 0:
                    break
                idx = self.elements[idx].parent
        return [
            score * (1 - self._link_density(idx)) for idx, score in enumerate(scores)
        ]

    def _unwrapped(self, scores: list[float]) -> list[float]:
        """Return the scores, with the maximum propagated up through wrappers that add no text."""
        max_scores = list(scores)
        for idx in range(len(max_scores) - 1, 0, -1):
            parent = self.elements[idx].parent
            if self.chars[idx] == self.chars[parent]:
                max_scores[parent] = max(max_scores[parent], max_scores[idx])
        return max_scores

    def _bonus(self, idx: int) -> float:
        is_article = self._is_named_article(idx) and not self.thread_sizes[idx]
        return _ARTICLE_BONUS * is_article * (1 - self._link_density(idx))

    def _is_named_article(self, idx: int) -> bool:
        return self.tags[idx] in ("article", "main") or bool(
            self.words[idx] & _ARTICLE_WORDS
        )

    def _widen(self, best: int) -> int:
        """Return the enclosing ``article``, or else the outermost wrapper with the same text."""
        idx = outermost = best
        while idx and self.tags[idx] != "article":
            idx = self.elements[idx].parent
            if self.chars[idx] == self.chars[best]:
                outermost = idx
        return idx or outermost

    def _continues(self, best: int, idx: int, score: float, threshold: float) -> bool:
        """Return whether a sibling of the best container is its title or continues its text."""
        if idx == 0 or self.tags[idx] not in BLOCK_TAGS or self._is_mostly_links(idx):
            return False
        tag = self.tags[idx]
        is_title = idx < best and self.titles[idx] > 0
        if tag == "h1" or is_title and not self._opens_with_heading(best):
            return True
        has_same_markup = (tag, self.words[idx]) == (self.tags[best], self.words[best])
        has_high_score = score >= max(threshold, _SIBLING_POINTS)
        if self.tags[best] in ("article", "main"):
            return has_same_markup and has_high_score
        is_article_section = has_same_markup and (
            tag == "section" or self._is_named_article(idx)
        )
        shares_class = all(self._style(idx)) and self._style(idx) == self._style(best)
        is_continuation = (
            shares_class and score >= threshold and not self._opens_with_heading(idx)
        )
        is_prose = tag in _PROSE_TAGS and not self.thread_sizes[self.openers[idx] or 0]
        return has_high_score or is_article_section or is_continuation or is_prose
