"""Main content extraction from web pages by DOM tree scoring.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying
weights. A container's score is discounted by its link density. The highest-scoring container is kept, along
with any siblings that appear to belong to the same article.
"""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from decant.llm.markup import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page
from decant.llm.tasks import Columns, map_texts, text_bytes

# Tags, and words in a class, id, role or label, that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login masthead"
    " menu menubar modal nav navbar navigation newsletter notice notification pager pagination popup promo"
    " recommended related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

_LABEL = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_LABEL_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_FLAG = re.compile(r"(?<![\w=-])hidden(?![\w-])", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_COMMA = re.compile("[,،、，]")

# Weights applied to a paragraph's score for its container and the next four ancestors.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SCORE_RATIO = 0.2

# Lists, tables and quotations can be part of an article but never its root.
_ARTICLE_PART_TAGS = (
    frozenset("blockquote dl figure ol table tbody tfoot thead tr ul".split())
    | PARAGRAPH_TAGS
)


class _Block(NamedTuple):
    text: str
    element: Element
    link_density: float


def extract_main_text(
    pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` and its length ``n_chars`` in code points for each page.

    The text has one line per block, with whitespace collapsed to single spaces. Null, empty and boilerplate-only
    pages produce empty text. There is no limit on page length or nesting depth; malformed HTML is repaired where
    possible, and invalid UTF-8 is replaced with U+FFFD. Ties between containers are broken by document order.
    Rows are processed independently, so duplicate rows and null keys pass through; other columns are ignored.
    There is no shuffle.
    """
    passthrough = {f"kept_{index}": name for index, name in enumerate(keep)}
    columns: list[Column] = [
        col(name).alias(alias) for alias, name in passthrough.items()
    ]
    schema = [
        f"{alias} {pages.schema[name].dataType.simpleString()}"
        for alias, name in passthrough.items()
    ]

    def extract_batch(batch: pa.RecordBatch, sources: list[bytes]) -> Columns:
        texts = [
            extract_page_text(source.decode("utf-8-sig", errors="replace"))
            for source in sources
        ]
        return {alias: batch[alias] for alias in passthrough} | {
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    extracted = map_texts(
        pages.select(*columns, text_bytes(html_col)),
        extract_batch,
        ", ".join([*schema, "text string", "n_chars long"]),
    )
    return extracted.toDF(*keep, "text", "n_chars")


def extract_page_text(source: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    _mark_boilerplate(page)
    blocks = _score_blocks(page)
    if not blocks:
        return ""
    article_root = _find_article_root(
        max(
            (element for element in page.elements if element.points), key=_score_element
        )
    )
    content_elements = {article_root} | _find_content_siblings(
        article_root, page, blocks
    )
    for element in page.elements:
        if element.parent in content_elements and not _is_link_list(element):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def _get_label_words(element: Element) -> set[str]:
    """Return the words in an element's identifying attributes, excluding modifiers such as ``has-sidebar``.

    A heading's id is also ignored, because it is an anchor generated from the heading text, such as ``related-work``.
    """
    if not element.attributes:
        return set()
    ignored_attribute = "id" if element.tag in HEADING_TAGS else None
    labels = (
        label
        for name, label in _LABEL.findall(element.attributes)
        if name.lower() != ignored_attribute
    )
    return {word.lower() for label in labels for word in _LABEL_WORD.findall(label)}


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(
        attributes
        and (
            _HIDDEN_STYLE.search(attributes)
            or _HIDDEN_FLAG.search(_QUOTED.sub("", attributes))
        )
    )


def _mark_boilerplate(page: Page) -> None:
    """Flag menus, adverts, comments and other boilerplate elements, including their descendants."""
    for runs in page.blocks:
        for text, element in runs:
            element.page_chars += len(text)
    for element in reversed(page.elements[1:]):
        element.holds_content |= element.tag in ("article", "h1", "main")
        element.parent.holds_content |= element.holds_content
        element.parent.page_chars += element.page_chars

    in_article, in_code = set(), set()
    for element in page.elements[1:]:
        if (
            element.parent.is_furniture
            or element.tag in _BOILERPLATE_TAGS
            or _is_hidden(element)
        ):
            element.is_furniture = True
            continue
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        # Inside code, classes such as "comment" are only used for syntax highlighting.
        if element.tag in ("code", "pre") or (
            element.parent in in_code and element.block is not element
        ):
            in_code.add(element)
        labels = (
            set()
            if element.tag in ("body", "html", "main") or element in in_code
            else _get_label_words(element)
        )
        is_page_header = (
            element.tag == "header" or "header" in labels
        ) and element not in in_article
        if is_page_header or element.tag == "form" or labels & _BOILERPLATE_WORDS:
            # Some sites wrap the whole page in a form, or name a wrapper after a sidebar that it also contains.
            is_page_wrapper = (
                element.holds_content
                and 2 * element.page_chars > page.elements[0].page_chars
            )
            element.is_furniture = (
                is_page_header or not is_page_wrapper or bool(labels & _COMMENT_WORDS)
            )


def _score_blocks(page: Page) -> list[_Block]:
    """Return the non-boilerplate blocks, adding their scores and lengths to the enclosing elements in place."""
    blocks = []
    for runs in page.blocks:
        content_runs = [run for run in runs if not run.element.is_furniture]
        text = " ".join("".join([run.text for run in content_runs]).split())
        if not text:
            continue
        link_lengths = [
            len(run.text.strip()) for run in content_runs if run.element.in_link
        ]
        block = _Block(
            text, content_runs[0].element.block, min(1.0, sum(link_lengths) / len(text))
        )
        blocks.append(block)
        block.element.chars += len(text)
        block.element.link_chars += min(len(text), sum(link_lengths))
        block.element.links += len(link_lengths)

        score = (1 + len(_COMMA.findall(text)) + min(3, len(text) / 100)) * min(
            1, len(text) / _FULL_PARAGRAPH_CHARS
        )
        ancestor = (
            block.element.parent
            if block.element.tag in PARAGRAPH_TAGS
            else block.element
        )
        for weight in _ANCESTOR_WEIGHTS[: ancestor.depth + 1]:
            ancestor.points += weight * score
            ancestor = ancestor.parent
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links
    return blocks


def _score_element(element: Element) -> float:
    """Return an element's score, boosted if its tag or labels indicate content and discounted by link density."""
    boost = 2 * (element.tag == "article") + (
        element.tag == "main" or bool(_get_label_words(element) & _CONTENT_WORDS)
    )
    return (element.points * (1 + boost / 4) + 3 * boost) * (
        1 - element.link_chars / max(1, element.chars)
    )


def _find_article_root(candidate: Element) -> Element:
    """Return the ``article`` enclosing the candidate, falling back to the outermost wrapper that adds no text."""
    ancestor = candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while candidate.parent and (
        candidate.tag in _ARTICLE_PART_TAGS
        or candidate.tag == "section"
        or candidate.parent.chars == candidate.chars
    ):
        if candidate.tag == "section" and candidate.parent.tag == "body":
            break
        candidate = candidate.parent
    return candidate


def _find_content_siblings(
    root: Element, page: Page, blocks: list[_Block]
) -> set[Element]:
    """Return the siblings of the article root that belong to the same article."""
    siblings = [
        element
        for element in page.elements
        if element.parent is root.parent and element.chars
    ]
    if len(siblings) == 1:
        return set()
    max_subtree_scores = {
        element: _score_element(element) for element in page.elements if element.chars
    }
    for element in reversed(list(max_subtree_scores)[1:]):
        max_subtree_scores[element.parent] = max(
            max_subtree_scores[element.parent], max_subtree_scores[element]
        )
    threshold = max(10, _SIBLING_SCORE_RATIO * max_subtree_scores[root])
    if root.tag == "article":
        return {
            element
            for element in siblings
            if element.tag == "article" and max_subtree_scores[element] >= threshold
        }
    prose_elements = {
        block.element
        for block in blocks
        if block.element.tag in PARAGRAPH_TAGS
        and block.link_density < 0.25
        and (
            len(block.text) > 80
            or block.text[-1] in ".!?。"
            or block.element.tag in HEADING_TAGS
        )
    }
    root_signature = (
        (root.tag, root.attributes)
        if root.attributes or root.tag == "section"
        else None
    )
    return {
        element
        for element in siblings
        if element in prose_elements
        or max_subtree_scores[element] >= threshold
        or (
            (element.tag, element.attributes) == root_signature
            and not _is_link_list(element)
        )
    }


def _is_link_list(element: Element) -> bool:
    """Return whether a container is mostly links, which suggests an unlabelled navigation menu."""
    return (
        element.links > 1
        and element.tag not in PARAGRAPH_TAGS
        and element.link_chars > 0.7 * element.chars
    )
