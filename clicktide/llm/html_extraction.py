"""Extract the main text of web pages by scoring each page's DOM tree.

Each paragraph is scored by its length and comma count, and its points propagate to its ancestors with weights that
decay with distance. A container's score is its points discounted by its link density. The article consists of the
highest-scoring container and any siblings that continue it.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import make_text_udf
from clicktide.llm.documents import valid_utf8_text
from clicktide.llm.html_roles import COMMENTS_HEADING, Role
from clicktide.llm.html_tree import HEADINGS, Block, Page, Paragraph

# Fraction of a paragraph's points added to each enclosing container, nearest first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Bonus points for a non-empty container whose markup identifies it as content.
ROLE_SCORES = {Role.ARTICLE: 50, Role.MAIN: 20, Role.CONTENT: 10}
# A sibling with at least this fraction of the best container's points counts as a continuation.
SIBLING_SCORE_RATIO = 0.2
# A block with a boilerplate-like name may still be the article if it holds more than this fraction of the text.
WRAPPER_TEXT_RATIO = 0.75
# An article with this many characters of its own is more than just the title and lead of a nested article.
LEAD_CHARS = 300
# A container with multiple links and at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.8
# Comma characters in Latin, Arabic, Chinese and Japanese scripts.
COMMAS = ",\u060c\u3001\uff0c"

SUBHEADINGS = HEADINGS - {"h1"}
# Elements that are part of the body text and never an article on their own.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figure li ol p pre table tbody tfoot thead tr ul".split()
)


def _iter_self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _with_descendants(page: Page, roots: Iterable[Block]) -> set[Block]:
    result = set(roots)
    result.update(block for block in page.blocks if block.parent in result)
    return result


def _with_ancestors(page: Page, blocks: Iterable[Block]) -> set[Block]:
    result = set(blocks)
    result.update(block.parent for block in reversed(page.blocks) if block in result)
    return result


def _link_density(block: Block) -> float:
    return block.link_chars / max(block.chars, 1)


def _is_suspected_boilerplate(block: Block) -> bool:
    """Check if a block is boilerplate by name only, or is an unclosed nav or header enclosing the rest of the page."""
    return (
        block.role == Role.SUSPECT
        or block.tag in ("nav", "header")
        and not block.has_end_tag
    )


def _find_article_wrappers(page: Page, flagged: list[Block]) -> set[Block]:
    """Return the suspected boilerplate blocks that contain an article marker and most of the candidate text."""
    in_flagged = _with_descendants(page, flagged)
    if any(
        block.role == Role.ARTICLE and block not in in_flagged for block in page.blocks
    ):
        return set()
    marker_ancestors = _with_ancestors(
        page, (block for block in page.blocks if block.tag in ("article", "h1"))
    )
    content_ancestors = _with_ancestors(
        page, (block for block in page.blocks if block.role == Role.CONTENT)
    )
    candidates = {
        block
        for block in flagged
        if _is_suspected_boilerplate(block)
        and (
            block in marker_ancestors
            or block.tag == "form"
            and block in content_ancestors
        )
    }
    excluded = _with_descendants(page, set(flagged) - candidates)
    prose_chars = Counter()
    for paragraph in page.paragraphs:
        if paragraph.block not in excluded:
            prose_chars[paragraph.block] += len(paragraph.text) - paragraph.link_chars
    for block in reversed(page.blocks):
        prose_chars[block.parent] += prose_chars[block]
    return {
        block
        for block in candidates
        if prose_chars[block] > WRAPPER_TEXT_RATIO * prose_chars[page.blocks[0]]
    }


def _find_boilerplate(page: Page) -> set[Block]:
    """Return the blocks flagged as boilerplate, excluding those that wrap the article."""
    main_ancestors = _with_ancestors(
        page, (block for block in page.blocks if block.role == Role.MAIN)
    )
    flagged = [
        block
        for block in page.blocks
        if block.role not in Role.WANTED and block not in main_ancestors
    ]
    return set(flagged) - _find_article_wrappers(page, flagged)


def _remove_boilerplate(page: Page) -> list[Paragraph]:
    """Return the paragraphs outside boilerplate blocks, keeping headings in an article's own header."""
    boilerplate = _find_boilerplate(page)
    in_header = _with_descendants(
        page, (block for block in boilerplate if block.role == Role.HEADER)
    )
    in_other = _with_descendants(
        page, (block for block in boilerplate if block.role != Role.HEADER)
    )
    in_article = _with_descendants(
        page,
        (block for block in page.blocks if block.role in (Role.ARTICLE, Role.MAIN)),
    )
    excluded = in_other | {
        block
        for block in in_header
        if not (block.tag in HEADINGS and block in in_article)
    }
    return [
        paragraph for paragraph in page.paragraphs if paragraph.block not in excluded
    ]


def _remove_nested_articles(
    page: Page, paragraphs: list[Paragraph]
) -> Iterator[Paragraph]:
    """Drop nested articles that follow the outer article's own text, as these are user comments or related stories."""
    article_by_block = {}
    for block in page.blocks:
        article_by_block[block] = (
            block if block.role == Role.ARTICLE else article_by_block.get(block.parent)
        )
    chars_by_article, excluded = Counter(), set()
    for paragraph in paragraphs:
        article = article_by_block[paragraph.block]
        outer_article = article and article_by_block[article.parent]
        if outer_article and (
            outer_article in excluded or chars_by_article[outer_article] >= LEAD_CHARS
        ):
            excluded.add(article)
        else:
            chars_by_article[article] += len(paragraph.text)
            yield paragraph


def _remove_comment_sections(
    page: Page, paragraphs: list[Paragraph]
) -> list[Paragraph]:
    """Truncate a container's text at a comments subheading, unless another section of the same level follows."""
    last_idx_by_tag, comment_headings = {}, []
    for idx, paragraph in enumerate(paragraphs):
        if paragraph.block.tag in SUBHEADINGS and COMMENTS_HEADING.fullmatch(
            paragraph.text
        ):
            comment_headings.append((idx, paragraph.block))
        else:
            last_idx_by_tag[paragraph.block.tag] = idx
    cutoffs = {
        block.parent: idx
        for idx, block in comment_headings[::-1]
        if idx > last_idx_by_tag.get(block.tag, 0)
    }
    for block in page.blocks:
        cutoffs[block] = min(
            cutoffs.get(block, len(paragraphs)),
            cutoffs.get(block.parent, len(paragraphs)),
        )
    return [
        paragraph
        for idx, paragraph in enumerate(paragraphs)
        if idx < cutoffs[paragraph.block]
    ]


def _score_blocks(page: Page, paragraphs: list[Paragraph]) -> None:
    """Update each block's points, character counts and link count in place."""
    for paragraph in paragraphs:
        block = paragraph.block
        length = len(paragraph.text)
        block.chars += length
        block.link_chars += paragraph.link_chars
        block.links += paragraph.links
        points = (
            min(length / 25, 1)
            + min(length / 100, 3)
            + sum(map(paragraph.text.count, COMMAS))
        )
        is_container = block.has_blocks or block.role != Role.PLAIN or not block.parent
        for weight, container in zip(
            ANCESTOR_WEIGHTS,
            _iter_self_and_ancestors(block if is_container else block.parent),
        ):
            container.points += weight * points
    for block in reversed(page.blocks[1:]):
        block.parent.chars += block.chars
        block.parent.link_chars += block.link_chars
        block.parent.links += block.links


def _find_best_container(page: Page) -> Block:
    """Return the highest-scoring block, or the enclosing article or container that it clearly belongs to."""
    headings = (block for block in page.blocks if block.tag in SUBHEADINGS)
    headline_ancestors = _with_ancestors(
        page, (block for block in headings if _link_density(block) >= MENU_LINK_DENSITY)
    )

    def score(block: Block) -> float:
        # An article with a linked headline may just be a teaser for another page, so it gets no role bonus.
        is_teaser = block.role == Role.ARTICLE and block in headline_ancestors
        return (block.points + (0 if is_teaser else ROLE_SCORES.get(block.role, 0))) * (
            1 - _link_density(block)
        )

    best = max((block for block in page.blocks if block.chars), key=score)
    article = next(
        (
            block
            for block in _iter_self_and_ancestors(best)
            if block.role == Role.ARTICLE
        ),
        None,
    )
    if article:
        return article
    while (
        best.parent
        and best.role != Role.MAIN
        and (best.tag in PROSE_TAGS or best.parent.chars == best.chars)
    ):
        best = best.parent
    return best


def _is_article_continuation(sibling: Block, best: Block) -> bool:
    meets_threshold = (
        sibling.points * (1 - _link_density(sibling))
        >= SIBLING_SCORE_RATIO * best.points
    )
    if best.role in (Role.ARTICLE, Role.MAIN):
        return meets_threshold and sibling.role == best.role
    has_same_markup = sibling.tag == best.tag and (
        best.tag == "section" or sibling.attributes == best.attributes != ""
    )
    return (
        sibling.tag in PROSE_TAGS
        or _link_density(sibling) < 0.5
        and (meets_threshold or has_same_markup)
    )


def extract_main_text(html: str) -> str:
    """Return a page's article paragraphs in document order, joined by single spaces, or "" if it has no article."""
    page = Page(html)
    paragraphs = _remove_comment_sections(
        page, list(_remove_nested_articles(page, _remove_boilerplate(page)))
    )
    if not paragraphs:
        return ""
    _score_blocks(page, paragraphs)
    best = _find_best_container(page)
    siblings = (
        block
        for block in page.blocks
        if block.parent is best.parent and _is_article_continuation(block, best)
    )
    menus = (
        block
        for block in page.blocks
        if block.links > 1
        and _link_density(block) >= MENU_LINK_DENSITY
        and block.tag != "p"
    )
    best_ancestors = (
        set(_iter_self_and_ancestors(best))
        if _link_density(best) < MENU_LINK_DENSITY
        else set()
    )
    content_blocks = _with_descendants(page, [best, *siblings]) - _with_descendants(
        page, set(menus) - best_ancestors
    )
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in content_blocks
    )


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_main_text(html or "") for html in pages.to_pylist()], pa.string()
    )


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the article extracted from ``html_column``, and its length ``n_chars``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden text and user comments are
    removed. Character references are decoded, and whitespace is collapsed to single spaces.

    Null or empty pages, and pages without an article, produce an empty string. Score ties go to the first container.
    Rows are processed independently, including duplicates, and empty input gives an empty result. Existing ``text``
    and ``n_chars`` columns are overwritten; all other columns pass through unchanged, including nulls.
    """
    return pages.withColumn(
        "text",
        make_text_udf(_extract_main_texts, "string")(valid_utf8_text(html_column)),
    ).withColumn("n_chars", F.length("text").cast("long"))
