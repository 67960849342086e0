"""Extract the main text of web pages with two-pass block classification (after Pomikálek, "Removing Boilerplate
and Duplicate Content from Web Corpora", 2011).

The first pass classifies each block independently by length, stop-word density and link density. The second pass
labels the remaining ambiguous blocks from their nearest classified neighbours. Notices and reader comments look like
prose, so the page structure is also used: blocks marked up as boilerplate are bad, and the article boundaries count
as good neighbours for the blocks inside the article.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.batches import batch_udf, to_strings
from navforge.llm.html_blocks import HEADINGS, Block, Element, split_page
from navforge.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
AMBIGUOUS = "ambiguous"
PUNCTUATION = ".,;:!?\"'()"
# Matches comment section headings in the languages covered by the stop words.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments|leave a (?:comment|reply)|kommentare|comentarios|commentaires)[\W\d]*",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.66
    min_article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def with_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add ``output_col`` with each page's article text, including the headline, one block per line.

    All rows are kept and processed independently, without a shuffle, so duplicate rows get the same text. Pages are
    never truncated. Null or empty HTML and pages without an article produce an empty string. Ties between candidate
    articles go to the first. An existing ``output_col`` is replaced; all other columns pass through.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, rules) for page in to_strings(batch)], pa.string()
        )

    return pages.withColumn(output_col, batch_udf(extract, "string")(F.col(html_col)))


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks, elements = split_page(html)
    boilerplate_flags = _flag_boilerplate(blocks, elements)
    weights = [
        (
            0
            if is_boilerplate or block.link_density > rules.max_link_density_in_article
            else len(block.text)
        )
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
    ]
    markup_article = _find_article_by_markup(blocks, elements, weights, rules)
    article = markup_article or _find_article_by_text_weight(blocks, weights, rules)
    content_indices = [idx for idx in article if not boilerplate_flags[idx]]
    # An article without semantic markup may continue in another container, where its paragraphs have the same DOM path.
    content_paths = (
        set()
        if markup_article
        else {blocks[idx].element.path for idx in content_indices}
    )

    def get_initial_label(idx: int, block: Block) -> str:
        is_headline = block.element.tag == "h1" and idx < article.start
        is_outside = (
            article
            and idx not in article
            and block.element.path not in content_paths
            and not is_headline
        )
        return (
            BAD
            if boilerplate_flags[idx] or is_outside
            else _classify_block(block, idx in article, rules)
        )

    labels = [get_initial_label(idx, block) for idx, block in enumerate(blocks)]
    _classify_by_context(labels, blocks, content_indices, edge=GOOD)
    _classify_by_context(labels, blocks, range(len(blocks)), edge=BAD)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def _classify_block(block: Block, in_article: bool, rules: BlockRules) -> str:
    """Classify a single block (first pass).

    Inside the article, low stop-word density is inconclusive because tables and code have no stop words.
    """
    if block.link_density > (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return BAD
    if "©" in block.text and not in_article:
        return BAD
    if len(block.text) < rules.short_length:
        return AMBIGUOUS
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return GOOD if in_article else NEARLY_GOOD
    return AMBIGUOUS if in_article else BAD


def _classify_by_context(
    labels: list[str], blocks: list[Block], indices: Sequence[int], edge: str
) -> None:
    """Relabel each run of undecided blocks in ``indices`` in place, from its two classified neighbours (second pass).

    Between a good and a bad neighbour, a run is good from the good side up to its last nearly good block. Inside the
    article, the whole run is good. Headings at the end of a run take the label of the block they introduce.
    """
    prev_label, run = edge, []
    for idx in [*indices, None]:
        next_label = edge if idx is None else labels[idx]
        if next_label not in (GOOD, BAD):
            run.append(idx)
            continue
        while (
            run
            and (tag := blocks[run[-1]].element.tag) in HEADINGS
            and (tag != "h1" or next_label == GOOD)
        ):
            labels[run.pop()] = next_label
        label = prev_label if prev_label == next_label else edge
        for undecided_idx in run if prev_label == BAD else reversed(run):
            if labels[undecided_idx] == NEARLY_GOOD and prev_label != next_label:
                label = GOOD
            labels[undecided_idx] = label
        prev_label, run = next_label, []


def _flag_boilerplate(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Flag the blocks inside a boilerplate element or under a comment section heading.

    Page wrappers are exempt. A wrapper holds most of the page's text along with its headline or main element or, if
    there is neither, its first article. A headline at the start of an article's header is also exempt.
    """
    char_sums = _prefix_sums([len(block.text) for block in blocks])
    landmark_starts = {
        element.start for element in elements if element.is_main or element.tag == "h1"
    }
    landmark_starts = (
        landmark_starts
        or [element.start for element in elements if element.tag == "article"][:1]
    )
    landmark_sums = _prefix_sums([idx in landmark_starts for idx in range(len(blocks))])
    depth_deltas = [0] * (len(blocks) + 1)
    for element in elements:
        start, end = element.start, element.end
        if start == end:
            continue
        if (
            element.tag in HEADINGS
            and element.tag != "h1"
            and COMMENTS_HEADING_PATTERN.fullmatch(blocks[start].text)
        ):
            depth_deltas[start] += 1
            depth_deltas[element.parent.end] -= 1
        if not element.is_furniture:
            continue
        if (
            element.tag == "header"
            and element.parent.tag == "article"
            and blocks[start].element.tag == "h1"
        ):
            start += 1
        is_container = (
            element.tag in ("article", "div", "form", "main", "section")
            and end - start > 1
        )
        if not (
            is_container
            and landmark_sums[end] > landmark_sums[start]
            and 2 * (char_sums[end] - char_sums[start]) > char_sums[-1]
        ):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_article_by_markup(
    blocks: list[Block], elements: list[Element], weights: list[int], rules: BlockRules
) -> range:
    """Return the block range of the article element, or else the main element, with the headline or enough text."""
    weight_sums = _prefix_sums(weights)
    headline_sums = _prefix_sums(
        [
            block.element.tag == "h1" and weight > 0
            for block, weight in zip(blocks, weights)
        ]
    )

    def score(element: Element) -> tuple[bool, int]:
        return (
            headline_sums[element.end] > headline_sums[element.start],
            weight_sums[element.end] - weight_sums[element.start],
        )

    articles = [element for element in elements if element.tag == "article"]
    for candidates in (articles, [element for element in elements if element.is_main]):
        if candidates:
            best = max(candidates, key=score)
            has_headline, weight = score(best)
            if has_headline or weight > rules.min_article_share * weight_sums[-1]:
                return range(best.start, best.end)
    return range(0)


def _find_article_by_text_weight(
    blocks: list[Block], weights: list[int], rules: BlockRules
) -> range:
    """Return the block range of the container whose children have the most text, unless another has the headline.

    On a page without containers, fall back to the span of paragraph elements, provided that none is used as a menu.
    """
    weight_sums = _prefix_sums(weights)
    container_weights: Counter[Element] = Counter()
    for block, weight in zip(blocks, weights):
        element = block.element
        container_weights[
            element if element.end - element.start > 1 else element.parent or element
        ] += weight
    if not weight_sums[-1]:
        return range(0)
    best = container_weights.most_common(1)[0][0]
    headline_idx = next(
        (
            idx
            for idx, block in enumerate(blocks)
            if block.element.tag == "h1" and weights[idx]
        ),
        None,
    )
    if headline_idx is not None:
        ancestor = blocks[headline_idx].element
        min_weight = weights[headline_idx] + rules.min_article_share * weight_sums[-1]
        while (
            ancestor.parent
            and weight_sums[ancestor.end] - weight_sums[ancestor.start] < min_weight
        ):
            ancestor = ancestor.parent
        if not ancestor.start <= best.start <= best.end <= ancestor.end:
            best = ancestor
    if best.end - best.start < len(blocks):
        return range(best.start, best.end)
    paragraph_indices = [
        idx
        for idx, block in enumerate(blocks)
        if block.element.tag == "p" and block.element.parent is best
    ]
    if paragraph_indices and all(weights[idx] for idx in paragraph_indices):
        return range(paragraph_indices[0], paragraph_indices[-1] + 1)
    return range(0)


def _prefix_sums(values: list[int]) -> list[int]:
    return list(accumulate(values, initial=0))
