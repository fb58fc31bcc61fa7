"""Extract the main text of web pages, using a conditional random field to label blocks as content or boilerplate."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cutsmith.llm.crf import LinearChainCRF, fit_crf
from cutsmith.llm.frames import annotate, map_rows, training_sample
from cutsmith.llm.page_blocks import Block, Element, extract_leaf_blocks


def train_extractor(
    labelled_pages: DataFrame, sample_pages: int = 1000
) -> LinearChainCRF:
    """Train the block classifier on at most ``sample_pages`` pages with ``html`` and the expected ``main_text``.

    A block is labelled as content if it matches a paragraph of ``main_text``, split on blank lines. Rows with a null
    in either column are ignored.
    """

    def build_example(row: dict) -> Iterator[tuple]:
        blocks = extract_leaf_blocks(row["html"])
        paragraphs = {" ".join(part.split()) for part in row["main_text"].split("\n\n")}
        yield [" ".join(features) for features in block_features(blocks)], [
            block.text in paragraphs for block in blocks
        ]

    sample = training_sample(
        labelled_pages.select("html", "main_text").dropna(), "html", sample_pages
    )
    examples = sorted(
        map_rows(
            sample, "features array<string>, labels array<boolean>", build_example
        ).collect()
    )
    return fit_crf(
        list(zip(map(str.split, features), labels)) for features, labels in examples
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``text``: the content blocks of ``html`` in page order, separated by blank lines. Requires no shuffle.

    Scripts, styles, markup and hidden elements are removed. Character references are decoded, and whitespace within
    a block, including line-break tags, is collapsed to a single space.

    Returns one row per input row, including duplicates and rows with nulls in other columns. Null or empty pages, and
    pages without main content, produce an empty string. There is no limit on page length or depth. Blocks with tied
    scores are excluded. An existing ``text`` column is replaced. Empty input produces an empty result.
    """

    def extract_page(html: str | None) -> str:
        blocks = extract_leaf_blocks(html)
        return "\n\n".join(
            block.text
            for block, is_content in zip(blocks, model.decode(block_features(blocks)))
            if is_content
        )

    def extract_batch(column: pa.Array) -> dict:
        decoded = (
            page and page.decode(errors="replace")
            for page in column.cast(pa.large_binary()).to_pylist()
        )
        return {"text": list(map(extract_page, decoded))}

    return annotate(pages, "html", "text string", extract_batch)


def block_features(blocks: list[Block]) -> Iterator[list[str]]:
    """Yield each block's features: its ancestors, text statistics and position relative to the content root."""
    content_root = _find_content_root(blocks)
    has_main_role = any(block.element.role == "main" for block in blocks)
    after_headline = False
    for block in blocks:
        element, text = block.element, block.text
        # A "side" element that encloses the content root is just a page-level wrapper.
        role = f"{element.role}/{element.under_side}/{content_root.under_side}"
        link_density = min(3, -(-3 * block.link_chars // len(text)))
        size_bucket = min(len(text).bit_length(), 10)
        position = _relative_position(element, content_root)
        after_headline |= element.tag == "h1"
        yield [
            f"tag={element.tag}",
            *(f"in={tag}" for tag in sorted(element.tags)),
            f"by_tag={element.by_tag}",
            f"by_name={element.by_name}",
            f"by_tag={element.by_tag},by_name={element.by_name},role={element.role}",
            f"role={role}",
            f"role={role},marked={has_main_role}",
            f"role={role},core={content_root.role},near={position}",
            f"near={position}",
            f"near={position},tag={element.tag}",
            f"size={size_bucket}",
            f"links={link_density}",
            f"sentence={text[-1] in '.!?:。'},long={size_bucket > 6}",
            f"copyright={'©' in text}",
            f"after_headline={after_headline}",
            f"after_headline={after_headline},role={role}",
        ]


def _find_content_root(blocks: list[Block]) -> Element:
    """Return the element whose children contain the most non-link text, down-weighting text in "side" elements."""
    scores = Counter()
    for block in blocks:
        element = block.element
        likely_boilerplate = element.under_side or element.by_name == "side"
        weight = 0.01 if element.role == "side" else 0.1 if likely_boilerplate else 1.0
        scores[element.parent or element] += weight * (
            len(block.text) - block.link_chars
        )
    return max(scores, key=scores.get, default=Element())


def _relative_position(
    element: Element, content_root: Element, max_depth: int = 5
) -> str:
    """Return the element's depth below the content root (capped at 2), "beside" for a sibling, or "apart" otherwise."""
    ancestor = element
    for depth in range(max_depth):
        if ancestor is content_root:
            return str(min(depth, 2))
        ancestor = ancestor.parent or ancestor
    return "beside" if element.parent is content_root.parent else "apart"
