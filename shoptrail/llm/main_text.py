"""Extract the main text of web pages with a conditional random field that labels leaf blocks as content or boilerplate."""

import re
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.crf import ChainCrf, fit_crf
from shoptrail.llm.html_blocks import Block, extract_leaf_blocks
from shoptrail.llm.texts import map_texts, null_to_empty
from shoptrail.workspace import materialize

MAX_PAGES = 2_000

# Regions that can contain the main content.
_CONTENT_REGIONS = frozenset({"article", "main", "form"})

_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Comment section headings and boilerplate phrases in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:reader |leave a )?(?:comments?|repl(?:y|ies)|responses?|kommentare|commentaires|comentarios)[\W\d]*"
)
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|all rights reserved|privacy policy|terms of|advertisement|sponsored|subscribe|sign up|log in"
    "|impressum|datenschutz|anzeige|mentions légales|publicité|aviso legal|publicidad"
)
_MAX_BOILERPLATE_LENGTH = 300


def train_extractor(
    labelled_pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    max_pages: int = MAX_PAGES,
    l2: float = 0.3,
) -> ChainCrf:
    """Train a CRF on pages labelled with their main text, given as one line per content block.

    Up to `max_pages` pages are sampled by hash. They are parsed on the executors, and only their features
    are collected. Null HTML or text is treated as empty, and rows are not deduplicated. Empty input returns
    a model that rejects every block. Other columns are not read.
    """
    pages = labelled_pages.select(
        null_to_empty(html_column).alias("html"),
        null_to_empty(text_column).alias("text"),
    )
    sample = (
        pages.withColumn("draw", F.xxhash64("html", "text"))
        .orderBy("draw")
        .limit(max_pages)
    )
    repartitioned = materialize(
        sample.repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    blocks_schema = "array<struct<text: string, features: array<string>>>"
    parsed = repartitioned.withColumn(
        "blocks",
        map_texts(
            labelled_pages.sparkSession,
            _extract_blocks_with_features,
            "html",
            blocks_schema,
        ),
    )
    labels = F.transform(
        "blocks.text", lambda block: F.array_contains(F.col("lines"), block)
    )
    with_lines = parsed.withColumn("lines", F.split("text", "\n"))
    table = (
        with_lines.select("draw", "blocks.features", labels.alias("labels"))
        .toArrow()
        .sort_by("draw")
    )

    labels_by_page = table["labels"].combine_chunks()
    features_by_block = table["features"].combine_chunks().flatten()
    features = features_by_block.flatten().dictionary_encode()
    return fit_crf(
        features.dictionary.to_pylist(),
        features.indices.to_numpy().astype(np.intp),
        features_by_block.value_parent_indices().to_numpy(),
        labels_by_page.flatten().to_numpy(zero_copy_only=False).astype(np.intp),
        labels_by_page.value_lengths().to_numpy(),
        l2,
    )


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html_column: str = "html", output: str = "text"
) -> DataFrame:
    """Add or replace the column `output` with the content blocks in document order, one per line.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to one space.
    Pages are parsed in full, even if long or malformed. Null or empty HTML yields an empty string, and
    blocks with tied label scores are dropped. All rows, including duplicates, and all other columns are
    preserved. Empty input returns no rows. Requires no shuffle.
    """
    return pages.withColumn(
        output,
        map_texts(pages.sparkSession, partial(main_text, model), html_column, "string"),
    )


def main_text(model: ChainCrf, html: str) -> str:
    """Return the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, model.decode(extract_block_features(blocks))
        )
        if is_content
    )


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return features describing each block's ancestors, text and position relative to the page's other blocks."""
    candidates = [block for block in blocks if block.place.regions <= _CONTENT_REGIONS]
    content_region = next(
        (
            region
            for region in ("article", "main")
            if any(region in b.place.regions for b in candidates)
        ),
        None,
    )
    headline = next((block for block in candidates if block.place.tag == "h1"), None)
    non_link_lengths = Counter()
    for block in candidates:
        non_link_lengths[block.container] += max(len(block.text) - block.link_length, 0)
    max_non_link_length = max([1, *non_link_lengths.values()])

    features = []
    section = "above" if headline else "untitled"
    previous = None
    for block in blocks:
        context, length_bucket = block.place, len(block.text).bit_length()
        short_text = (
            block.text.lower() if len(block.text) <= _MAX_BOILERPLATE_LENGTH else ""
        )
        if block is headline:
            section = "below"
        elif context.tag in _HEADING_TAGS and _COMMENTS_HEADING_PATTERN.fullmatch(
            short_text
        ):
            section = "comments"
        # A block's own features matter less when the markup explicitly identifies the content region.
        region_status = (
            "unmarked"
            if not content_region
            else "inside" if content_region in context.regions else "outside"
        )
        in_headline_container = headline and headline.container in (
            block.container,
            block.outer_container,
        )
        base_features = [
            f"tag={context.tag}",
            f"region={context.region}",
            f"size={min(length_bucket, 9)}",
            f"links={min(3 * block.link_length // len(block.text), 2) + bool(block.link_length)}",
            f"sentence={block.text[-1] in '.!?。'}",
            f"small_print={bool(_BOILERPLATE_PATTERN.search(short_text))}",
            f"prose={3 * non_link_lengths[block.container] // max_non_link_length}",
            f"section={section}",
            f"with_headline={in_headline_container}",
            f"sibling={previous is not None and previous.container == block.container}",
        ]
        features.append(
            [
                region_status,
                f"parent={context.parent}",
                f"{region_status}:{context.tag} in {context.region}",
            ]
            + [f"{region_status}:{feature}" for feature in base_features]
            + [f"ancestor={tag}" for tag in sorted(context.tags)]
            + [f"within={region}" for region in sorted(context.regions)]
        )
        previous = block
    return features


def _extract_blocks_with_features(html: str) -> list[tuple[str, list[str]]]:
    blocks = extract_leaf_blocks(html)
    return [
        (block.text, features)
        for block, features in zip(blocks, extract_block_features(blocks))
    ]
