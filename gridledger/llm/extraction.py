"""Main content extraction from web pages using text-to-tag ratios.

Articles have a high text-to-tag ratio; menus and teasers have a low one (Weninger, Hsu and Han,
"CETR: Content Extraction via Tag Ratios", 2010). Each line's ratio is smoothed with a Gaussian
kernel, and the lines are clustered into high and low density. Link text and boilerplate that the
page marks as a menu, advert or comment count as zero text. The dense lines are then used to select
whole regions, which preserves an article's short headings and closing lines: the region with the
most dense text is kept, along with its siblings of the same style.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.markup import HEADING_TAGS, PROSE_TAGS, Container, Line, parse_lines
from gridledger.llm.tasks import read_table, map_text_column

# Minimum number of consecutive link-only lines that count as a menu.
MENU_LINES = 3

# Score multiplier for the region that starts at the page's main heading.
TITLE_WEIGHT = 8


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _is_article(region: Container | None) -> bool:
    return region is not None and region.style[0] == "article"


def _get_region(line: Line) -> Container:
    return (
        line.scope.article if _is_article(line.scope.article) else line.scope.container
    )


def _select_content_lines(
    lines: list[Line], region_indices: list[int], dense_indices: list[int]
) -> list[int]:
    """Return the indices of a region's content lines, given those of its own and its dense lines.

    Content includes prose, anything nested in between, and bare text that is not mostly links.
    """
    if _is_article(_get_region(lines[region_indices[0]])):
        return region_indices
    prose_indices = [i for i in region_indices if lines[i].scope.block in PROSE_TAGS]
    if 2 * _count_plain_chars(lines, prose_indices) < _count_plain_chars(
        lines, dense_indices
    ):
        prose_indices += dense_indices
    return [
        i
        for i in range(min(prose_indices), max(prose_indices) + 1)
        if lines[i].scope.block in PROSE_TAGS
        or 2 * lines[i].plain_chars > len(lines[i].text)
    ]


def _count_plain_chars(lines: list[Line], indices: list[int]) -> int:
    return sum(lines[i].plain_chars for i in indices)


def _is_link(line: Line) -> bool:
    return not line.plain_chars and line.scope.block not in HEADING_TAGS


def _remove_menus(lines: list[Line]) -> list[Line]:
    content_lines = []
    for is_link_run, run in groupby(lines, _is_link):
        run = list(run)
        if not is_link_run or len(run) < MENU_LINES:
            content_lines += run
    return content_lines


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main article text from an HTML page."""

    sigma: float = 1.0
    """Standard deviation of the Gaussian smoothing kernel, in lines."""
    min_region_share: float = 0.25
    """Minimum text length, relative to the best region, to keep a sibling with a generic style."""

    def of(self, html: Column | str = "html") -> Column:
        """Return a column with the main text of a full page of any size, one block per line.

        Character references are decoded and whitespace is collapsed to single spaces. A null or
        empty page, or one without an article, yields an empty string. Malformed HTML is parsed on
        a best-effort basis. The result depends only on the page, so duplicates get the same text.
        """
        return map_text_column(self._extract_all, "string", html)

    def extract(self, html: str | None) -> str:
        """Extract the main text of a single page."""
        lines = parse_lines(html or "")
        return "\n".join(line.text for line in _remove_menus(self._content(lines)))

    def _extract_all(self, pages: pa.Array) -> list[str]:
        return list(map(self.extract, pages.to_pylist()))

    @cached_property
    def _kernel(self) -> np.ndarray:
        radius = int(np.ceil(3 * self.sigma))
        weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / self.sigma) ** 2)
        return weights / weights.sum()

    def _dense(self, lines: list[Line]) -> list[int]:
        """Return the indices of dense lines. Log scaling stops outliers skewing the threshold."""
        ratios = np.log1p(
            [
                0 if line.scope.furniture else line.plain_chars / max(line.tags, 1)
                for line in lines
            ]
        )
        if not ratios.any():
            return []
        smoothed = np.convolve(ratios, self._kernel)[len(self._kernel) // 2 :][
            : len(lines)
        ]
        threshold = cluster_threshold(smoothed[ratios > 0])
        return np.flatnonzero((smoothed >= threshold) & (ratios > 0)).tolist()

    def _content(self, lines: list[Line]) -> list[Line]:
        dense_indices = self._dense(lines)
        dense_indices = [
            i for i in dense_indices if lines[i].scope.article
        ] or dense_indices
        if not dense_indices:
            return []
        candidates = [i for i, line in enumerate(lines) if not line.scope.furniture]
        lines_by_region = defaultdict(list)
        dense_by_region = defaultdict(list)
        for by_region, indices in (
            (lines_by_region, candidates),
            (dense_by_region, dense_indices),
        ):
            for i in indices:
                by_region[_get_region(lines[i])].append(i)

        # Use the last h1: if the site name is also an h1, it precedes the article title.
        title_index = max(
            (n for n in candidates if lines[n].scope.block == "h1"), default=len(lines)
        )
        title_region = next(
            (_get_region(lines[i]) for i in dense_indices if i > title_index), None
        )
        char_counts = {
            region: _count_plain_chars(lines, indices)
            for region, indices in dense_by_region.items()
        }
        best = max(
            char_counts,
            key=lambda r: char_counts[r] * (TITLE_WEIGHT if r is title_region else 1),
        )
        tag, name = best.style
        has_specific_style = tag == "section" or (name and tag != "article")
        min_chars = (
            0 if has_specific_style else self.min_region_share * char_counts[best]
        )

        selected = {title_index} if best is title_region else set()
        for region, n_chars in char_counts.items():
            if (region.parent, region.style) == (
                best.parent,
                best.style,
            ) and n_chars >= min_chars:
                selected.update(
                    _select_content_lines(
                        lines, lines_by_region[region], dense_by_region[region]
                    )
                )
        return [lines[i] for i in candidates if i in selected]


def extract_pages(
    pages: DataFrame, extractor: MainTextExtractor = MainTextExtractor()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row.

    Rows with a null id are kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = pages.select("page_id", "url", extractor.of("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page, removing markup and boilerplate."""
    return extract_pages(read_table(spark, data_dir, "pages"))
