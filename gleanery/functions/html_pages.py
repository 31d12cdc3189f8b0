"""Extract raw strings from HTML, the only extraction step that Spark's built-in functions cannot handle.

Real pages are not valid XML, so ``xpath`` fails on them. This UDF processes whole Arrow batches and only locates
elements; all trimming, casting and filtering is left to Spark expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.functions.slices import parse_in_slices

# One markup token: a comment, a whole script or style block, a tag, or a declaration. End of input closes any token.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|script[\s/>].*?(?:</script(?:[\s/][^>]*)?>|\z)"
    r"|style[\s/>].*?(?:</style(?:[\s/][^>]*)?>|\z)"
    r"""|/?[a-z](?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>])*>?"""
    r"|[!?/][^>]*>?)"
)
_ATTRIBUTE_VALUE_PATTERN = r"""(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?+"""
# This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"

# Elements that cannot have children, plus the empty name assigned to non-tag markup.
_LEAF_TAGS = {
    *"area base br col embed hr img input link meta param script source style track wbr".split(),
    "",
}
# Table tags whose end tag is optional: opening one closes everything inside the nearest of these containers.
_PARENT_TAGS = {
    "td": ("tr", "table"),
    "th": ("tr", "table"),
    "tr": ("thead", "tbody", "tfoot", "table"),
}


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag name, and optionally by one CSS class and one exact attribute value."""

    tag: str
    css_class: str | None = None
    attribute: tuple[str, str] | None = None


def select_elements(
    html: Column | str,
    path: Sequence[Selector],
    attribute: str = "id",
    **parts: Selector,
) -> Column:
    """Select the elements that match the last selector in ``path`` and are descendants of the preceding ones.

    Elements are returned in document order. Each has the decoded value of ``attribute`` and, for every entry in
    ``parts``, a list of its matching descendants, each represented as a list of its text nodes.
    """
    fields = {"attribute": pa.string()} | dict.fromkeys(
        parts, pa.list_(pa.list_(pa.string()))
    )

    def select_slice(batch: pa.Array) -> pa.Array:
        pages = _HtmlBatch(batch)
        ends = pages.element_ends() if parts or len(path) > 1 else None
        matches = pages.matching(path[0])
        for selector in path[1:]:
            candidates = pages.matching(selector)
            running_max_end = np.maximum.accumulate(np.append(0, ends[matches]))
            matches = candidates[
                candidates < running_max_end[np.searchsorted(matches, candidates)]
            ]
        columns = [pages.attribute(matches, attribute)]
        for candidates in map(pages.matching, parts.values()):
            columns.append(
                _group_by_ranges(
                    pages.texts(candidates, ends[candidates]),
                    candidates,
                    matches + 1,
                    ends[matches],
                )
            )
        elements = pa.StructArray.from_arrays(columns, list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(matches, pages.starts), elements
        )

    def select_html(batch: pa.Array) -> pa.Array:
        return parse_in_slices(select_slice, batch)

    return F.arrow_udf(select_html, from_arrow_type(pa.list_(pa.struct(fields))))(html)


class _HtmlBatch:
    """A batch of pages as one sequence of markup tokens. Elements are identified by their start tag's position."""

    def __init__(self, html: pa.Array):
        delimited = pc.replace_substring_regex(
            html.fill_null("").cast(pa.large_binary()),
            _MARKUP_PATTERN,
            _SPLIT_MARKER + rb"\0" + _SPLIT_MARKER,
        )
        tokens = pc.split_pattern(delimited, _SPLIT_MARKER)
        # Within a page, text and markup alternate, with text at both ends.
        markup_counts = np.diff(tokens.offsets) // 2
        self.starts = np.append(0, np.cumsum(markup_counts))
        self._pieces = tokens.values
        self._markup_at = (
            2 * np.arange(self.starts[-1])
            + 1
            + np.repeat(np.arange(len(html)), markup_counts)
        )
        encoded = (
            self._pieces.take(self._markup_at).cast(pa.string()).dictionary_encode()
        )
        self._tags = encoded.dictionary
        self._tag_at = encoded.indices.to_numpy()
        names = pc.struct_field(
            pc.extract_regex(self._tags, r"^<(?P<name>/?[a-zA-Z][^\s/>]*)"), "name"
        )
        self._names = pc.if_else(
            pc.ends_with(self._tags, ">"), pc.ascii_lower(names), ""
        ).fill_null("")

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the decoded text nodes in each range of positions."""
        text_indices = _group_by_ranges(
            pa.array(self._markup_at + 1), np.arange(self.starts[-1]), starts, ends
        )
        return pa.ListArray.from_arrays(
            text_indices.offsets,
            _unescape_html(self._pieces.take(text_indices.values).cast(pa.string())),
        )

    def matching(self, selector: Selector) -> np.ndarray:
        """Return the positions of the matching elements. Each distinct tag is checked only once."""
        tag_ids = np.flatnonzero(pc.equal(self._names, selector.tag))
        if selector.css_class:
            class_pattern = rf"(^|\s){re.escape(selector.css_class)}(\s|$)"
            tag_ids = tag_ids[
                pc.indices_nonzero(
                    pc.match_substring_regex(
                        self._values(tag_ids, "class"), class_pattern
                    )
                )
            ]
        if selector.attribute:
            name, value = selector.attribute
            tag_ids = tag_ids[
                pc.indices_nonzero(pc.equal(self._values(tag_ids, name), value))
            ]
        return np.flatnonzero(np.isin(self._tag_at, tag_ids, kind="table"))

    def attribute(self, positions: np.ndarray, name: str) -> pa.Array:
        tag_ids, inverse_indices = np.unique(
            self._tag_at[positions], return_inverse=True
        )
        return self._values(tag_ids, name).take(inverse_indices)

    def _values(self, tag_ids: np.ndarray, name: str) -> pa.Array:
        pattern = rf"(?ai)<[^\s/>]++(?:[\s/=]*+[^\s/>=]++{_ATTRIBUTE_VALUE_PATTERN})*?[\s/=]*+{re.escape(name)}(?![^\s/>=]){_ATTRIBUTE_VALUE_PATTERN}"
        matches = map(re.compile(pattern).match, self._tags.take(tag_ids).to_pylist())
        return _unescape_html(
            pa.array(
                [match and (match[4] or match[5] or match[6]) for match in matches],
                pa.string(),
            )
        )

    def element_ends(self) -> np.ndarray:
        """Return each element's end position: its own end tag, an ancestor's end tag, or the end of its page."""
        encoded = self._names.dictionary_encode()
        tag_types = [
            (name.startswith("/"), name.lstrip("/"))
            for name in encoded.dictionary.to_pylist()
        ]
        type_ids = encoded.indices.to_numpy()[self._tag_at]
        is_container = np.array(
            [name not in _LEAF_TAGS for _, name in tag_types], dtype=bool
        )[type_ids]
        ends = np.where(
            is_container, np.repeat(self.starts[1:], np.diff(self.starts)), 0
        ).tolist()
        page_end = 0
        for position, type_id in zip(
            np.flatnonzero(is_container).tolist(), type_ids[is_container].tolist()
        ):
            if position >= page_end:
                # Track the open elements, and index their depths by tag name to avoid scanning the stack.
                stack, depths, page_end = [], defaultdict(list), ends[position]
            is_end_tag, name = tag_types[type_id]
            target_depth = len(stack)
            name_depths = depths[name]
            if is_end_tag and name_depths:
                target_depth = name_depths[-1]
            elif not is_end_tag and name in _PARENT_TAGS:
                target_depth = max(
                    (
                        depths[parent][-1] + 1
                        for parent in _PARENT_TAGS[name]
                        if depths[parent]
                    ),
                    default=target_depth,
                )
            while len(stack) > target_depth:
                start, popped_name_depths = stack.pop()
                popped_name_depths.pop()
                ends[start] = position
            if not is_end_tag:
                name_depths.append(target_depth)
                stack.append((position, name_depths))
        return np.array(ends, dtype=int)


def _group_by_ranges(
    items: pa.Array, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Return, for each range, the items positioned within it. ``positions`` must be sorted in ascending order."""
    first_indices = np.searchsorted(positions, starts)
    counts = np.maximum(np.searchsorted(positions, ends) - first_indices, 0)
    offsets = np.append(0, np.cumsum(counts))
    item_indices = np.arange(offsets[-1]) + np.repeat(
        first_indices - offsets[:-1], counts
    )
    return pa.ListArray.from_arrays(offsets, items.take(item_indices))


def _unescape_html(texts: pa.Array) -> pa.Array:
    """Decode HTML character references."""
    has_ampersand = pc.match_substring(texts, "&").fill_null(False)
    distinct = texts.filter(has_ampersand).dictionary_encode()
    unescaped = pa.array(map(unescape, distinct.dictionary.to_pylist()), pa.string())
    return pc.replace_with_mask(texts, has_ampersand, unescaped.take(distinct.indices))
