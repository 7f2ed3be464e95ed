"""Vectorized element selection over an Arrow batch of HTML pages, which Spark has no built-in function for.

Parsing is lenient and inserts no implied elements. An end tag closes everything up to the nearest matching open
element and is ignored if there is none. Elements that are still open are closed at the end of the page.

No DOM tree is built. Every tag in the batch gets an index; an element is identified by the index of its start
tag, and its descendants are the indices up to its end. All operations work on arrays of these indices. Python
code only processes each distinct tag or text once, plus the few places where the markup is irregular.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwright.functions.selectors import SelectorStep

# Void elements never have content; the content of raw text elements is not parsed as markup.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("script", "style")

# An empty declaration is prepended to every page to act as its document node.
_DOCUMENT_MARKER = b"<!>"

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_COMMENT = r"!--(?:[^-]++|-(?!->))*+(?:-->)?"
_RAW_ELEMENT = rf"({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_TAG_BODY}(?<!/)>(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?"
_ANY_MARKUP = re.compile(
    rf"(?i)<(?:{_COMMENT}|{_RAW_ELEMENT}|/?[a-z]{_TAG_BODY}>?|[!?/][^>]*+>?)".encode()
)
_SIMPLE_TAG = r"""(?i)^<(?:/?[a-z](?:[^="']|="[^"]*"|='[^']*'|=\w+\s)*(?:=\w+)?|!(?:doctype.*)?)>$"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)

_PAIRING_PASSES = 6


class PageBatch:
    """A batch of parsed HTML pages. `documents` holds each page's document node, which contains all its elements."""

    def __init__(self, pages: list[bytes | None]):
        sources = [page or b"" for page in pages]
        source = _DOCUMENT_MARKER.join([b"", *sources, b""])
        page_starts = np.cumsum(
            [0, *(len(_DOCUMENT_MARKER) + len(page) for page in sources)]
        )
        starts, stops = _find_tags(source, page_starts)
        self._pieces = _split_tags_and_texts(source, starts, stops)
        tags = self._pieces[::2].dictionary_encode()
        self._spellings = tags.indices.to_numpy()
        self._attributes, self._spellings_with, self._nesting = _analyse_tags(
            tags.dictionary.to_pylist()
        )
        self._boundaries = np.searchsorted(starts, page_starts)
        self.documents = self._boundaries[:-1]

    def select(
        self, selector: list[SelectorStep], scopes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all matches in document order, and the range of matches inside each element of `scopes`."""
        alternatives = []
        for step in selector:
            alternatives.append(
                self._follow(None if step.link == "," else alternatives.pop(), step)
            )
        matches = reduce(np.union1d, alternatives)
        ends = self._boundaries[1:] if scopes is self.documents else self._ends[scopes]
        return (
            matches,
            np.searchsorted(matches, scopes, "right"),
            np.searchsorted(matches, ends, "right"),
        )

    def text(self, elements: np.ndarray, clean: Callable[[str], str]) -> pa.Array:
        """Concatenate each element's descendant text nodes, decoding and cleaning each node first."""
        offsets, preceding_tags = concatenated_ranges(elements, self._ends[elements])
        nodes = self._pieces.take(2 * preceding_tags + 1).dictionary_encode()
        texts = [
            clean(_unescape(node.decode(errors="replace")))
            for node in nodes.dictionary.to_pylist()
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, pa.array(texts, pa.string()).take(nodes.indices)
            ),
            "",
        )

    def attribute(self, elements: np.ndarray, name: str) -> list[str | None]:
        """Return the decoded attribute value for each element, or None where it is absent."""
        values = (
            self._attributes[dict_index].get(name)
            for dict_index in self._spellings[elements].tolist()
        )
        return [value and _unescape(value) for value in values]

    def _follow(self, previous: np.ndarray | None, step: SelectorStep) -> np.ndarray:
        matches = self._with_names(step.has, step.lacks)
        if step.nth:
            matches = self._nth_among_siblings(matches, int(step.nth))
        if step.root:
            matches = matches[np.isin(self._parents[matches], self.documents)]
        if previous is not None:
            matches = matches[self._is_linked(matches, previous, step.link)]
        if step.contains:
            matches = matches[
                np.asarray(pc.match_substring(self.text(matches, str), step.contains))
            ]
        return matches

    def _with_names(
        self, required: frozenset[str], excluded: frozenset[str]
    ) -> np.ndarray:
        dict_indices = set.intersection(
            *(self._spellings_with[name] for name in required)
        )
        is_match = np.zeros(len(self._attributes), bool)
        is_match[
            list(
                dict_indices.difference(
                    *(self._spellings_with[name] for name in excluded)
                )
            )
        ] = True
        return np.flatnonzero(is_match.take(self._spellings))

    def _nth_among_siblings(self, elements: np.ndarray, n: int) -> np.ndarray:
        by_parent = elements[np.argsort(self._parents[elements], kind="stable")]
        parents = self._parents[by_parent]
        sibling_index = np.arange(len(parents)) - np.searchsorted(parents, parents)
        return np.sort(by_parent[sibling_index == n - 1])

    def _is_linked(
        self, elements: np.ndarray, previous: np.ndarray, combinator: str
    ) -> np.ndarray:
        if combinator == ">":
            return np.isin(self._parents[elements], previous)
        if combinator == "~":
            first_match_by_parent = np.full(len(self._ends), len(self._ends))
            np.minimum.at(first_match_by_parent, self._parents[previous], previous)
            return first_match_by_parent[self._parents[elements]] < elements
        # An element is a descendant if any previous match starts before it and ends after it.
        running_max_end = np.maximum.accumulate(np.append(0, self._ends[previous]))
        return running_max_end[np.searchsorted(previous, elements)] > elements

    @cached_property
    def _ends(self) -> np.ndarray:
        return _find_element_ends(self._nesting[self._spellings], self._boundaries)

    @cached_property
    def _parents(self) -> np.ndarray:
        # A tag's parent is the nearest preceding element whose content is at the tag's depth.
        n_tags = len(self._ends)
        tags = np.arange(n_tags)
        is_opening = self._ends > tags
        inner_depth = np.cumsum(
            is_opening - np.bincount(self._ends[is_opening], minlength=n_tags)
        )
        by_depth = np.sort((inner_depth * n_tags + tags)[is_opening])
        return (
            by_depth[
                np.searchsorted(by_depth, (inner_depth - is_opening) * n_tags + tags)
                - 1
            ]
            % n_tags
        )


def concatenated_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the [start, stop) integer ranges and return them as list offsets and values."""
    offsets = np.append(0, np.cumsum(stops - starts))
    return offsets, np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], stops - starts
    )


def _find_tags(source: bytes, page_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each tag's start and stop byte offsets. A whole comment, script or style element counts as one tag."""
    data = np.frombuffer(source, np.uint8)
    brackets = np.flatnonzero((data == ord("<")) | (data == ord(">")))
    is_closing = data[brackets] == ord(">")
    open_indices = np.flatnonzero(~is_closing)
    # Fast path: assume each tag ends at the next bracket, then rescan the ones that look incomplete.
    starts = brackets[open_indices]
    stops = brackets[open_indices + 1] + is_closing[open_indices + 1]
    candidates = _split_tags_and_texts(source, starts, stops)[::2].dictionary_encode()
    is_raw = pc.match_substring_regex(
        candidates.dictionary, f"(?i)^<(?:{'|'.join(_RAW_TEXT_TAGS)})"
    )
    is_simple = pc.and_not(
        pc.match_substring_regex(candidates.dictionary, _SIMPLE_TAG), is_raw
    )
    to_rescan = np.flatnonzero(~np.asarray(is_simple).take(candidates.indices))
    page_stops = page_starts[np.searchsorted(page_starts, starts[to_rescan])]
    scan_offset = 0
    for tag, start, page_stop in zip(
        to_rescan.tolist(), starts[to_rescan].tolist(), page_stops.tolist()
    ):
        if start >= scan_offset:
            match = _ANY_MARKUP.match(source, start, page_stop)
            stops[tag] = scan_offset = match.end() if match else start
    is_tag = (stops > starts) & (
        starts >= np.maximum.accumulate(np.append(0, stops[:-1]))
    )
    return starts[is_tag], stops[is_tag]


def _split_tags_and_texts(
    source: bytes, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return a zero-copy view of the source that alternates between each tag and the text following it."""
    offsets = np.append(np.column_stack([starts, stops]), len(source))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(source)]
    return pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)


def _analyse_tags(
    distinct_tags: list[bytes],
) -> tuple[list[dict], dict[str, set[int]], np.ndarray]:
    """Parse distinct tags into attributes, an inverted index by name, #id and .class, and nesting codes.

    For the n-th tag name, the code is n for a start tag that stays open and -n for an end tag. Other tags get 0.
    """
    attributes = []
    inverted_index = defaultdict(set)
    nesting = []
    name_codes = {}
    for index, raw_tag in enumerate(distinct_tags):
        tag = _TAG.match(raw_tag.decode(errors="replace"))
        is_end, name, body = (tag[1], tag[2].lower(), tag[3]) if tag else ("", "", "")
        tag_attrs = {
            key.lower(): double or single or bare
            for key, double, single, bare in _ATTRIBUTE.findall(body)
        }
        attributes.append(tag_attrs)
        code = name_codes.setdefault(name, len(name_codes) + 1)
        if is_end:
            nesting.append(-code)
            continue
        is_self_closing = body.endswith("/") and _ATTRIBUTE.sub(" ", body).endswith("/")
        nesting.append(
            0
            if not tag
            or is_self_closing
            or name in _VOID_TAGS
            or name in _RAW_TEXT_TAGS
            else code
        )
        inverted_index[name].add(index)
        if "id" in tag_attrs:
            inverted_index["#" + _unescape(tag_attrs["id"])].add(index)
        for class_name in _unescape(tag_attrs.get("class", "")).split():
            inverted_index["." + class_name].add(index)
    return attributes, inverted_index, np.array(nesting)


def _find_element_ends(nesting: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return, for each tag, the index of the tag that ends its element, or its own index if it has no content."""
    ends = np.arange(len(nesting))
    ends[boundaries[:-1]] = boundaries[1:]
    is_unmatched = nesting != 0
    is_unmatched[boundaries] = True
    tags = np.flatnonzero(is_unmatched)
    # Resolve most elements by pairing start and end tags that have no unmatched tag between them.
    for _ in range(_PAIRING_PASSES):
        codes = nesting[tags]
        pairs = np.flatnonzero((codes[:-1] > 0) & (codes[:-1] == -codes[1:]))
        ends[tags[pairs]] = tags[pairs + 1]
        tags = np.delete(tags, np.append(pairs, pairs + 1))
    # Fall back to a stack for the rest. Only page boundaries have code 0 here, and they close all open elements.
    stack, open_counts = [], Counter()
    for tag, code in zip(tags.tolist(), nesting[tags].tolist()):
        if code > 0:
            stack.append((tag, code))
            open_counts[code] += 1
        elif code == 0 or open_counts[-code]:
            closed_code = None
            while stack and closed_code != -code:
                start, closed_code = stack.pop()
                open_counts[closed_code] -= 1
                ends[start] = tag
    return ends


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
