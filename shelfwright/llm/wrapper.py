"""Wrapper induction: merge a site's page trees into one template tree, with per-slot text statistics across pages."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import xxhash

from shelfwright.llm.page_tree import TextBlock, NodeLabel, Node, Page

# Text is constant if it appears in the same slot on at least this fraction of distinct pages.
_CONSTANT_TEXT_RATIO = 0.75
# Minimum number of matching pages to remove text inside the article, since two pages can match by chance.
_PAGES_TO_CUT = 4
# A container or list is a menu if its fraction of non-link text is below this threshold.
_MENU_PROSE = 0.3


@dataclass(eq=False, slots=True)
class Slot:
    """A template tree node, with the number of distinct pages it occurs on and the hashes of its texts."""

    label: NodeLabel
    children: list["Slot"] = field(default_factory=list)
    n_pages: int = 0
    texts: Counter[int] = field(default_factory=Counter)
    varying_prose: float = 0
    is_repeated: bool = False

    def is_constant(self, text_hash: int, scope: "Slot", at_least: int) -> bool:
        """Return whether this slot holds the text on most pages with the slot `scope`, and on `at_least` pages."""
        return self.texts[text_hash] >= max(
            at_least, _CONSTANT_TEXT_RATIO * scope.n_pages
        )


def simple_tree_matching(node: Node, slot: Slot) -> list[tuple[Node, Slot]]:
    """Return the maximum matching of two trees that preserves labels, parents and sibling order (Yang, 1991)."""
    if node.label != slot.label:
        return []
    row = [[]] * (len(slot.children) + 1)
    for child in node.children:
        prev_row, row = row, [[]]
        for index, candidate in enumerate(slot.children):
            pairs = max(prev_row[index + 1], row[index], key=len)
            if child.label == candidate.label:
                pairs = max(
                    pairs,
                    prev_row[index] + simple_tree_matching(child, candidate),
                    key=len,
                )
            row.append(pairs)
    return [(node, slot), *row[-1]]


class Wrapper:
    """An article extractor induced from a set of pages of one site.

    Constant text belongs to the template. Among slots with varying text, the container with the most prose per page
    holds the article. Varying prose in sibling containers is also included, unless an <article> or a headline bounds
    the article. Ads, rotating menus and comments vary too, so anything marked up as boilerplate is always excluded.
    """

    def __init__(self, pages: Iterable[Page] = ()):
        self._root = Slot(NodeLabel("body"))
        self._alignments: dict[tuple, list[Slot]] = {}
        self._seen: set[int] = set()
        self._prose: dict[tuple[Slot, Slot, int], float] = defaultdict(float)
        self._is_weighed = False
        # Node-to-slot mapping for the current page.
        self._slots: dict[Node, Slot] = {}
        for page in pages:
            self.learn(page)

    def learn(self, page: Page) -> None:
        """Update the template statistics with a page. Only its layout and text hashes are stored."""
        self._turn_to(page)
        blocks = _non_boilerplate_blocks(page)
        content_hash = _hash_text("\n".join(block.text for block in blocks))
        # Skip duplicate pages so that their content is not mistaken for template text.
        if content_hash in self._seen:
            return
        self._seen.add(content_hash)
        self._is_weighed = False
        for node, slot in self._slots.items():
            slot.n_pages += 1
            slot.is_repeated |= node.repeats > 1
        slot_hashes = [
            (self._slots[block.node], _hash_text(block.text)) for block in blocks
        ]
        for slot, text_hash in set(slot_hashes):
            slot.texts[text_hash] += 1
        for block, (slot, text_hash) in zip(blocks, slot_hashes):
            self._prose[
                self._slots[_find_container(block.node)], slot, text_hash
            ] += _prose(block)

    def main_text(self, page: Page) -> str:
        """Extract the article from one of the wrapper's pages, joining its blocks in page order with single spaces."""
        if not self._is_weighed:
            self._weigh()
        self._turn_to(page)
        blocks = _non_boilerplate_blocks(page)
        articles = [
            node
            for node in page.nodes
            if node.label.tag == "article"
            and not any(ancestor.hint for ancestor in node.lineage())
        ]
        if len(articles) == 1 and articles[0].repeats == 1:
            region, sibling_blocks = articles[0], set()
        elif blocks:
            region, is_complete = self._region(blocks)
            sibling_blocks = (
                set() if is_complete else self._varying_beside(region, blocks)
            )
        else:
            return ""
        region_nodes = {region}
        menus = _find_menus(blocks) if any(map(_may_be_menu, region.children)) else ()
        for node in page.nodes:
            if node.parent in region_nodes and node not in menus:
                region_nodes.add(node)
        return " ".join(
            block.text
            for block in blocks
            if block in sibling_blocks
            or (
                block.node in region_nodes
                and not self._is_constant(block, region, _PAGES_TO_CUT)
            )
        )

    def _turn_to(self, page: Page) -> None:
        node_indices = {node: index for index, node in enumerate(page.nodes)}
        layout_key = tuple(
            (node.label, node_indices.get(node.parent)) for node in page.nodes
        )
        if layout_key not in self._alignments:
            self._alignments[layout_key] = self._align(page)
        self._slots = dict(zip(page.nodes, self._alignments[layout_key]))

    def _weigh(self) -> None:
        for container, _, _ in self._prose:
            container.varying_prose = 0
        for (container, slot, text_hash), score in self._prose.items():
            if not slot.is_constant(text_hash, container, at_least=2):
                container.varying_prose += score
        self._is_weighed = True

    def _align(self, page: Page) -> list[Slot]:
        slots = dict(simple_tree_matching(page.root, self._root))
        for node in page.nodes:
            siblings, index = slots[node].children, 0
            for child in node.children:
                if child not in slots:
                    slots[child] = Slot(child.label)
                    siblings.insert(index, slots[child])
                index = siblings.index(slots[child], index) + 1
        return [slots[node] for node in page.nodes]

    def _is_constant(self, block: TextBlock, scope: Node, at_least: int) -> bool:
        return self._slots[block.node].is_constant(
            _hash_text(block.text), self._slots[scope], at_least
        )

    def _region(self, blocks: list[TextBlock]) -> tuple[Node, bool]:
        # Return the article's container, and whether an enclosing tag or a headline shows it holds the whole article.
        page_scores = defaultdict(float)
        for block in blocks:
            page_scores[_find_container(block.node)] += _prose(block)
        best = max(
            page_scores,
            key=lambda node: (
                self._slots[node].varying_prose / max(self._slots[node].n_pages, 1),
                page_scores[node],
            ),
        )
        for node in best.lineage():
            if node.label.tag == "article":
                return node, True
        if best.parent and _is_article_section(best):
            best = best.parent
        # The headline is often just outside the container of the paragraphs.
        headlines = [
            block.node
            for block in blocks
            if block.node.label.tag == "h1"
            and not self._is_constant(block, block.node, 2)
        ]
        enclosing_nodes = [
            node
            for node in best.lineage()[:2]
            if node.parent and any(node in headline.lineage() for headline in headlines)
        ]
        return (
            (enclosing_nodes[0], enclosing_nodes[0] is not best)
            if enclosing_nodes
            else (best, False)
        )

    def _varying_beside(self, region: Node, blocks: list[TextBlock]) -> set[TextBlock]:
        outside_blocks = [
            (block, lineage)
            for block in blocks
            if region not in (lineage := block.node.lineage())
        ]
        ancestors = {node for _, lineage in outside_blocks for node in lineage}
        # Skip containers that only wrap the region.
        parent = next((node for node in region.lineage() if node in ancestors), None)
        menus, sibling_blocks = _find_menus(blocks), set()
        for block, lineage in outside_blocks:
            if parent not in lineage:
                continue
            *descendants, sibling = lineage[: lineage.index(parent)] or [parent]
            is_menu = not menus.isdisjoint([*descendants, sibling]) or (
                _find_container(block.node) is parent and block.unlinked < _MENU_PROSE
            )
            # Repeated nested containers indicate a list of comments or teasers.
            is_thread = any(
                self._slots[node].is_repeated and not node.is_flow
                for node in descendants
            )
            # Detecting variation requires at least two pages.
            is_varying = self._slots[parent].n_pages > 1 and not self._is_constant(
                block, sibling, at_least=2
            )
            if is_varying and not is_menu and not is_thread:
                sibling_blocks.add(block)
        return sibling_blocks


def _hash_text(text: str) -> int:
    return xxhash.xxh3_128_intdigest(text.encode(errors="surrogatepass"))


def _non_boilerplate_blocks(page: Page) -> list[TextBlock]:
    boilerplate_nodes = set()
    for node in page.nodes:
        if node.hint or node.parent in boilerplate_nodes:
            boilerplate_nodes.add(node)
    return [block for block in page.blocks if block.node not in boilerplate_nodes]


def _is_article_section(container: Node) -> bool:
    n_similar = sum(
        sibling.label == container.label and not sibling.children
        for sibling in container.parent.children
    )
    is_div_paragraph = (
        container.label.tag == "div"
        and not container.children
        and n_similar > 2
        and container.depth > 1
    )
    return container.repeats > 1 or container.label.tag == "section" or is_div_paragraph


def _find_container(node: Node) -> Node:
    while node.is_flow:
        node = node.parent
    return node


def _prose(block: TextBlock) -> float:
    # Divide by the container's repeat count so that a long comment thread does not outscore the article.
    container = _find_container(block.node)
    return len(block.text) * block.unlinked / container.repeats


def _find_menus(blocks: list[TextBlock]) -> set[Node]:
    margin = defaultdict(float)
    for block in blocks:
        for node in block.node.lineage():
            margin[node] += len(block.text) * (block.unlinked - _MENU_PROSE)
    return {node for node in margin if margin[node] < 0 and _may_be_menu(node)}


def _may_be_menu(node: Node) -> bool:
    return node.label.tag == "ul" or not (node.is_flow or node.label.tag == "td")
