"""Parser for the supported subset of CSS selectors."""

import re
from typing import NamedTuple

_SELECTOR_TOKEN = re.compile(
    r"""(?P<has>[#.]?[\w-]+)|:not\((?P<lacks>[#.]?[\w-]+)\)|:contains\("(?P<contains>[^"]*)"\)"""
    r"""|:nth-of-type\((?P<nth>[1-9]\d*)\)|(?P<root>:root)|\s*(?P<link>[>~,\s])\s*|(?P<unknown>.)"""
)


class SelectorStep(NamedTuple):
    """A compound selector. `link` is its combinator with the previous step, or "," at the start of an alternative."""

    link: str
    has: frozenset[str] = frozenset()
    lacks: frozenset[str] = frozenset()
    contains: str = ""
    nth: str = ""
    root: str = ""


def parse_selector(selector: str) -> list[SelectorStep]:
    """Parse a selector into steps, raising ValueError for unsupported syntax.

    Supports tag, #id, .class, :not(...) of one of these, :contains("text"), :root, tag:nth-of-type(n),
    the descendant, child and subsequent-sibling combinators, and comma-separated selector lists.
    """
    steps = [SelectorStep(",")]
    for token in _SELECTOR_TOKEN.finditer(selector.strip()):
        kind = token.lastgroup
        value = token[token.lastgroup]
        if kind == "unknown":
            raise ValueError(f"unsupported selector {selector!r}: unexpected {value!r}")
        if kind == "link":
            steps.append(SelectorStep(value))
            continue
        if kind in ("has", "lacks"):
            value = getattr(steps[-1], kind) | {
                value if value[0] in "#." else value.lower()
            }
        steps[-1] = steps[-1]._replace(**{kind: value})
    if not all(step.has for step in steps):
        raise ValueError(
            f"unsupported selector {selector!r}: every part needs a tag, an id or a class"
        )
    if any(
        step.nth and (step.lacks or any(name[0] in "#." for name in step.has))
        for step in steps
    ):
        raise ValueError(
            f"unsupported selector {selector!r}: :nth-of-type goes with a bare tag only"
        )
    return steps
