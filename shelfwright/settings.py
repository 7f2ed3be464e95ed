"""Shop-specific job settings: URLs, CSS selectors and crawl limits."""

import json
import re
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class Selectors:
    """CSS selectors for page elements. The defaults match the shop's current markup."""

    product_anchor: str = "a.a-link-normal.s-no-outline"
    next_page: str = "a.s-pagination-next:not(.s-pagination-disabled)"
    title: str = "#productTitle"
    price_whole: str = ".a-price-whole"
    price_fraction: str = ".a-price-fraction"
    price_symbol: str = ".a-price-symbol"
    rating: str = "span.a-icon-alt"
    byline: str = "#bylineInfo"
    color: str = "span.selection, #inline-twister-expanded-dimension-text-color_name"
    detail_row: str = ".product-facts-detail"
    detail_label: str = ".a-col-left span.a-color-base"
    detail_value: str = ".a-col-right span.a-color-base"
    about_list: str = 'h3:contains("About this item") ~ ul'
    about_fallback_list: str = "#feature-bullets ul"
    about_bullet: str = "span.a-list-item"
    image: str = "#landingImage, #imgTag"
    # The button at the XPath /html/body/div/div[1]/div[3]/div/div/form/div/div/span/span/button.
    interstitial_button: str = (
        "html:root > body > div > div:nth-of-type(1) > div:nth-of-type(3) > div > div"
        " > form > div > div > span > span > button"
    )


@dataclass(frozen=True)
class Settings:
    """Settings for the catalog jobs, validated on creation so that invalid values fail before any work starts.

    origin: scheme and host against which links are resolved. It is part of every product id.
    base_search_url: search URL prefix that precedes a category's node id, unless a run overrides it.
    default_cap: maximum number of new products saved per run and category, unless a run overrides it.
    max_retries: maximum number of error page retries considered after the first capture.
    hard_markers, soft_markers: strings that identify an error page. A soft error is retried, then accepted.
    """

    origin: str = "https://shop.example.com"
    base_search_url: str = "https://shop.example.com/s?rh="
    default_cap: int = 20
    max_retries: int = 3
    hard_markers: tuple[str, ...] = ("error/500_503.png", "sorry! something went wrong")
    soft_markers: tuple[str, ...] = ("we're sorry",)
    selectors: Selectors = Selectors()

    def __post_init__(self) -> None:
        missing = [
            field.name for field in fields(self) if getattr(self, field.name) is None
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if not re.fullmatch(r"[a-z][a-z0-9+.-]*://[^/?#\s]+", self.origin):
            raise ValueError(
                f"origin must be a scheme and a host without a path, not {self.origin!r}"
            )
        if not isinstance(self.default_cap, int):
            raise ValueError(
                f"default_cap must be a whole number, not {self.default_cap!r}"
            )
        if not isinstance(self.max_retries, int) or self.max_retries < 0:
            raise ValueError(
                f"max_retries must be a whole number from 0, not {self.max_retries!r}"
            )
        for markers in (self.hard_markers, self.soft_markers):
            if isinstance(markers, str) or not all(markers):
                raise ValueError(
                    f"error markers must be a list of non-empty strings, not {markers!r}"
                )

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a JSON object, which must define `origin`, `base_search_url` and `default_cap`."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        required = {"origin": None, "base_search_url": None, "default_cap": None}
        try:
            values = {**required, **config}
            return cls(
                **{**values, "selectors": Selectors(**values.get("selectors", {}))}
            )
        except TypeError as error:
            raise ValueError(f"{path} does not hold valid settings: {error}") from error


DEFAULTS = Settings()
