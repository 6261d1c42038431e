"""Product records from stored catalogue pages.

Pages are parsed where they are stored: ``mapInPandas`` hands each task a batch of pages,
and a small ``html.parser`` handler walks every page once, emitting one record per
``article.product_pod`` card. Missing nodes give NULL fields instead of failing the page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.functions.columns import RATING_WORDS

# Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

CARD_SCHEMA = ("page_id long, position int, title string, rating int, price string, availability string")


class _Cards(HTMLParser):
    """Collects the fields of every product card of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[dict] = []
        self.stack: list[str] = []
        self.card: dict | None = None
        self.card_depth = 0
        self.capture: str | None = None
        self.capture_depth = 0
        self.buf: list[str] = []
        self.h3_depth = None
        self.seen_h3 = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "p" and self.card is not None and "p" in self.stack[self.card_depth:]:
            # A paragraph ends where the next one begins, with or without its end tag.
            self.handle_endtag("p")
        if tag not in VOID:
            self.stack.append(tag)
        if self.card is None:
            if tag == "article" and "product_pod" in classes:
                self.card = {"title": None, "rating": None, "price": None, "availability": None,
                             "_p_seen": False, "_price_seen": False, "_avail_seen": False, "_title_seen": False}
                self.card_depth = len(self.stack)
                self.seen_h3 = False
                self.h3_depth = None
            return
        card = self.card
        if tag == "h3" and not self.seen_h3:
            self.seen_h3 = True
            self.h3_depth = len(self.stack)
        elif tag == "a" and self.h3_depth is not None and not card["_title_seen"]:
            card["_title_seen"] = True
            card["title"] = a.get("title")
        if tag == "p":
            if not card["_p_seen"]:
                card["_p_seen"] = True
                card["rating"] = RATING_WORDS.get(classes[1], 0) if len(classes) >= 2 else 0
            if "price_color" in classes and not card["_price_seen"] and self.capture is None:
                card["_price_seen"] = True
                self._start("price")
            elif "instock" in classes and "availability" in classes and not card["_avail_seen"] and self.capture is None:
                card["_avail_seen"] = True
                self._start("availability")

    def _start(self, field):
        self.capture, self.capture_depth, self.buf = field, len(self.stack), []

    def _finish(self):
        if self.capture and self.card is not None:
            self.card[self.capture] = "".join(self.buf).strip()
        self.capture = None

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack) + 1
            if self.capture and depth == self.capture_depth:
                self._finish()
            if self.h3_depth is not None and depth == self.h3_depth:
                self.h3_depth = None
            if self.card is not None and depth == self.card_depth:
                self._close_card()
            if top == tag:
                break

    def _close_card(self):
        self._finish()
        self.cards.append({k: v for k, v in self.card.items() if not k.startswith("_")})
        self.card = None

    def handle_data(self, data):
        if self.capture:
            self.buf.append(data)

    def close(self):
        super().close()
        if self.card is not None:
            self._close_card()


def parse_cards(html: str | None) -> list[dict]:
    """Product cards of one page, in document order."""
    if not html:
        return []
    p = _Cards()
    p.feed(html)
    p.close()
    return p.cards


def _cards_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for page_id, html in zip(pages["page_id"], pages["html"]):
            for i, card in enumerate(parse_cards(html), start=1):
                rows.append({"page_id": int(page_id), "position": i, **card})
        out = pd.DataFrame(rows, columns=["page_id", "position", "title", "rating", "price", "availability"])
        out["rating"] = out["rating"].astype("Int32")
        yield out


def extract_records(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per product card: page id, position from 1, title, rating 0..5, price, availability."""
    src = pages.select(pages[id_col].cast("long").alias("page_id"), pages[html_col].alias("html"))
    return src.mapInPandas(_cards_of, CARD_SCHEMA)
