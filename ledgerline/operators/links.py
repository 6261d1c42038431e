"""Links inside the list items of stored web pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose end tag also ends what is still open inside them. Inline elements are left out:
# a stray </b> or </p> never ends a list item.
CONTAINERS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset",
              "figure", "footer", "header", "main", "menu", "nav", "ol", "section", "table", "td", "th", "tr", "ul"}
LISTS = {"menu", "ol", "ul"}
CELLS = {"td", "th"}
# Elements that no end tag of an element around them reaches through.
WALLS = {"table", "td", "th"}


class ListLinks(HTMLParser):
    """Collects ``(url, text)`` of every link within a list item, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, list[str]]] = []
        self.open: list[str] = []
        self.text: list[str] | None = None
        self.hidden = False

    def _end(self, tags: set[str], walls: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``walls`` lies in between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in tags:
                del self.open[at:]
                return
            if self.open[at] in walls:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.text = None
            address = [value for name, value in attrs if name == "href"]
            if address and "li" in self.open:
                self.text = []
                self.links.append(((address[0] or "").strip(), self.text))
        elif tag == "li":
            self._end({"li"}, LISTS | WALLS)
            self.open.append(tag)
        elif tag in CONTAINERS:
            if tag in CELLS:
                self._end(CELLS, {"table"})
            elif tag == "tr":
                self._end({"tr"}, {"table"})
            self.open.append(tag)
        self.hidden = tag in ("script", "style")

    def handle_startendtag(self, tag, attrs):
        # A slash before the bracket means nothing in HTML: the element stays open.
        self.handle_starttag(tag, attrs)
        if self.hidden:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        self.hidden = False
        if tag == "a":
            self.text = None
        elif tag == "li":
            self._end({"li"}, LISTS | WALLS)
        elif tag in CONTAINERS:
            self._end({tag}, {"table"} if tag in CELLS or tag == "tr" else WALLS - {tag})

    def handle_data(self, data):
        if self.text is not None and not self.hidden:
            self.text.append(data)


def list_links(html: str | None) -> list[tuple[str, str]]:
    """Address and text of each link in a list item of one page."""
    page = ListLinks()
    page.feed(html or "")
    page.close()
    return [(url, "".join(text).strip()) for url, text in page.links]


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link with an address inside a list item of ``pages`` (``page_id``, ``html``).

    ``position`` numbers a page's links from 1; ``url`` is the address as written, without white
    space around it, and ``anchor_text`` the text inside the link. Pages without HTML give no rows.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("position", pa.int32()), ("url", pa.string()), ("anchor_text", pa.string())])
        for batch in batches:
            rows = [{"page_id": page.as_py(), "position": at, "url": url, "anchor_text": text}
                    for page, html in zip(batch.column("page_id"), batch.column("html"))
                    for at, (url, text) in enumerate(list_links(html.as_py()), start=1)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return pages.select(pages["page_id"].cast("long"), "html").mapInArrow(
        extract, "page_id long, position int, url string, anchor_text string")
