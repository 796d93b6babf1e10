"""Parse pages with the standard library's HTML parser as a reference for the Spark expressions."""

from html.parser import HTMLParser


class _EventCollector(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.events = []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append((tag, dict(reversed(attrs))))

    def handle_endtag(self, tag):
        self.events.append((f"/{tag}", {}))

    def handle_comment(self, data):
        self.events.append(("#comment", {}))

    def handle_data(self, data):
        if self.cdata_elem:
            return
        previous_text = (
            self.events.pop()[1]
            if self.events and self.events[-1][0] == "#text"
            else ""
        )
        self.events.append(("#text", previous_text + data))


def anchors(page: str) -> list[str]:
    return [
        attrs["href"] or ""
        for tag, attrs in _EventCollector(page).events
        if tag == "a" and "href" in attrs
    ]


def listing(page: str) -> tuple[list[str] | None, list[str] | None]:
    """Return the titles and links in the page's ``archive-container`` div, or (None, None) if it is missing."""
    titles = None
    links = None
    depth = 0
    in_title = False
    for tag, payload in _EventCollector(page).events:
        if titles is None:
            if (
                tag == "div"
                and "archive-container" in (payload.get("class") or "").split()
            ):
                titles, links, depth = [], [], 1
            continue
        depth += {"div": 1, "/div": -1}.get(tag, 0)
        if depth == 0:
            break
        if tag in ("h3", "/h3"):
            in_title = tag == "h3" and "class" not in payload
            titles += [""] * in_title
        elif tag == "#text" and in_title:
            titles[-1] += payload.strip()
        elif tag == "a" and "href" in payload and "class" not in payload:
            links.append(payload["href"] or "")
    return titles, links
