"""A minimal DOM tree built on the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def find(self, tag, css_class=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                classes = (child.attributes.get("class") or "").split()
                if child.tag == tag and css_class in (None, *classes):
                    matches.append(child)
                matches += child.find(tag, css_class)
        return matches

    def pieces(self):
        if self.tag in ("script", "style"):
            return []
        return [
            text
            for child in self.children
            for text in ([child] if isinstance(child, str) else child.pieces())
        ]

    def text(self):
        return "".join(self.pieces())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attributes):
        element = Element(tag, dict(reversed(attributes)))
        self.open[-1].children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_comment(self, _):
        self.open[-1].children.append(Element("comment"))

    def handle_data(self, text):
        siblings = self.open[-1].children
        siblings.append(
            siblings.pop() + text
            if siblings and isinstance(siblings[-1], str)
            else text
        )


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
