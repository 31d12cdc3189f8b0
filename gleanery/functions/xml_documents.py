"""Extract elements from XML that may be malformed.

Spark's ``from_xml`` parses a document completely or not at all and ignores namespaces, but a truncated sitemap must
still yield its entries. This helper runs on Arrow batches and only locates elements; Spark filters and casts them.
"""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.functions.slices import parse_in_slices

_ELEMENT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "namespace": pa.string(),
        "depth": pa.int32(),
        "parent": pa.string(),
        "first": pa.bool_(),
    }
)
_DOCUMENT_TYPE = pa.struct({"fault": pa.string(), "elements": pa.list_(_ELEMENT_TYPE)})


def extract_xml_elements(xml: Column | str, name: str) -> Column:
    """Extract the elements with the local name ``name`` that are closed before a document's first parse error.

    Returns a struct of ``fault`` (the parse error, null for a well-formed document) and ``elements``. Each element has
    its ``text``, ``namespace`` and ``depth`` (1 for the root), its ``parent`` as ``<namespace> <name>``, and ``first``,
    which is true if no earlier sibling has the same name and namespace.
    """

    def parse_documents(documents: pa.Array) -> pa.Array:
        return pa.array(
            (_parse_document(document.as_py() or "", name) for document in documents),
            _DOCUMENT_TYPE,
        )

    def select_xml(batch: pa.Array) -> pa.Array:
        return parse_in_slices(parse_documents, batch)

    return F.arrow_udf(select_xml, from_arrow_type(_DOCUMENT_TYPE))(xml)


def _parse_document(document: str, name: str) -> tuple[str | None, list[tuple]]:
    elements = []
    text_chunks = []
    open_tags = [("", 0, set())]

    def handle_end_element(tag: str) -> None:
        text_start = open_tags.pop()[1]
        namespace, _, local_name = tag.rpartition(" ")
        if local_name == name:
            parent, _, siblings = open_tags[-1]
            elements.append(
                (
                    "".join(text_chunks[text_start:]),
                    namespace,
                    len(open_tags),
                    parent,
                    tag not in siblings,
                )
            )
            siblings.add(tag)

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler = lambda tag, _: open_tags.append(
        (tag, len(text_chunks), set())
    )
    parser.CharacterDataHandler = text_chunks.append
    parser.EndElementHandler = handle_end_element
    try:
        parser.Parse(document, True)
    except expat.ExpatError as error:
        return str(error), elements
    return None, elements
