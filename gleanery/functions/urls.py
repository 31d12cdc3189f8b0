"""URL expressions for resolving relative links and building canonical listing and product URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once
from gleanery.functions.text import extract_first_group

_SCHEME_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = f"{_SCHEME_PATTERN}//[^/?#]*"


def build_entity_url(template: str, entity_id: Column | str) -> Column:
    """Build a URL by substituting ``entity_id`` for ``{id}`` in the template."""
    return F.replace(F.lit(template), F.lit("{id}"), entity_id)


def extract_path_id(url: Column | str, section: str) -> Column:
    """Extract the digits of the first ``/<section>/<digits>/`` as a string; return null if there is no match."""
    return extract_first_group(url, f"/{section}/([0-9]+)/")


def canonical_url(url: Column | str, section: str) -> Column:
    """Truncate the URL after its first ``/<section>/<digits>/``; return null if there is no match."""
    return extract_first_group(url, f"(?s)^(.*?/{section}/[0-9]+/)")


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL, as a browser would."""
    scheme = F.regexp_extract(base_url, _SCHEME_PATTERN, 0)
    origin = F.regexp_extract(base_url, _ORIGIN_PATTERN, 0)

    def strip_base_scheme(link: Column) -> Column:
        has_base_scheme = ~link.startswith("/") & F.lower(link).startswith(
            F.lower(scheme)
        )
        remainder = F.regexp_replace(
            F.substr(link, F.length(scheme) + 1), _SCHEME_PATTERN, "./$0"
        )
        return F.when(has_base_scheme & (scheme != ""), remainder).otherwise(link)

    def to_absolute(link: Column) -> Column:
        return (
            F.when(
                link.startswith("//"),
                F.concat(scheme, F.regexp_replace(link, "^/+", "//")),
            )
            .when(link.startswith("/"), F.concat(origin, link))
            .when(
                link.rlike(_SCHEME_PATTERN),
                F.regexp_replace(link, "(?i)^(https?:)/*", "$1//"),
            )
            .when(
                link.startswith("?"),
                F.concat(F.regexp_extract(base_url, "^[^?#]*", 0), link),
            )
            .when(
                link.rlike("^(#|$)"),
                F.concat(F.substring_index(base_url, "#", 1), link),
            )
            .otherwise(
                F.concat(
                    origin,
                    F.regexp_extract(base_url, f"{_ORIGIN_PATTERN}+([^?#]*)/", 1),
                    F.lit("/"),
                    link,
                )
            )
        )

    cleaned_href = F.translate(
        F.regexp_replace(href, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""), "\\\t\n\r", "/"
    )
    link = F.when(href.rlike(r"^[!-\[\]-~]*+\z"), href).otherwise(cleaned_href)
    return bind_once(
        bind_once(bind_once(link, strip_base_scheme), to_absolute), _normalise_url
    )


def _normalise_url(url: Column) -> Column:
    """Lowercase the scheme and host, drop the default port, and resolve ``.`` and ``..``, even if encoded as ``%2e``."""
    url_pattern = f"(?s)({_ORIGIN_PATTERN})([^?#]*)(.*)"
    origin = F.regexp_replace(
        F.lower(F.regexp_extract(url, url_pattern, 1)),
        "^(https://.*):443$|^(http://.*):80$",
        "$1$2",
    )
    path = _remove_dot_segments(F.regexp_extract(url, url_pattern, 2))
    is_normalised = (
        url.rlike("^https?://[a-z0-9.-]+/") & ~url.contains("/.") & ~url.contains("/%2")
    )
    return F.when(is_normalised | ~url.rlike(_ORIGIN_PATTERN), url).otherwise(
        F.concat(origin, path, F.regexp_extract(url, url_pattern, 3))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    for dots in (".", ".."):
        path = F.regexp_replace(
            path, rf"/(?:\.|%2[eE]){{{len(dots)}}}(?![^/])", f"/{dots}"
        )
    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
