"""Extract links from HTML pages and resolve them to absolute URLs."""

import html
import html.entities
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_OPTIONAL_VALUE = rf"(?:\s*+=\s*+{_VALUE}|(?!\s*+=))"
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_OPTIONAL_VALUE}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF_NAME = r"href(?![^\s/>=])"
_HREF = _HREF_NAME + _OPTIONAL_VALUE

# Also match comments, scripts, all other tags and a tag truncated at the end of the page, so that
# their contents are not mistaken for links. Only links populate the capture group.
_TAGS = (
    r"!--(?:-?>|.*?(?:--!?>|\z))",
    r"script[\s/>].*?(?:</script|\z)",
    r"style[\s/>].*?(?:</style|\z)",
    rf"a[\s/](?:[\s/]++|(?!{_HREF_NAME}){_ATTRIBUTE})*+({_HREF}){_ATTRIBUTES}>",
    rf"[a-z][^\s/>]*+{_ATTRIBUTES}>",
    r"[a-z][^>]*+\z",
)
_MARKUP = f"(?is)<(?:{'|'.join(_TAGS)})"
_HREF_VALUE = r"""(?is)\Ahref\s*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

# RFC 3986 URL components: scheme, authority, path, query and fragment, each with its delimiter.
_URL_PARTS_PATTERN = (
    r"(?s)\A((?:[A-Za-z][A-Za-z0-9+.-]*:)?)((?://[^/?#]*)?)([^?#]*)((?:\?[^#]*)?)(.*)"
)


def extract_href_attributes(page: Column) -> Column:
    """Extract the raw ``href`` attribute of each ``a`` element, in document order."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 1), "")


def extract_attribute_value(attribute: Column) -> Column:
    """Strip the name and quotes from an attribute returned by ``extract_href_attributes``."""
    return F.regexp_replace(attribute, _HREF_VALUE, "$1$2$3")


def decode_entities(value: Column) -> Column:
    """Decode HTML entities such as ``&amp;``.

    Spark has no built-in for this, so values containing an ampersand go through a Python UDF.
    """

    def decode_match(match: re.Match) -> str:
        name = match[0][1:]
        # In an attribute, the "&copy" in "?a=1&copy=2" is not an entity.
        is_entity = name.startswith("#") or name in html.entities.html5
        return html.unescape(match[0]) if is_entity else match[0]

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        entity_pattern = re.compile(r"&#?[A-Za-z0-9]+[;=]?")
        dict_encoded = values.dictionary_encode()
        decoded = [
            entity_pattern.sub(decode_match, text)
            for text in dict_encoded.dictionary.to_pylist()
        ]
        return pa.array(decoded, pa.string()).take(dict_encoded.indices)

    return F.coalesce(decode(F.when(value.contains("&"), value)), value)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/(\.\.?)\z", "/$1/"), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.when(path.contains("/."), F.array_join(resolved_segments, "/")).otherwise(
        path
    )


def split_url(url: Column) -> Column:
    """Split a URL into a struct of its five components. Missing components are empty strings."""
    names = ("scheme", "authority", "path", "query", "fragment")
    return F.struct(
        *(
            F.regexp_extract(url, _URL_PARTS_PATTERN, group).alias(name)
            for group, name in enumerate(names, 1)
        )
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the URL ``base``. Both must be structs from ``split_url``."""
    has_scheme = link["scheme"] != ""
    has_host = has_scheme | (link["authority"] != "")
    is_same_page = ~has_host & (link["path"] == "")
    base_dir = F.when((base["authority"] != "") & (base["path"] == ""), "/").otherwise(
        F.regexp_extract(base["path"], r"(?s)\A(.*/)?", 0)
    )
    path = F.when(has_host | link["path"].startswith("/"), link["path"]).otherwise(
        F.concat(base_dir, link["path"])
    )
    return F.concat(
        F.when(has_scheme, link["scheme"]).otherwise(base["scheme"]),
        F.when(has_host, link["authority"]).otherwise(base["authority"]),
        F.when(is_same_page, base["path"]).otherwise(_remove_dot_segments(path)),
        F.when(is_same_page & (link["query"] == ""), base["query"]).otherwise(
            link["query"]
        ),
        link["fragment"],
    )
