"""HTML link extraction using non-backtracking regular expressions."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    try_element_at,
    when,
)

from quarterbook.functions.text import ColumnOrName

_ATTRIBUTE_NAME_PATTERN = r"[^\s/>][^\s/>=]*+"
_ATTRIBUTE_VALUE_PATTERN = r"""(?>"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = (
    rf"{_ATTRIBUTE_NAME_PATTERN}(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
)
_TAG_BODY_PATTERN = rf"(?:[\s/]++|{_ATTRIBUTE_PATTERN})*+"
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"

# Also consume comments, script/style blocks and other tags, so their contents are not mistaken for anchors.
_MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    rf"|<(script|style){_TAG_NAME_END_PATTERN}{_TAG_BODY_PATTERN}>.*?(?:</\1{_TAG_NAME_END_PATTERN}|\z)"
    rf"|<a{_TAG_NAME_END_PATTERN}(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE_PATTERN})*+({_ATTRIBUTE_PATTERN}){_TAG_BODY_PATTERN}>"
    rf"|<[a-z][^\s/>]*+{_TAG_BODY_PATTERN}(?:>|\z)"
)
_HREF_ATTRIBUTE_GROUP = 2
_VALUE_CAPTURE_PATTERN = r"""(?s)=\s*+(["']?+)(.*)\1\z"""

_ENTITY_OR_TEXT_PATTERN = r"&#[0-9]+;?|&#[xX]\p{XDigit}+;?|&\p{Alnum}*[;=]?|[^&]+"
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": text for name, text in html5.items()}, separators=(",", ":")
)
# HTML decodes numeric entities 128-159 as Windows-1252, where that encoding defines a character.
_CP1252_CHARACTERS = bytes(range(128, 160)).decode("cp1252", "ignore")
_CP1252_CODES = _CP1252_CHARACTERS.encode("cp1252").decode("latin-1")


def anchor_links(html: ColumnOrName) -> Column:
    """Extract the ``href`` values of all anchors as an array, in document order. Return null for null input."""
    matches = regexp_extract_all(html, lit(_MARKUP_PATTERN), _HREF_ATTRIBUTE_GROUP)
    href_values = transform(
        array_remove(matches, ""),
        lambda href: regexp_extract(href, _VALUE_CAPTURE_PATTERN, 2),
    )
    return transform(href_values, _unescape_html)


def _unescape_html(value: Column) -> Column:
    """Decode HTML entities such as ``&amp;`` and ``&#47;`` in an attribute value."""
    named_entities = from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>")
    decoded_tokens = transform(
        regexp_extract_all(value, lit(_ENTITY_OR_TEXT_PATTERN), 0),
        lambda token: when(~token.startswith("&"), token)
        .when(token == "&amp;", "&")
        .when(token.startswith("&#"), _decode_numeric_entity(token))
        .otherwise(coalesce(try_element_at(named_entities, token), token)),
    )
    return when(value.contains("&"), array_join(decoded_tokens, "")).otherwise(value)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity such as ``&#47;`` or ``&#x2F;``. Invalid code points become the replacement character."""
    digits = regexp_extract(entity, r"\A&#[xX]?0*+(\p{XDigit}{1,7});?\z", 1)
    code_point = (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = translate(
        format_string("%c", code_point), _CP1252_CODES, _CP1252_CHARACTERS
    )
    return when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
