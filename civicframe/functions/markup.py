"""Parse HTML tags, entities and anchors with native Spark expressions.

The patterns use possessive quantifiers, so matching takes linear time and needs no backtracking stack, even for long
or malformed markup. They omit the opening ``<`` and expect the flags ``(?is)``.
"""

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from civicframe.functions.arrays import let

NAME_END = r"(?![^\s/>])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
ATTRIBUTES = rf"(?:{ATTRIBUTE})*+[\s/]*+"

_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT = rf"script{NAME_END}.*?(?:</script{NAME_END}[^>]*+>?|\z)"
_DECLARATION = r"[!?][^>]*+>?"
_TAG = rf"/?[a-z][^\s/>]*+{ATTRIBUTES}>?"
# Matches any non-text markup, even if it is truncated at the end of the document.
ANY_MARKUP = f"{_COMMENT}|{_SCRIPT}|{_DECLARATION}|{_TAG}"

_ANCHOR_OR_MARKUP = rf"<(?is)(?:(a{NAME_END}{ATTRIBUTES}>)|{ANY_MARKUP})"
_HREF_NAME = r"[\s/]*+href(?![^\s/>=])"
_FIRST_HREF = rf"""(?is)\Aa(?:(?!{_HREF_NAME}){ATTRIBUTE})*+{_HREF_NAME}(?:\s*+=\s*+({_VALUE}))?"""

# In an attribute, a name followed by "=" instead of a semicolon is a URL query parameter, not an entity. In text,
# legacy entities, which need no semicolon, are decoded regardless of what follows.
_ATTRIBUTE_PIECE = r"&#\d++;?|&#[xX]\p{XDigit}++;?|&\w++(?:;|(?!=))|&|[^&]++"
_TEXT_PIECE = rf"&\w++;?|{_ATTRIBUTE_PIECE}"
_LEGACY_ENTITY = rf"\A&(?:{'|'.join(sorted((name for name in html5 if name.isalnum()), key=len, reverse=True))})"
# Spark map lookups are linear scans, so put the short list of common entities first.
_ENTITY_NAMES = [*(f"{name};" for name in name2codepoint), *html5]
_NAMED_ENTITIES = json.dumps({f"&{name}": html5[name] for name in _ENTITY_NAMES})
# HTML interprets numeric character references 128 to 159 as Windows-1252.
_CP1252_REPLACEMENTS = {
    chr(code): text
    for code in range(128, 160)
    if (text := bytes([code]).decode("cp1252", "ignore"))
}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def decode_entities(value: Column) -> Column:
    """Decode ``&name;``, ``&#241;`` and ``&#xF1;`` in an attribute value, leaving other ampersands unchanged."""
    return _decode_entities(value, in_attribute=True)


def decode_text_entities(text: Column) -> Column:
    """Decode entities in text content. Unlike :func:`decode_entities`, treat ``&nbsp7`` as a no-break space and a 7."""
    return _decode_entities(text, in_attribute=False)


def _decode_entities(text: Column, in_attribute: bool) -> Column:
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_token(token: Column) -> Column:
        def decode_legacy_entity(name: Column) -> Column:
            return concat(
                try_element_at(entity_map, name), substr(token, length(name) + 1)
            )

        fallbacks = (
            []
            if in_attribute
            else [let(regexp_substr(token, lit(_LEGACY_ENTITY)), decode_legacy_entity)]
        )
        return (
            when(
                token.startswith("&#"),
                let(_parse_code_point(token), _code_point_to_char),
            )
            .when(
                token.startswith("&"),
                coalesce(try_element_at(entity_map, token), *fallbacks, token),
            )
            .otherwise(token)
        )

    tokens = regexp_extract_all(
        text, lit(_ATTRIBUTE_PIECE if in_attribute else _TEXT_PIECE), 0
    )
    decoded = array_join(transform(tokens, decode_token), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _parse_code_point(entity: Column) -> Column:
    digits = regexp_extract(entity, r"#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    return (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    corrected = translate(
        character, "".join(_CP1252_REPLACEMENTS), "".join(_CP1252_REPLACEMENTS.values())
    )
    return when(is_valid, corrected).otherwise(_REPLACEMENT_CHARACTER)


def extract_anchor_tags(html: Column) -> Column:
    """Extract ``a`` start tags in document order, ignoring those in comments, scripts and attribute values."""
    return array_remove(regexp_extract_all(html, lit(_ANCHOR_OR_MARKUP), 1), "")


def anchor_target(tag: Column) -> Column:
    """Return the entity-decoded first ``href`` of a tag from :func:`extract_anchor_tags`, or null if it has none."""
    value = regexp_replace(
        regexp_extract(tag, _FIRST_HREF, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )
    return when(tag.rlike(_FIRST_HREF), let(value, decode_entities))
