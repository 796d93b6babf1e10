"""Extract HTML elements, attributes and text using regular expressions that run in the JVM.

Every search consumes comments, scripts and other tags as single tokens, so markup embedded in them is
never matched as an element. Repeated groups use possessive quantifiers, which Java evaluates
iteratively. This avoids backtracking and stack overflows on pages of any length.
"""

import html
import json
import re
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted or unquoted attribute value, and a full attribute including leading whitespace.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
# The boundary after a tag name, and the rest of the tag up to ">". Quotes are only significant after "=".
_NAME_END = r"(?=[\s/>])"
_TAG_BODY = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
# Comments and scripts without the leading "<". If unclosed, they extend to the end of the page.
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT = "|".join(
    rf"{tag}{_NAME_END}.*?(?:</{tag}\s*+>|\z)" for tag in ("script", "style")
)
# A markup token (comment, script, tag or declaration), and the text between tokens, which may contain a literal "<".
_MARKUP = rf"<(?:{_COMMENT}|{_SCRIPT}|/?[a-z]{_TAG_BODY}>?|[!?][^>]*+>?)"
_TEXT = rf"(?:[^<]++|(?!{_MARKUP})<)++"

_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# Entities that HTML also accepts without a semicolon, like 'not', and those prefixed by one, like 'notin;'.
_BARE_ENTITIES = tuple(name for name in html5 if not name.endswith(";"))
_ENTITIES_WITH_BARE_PREFIX = [
    name
    for name in html5
    if name.startswith(_BARE_ENTITIES) and name.rstrip(";") not in html5
]
# Spark map lookups are linear scans, so sort the bare entities first because they are the most common.
_NAMED_ENTITIES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=lambda name: name.rstrip(";") not in html5)
}
# Numeric entities 128 to 159 are decoded as Windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(html.unescape(f"&#{ord(control)};") for control in _C1_CONTROLS)


def start_tag_pattern(
    name: str,
    *,
    having: str | None = None,
    lacking: str | None = None,
    of_class: str | None = None,
) -> str:
    """Build a start tag regex, optionally requiring an attribute, excluding an attribute or requiring a CSS class."""
    pattern = f"<{name}{_NAME_END}"
    if having:
        pattern += f"(?={_through_attribute_pattern(having)})"
    if lacking:
        pattern += f"(?!{_through_attribute_pattern(lacking)})"
    if of_class:
        class_pattern = f"(?-i:{re.escape(of_class)})"
        value_pattern = rf""""(?:[^"]*\s)?{class_pattern}[\s"]|'(?:[^']*\s)?{class_pattern}[\s']|{class_pattern}[\s>]"""
        pattern += (
            rf"(?={_through_attribute_pattern('class')}\s*+=\s*+(?:{value_pattern}))"
        )
    return f"{pattern}{_TAG_BODY}>"


def links(page: Column | str, *, lacking: str | None = None) -> Column:
    """Extract the ``href`` of every ``a`` element that has one, in document order."""
    anchors = _find_all(
        page,
        start_tag_pattern("a", having="href", lacking=lacking),
        _skip_until_pattern(f"<a{_NAME_END}"),
    )
    hrefs = F.transform(anchors, lambda tag: _attribute_value(tag, "href"))
    return F.transform(hrefs, lambda href: decode_entities(href, in_attribute=True))


def extract_element_texts(page: Column | str, name: str, **conditions: str) -> Column:
    """Extract the text of every matching element in document order. Only for non-nesting tags such as ``h3``.

    Each element's text nodes are decoded, stripped and concatenated without a separator.
    ``conditions`` are passed to :func:`start_tag_pattern`.
    """

    def clean_text(text_node: Column) -> Column:
        return F.btrim(decode_entities(text_node), F.lit(_WHITE_SPACE))

    def extract_text(element: Column) -> Column:
        return F.array_join(
            F.transform(_find_all(element, _TEXT, f"(?:{_MARKUP})*+"), clean_text), ""
        )

    element_pattern = start_tag_pattern(name, **conditions) + _skip_until_pattern(
        _any_tag_pattern(name)
    )
    return F.transform(
        _find_all(page, element_pattern, _skip_until_pattern(f"<{name}{_NAME_END}")),
        extract_text,
    )


def extract_first_element(page: Column | str, name: str, **conditions: str) -> Column:
    """Extract the first matching element, up to its end tag or the end of the page. Returns null if none matches.

    Beginning at the start tag, the page is split before every tag with the same name. Segments are then
    counted until the nesting depth returns to 0.
    """

    def track_depth(state: Column, segment: Column) -> Column:
        depth = state["depth"] + F.when(segment.startswith("</"), -1).otherwise(1)
        is_closed = (state["depth"] == 0) & (state["inside"] > 0)
        next_state = F.struct(
            depth.alias("depth"),
            (state["inside"] + (depth > 0).cast("int")).alias("inside"),
        )
        return F.when(is_closed, state).otherwise(next_state)

    def concat_until_end_tag(segments: Column) -> Column:
        initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("inside"))
        segment_count = F.aggregate(segments, initial_state, track_depth)["inside"]
        return F.when(
            F.size(segments) > 0, F.array_join(F.slice(segments, 1, segment_count), "")
        )

    remaining_html = F.regexp_extract(
        page,
        f"(?is)^{_skip_until_pattern(start_tag_pattern(name, **conditions))}(.*)",
        1,
    )
    segment_pattern = f"{_any_tag_pattern(name)}{_TAG_BODY}>?{_skip_until_pattern(_any_tag_pattern(name))}"
    return _evaluate_once(
        _find_all(remaining_html, segment_pattern, ""), concat_until_end_tag
    )


def decode_entities(text: Column, *, in_attribute: bool = False) -> Column:
    """Decode named and numeric HTML entities. In an attribute, '&copy=1' is a query parameter and is left as is."""
    bare_pattern = f"(?:{'|'.join(_BARE_ENTITIES)})" + (
        "(?:;|(?![=A-Za-z0-9]))" if in_attribute else ";?"
    )
    entity_pattern = f"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|{'|'.join(_ENTITIES_WITH_BARE_PREFIX)}|{bare_pattern}|[A-Za-z0-9]++;)"
    entity_map = F.from_json(
        F.lit(json.dumps(_NAMED_ENTITIES)), F.lit("map<string,string>")
    )

    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.like("&_%"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(F.coalesce(F.try_element_at(entity_map, token), token))
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[^&]++|{entity_pattern}|&"), 0)
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, "#([0-9]+)", 1)
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"(?i)#x0*([0-9a-f]{1,6});?\z", 1), 16, 10
    )
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    remapped = F.translate(character, _C1_CONTROLS, _WINDOWS_1252)
    return F.when(is_valid, remapped).otherwise("\N{REPLACEMENT CHARACTER}")


def _find_all(page: Column | str, pattern: str, skip_pattern: str) -> Column:
    """Find all matches of ``pattern`` outside comments, scripts and tags, trying only where ``skip_pattern`` ends."""
    return F.array_remove(
        F.regexp_extract_all(
            page, F.lit(f"(?is){skip_pattern}(?:({pattern})|{_MARKUP}|<)?"), 1
        ),
        "",
    )


def _skip_until_pattern(pattern: str) -> str:
    """Build a regex that consumes all text and markup before the next tag matching ``pattern``."""
    return f"(?:[^<]++|(?!{pattern})(?:{_MARKUP}|<))*+"


def _any_tag_pattern(name: str) -> str:
    return f"</?{name}{_NAME_END}"


def _through_attribute_pattern(name: str) -> str:
    """Build a regex that consumes a tag's attributes through the first attribute name equal to ``name``."""
    name_pattern = rf"[\s/]*+{name}(?![^\s/>=])"
    return f"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _attribute_value(tag: Column, name: str) -> Column:
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return F.regexp_extract(
        tag,
        rf"(?is)^<[^\s/>]++{_through_attribute_pattern(name)}\s*+=\s*+{value_pattern}",
        1,
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so ``func`` can reuse it without recomputation."""
    return F.get(F.transform(F.array(expr), func), 0)
