"""Tokenize HTML into text and tags in a single linear pass that tolerates any malformed input."""

import html
import re
from collections.abc import Iterator

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe"
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<opaque>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=opaque)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python's int() rejects strings with thousands of digits, and no valid code point has more than seven.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


def iter_tags(page: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield ``(preceding_text, tag_name, is_closing, raw_attributes)`` for each markup token.

    The tag name is None for comments, declarations, raw text elements such as scripts and styles, and the end of input.
    """
    parts = _MARKUP_PATTERN.split(page)
    for text, closing, name, raw_attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        yield text, name and name.lower(), bool(closing), raw_attributes
    yield parts[-1], None, False, ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to values, without decoding entities. Duplicate names keep their first value."""
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def decode_entities(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    return (
        html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        if "&" in text
        else text
    )
