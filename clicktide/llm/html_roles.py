"""Classify HTML elements by tag, ARIA role and class names."""

import re


class Role:
    """Element roles. ``SUSPECT`` is flagged as boilerplate by name alone, and may actually wrap the whole article."""

    ARTICLE, MAIN, CONTENT, PLAIN = "article", "main", "content", "plain"
    HEADER, SUSPECT, CLUTTER, INVISIBLE = "header", "suspect", "clutter", "invisible"
    WANTED = frozenset({ARTICLE, MAIN, CONTENT, PLAIN})


# Semantic tags and ARIA roles defined by the HTML standard.
TAG_ROLES = {
    "article": Role.ARTICLE,
    "main": Role.MAIN,
    "header": Role.HEADER,
    "form": Role.SUSPECT,
    **dict.fromkeys("aside dialog footer menu nav".split(), Role.CLUTTER),
    **dict.fromkeys(
        "audio button canvas datalist label object select svg template video".split(),
        Role.INVISIBLE,
    ),
}
ARIA_ROLES = {
    "article": Role.ARTICLE,
    "main": Role.MAIN,
    **dict.fromkeys(
        "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split(),
        Role.CLUTTER,
    ),
}
# Words that sites commonly use in class names and ids.
COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice overlay "
    "pager pagination paywall popup promo promoted recommended related share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar topnav widget".split()
)
HEADER_WORDS = frozenset("head header".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Attributes that ad scripts use to locate their slots.
AD_ATTRIBUTES = frozenset("data-ad data-ad-client data-ad-slot data-ad-unit".split())
# Names with these prefixes describe the page or its topic, not the element: "has-sidebar", "tag-social".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# The same applies to names with these suffixes: "comments-open".
STATE_WORDS = frozenset("allowed closed disabled enabled open".split())
# Comment section headings on English-language sites.
COMMENTS_HEADING = re.compile(
    r"(reader |user |no )?comments( ?\(\d+\))?:?"
    r"|\d+ (comments?|replies|reply|responses?)( (on|to) .*)?:?"
    r"|(add|leave|post|write) a (comment|reply):?",
    re.IGNORECASE,
)
# Class names and ids are uninformative on these tags. A heading's id is usually generated from its text.
NAME_EXEMPT_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html main".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names, such as "x7ad3f", have digits before letters and contain words only by chance.
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W_]*?\d[a-zA-Z][^\W_]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _tokenize_names(names: str) -> set[str]:
    words = set()
    for name in _GENERATED_NAME.sub("", names).split():
        parts = [word.lower() for word in _NAME_WORD.findall(name)]
        if parts and parts[0] not in MODIFIER_WORDS and parts[-1] not in STATE_WORDS:
            words.update(parts)
    return words


def _names(attrs: dict[str, str]) -> list[str]:
    """Extract an element's names from its attributes. Skip multi-word labels as prose; use an itemtype's last word."""
    names = [attrs[name] for name in ("class", "id", "itemprop") if name in attrs]
    if "itemtype" in attrs:
        names += _NAME_WORD.findall(attrs["itemtype"])[-1:]
    if attrs.get("aria-label", "").isalpha():
        names.append(attrs["aria-label"])
    return names if AD_ATTRIBUTES.isdisjoint(attrs) else [*names, "ad"]


def classify_element(tag: str, attributes: str) -> str:
    """Return an element's :class:`Role`, given its tag name and the raw attribute text of its start tag."""
    role = TAG_ROLES.get(tag, Role.PLAIN)
    if not attributes or role == Role.INVISIBLE or tag in ("html", "body"):
        return role
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return Role.INVISIBLE
    role = ARIA_ROLES.get(attrs.get("role", "").lower(), role)
    if role in (Role.CLUTTER, Role.MAIN) or tag in NAME_EXEMPT_TAGS:
        return role
    words = _tokenize_names(" ".join(_names(attrs)))
    if words & COMMENT_WORDS:
        return Role.CLUTTER
    if words & BOILERPLATE_WORDS:
        return Role.SUSPECT
    if role == Role.PLAIN and words & HEADER_WORDS and tag not in ("thead", "tr", "th"):
        return Role.HEADER
    return Role.CONTENT if role == Role.PLAIN and words & CONTENT_WORDS else role
