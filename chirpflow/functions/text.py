"""Text cleaning and tokenizing as Spark column expressions.

Everything here is a built-in expression (regexp, lower, filter), so it
runs inside the JVM and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, digits and underscore (the
# Unicode-aware meaning of \w; Java's own \w is ASCII-only).
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Long words for positional contexts: four or more of a-z and é.
LONG_WORD_PATTERN = "[a-zé]{4,}"

# Masking rules, applied in this order by ``mask_entities``.
MENTION_PATTERN = "@[a-zA-Z0-9_]*"
LINK_PATTERN = r"http(s)?://[a-zA-Z0-9./\-]*"
REPOST_MARK = "RT"
# Placeholders written in place of a mention, a link and a repost mark.
MENTION_PLACEHOLDER = "pseudotwitterreplacement"
LINK_PLACEHOLDER = "linkwebsitereplacement"
REPOST_PLACEHOLDER = "retweetreplacement"
PLACEHOLDERS = (MENTION_PLACEHOLDER, LINK_PLACEHOLDER, REPOST_PLACEHOLDER)

# Mention pattern used when deleting entities (no underscore in names).
STRIP_MENTION_PATTERN = "@[A-Za-z0-9]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Lower-case, then every maximal run of word characters, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def words_keep_case(text: Column | str) -> Column:
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def mask_mentions(text: Column | str, placeholder: str = MENTION_PLACEHOLDER) -> Column:
    return F.regexp_replace(_col(text), MENTION_PATTERN, placeholder)


def mask_links(text: Column | str, placeholder: str = LINK_PLACEHOLDER) -> Column:
    return F.regexp_replace(_col(text), LINK_PATTERN, placeholder)


def mask_reposts(text: Column | str, mark: str = REPOST_MARK,
                 placeholder: str = REPOST_PLACEHOLDER) -> Column:
    """Replace every upper-case repost mark, even inside words."""
    return F.replace(_col(text), F.lit(mark), F.lit(placeholder))


def mask_entities(text: Column | str) -> Column:
    """Mentions, then links, then repost marks become placeholders."""
    return mask_reposts(mask_links(mask_mentions(text)))


def message_tokens(text: Column | str) -> Column:
    """Masked, lower-cased word tokens of a message (null text gives [])."""
    return F.coalesce(words(mask_entities(text)), F.array().cast("array<string>"))


def keep_terms(tokens: Column | str, terms: Iterable[str]) -> Column:
    """Keep tokens found in ``terms``, in order and with repeats.

    ``terms`` becomes a hash-set membership test (``INSET``) evaluated per
    token, so no join or regrouping by message is needed.
    """
    term_list = sorted(set(terms))
    return F.filter(_col(tokens), lambda t: t.isin(term_list))


def strip_entities(text: Column | str) -> Column:
    """Delete mentions and links, then take word runs keeping case."""
    stripped = F.regexp_replace(
        F.regexp_replace(_col(text), STRIP_MENTION_PATTERN, ""), LINK_PATTERN, "")
    return F.coalesce(words_keep_case(stripped), F.array().cast("array<string>"))


def contains_flag(text: Column | str, needle: str) -> Column:
    """1 if the raw text holds ``needle`` anywhere (case-sensitive), else 0."""
    return _col(text).contains(needle).cast("int")


def long_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LONG_WORD_PATTERN), 0)


def sentence_pieces(text: Column | str) -> Column:
    """Split at every full stop, keeping empty pieces (n dots, n+1 pieces)."""
    return F.split(_col(text), r"\.", -1)


def keyed_word_columns(key: Column | str, text: Column | str, prefix: str, n: int = 2) -> list[Column]:
    """Row key ``prefix + key`` and the first ``n`` space-separated words of
    ``text`` as columns ``word0`` .. (null where the text is shorter)."""
    pieces = F.split(_col(text), " ", -1)
    return [F.concat(F.lit(prefix), _col(key).cast("string")).alias("row_key"),
            *[F.get(pieces, i).alias(f"word{i}") for i in range(n)]]
