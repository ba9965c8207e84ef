"""Column expressions for cutting text into lines, tokens and characters.

All of these run inside the JVM (regular expressions compiled once per task),
so tokenizing never leaves whole-stage code generation or crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate word tokens: space, tab, LF, CR and form feed.
# No-break spaces and other Unicode blanks stay inside tokens.
WHITESPACE = " \t\n\r\f"

# Line breaks: CRLF, lone CR or LF.
LINE_BREAK = "\r\n|\r|\n"


def _class_escape(chars: str) -> str:
    """Escape characters for use inside a Java regex character class."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in dict.fromkeys(chars))


def token_pattern(delimiters: str = WHITESPACE, always: str = "") -> str:
    """Regex for a maximal run of characters outside `delimiters` + `always`."""
    chars = delimiters + always
    if not chars:
        return "(?s).+"
    return f"[^{_class_escape(chars)}]+"


def tokens(text: Column | str) -> Column:
    """Array of whitespace-separated tokens; NULL text gives NULL, never ''."""
    return F.regexp_extract_all(text, F.lit(token_pattern()), F.lit(0))


def delimiter_tokens(text: Column | str, delimiters: str | None = " ") -> Column:
    """Tokens split at any character of `delimiters`, and always at CR and LF.

    The delimiters are a set of literal characters, never a pattern.  Empty
    pieces are dropped.  ``None`` means the default set, a single space.
    """
    if delimiters is None:
        delimiters = " "
    return F.regexp_extract_all(text, F.lit(token_pattern(delimiters, "\r\n")), F.lit(0))


def characters(text: Column | str) -> Column:
    """Array of the Unicode code points of `text` (surrogate pairs kept whole)."""
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def non_blank_characters(text: Column | str) -> Column:
    """Code points of `text` outside the token delimiters: the characters of its tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{_class_escape(WHITESPACE)}]"), F.lit(0))


def lines(text: Column | str) -> Column:
    """Array of the lines of `text`, split at LF, CRLF and lone CR.

    A break at the very end adds no line; blank lines inside are kept.
    NULL and empty text give NULL, so exploding them yields no rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, LINE_BREAK, -1)
    trimmed = F.when(text.rlike("[\r\n]\\z"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text != "", trimmed)


def first_char(word: Column | str) -> Column:
    """The first code point of `word`."""
    return F.substring(word, 1, 1)


def full_match(word: Column | str, pattern: Column | str) -> Column:
    """True when `pattern` matches the whole of `word`.

    Java regex in UNIX_LINES mode, so '.' matches every character but LF, as
    in most regex engines (Java alone also stops at U+0085, U+2028, U+2029).
    """
    word = F.col(word) if isinstance(word, str) else word
    if isinstance(pattern, Column):
        return F.rlike(word, F.concat(F.lit("(?d)\\A(?:"), pattern, F.lit(")\\z")))
    return word.rlike(f"(?d)\\A(?:{pattern})\\z")


def is_blank_line(line: Column | str) -> Column:
    """True for an empty line or one holding only spaces, tabs and form feeds."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike("\\A[ \t\f]*\\z")


GROUP = 3  # letters by which words are looked up for a pattern


def letter_groups(word: Column) -> Column:
    """The different runs of GROUP characters in `word`."""
    last = F.length(word) - (GROUP - 1)
    groups = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda at: F.substring(word, at, F.lit(GROUP)))
    return F.when(last >= 1, F.array_distinct(groups)).otherwise(F.array())


def required_letters(pattern: Column) -> Column:
    """GROUP characters that every match of the regular expression holds; NULL if none are sure.

    Looks only at what stands outside of character classes and repeats.
    Patterns with groups, alternatives or escapes are taken to require nothing.
    """
    gap, times = "\x00", "(?:[*?]|\\{[^}]*\\})[+?]?"
    text = F.regexp_replace(pattern, f"(?s)\\[\\^?\\]?[^\\]]*\\](?:\\+|{times})*", gap)
    text = F.regexp_replace(text, f"(?s).{times}", gap)  # may occur no time at all
    text = F.regexp_replace(text, "[+.^$]", gap)  # what is repeated stays once
    sure = F.regexp_extract(text, f"[^{gap}]{{{GROUP}}}", 0)
    return F.when(~pattern.rlike("[()|\\\\]") & (sure != ""), sure)
