"""Native column expressions for the note store's text rules.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage codegen on the executors; no
Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (what the store trims).
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"
# The same characters as a Python string, for trimming inside pandas helpers.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A search token: a maximal run of letters, digits or private-use characters.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{Co}]+"

# Characters a shelf name may not contain.
SHELF_FORBIDDEN_PATTERN = r'[/\\:"*?<>|]'

UNTITLED = "Untitled"


# Marks that follow the letter they belong to, as in decomposed text and in a lower-cased 'İ'.
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def _latin_accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from NFD.

    A letter qualifies when its canonical decomposition is an ASCII letter
    followed only by combining marks (Latin-1 Supplement, Latin Extended-A/B
    and Latin Extended Additional). Letters with no decomposition, such as
    'ø' or 'ß', are kept. Combining marks come last and have no counterpart,
    so translating removes them.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if (
            len(parts) > 1
            and parts[0].isascii()
            and parts[0].isalpha()
            and all(unicodedata.category(c) == "Mn" for c in parts[1:])
        ):
            src.append(ch)
            dst.append(parts[0].lower())
    return "".join(src) + COMBINING_MARKS, "".join(dst)


ACCENTED_LATIN, ACCENT_BASES = _latin_accent_table()


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: str | Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim strips only ' ')."""
    return F.regexp_replace(col_(c), F.lit(TRIM_PATTERN), F.lit(""))


def fold(c: str | Column) -> Column:
    """Lower-case and remove Latin diacritics."""
    return F.translate(F.lower(col_(c)), ACCENTED_LATIN, ACCENT_BASES)


def tokens(c: str | Column) -> Column:
    """Folded token list of a text column; empty list for null or empty text."""
    return F.coalesce(
        F.regexp_extract_all(fold(c), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def file_name(path: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_(path), "/", -1)


def file_stem(name: str | Column) -> Column:
    """File name minus its last extension; a leading '.' does not start one."""
    n = col_(name)
    return F.when(
        n.rlike(r"(?s)^.+\.[^.]*$"), F.regexp_extract(n, r"(?s)^(.+)\.[^.]*$", 1)
    ).otherwise(n)


def title_from_path(path: str | Column) -> Column:
    """Note title as the store shows it: stem, 'Untitled' if empty, trimmed.

    The 'Untitled' test comes before the trim, so a blank stem gives ''.
    """
    stem = file_stem(file_name(path))
    return unicode_trim(F.when(stem == "", F.lit(UNTITLED)).otherwise(stem))


def normalize_title(title: str | Column) -> Column:
    """Requested title as used for naming: trimmed, 'Untitled' when blank."""
    t = unicode_trim(title)
    return F.when(col_(title).isNull(), F.lit(None)).when(t == "", F.lit(UNTITLED)).otherwise(t)


def is_markdown_name(path: str | Column) -> Column:
    """File name ends in '.md' (case-sensitive), has a stem, no leading '.'."""
    return file_name(path).rlike(r"(?s)^[^.].*\.md$")


def ends_md(path: str | Column) -> Column:
    return file_name(path).endswith(".md")


def is_valid_utf8(content: str | Column) -> Column:
    """Binary content decodes as UTF-8 (empty content counts as valid)."""
    return F.call_function("is_valid_utf8", col_(content).cast("string"))


def decode_utf8(content: str | Column) -> Column:
    """Decoded text of binary content, byte for byte (BOM and CRLF kept)."""
    return col_(content).cast("string")


def shelf_of_path(path: str | Column, base: str) -> Column:
    """First folder below the shelves base; null when the path is not below it."""
    prefix = base.rstrip("/") + "/"
    rel = F.when(
        col_(path).startswith(prefix), F.substring(col_(path), len(prefix) + 1, 1 << 30)
    )
    return F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1))


def shelf_root(base: str, name: str | Column) -> Column:
    return F.concat(F.lit(base.rstrip("/") + "/"), col_(name))


def note_path(base: str, shelf: str | Column, title: str | Column) -> Column:
    """'<base>/<shelf>/<title>.md' with the title taken as given."""
    return F.concat(F.lit(base.rstrip("/") + "/"), col_(shelf), F.lit("/"), col_(title), F.lit(".md"))


def valid_shelf_name(name: str | Column) -> Column:
    """Trimmed name is non-empty and free of / \\ : " * ? < > |; null for null."""
    t = unicode_trim(name)
    return F.when(col_(name).isNull(), F.lit(None)).otherwise(
        (t != "") & ~t.rlike(SHELF_FORBIDDEN_PATTERN)
    )
