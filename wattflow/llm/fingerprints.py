"""Merkle fingerprints of texts: equal roots mean equal texts, differing branches locate an edit.

A text is a tree: sections (ended by blank lines) hold paragraphs (lines), and these hold
pieces of at most ``PIECE`` characters that start afresh after each sentence.  The pieces
cover every character, blanks included.  A node's digest is taken over those of its
children, so the root changes with any character or boundary.

A fingerprint writes the tree as text: the root's 32 hexadecimal digits, ``:``, then six
digits of each piece, with ``.`` between paragraphs and ``/`` between sections.  It is about
a fifth as long as the text.  Pieces keep their digits when text is inserted or removed
elsewhere, so two fingerprints can be compared without their texts.

All functions are column expressions that Spark runs without Python.  A null text counts
as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 40
DIGITS = 6                       # two different pieces share them with a chance of 6e-8
ROOT_DIGITS = 32

_SECTION = r"(?<=\n\n)(?=[^\n])"
_PARAGRAPH = r"(?<=\n)(?=[^\n])"
# The rest of a sentence with its end, else whole words, else a part of a very long word.
_PIECES = (rf"[^.!?\n]{{0,{PIECE}}}[.!?\n]\s*+"
           rf"|[^.!?\n]{{1,{PIECE}}}(?:(?<=\s)|\z)"
           rf"|[\s\S]{{1,{PIECE}}}")


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column."""
    def piece_digests(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(_PIECES), F.lit(0)), F.md5)

    sections = F.transform(
        F.split(F.coalesce(_column(text), F.lit("")), _SECTION),
        lambda section: F.transform(F.split(section, _PARAGRAPH), piece_digests))

    def node(digests: Column) -> Column:
        return F.md5(F.array_join(digests, ""))

    def written(section: Column) -> Column:
        paragraphs = F.transform(section, lambda pieces: F.array_join(
            F.transform(pieces, lambda digest: F.substring(digest, 1, DIGITS)), ""))
        return F.struct(node(F.transform(section, node)).alias("digest"), F.array_join(paragraphs, ".").alias("pieces"))

    # A one-element transform binds the tree to a name, so that it is built once.
    return F.transform(F.array(F.transform(sections, written)), lambda tree: F.concat(
        node(tree["digest"]), F.lit(":"), F.array_join(tree["pieces"], "/")))[0]


def _pieces(fingerprint_: Column | str) -> Column:
    return F.regexp_extract_all(F.substr(_column(fingerprint_), F.lit(ROOT_DIGITS + 2)),
                                F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0))


def _equal_ends(a: Column, b: Column) -> tuple[Column, Column]:
    """How many elements two different arrays have in common at the start and, beyond those, at the end."""
    def common(x: Column, y: Column) -> Column:
        return F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True) - 1

    start = common(a, b)
    return start, F.least(common(F.reverse(a), F.reverse(b)), F.least(F.size(a), F.size(b)) - start)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are, from 0 to 1, judged by their fingerprints alone.

    Equal roots give 1.  Else it is the share of pieces outside the edited range, or the
    share of different pieces that occur in both texts wherever they stand, if that is more.
    """
    a, b = _column(a), _column(b)

    def compare(pair: Column) -> Column:
        x, y = pair["a"], pair["b"]
        start, end = _equal_ends(x, y)
        outside = (start + end) / F.greatest(F.size(x), F.size(y), F.lit(1))
        shared = F.size(F.array_intersect(x, y))
        anywhere = 2 * shared / F.greatest(F.size(F.array_distinct(x)) + F.size(F.array_distinct(y)), F.lit(1))
        return F.greatest(outside, anywhere)

    pair = F.array(F.struct(_pieces(a).alias("a"), _pieces(b).alias("b")))
    return F.when(same_text(a, b), 1.0).otherwise(F.transform(pair, compare)[0])


def same_text(a: Column | str, b: Column | str) -> Column:
    """Whether two fingerprints have the same root."""
    return F.substring(_column(a), 1, ROOT_DIGITS) == F.substring(_column(b), 1, ROOT_DIGITS)


def edited_paragraphs(before: Column | str, after: Column | str) -> Column:
    """Which paragraphs of ``before`` an edit touched: ``(first, last)``, counted from 1; null if none.

    Where paragraphs were only inserted, ``last`` is one less than ``first``, the paragraph
    in front of which they stand.
    """
    def paragraphs(c: Column | str) -> Column:
        return F.split(F.substr(_column(c), F.lit(ROOT_DIGITS + 2)), "[./]")

    def span(pair: Column) -> Column:
        start, end = _equal_ends(pair["a"], pair["b"])
        return F.struct((start + 1).cast("long").alias("first"), (F.size(pair["a"]) - end).cast("long").alias("last"))

    pair = F.array(F.struct(paragraphs(before).alias("a"), paragraphs(after).alias("b")))
    return F.when(~same_text(before, after), F.transform(pair, span)[0])
