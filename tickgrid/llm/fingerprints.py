"""Document fingerprints as Merkle trees over sections and paragraphs.

A text is cut into sections (ended by a blank line), these into paragraphs
(lines) and these into sentences, without losing a character. Sentences are the
leaves; each level is hashed from the one below it, up to the root. The
fingerprint is a string that holds the root and all leaves in their places:
equal texts have equal roots, and where roots differ the branches that differ
show which paragraphs were edited.

Everything is a column expression. A null text counts as an empty one, whose
tree has no leaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = r"(?s).+?(?:\n[ \t\r]*\n\s*|\z)"
PARAGRAPH = r"[^\n]+\n*|\n+"
#: A sentence, or 200 characters where no sentence ends.
SENTENCE = r"[^.!?\n]{1,200}[.!?\n]*\s*|[.!?\n]+\s*"
#: What separates sections, paragraphs and leaves in a fingerprint.
BETWEEN_SECTIONS, BETWEEN_PARAGRAPHS, BETWEEN_LEAVES = "/", ";", ","


def branches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def leaf(text: Column) -> Column:
    """64-bit hash of a sentence in hexadecimal."""
    return F.hex(F.xxhash64(text))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: its root, a colon, and its leaves by paragraph and section."""
    text = F.coalesce(text, F.lit(""))
    leaves = F.array_join(
        F.transform(
            branches(text, SECTION),
            lambda s: F.array_join(
                F.transform(
                    branches(s, PARAGRAPH),
                    lambda p: F.array_join(F.transform(branches(p, SENTENCE), leaf), BETWEEN_LEAVES),
                ),
                BETWEEN_PARAGRAPHS,
            ),
        ),
        BETWEEN_SECTIONS,
    )
    return F.transform(F.array(leaves), lambda x: F.concat(root(x), F.lit(":"), x))[0]


def root(leaves: Column) -> Column:
    """Hash the leaves up to one digest: paragraphs, then sections, then the document."""
    sections = F.transform(F.split(leaves, BETWEEN_SECTIONS), section_digest)
    return F.sha2(F.array_join(sections, ""), 256)


def section_digest(section: Column) -> Column:
    paragraphs = F.transform(F.split(section, BETWEEN_PARAGRAPHS), lambda p: F.sha2(p, 256))
    return F.sha2(F.array_join(paragraphs, ""), 256)


def leaves_of(print_: Column) -> Column:
    return F.split(F.substring_index(print_, ":", -1), "[/;,]")


def likeness(a: Column, b: Column) -> Column:
    """Shared leaves of two fingerprints as a part of the larger set of leaves; 1 for equal roots."""
    left, right = leaves_of(a), leaves_of(b)
    shared = F.size(F.array_intersect(left, right))
    return F.when(a == b, F.lit(1.0)).otherwise(
        shared / F.greatest(F.size(F.array_distinct(left)), F.size(F.array_distinct(right)))
    )


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Where two fingerprints differ: (section, paragraph) places from 0, entering only differing sections."""
    left, right = (F.split(F.substring_index(x, ":", -1), BETWEEN_SECTIONS) for x in (a, b))
    pairs = F.transform(
        F.arrays_zip(left.alias("x"), right.alias("y")),
        lambda s, i: F.when(
            ~s["x"].eqNullSafe(s["y"]),
            F.transform(
                F.arrays_zip(
                    F.split(F.coalesce(s["x"], F.lit("")), BETWEEN_PARAGRAPHS).alias("x"),
                    F.split(F.coalesce(s["y"], F.lit("")), BETWEEN_PARAGRAPHS).alias("y"),
                ),
                lambda p, j: F.when(
                    ~p["x"].eqNullSafe(p["y"]), F.struct(i.alias("section"), j.alias("paragraph"))
                ),
            ),
        ),
    )
    return F.filter(F.flatten(F.filter(pairs, lambda x: x.isNotNull())), lambda x: x.isNotNull())
