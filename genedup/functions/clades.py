"""Duplication age: a clade name mapped to its position on a fixed scale, oldest first."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 clades of the duplication-age scale, oldest (1) to youngest (21). A duplication in a clade
# outside this list keeps its clade text as its age.
CLADE_LEVELS = (
    "Opisthokonta", "Bilateria", "Chordata", "Vertebrata", "Euteleostomi", "Sarcopterygii",
    "Tetrapoda", "Amniota", "Mammalia", "Theria", "Eutheria", "Boreoeutheria", "Euarchontoglires",
    "Primates", "Haplorrhini", "Simiiformes", "Catarrhini", "Hominoidea", "Hominidae", "Homininae",
    "Homo.sapiens",
)

# The export spells the youngest clade with a space; the age scale uses a dot.
SPACED_SPECIES = "Homo sapiens"
DOTTED_SPECIES = "Homo.sapiens"


def recode_subtype(c: Column) -> Column:
    """Rewrite the spaced species name to the dotted form used on the age scale."""
    return F.when(c == F.lit(SPACED_SPECIES), F.lit(DOTTED_SPECIES)).otherwise(c)


def age_ordinal(c: Column, levels: tuple[str, ...] = CLADE_LEVELS) -> Column:
    """Age code as text: the 1-based position of the clade in ``levels``; other text passes through."""
    lookup = F.create_map(*chain.from_iterable((F.lit(name), F.lit(str(i + 1))) for i, name in enumerate(levels)))
    return F.coalesce(F.try_element_at(lookup, c), c)


def numeric_age(c: Column) -> Column:
    """The age code as an integer, null when the code is a clade name rather than a number."""
    return c.try_cast("int")
