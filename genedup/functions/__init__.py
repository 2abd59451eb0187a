"""Column expressions shared by the operators: age codes, value cleaning, identity predicates."""

from genedup.functions.clades import CLADE_LEVELS, age_ordinal, recode_subtype
from genedup.functions.cleaning import blank_to_null, is_blank, nan_to_null
from genedup.functions.identity import THRESHOLDS, passes_one_way, passes_two_way

__all__ = [
    "CLADE_LEVELS", "age_ordinal", "recode_subtype", "blank_to_null", "is_blank", "nan_to_null",
    "THRESHOLDS", "passes_one_way", "passes_two_way",
]
