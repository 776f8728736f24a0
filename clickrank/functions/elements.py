"""Parsing and validation of impression list elements.

``N12-1`` is labelled, ``N12`` is unlabelled, and any other format is malformed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, regexp_count, substring_index, when

# Matches an item id, a single hyphen, and an integer label that fits in 32 bits.
LABELLED = r"\A[^-]*+-\+?[0-9]{1,9}\z"


def is_labelled(element: Column) -> Column:
    """Check whether the element is an item id followed by a label."""
    # Fast path: nearly every label is 0 or 1, which can be checked without a regex.
    has_binary_label = element.endswith("-0") | element.endswith("-1")
    has_one_hyphen = octet_length(item_of(element)) + 2 == octet_length(element)
    return (has_binary_label & has_one_hyphen) | (
        ~is_unlabelled(element) & element.rlike(LABELLED)
    )


def is_unlabelled(element: Column) -> Column:
    """Check whether the element is only an item id, as in splits whose labels are withheld."""
    return ~element.contains("-")


def is_candidate(element: Column) -> Column:
    """Check whether the element is a well-formed candidate item, with or without a label."""
    return is_unlabelled(element) | is_labelled(element)


def item_of(element: Column) -> Column:
    """Extract the item id from a labelled or unlabelled element."""
    return substring_index(element, "-", 1)


def parse_label(element: Column) -> Column:
    """Extract the label from an element, or return null if it is unlabelled."""
    label = substring_index(element, "-", -1).try_cast("int")
    return when(element.endswith("-0"), 0).when(~is_unlabelled(element), label)


def rejection_reason(element: Column) -> Column:
    """Return the reason code for an element that has no valid label and so yields no sample."""
    return (
        when(is_unlabelled(element), "no_label")
        .when(regexp_count(element, lit("-")) > 1, "extra_hyphen")
        .otherwise("bad_label")
    )
