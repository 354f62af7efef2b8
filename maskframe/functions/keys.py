"""Parsing and composing ``<image_id>_<class>`` label keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_CLASS_TEXT = ["1", "2", "3", "4"]


def key_pieces(key: Column) -> Column:
    """Pieces of a key split at every underscore (empty pieces kept)."""
    return F.split(key, "_", -1)


def key_reason(key: Column) -> Column:
    """Why a key does not parse, or null for a valid key.

    Checked in this order: one piece, more than two pieces, empty image name,
    class text other than exactly '1'..'4'. No trimming; case is kept.
    """
    pieces = key_pieces(key)
    n = F.size(pieces)
    return (
        F.when(key.isNull(), F.lit("no_underscore"))
        .when(n == 1, F.lit("no_underscore"))
        .when(n > 2, F.lit("extra_underscore"))
        .when(F.get(pieces, 0) == "", F.lit("empty_image"))
        .when(~F.get(pieces, 1).isin(VALID_CLASS_TEXT), F.lit("bad_class"))
    )


def key_is_valid(key: Column) -> Column:
    return key.isNotNull() & key_reason(key).isNull()


def key_image_id(key: Column) -> Column:
    """Image id of a valid key, null otherwise."""
    return F.when(key_is_valid(key), F.get(key_pieces(key), 0))


def key_class_id(key: Column) -> Column:
    """Class 1..4 of a valid key, null otherwise."""
    return F.when(key_is_valid(key), F.get(key_pieces(key), 1).cast("int"))


def compose_key(image_id: Column, class_idx: Column) -> Column:
    """``<image_id>_<class_idx + 1>`` for a zero-based class index."""
    return F.concat(image_id, F.lit("_"), (class_idx + 1).cast("string"))
