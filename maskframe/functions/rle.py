"""RLE strings as column expressions.

An RLE string is ``"start len start len ..."``: 1-based flat positions in column-major
order (``p = x * HEIGHT + y + 1``), separated by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maskframe.constants import N_PIXELS

# A character that is neither an ASCII digit nor a space.
_NOT_DIGIT_OR_SPACE = r"[^0-9 ]"


def _not_digit_tokens(rle: Column) -> Column:
    """True unless the string is digit tokens separated by single spaces: it has a character
    other than a digit or space, two spaces in a row, or a leading or trailing space.

    Flat tests on purpose: a repeated group such as ``( [0-9]+)*`` makes Java's regex engine
    recurse once per token and overflow the stack on masks of a few hundred thousand runs.
    """
    return rle.rlike(_NOT_DIGIT_OR_SPACE) | (F.instr(rle, "  ") > 0) | rle.startswith(" ") | rle.endswith(" ")


def blank_to_null(rle: Column) -> Column:
    """'' and null both mean "no defect"; normalise to null."""
    return F.nullif(rle, F.lit(""))


def tokens(rle: Column) -> Column:
    return F.split(rle, " ", -1)


def _starts(toks: Column) -> Column:
    return F.filter(toks, lambda t, i: i % 2 == 0)


def _lengths(toks: Column) -> Column:
    return F.filter(toks, lambda t, i: i % 2 == 1)


def mask_reason(rle: Column, n_pixels: int = N_PIXELS) -> Column:
    """First failing mask rule of a non-blank RLE string, or null when it decodes.

    Order: odd token count, a token that is empty or not only digits, a start outside
    1..n_pixels, a zero length. Runs passing the raster end are allowed (clipped later).
    """
    toks = tokens(rle)
    start_bad = F.exists(
        _starts(toks),
        lambda t: F.coalesce(~t.try_cast("bigint").between(1, n_pixels), F.lit(True)),
    )
    zero_len = F.exists(_lengths(toks), lambda t: t.try_cast("bigint") == 0)
    return (
        F.when(rle.isNull(), F.lit(None).cast("string"))
        .when(F.size(toks) % 2 == 1, F.lit("odd_tokens"))
        .when(_not_digit_tokens(rle), F.lit("bad_token"))
        .when(start_bad, F.lit("start_out_of_range"))
        .when(zero_len, F.lit("zero_length"))
    )


_PAIR = r"([0-9]+) ([0-9]+)"


def decoded_runs(rle: Column, n_pixels: int = N_PIXELS) -> Column:
    """Array of ``struct(run_no, start, len, end)`` of a valid RLE string, as written.

    Pairs are read with one left-to-right regex scan per field, so decoding is linear in the
    string length. A run passing the raster end is clipped there; lengths too large for a
    long are clipped the same way.
    """
    starts = F.regexp_extract_all(rle, F.lit(_PAIR), 1)
    lengths = F.regexp_extract_all(rle, F.lit(_PAIR), 2)

    def one_run(pair: Column, i: Column) -> Column:
        start = pair["s"].cast("bigint")
        length = F.coalesce(pair["l"].try_cast("bigint"), F.lit(n_pixels).cast("bigint"))
        end = F.least(start + F.least(length, F.lit(n_pixels)) - 1, F.lit(n_pixels))
        return F.struct(
            (i + 1).alias("run_no"),
            start.cast("int").alias("start"),
            (end - start + 1).cast("int").alias("len"),
            end.cast("int").alias("end"),
        )

    zipped = F.arrays_zip(starts.alias("s"), lengths.alias("l"))
    return F.when(rle.isNotNull(), F.transform(zipped, one_run))


def runs_to_string(runs: Column) -> Column:
    """Join an array of ``struct(start, len)`` into ``"start len ..."`` in array order."""
    return F.array_join(
        F.transform(runs, lambda r: F.concat(r["start"].cast("string"), F.lit(" "), r["len"].cast("string"))),
        " ",
    )
