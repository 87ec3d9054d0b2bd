"""Column expressions shared by the operators. All are JVM-side built-ins (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfin.schemas import MORTALITY_PARTS

# An override cell must be an unsigned decimal with an optional exponent, untrimmed.
OVERRIDE_NUMBER_PATTERN = r"^[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?$"

# Characters removed from submitted comments before they are stored.
COMMENT_FORBIDDEN_CHARS = "\";,!$'[]"

# Legal stored flag values.
FISHERY_FLAGS = (1, 2, 7, 8, 17, 18, 27, 28)
CNR_FLAGS = (1, 2, 3, 4)
TARGET_FLAGS = (0, 1, 2, 9)

# Region labels of the two countries.
CANADA_REGION = "BC"
US_REGION = "Southern U.S."


def row_mortality() -> Column:
    """Deaths of one mortality row: the eight components added; NULL if any is NULL."""
    total = F.col(MORTALITY_PARTS[0])
    for part in MORTALITY_PARTS[1:]:
        total = total + F.col(part)
    return total


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def owner_key(col: Column | str) -> Column:
    """Owner as compared everywhere: trimmed, upper-cased, NULL when blank."""
    return blank_to_null(F.upper(strip(col)))


def ns_flag(flag: Column) -> Column:
    """Non-selective part of a fishery flag: the flag itself below 10, else its tens digit."""
    return F.when(flag < 10, flag).otherwise(F.floor(flag / 10).cast("int"))


def msf_flag(flag: Column) -> Column:
    """Mark-selective part of a fishery flag: its units digit."""
    return (flag % 10).cast("int")


def clean_comment(col: Column | str) -> Column:
    """Drop the characters a stored comment may not hold; keep everything else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, COMMENT_FORBIDDEN_CHARS, "")


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def is_override_number(value: Column) -> Column:
    return value.rlike(OVERRIDE_NUMBER_PATTERN)


def title_case(text: Column) -> Column:
    """Upper-case the first letter of each word that starts with two lower-case letters a-z.

    A word is a maximal run of letters, digits and '_'; all other characters and words
    (acronyms like 'US', one-letter words, capitalised words) stay unchanged.
    """
    chars = F.split(text, "")
    word_char = r"[\p{L}\p{N}_]"

    def fix(c: Column, i: Column) -> Column:
        nxt = F.try_element_at(chars, i + 2)
        prev = F.try_element_at(chars, F.when(i > 0, i).otherwise(F.lit(None)))
        starts_word = (i == 0) | ~F.coalesce(prev.rlike(word_char), F.lit(False))
        qualifies = c.rlike("^[a-z]$") & F.coalesce(nxt.rlike("^[a-z]$"), F.lit(False)) & starts_word
        return F.when(qualifies, F.upper(c)).otherwise(c)

    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_join(F.transform(chars, fix), ""))


def count_text(value: Column) -> Column:
    """Whole-number display of a count: half-to-even rounding, ',' thousands, '' for NULL."""
    rounded = F.bround(value, 0) + F.lit(0.0)
    return F.coalesce(F.format_number(rounded, 0), F.lit(""))


def percent_text(value: Column, decimals: int = 1) -> Column:
    """Rate as a percentage with ``decimals`` places and a '%' sign, '' for NULL."""
    rounded = F.bround(value * 100, decimals) + F.lit(0.0)
    return F.coalesce(F.concat(F.format_number(rounded, decimals), F.lit("%")), F.lit(""))


def decimal_text(value: Column, decimals: int) -> Column:
    """Fixed-decimal display, half-to-even, '' for NULL."""
    rounded = F.bround(value, decimals) + F.lit(0.0)
    return F.coalesce(F.format_number(rounded, decimals), F.lit(""))


def file_stamp(file_name: Column) -> Column:
    """The yyyyMMdd_HHmmss stamp before '.csv' in a submission file name, as a timestamp."""
    text = F.regexp_extract(file_name, r"(\d{8}_\d{6})\.csv$", 1)
    return F.try_to_timestamp(blank_to_null(text), F.lit("yyyyMMdd_HHmmss"))
