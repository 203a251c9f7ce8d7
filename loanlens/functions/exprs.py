"""Column expressions shared by every job: rounding, null handling, text tidying."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names and their integer codes; the code is also the display order.
TIERS = ("Low", "Medium", "High")
TIER_CODES = {"Low": 0, "Medium": 1, "High": 2}

# Employment statuses the generator and the application form use.
STATUSES = ("Employed", "Self-Employed", "Unemployed", "Retired")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c, places: int) -> Column:
    """Round as NumPy/pandas do: scale, round half to even, unscale.

    ``rint(x * 10^d) / 10^d`` reproduces pandas' ``Series.round`` exactly,
    which ``bround`` (exact decimal rounding) does not.
    """
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c, places: int) -> Column:
    """SQL ROUND: half away from zero on the decimal value of the double."""
    return F.round(col(c), places)


def safe_div(num, den) -> Column:
    """Division that yields null for a zero or null divisor."""
    return F.try_divide(col(num), col(den))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def title_letter_runs(c) -> Column:
    """Capitalize the first letter of every maximal run of letters, lower the rest.

    ``initcap`` only starts a word after a space, so the text is first cut
    after every non-letter; each piece then starts a new run of letters.
    ``sELF-employed`` becomes ``Self-Employed``.
    """
    pieces = F.split(col(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def standardize_text(c) -> Column:
    """Strip surrounding white space, then title-case every run of letters."""
    return title_letter_runs(strip_ws(c))


def tier_code(c) -> Column:
    """Low/Medium/High to 0/1/2; anything else is null."""
    c = col(c)
    return (F.when(c == "Low", 0).when(c == "Medium", 1).when(c == "High", 2)
            .otherwise(F.lit(None)).cast("int"))


def tier_name(c) -> Column:
    """0/1/2 back to Low/Medium/High."""
    c = col(c)
    return (F.when(c == 0, "Low").when(c == 1, "Medium").when(c == 2, "High")
            .otherwise(F.lit(None).cast("string")))


def has_default(c="num_defaults") -> Column:
    """1 when the customer has any past default, else 0."""
    return F.when(col(c) > 0, 1).otherwise(0)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as false."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def monthly_emi(loan="loan_amount", tenure="loan_tenure") -> Column:
    """Monthly instalment without interest, pandas-rounded to 2 places."""
    return round_half_even(safe_div(F.col(loan).cast("double"), F.col(tenure).cast("double")), 2)


def emi_to_income(emi, income="income") -> Column:
    """Instalment over monthly income, pandas-rounded to 4 places."""
    return round_half_even(safe_div(col(emi), col(income) / F.lit(12.0)), 4)


def debt_to_income(loan="loan_amount", income="income", clip: bool = False) -> Column:
    """Loan over annual income to 4 places, optionally limited to 0.01..5."""
    dti = round_half_even(safe_div(col(loan), col(income)), 4)
    if clip:
        dti = F.when(dti.isNull(), dti).otherwise(F.least(F.greatest(dti, F.lit(0.01)), F.lit(5.0)))
    return dti


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))
