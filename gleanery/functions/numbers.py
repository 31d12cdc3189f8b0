"""Parse Italian-formatted numbers and format numbers for reports.

No expression raises on malformed text. When nothing matches, null is passed to the cast, because failed casts are slow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once
from gleanery.functions.text import extract_first_group


def round_half_up(value: Column, decimals: int) -> Column:
    """Round as ``floor(value * 10^decimals + 0.5) / 10^decimals``, which gives the same double in every engine."""
    scale = float(10**decimals)
    shifted = value * scale + 0.5
    # Beyond 2^53 a double is already an integer, and its floor could overflow a long.
    return F.when(F.abs(shifted) < 2.0**53, F.floor(shifted)).otherwise(shifted) / scale


def parse_int(text: Column | str) -> Column:
    """Parse the first digit sequence, ignoring dots and commas; return 0 if there is none or it overflows."""
    digits = extract_first_group(text, "([0-9][0-9.,]*)")
    return F.coalesce(
        F.replace(F.replace(digits, F.lit(".")), F.lit(",")).try_cast("bigint"),
        F.lit(0),
    )


def parse_decimal(text: Column) -> Column:
    """Parse ``1.234,5`` as 1234.5. Text without a comma is cast as is; non-numeric text returns null."""
    normalised = F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))
    return F.when(text.contains(","), normalised).otherwise(text).try_cast("double")


def extract_quantity(text: Column, unit: str) -> Column:
    """Extract the first number before ``unit``, ignoring case: for grams, ``<0,5 g`` gives 0.5 and ``120 mg`` null."""
    return bind_once(
        extract_first_group(text, rf"(?<![0-9.,])([0-9.,]++)(?U:\s)*+(?i:{unit})"),
        parse_decimal,
    )


def price_per_kg(label: Column) -> Column:
    """Parse euros per kilogram from a price label such as ``3,49 € / kg``. A litre counts as a kilogram."""

    def extract_unit_price(unit: str) -> Column:
        number = extract_first_group(
            label, rf"(?U)(?<![0-9])([0-9]++[.,][0-9]++)\s*€\s*/\s*(?:{unit})"
        )
        return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")

    return F.coalesce(extract_unit_price("kg|l"), extract_unit_price("g") * 1000)


def truncate_to_euros(amount: Column | str) -> Column:
    """Truncate the amount to whole euros."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast("bigint")


def euro_text(amount: Column | str) -> Column:
    """Format the amount as whole euros with thousands separators, as in ``€150,000``."""
    return F.format_string("€%,d", truncate_to_euros(amount))
