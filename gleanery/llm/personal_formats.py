"""Public reference data on the formats of personally identifiable information (PII)."""

# English month names.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Country codes from the IBAN registry, keyed by IBAN length in characters.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Country calling codes, keyed by the usual number of digits that follow. All one- and two-digit codes except 1 are
# listed; any other code has three digits and is assumed to be followed by nine.
PHONE_LENGTHS = {
    7: "354",
    8: "45 47 53 65 216 356 357 370 371 372 373 374 385 386 502 503 504 505 506 507 591 598 852 853 965 968 973 974",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 60 61 64 66 84 93 94 95",
    10: "7 20 30 39 43 44 49 52 54 55 57 58 62 63 81 82 86 90 91 92 98 234 880 964 977",
}
OTHER_PHONE_LENGTH = 9

# First and last uppercase letter of each alphabet in email addresses: Latin, its two extensions, Greek and Cyrillic.
UPPERCASE_RANGES = ("AZ", "ÀÞ", "ĀŽ", "ΆΫ", "ЀЯ")
