"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

from random import Random

from gleanery.llm.corpus import SCHEMAS
from tests.support import make_df, rows_of

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "ve",
    "dor",
    "ni",
    "pe",
    "é",
    "the",
    "on",
    "ba",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  two  words ",
    "no break space\x1c\x85 \0 nul",
    "İSTANBUL Straße 🏠🏠 日本語のテキスト é",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁marked▁▁ �",
    "line\nline\n\n \n \nline \nline",
    "x" * 30_000,
    "again and " * 20_000,
]


def words(dice, count):
    return [
        "".join(dice.choices(SYLLABLES, k=dice.randint(1, 4))) for _ in range(count)
    ]


def prose(dice, count=120):
    """Generate random sentences of up to twelve words, with a few sentences per line."""
    tokens = words(dice, count)
    sentences = (
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )
    return "".join(sentence + dice.choice("  \n") for sentence in sentences).strip()


def junk(dice, count=120):
    """Generate low-quality text: all caps, symbol-heavy or a pipe-separated link list."""
    tokens = words(dice, count)
    all_caps = " ".join(f"{word.upper()}!!" for word in tokens)
    symbol_heavy = " ".join(word + dice.choice("#*$%") * 3 for word in tokens)
    return dice.choice([all_caps, symbol_heavy, " | ".join(tokens)])


def documents(spark, texts, partitions=3, **columns):
    """Build a documents DataFrame with IDs from 0. ``columns`` gives value lists for other columns or for ``doc_id``."""
    columns = {"doc_id": range(len(texts)), "text": texts} | columns
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    return make_df(spark, SCHEMAS["documents"], rows).repartition(partitions)


def edge_case_documents(spark, *conflicting_columns):
    """Build a DataFrame with the edge-case texts, a duplicate row and a row with a null ID.

    Extra columns are added for ``conflicting_columns`` and for names that are prone to collisions or need quoting.
    """
    duplicate_text = prose(Random(0))
    texts = [*EDGE_CASE_TEXTS, duplicate_text, duplicate_text, prose(Random(1))]
    duplicate_id = len(EDGE_CASE_TEXTS)
    docs_df = documents(
        spark, texts, doc_id=[*range(duplicate_id), duplicate_id, duplicate_id, None]
    )
    return docs_df.selectExpr(
        "*",
        *(
            f"'own' as `{name}`"
            for name in ("row", "a.b", "_salt", *conflicting_columns)
        ),
    )


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in rows_of(df)}
