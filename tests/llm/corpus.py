"""Small synthetic test corpora, with text generated from random syllables."""

import random

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the jobs use internally, for testing collisions with input columns.
INTERNAL_COLUMN_NAMES = (
    "row band draw path identity quota supply lane copy key digest payload original doc variant start "
    "length block spans shingle hub size position shard epoch n_tokens score grade features rank count"
).split()

SYLLABLES = {
    "en": "th er ing sh wh ed ly ea st".split(),
    "de": "sch ung keit ä ö pf tz ei ge".split(),
    "es": "ción ñ ado ll rr os ez í ja".split(),
}


def generate_words(seed, n_words, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, lang="en"):
    return " ".join(generate_words(seed, n_words, lang))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


def edge_case_rows():
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate ids and rows."""
    return [
        (900, None, "en", "web"),
        (901, "", None, "web"),
        (902, " \t\n", "de", None),
        (None, generate_text("no id", 40), None, None),
        (None, None, None, None),
        (903, generate_text("twice", 40), "en", "web"),
        (903, generate_text("twice", 40), "en", "web"),
        (904, generate_text("one text", 40), "en", "web"),
        (904, generate_text("another text", 40), "en", "web"),
        (905, generate_text("long", 60_000), "en", "web"),
        (-7, "\x00 😀 \u00a0a\u2003 b   c\r\n <|endoftext|>  it's 12", "es", "web"),
    ]


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def sort_rows(rows):
    """Return rows as tuples, sorted by repr so that the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)


def run_sql(statement, data_dir, *table_names):
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()
