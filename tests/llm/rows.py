"""Small tables of invented rows for the corpus tests."""

import random
import string

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, text_crc32 string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) as a table whose further columns clash with names of results."""
    return spark.createDataFrame([(i, t, None, s, None, "x", "y", None) for i, t, s in rows], SCHEMA)


def odd_rows(count=60, seed=1):
    """Nulls, empty and blank texts, one very long text, repeated rows, copies and random prose."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(1, 8))) for _ in range(80)]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))

    rows = [(i, prose(rng.randint(1, 90)), f"s{i % 4}") for i in range(count)]
    rows += [(count + i, rows[i][1] + rng.choice(["", " more"]), "s0") for i in range(12)]
    rows += [(900, None, None), (901, "", "s1"), (902, " \n\t ", "s1"), (903, "one", None), (904, "One two", "s9"),
             (905, prose(30_000), "s2"), (906, "word " * 500, "s2"), (None, prose(30), "s3"), (3, *rows[3][1:]), (3, *rows[3][1:])]
    return rows
