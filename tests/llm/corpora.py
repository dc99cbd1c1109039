"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import duckdb

_SYLLABLES = "ba ce di fo gu ha ji ko lu mă ne oî pa ré si tu vo za".split()
_PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")


def words(count, seed):
    """Generate random words with enough variety that different seeds share no shingles."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(word_count, seed):
    return " ".join(words(word_count, seed))


def replace_words(text, *positions):
    """Replace the words at the given positions with new ones."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = "x".join(map(str, ["new", position, *positions]))
    return " ".join(tokens)


LONG_TEXT = "\n".join(make_text(60, f"line {line}") for line in range(2_500))

# Covers nulls, blanks, ties, a duplicate row, boundary ids, non-Latin scripts and a 150,000-word text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "two WORDS"),
    (6, "TWO  words\n"),
    (7, make_text(40, "twice")),
    (7, make_text(40, "twice")),
    (8, make_text(40, "twice")),
    (
        9,
        "İstanbul ΟΔΟΣ Straße 東京 👩‍💻 e\u0301 \x00 nul\x1f \xa0\xa0 no-break\u2003 \x85 it's 1234 <|endoftext|>  ",
    ),
    (10, LONG_TEXT),
    (-(2**63), "smallest id"),
    (2**63 - 1, "largest id"),
    (None, make_text(40, "nameless")),
]
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id is not None
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    words start stop shingle hash digest cluster component fingerprint score label kept keep_id n_rows run item_id
    token_ids cuts content payload refers_to entry tokens system span block fit page copy fault edit cost key range
    size group rule n_words value bucket
""".split()


def duckdb_from_dataframes(**tables):
    """Return an in-memory DuckDB connection with the given DataFrames registered by name."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection


def has_native_plan(df):
    return not _PYTHON_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().executedPlan().toString()
    )


def find_connected_components(vertices, edges):
    """Map each vertex to the smallest vertex in its connected component, using union-find."""
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in vertices}
