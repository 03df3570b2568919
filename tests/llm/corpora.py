"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñe zü".split()
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "score kept keep_id count row sketch n_words token root class_id family entities".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def documents(spark, rows, conflicts: bool = True):
    """Build a (doc_id, text) DataFrame in up to three partitions, with optional name conflicts."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if conflicts)
    )


def collect_by_id(df, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def find_connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
