"""Helpers and small corpora for the corpus operator tests. All text generated here is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cutsmith.runtime import literal_table

# Column names that collide with the operators' intermediate columns or that need quoting.
CONFLICTING_COLUMN_NAMES = "at bucket cell count group key line node order rank root row seed shingle start words a.b".split()


def documents(spark, *rows):
    """Build a DataFrame from (doc_id, text) tuples, or from bare texts with ids assigned from 0.

    The result also has a column for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = literal_table(spark, rows_with_ids, "doc_id long, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own")))


def read_column_pairs(data_dir, table="documents", column="text"):
    """Read a Parquet table as a list of (first column, ``column``) value pairs."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def words(count, seed):
    """Generate distinct synthetic words. Different seeds produce different words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(6, 18)))
        for _ in range(count)
    ]


def make_prose(count, seed):
    return " ".join(words(count, seed)) + "."


def apply_random_edits(original, n_edits, seed):
    """Return a copy of a word list with ``n_edits`` random substitutions, insertions or deletions."""
    rng, result = random.Random(seed), list(original)
    for new_word in words(n_edits, f"edit {seed}"):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice([[new_word], [new_word, result[pos]], []])
    return result


def make_simhash_collision_pairs(n_pairs):
    """Return ``n_pairs`` dissimilar lines followed by a near-duplicate of each.

    All lines share the same long words, so their SimHash blocks collide.
    """
    phrase = words(14, "phrase")
    originals = [
        phrase + [f"{letter}{i}" for letter in "abcdefghijklmn"] for i in range(n_pairs)
    ]
    return originals + [
        [*line[:-2], f"x{i}", line[-1]] for i, line in enumerate(originals)
    ]


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
