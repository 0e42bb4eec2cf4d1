"""Small synthetic corpora for tests."""

import re
import string
from random import Random

from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_key digest label winner kept size draw node group score spans lines dropped n_lines matches "
    "token_ids component_id owner count copies input_0"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    consonant + vowel for consonant in "bdfghklmnprstvw" for vowel in "aeiouö"
]
_STOP_WORDS = "the of and to in is a on".split()


def corpus(spark, rows, clashing=True):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS`` by default."""
    docs = frame(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
        if clashing
        else docs
    )


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def words(rng: Random, count):
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_prose(rng: Random, n_sentences=12):
    sentences = [
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(n_sentences)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def generate_junk_text(rng: Random):
    """Generate low-quality text: all caps, symbol-heavy, a navigation menu or a single repeated word."""
    tokens = words(rng, rng.randint(40, 120))
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            " | ".join(tokens),
            f"{tokens[0]} " * len(tokens),
        ]
    )


def reference_components(ids, edges):
    """Map each id to the minimum id in its connected component."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df):
    return not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", get_physical_plan(df)
    )
