"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

import pyarrow as pa
from pyspark import TaskContext

from lotledger.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an re on at en nd st ing ou ea",
    "de": "sch ein ung ch ü keit ge ver ö lich tz ä ber",
    "fr": "eau é è ou que ai elle ç ment oi eux ier ê",
}
# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "group",
        "block",
        "label",
        "leaf",
        "digest",
        "first",
        "parent",
        "vector",
        "payload",
    ),
    *(
        "kept",
        "score",
        "n_words",
        "n_tokens",
        "ids",
        "c0",
        "c1",
        "c2",
        "x0",
        "a.b",
        "two words",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "\x00\x1c\x85\xa0 é😀 ",
    "1 2 3 ?",
]


def generate_text(seed, num_words, lang="en"):
    """Generate synthetic text that shares no word sequences with text from another seed."""
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", "\n"], [30, 2, 1])[0] for word in words
    ).strip()


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS), "*"
    )


def collect_by_id(df):
    """The rows by their first column, which must identify them."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(ids, edges):
    """Map each node to the minimum ID in its component using naive label propagation."""
    labels = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def with_task_retry(df):
    """Return the same rows, but make first task attempts emit some in reverse and then fail."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.take(pa.array(range(len(batch) // 2, -1, -1)))
                raise RuntimeError("failure made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)
