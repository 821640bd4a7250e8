import random
from string import ascii_lowercase

import pytest

from tests.frames import make_df

# All column names that the operators generate, used to test for collisions with input columns.
CLASHING_NAMES = (
    "size prefix keep_id group_size kept count row start end words anchor passage spans removed bands content bucket "
    "leader block node root component_id n_shingles n_tokens token rare score chain rejected label_0 features "
    "posterior rate copies domain containment item_ids host path rule verdict key pages part turns formatted "
    "_salt _salts _key_hash _word _bits"
).split()


@pytest.fixture
def prose():
    """Return a factory that generates a new list of ``n_words`` random words on each call."""
    rng = random.Random(7)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(3000)
    ]
    return lambda n_words: rng.choices(vocabulary, k=n_words)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from strings or word lists, with IDs starting at 0."""

    def make_documents(*texts):
        rows = [
            (doc_id, " ".join(text) if isinstance(text, list) else text)
            for doc_id, text in enumerate(texts)
        ]
        return make_df(spark, "doc_id BIGINT, text STRING", rows)

    return make_documents


@pytest.fixture
def with_clashing_columns():
    return lambda df: df.selectExpr(
        "*", *(f"map(1, 2) AS `{name}`" for name in CLASHING_NAMES)
    )


@pytest.fixture
def long_text(prose) -> str:
    """Return a text that exceeds the per-task chunk size."""
    return " ".join(prose(160_000))


@pytest.fixture
def awkward(spark, long_text, with_clashing_columns):
    """Return edge-case documents: null, empty and blank text, two very long duplicates, a repeated ID and a null ID."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, long_text),
        (5, long_text),
        (6, "one"),
        (6, "one"),
        (6, None),
    ]
    return with_clashing_columns(
        make_df(spark, "doc_id BIGINT, text STRING", [*rows, (None, "without an id")])
    )
