import pytest

# Invented rows with the odd cases every operator must bear: null and empty
# texts, white space only, non-ASCII letters, ties and repeated rows.
ODD_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    "É é ß İ ı",
    "a b",
    "A B",
    "a b",
    "x" * 3000,
    "\n\n\n",
]


@pytest.fixture
def documents(spark):
    """Makes a documents table, with columns that clash with operators' own."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, 7, "k", None) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_docs int, key string, kept boolean")

    return make


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
